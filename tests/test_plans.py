"""Plan shape: filters and projections reach the scan, and no step leaves
the JVM for Python."""

import os

import pytest

from gridform.plans import laps, score
from gridform.plans.context import Context


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_lap_scan_is_pruned_and_filtered(spark, root):
    plan = plan_of(laps.clean_laps_strict(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(driver_id)" in scan
    assert "compound" not in scan and "tyre_life" not in scan


def test_score_ranking_runs_in_the_jvm(spark, root):
    plan = plan_of(score.score_order_positions(spark, root))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_only_seasons_with_a_target_are_read(spark, root):
    everything, needed = Context(spark, root), Context(spark, root, target_seasons=True)
    everything.targets = needed.targets = everything.targets.limit(0)
    assert needed.current.isEmpty() and not everything.current.isEmpty()
