"""Sketches against exact values, and the model's training rows, through their jobs over whole small tables."""

import os

import numpy as np
import pytest

from gridform.operators.entrants import MODEL_FEATURES
from gridform.plans import laps, model
from gridform.plans.context import Context


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approximate_quantiles_are_lap_times_of_about_the_right_rank(spark, root):
    ctx = Context(spark, root)
    exact = ctx.lenient.join(ctx.tables.calendar, "race_id").select("circuit_id", "lap_time_s").toPandas().groupby("circuit_id")["lap_time_s"]
    found = laps.approx_lap_time_quantiles(spark, root).toPandas()
    assert set(found["circuit_id"]) == set(exact.groups)
    for row in found.itertuples():
        times = np.sort(exact.get_group(row.circuit_id).to_numpy())
        assert row.laps == len(times)
        for share, value in ((0.1, row.p10_s), (0.5, row.p50_s), (0.9, row.p90_s)):
            low, high = np.searchsorted(times, value), np.searchsorted(times, value, "right")
            assert low < high and low - 0.01 * len(times) - 1 <= share * len(times) <= high + 0.01 * len(times) + 1


def test_approximate_driver_counts_are_close(spark, root):
    exact = Context(spark, root).current.toPandas().groupby("team")["driver_id"].agg(["size", "nunique"])
    for row in laps.approx_distinct_drivers_per_team(spark, root).collect():
        assert row.laps == exact.loc[row.team, "size"]
        assert row.approx_drivers == pytest.approx(exact.loc[row.team, "nunique"], rel=0.1)


def test_training_rows_and_filled_features_follow_from_the_prediction_set(spark, root):
    entrants = model.prediction_set_model(spark, root).toPandas().set_index(["race_id", "driver_id"])
    known = entrants[entrants["season_avg_lap_s"].notna()]
    train = model.training_set(spark, root).toPandas().set_index(["race_id", "driver_id"])
    assert set(train.index) == set(known.index)
    assert train["label"].to_numpy() == pytest.approx(known.loc[train.index, "season_avg_lap_s"].to_numpy())
    filled = model.median_imputation(spark, root).toPandas().set_index(["race_id", "driver_id"])
    want = entrants[MODEL_FEATURES].astype(float).fillna(known[MODEL_FEATURES].astype(float).median())
    assert filled[MODEL_FEATURES].to_numpy() == pytest.approx(want.loc[filled.index].to_numpy())
