import pytest
from pyspark.sql import functions as F

from gridform.operators.history import backtest_targets, history_requests, targets
from gridform.plans.ingest import require_history

CAL = ("race_id bigint, championship string, season int, race_seq int, race string, circuit_id int, "
       "race_start timestamp, status string")


def calendar(spark, rows):
    return spark.createDataFrame([(r, "C", 2024, s, f"R{r}", 1, None, st) for r, s, st in rows], CAL)


def test_requests_and_skips(spark):
    cal = calendar(spark, [(1, 1, "completed"), (9, 2, "cancelled"), (3, 3, "scheduled")])
    req = history_requests(cal, targets(cal)).orderBy("race_seq").collect()
    assert [(r.target_race_id, r.race_id, r.status) for r in req] == [(3, 1, "completed"), (3, 9, "cancelled")]


def test_target_without_usable_history_fails(spark):
    status = spark.createDataFrame([(3, 9, 2, False, True)],
                                   "target_race_id bigint, race_id bigint, race_seq int, used boolean, "
                                   "all_skipped boolean")
    with pytest.raises(ValueError, match="3"):
        require_history(status)
    require_history(status.withColumn("all_skipped", F.lit(False)))


def test_backtest_targets_need_an_earlier_completed_round(spark):
    cal = calendar(spark, [(1, 1, "completed"), (2, 2, "completed"), (3, 3, "cancelled"), (4, 4, "scheduled")])
    assert [r.race_id for r in backtest_targets(cal).collect()] == [2]


def test_rank_correlation_with_ties_and_constants(spark):
    from gridform.operators.metrics import spearman

    df = spark.createDataFrame([(1, 1.0, 10.0), (1, 2.0, 20.0), (1, 3.0, 20.0), (2, 1.0, 5.0), (2, 2.0, 5.0),
                                (3, 1.0, 1.0)], "race_id bigint, a double, b double")
    got = {r.race_id: r.spearman for r in spearman(df, "a", "b").collect()}
    # Race 1: ranks (1, 2, 3) against (1, 2.5, 2.5).
    assert got[1] == pytest.approx(0.8660254, abs=1e-6)
    assert got[2] is None and got[3] is None


def test_first_race_of_a_season_fails_for_want_of_history(spark):
    cal = calendar(spark, [(1, 1, "scheduled"), (2, 2, "scheduled")])
    status = spark.createDataFrame([(2, 1, 1, True, False)], "target_race_id bigint, race_id bigint, race_seq int, "
                                   "used boolean, all_skipped boolean")
    with pytest.raises(ValueError, match="history: 1$"):
        require_history(status, targets(cal))
