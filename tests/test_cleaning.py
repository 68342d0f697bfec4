from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gridform.operators.cleaning import (
    classification_ingest,
    clean_laps,
    current_laps,
    qualifying_ingest,
    superseded_deliveries,
)
from gridform.functions.columns import lenient_number
from gridform.schemas import QUALIFYING_RESULTS, RACE_CLASSIFICATION
from gridform.sources.tables import tolerant_select
from tests.builders import lap_rows, laps_frame


def test_lenient_number(spark):
    texts = ["1", " 2 ", "R", "", "NaN", "7.0", "DNF", "DSQ", " 7 ", "1d", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(lenient_number("p")).collect()]
    assert got == [1.0, 2.0, None, None, None, 7.0, None, None, 7.0, None, None, None]


def test_current_laps_collapse_copies_and_apply_corrections(spark):
    rows = lap_rows(1, 7, [[90, 91, 92]])
    copy = rows[0]
    late_fix = list(rows[1])
    late_fix[0] = 999_999
    late_fix[7] = 95_000
    late_fix[14] = rows[1][14] + timedelta(days=2)
    tie = list(rows[2])
    tie[0] = rows[2][0] + 1
    tie[7] = 93_000
    no_driver = list(rows[0])
    no_driver[0], no_driver[2], no_driver[3] = 5, None, None
    laps = laps_frame(spark, rows + [copy, copy, tuple(late_fix), tuple(tie), tuple(no_driver)])
    cur = {r.lap_number: (r.lap_id, r.lap_time_ms) for r in current_laps(laps).collect()}
    assert cur == {1: (rows[0][0], 90_000), 2: (999_999, 95_000), 3: (tie[0], 93_000)}
    quarantine = superseded_deliveries(laps, current_laps(laps)).collect()
    by_reason = {}
    for r in quarantine:
        by_reason[r.reason] = by_reason.get(r.reason, 0) + r.copies
    assert by_reason == {"no_driver": 1, "repeat": 2, "superseded": 2}


def test_current_laps_independent_of_order_and_partitioning(spark):
    rows = lap_rows(1, 7, [[90, 91, 92, 93]]) + lap_rows(1, 8, [[91, 92]])
    fixes = [tuple([r[0] + 50, *r[1:7], r[7] + 1, *r[8:14], r[14] + timedelta(hours=1)]) for r in rows[:3]]
    a = laps_frame(spark, rows + fixes)
    b = laps_frame(spark, list(reversed(rows + fixes))).repartition(5)
    key = ["race_id", "driver_id", "lap_number", "lap_id", "lap_time_ms"]
    assert sorted(current_laps(a).select(key).collect()) == sorted(current_laps(b).select(key).collect())


def test_lenient_and_strict_cleaning(spark):
    rows = lap_rows(1, 7, [[90, 91, 92, 93, 94, 95]])
    first = list(rows[0])
    first[8] = None
    rows[0] = tuple(first)
    cur = current_laps(laps_frame(spark, rows))
    assert clean_laps(cur).count() == 6
    assert clean_laps(cur, strict=True).count() == 5
    # A sector column the table lacks is ignored by strict cleaning.
    assert clean_laps(cur, strict=True, absent=["sector1_ms"]).count() == 6


def test_null_lap_time_or_stint_dropped(spark):
    rows = lap_rows(1, 7, [[90, 91, 92]])
    a, b = list(rows[0]), list(rows[1])
    a[7] = None
    b[6] = None
    cur = current_laps(laps_frame(spark, [tuple(a), tuple(b), rows[2]]))
    assert [r.lap_number for r in clean_laps(cur).collect()] == [3]


def test_qualifying_latest_segment_not_fastest(spark):
    base = ("D", "1", "N", "T")
    rest = ("1", "f", "l", "b", "c", "x")
    rows = [(1, 1, *base, 88_000, 89_000, 90_000, *rest),
            (1, 2, *base, 88_000, 89_000, None, *rest),
            (1, 3, *base, None, None, None, *rest),
            (1, 2, *base, 88_000, 89_000, None, *rest)]
    q = qualifying_ingest(spark.createDataFrame(rows, QUALIFYING_RESULTS))
    assert sorted((r.driver_id, r.qualifying_time_s) for r in q.collect()) == [(1, 90.0), (2, 89.0)]


def test_classification_repeats_collapse(spark):
    rows = [(1, 1, "A", "Ann", "1", None, " 7 ", 1, "Finished", 6.0),
            (1, 1, "A", "Ann", "1", None, " 7 ", 1, "Finished", 6.0),
            (1, 2, "B", "Bob", "2", "T", "DNF", 2, "Retired", 0.0)]
    res = classification_ingest(spark.createDataFrame(rows, RACE_CLASSIFICATION))
    got = sorted((r.driver_id, r.finish_position, r.team) for r in res.collect())
    assert got == [(1, 7.0, None), (2, None, "T")]


def test_tolerant_select(spark):
    df = spark.createDataFrame([(1, 2)], "race_id bigint, stint int")
    out = tolerant_select(df, ["race_id"], ["stint", "compound"])
    assert out.columns == ["race_id", "stint", "compound"]
    assert out.first().compound is None
    with pytest.raises(ValueError, match="lap_number"):
        tolerant_select(df, ["race_id", "lap_number"], [])


def test_no_python_evaluation_in_cleaning(spark):
    cur = current_laps(laps_frame(spark, lap_rows(1, 7, [[90, 91]])))
    plan = clean_laps(cur)._jdf.queryExecution().executedPlan().toString()
    assert "PythonEval" not in plan and "ArrowEval" not in plan


def test_quarantine_accounts_for_every_row(spark, data_dir):
    import os

    from gridform.sources.tables import read_table

    laps = read_table(spark, os.path.join(data_dir, "odd"), "lap_timings")
    cur = current_laps(laps)
    quarantined = superseded_deliveries(laps, cur).agg(F.sum("copies")).first()[0]
    assert cur.count() + quarantined == laps.count()


def test_sessions_with_different_columns(spark, scratch):
    import os

    from gridform.sources.tables import read_lap_sessions

    full = laps_frame(spark, lap_rows(1, 7, [[90, 91, 92]]))
    full.write.parquet(os.path.join(scratch, "a"))
    full.withColumn("race_id", F.lit(2).cast("bigint")).drop("sector2_ms", "compound").write.parquet(
        os.path.join(scratch, "b"))
    both = read_lap_sessions(spark, [os.path.join(scratch, "a"), os.path.join(scratch, "b")])
    assert both.count() == 6 and both.where(F.col("compound").isNull()).count() == 3
    strict = clean_laps(current_laps(both), strict=True)
    assert strict.groupBy("race_id").count().orderBy("race_id").collect() == [(1, 3), (2, 3)]
    assert strict.where("race_id = 2").first().sector2_s is None
    full.drop("stint").write.parquet(os.path.join(scratch, "c"))
    with pytest.raises(ValueError, match="stint"):
        read_lap_sessions(spark, [os.path.join(scratch, "c")])


def test_quarantine_reads_and_deals_the_feed_once(spark, scratch):
    import os

    rows = lap_rows(1, 7, [[90, 91, 92]]) + lap_rows(2, 8, [[90, 91]])
    for name in ("feed", "current"):
        laps_frame(spark, rows).write.parquet(os.path.join(scratch, name))
    feed, current = (spark.read.parquet(os.path.join(scratch, name)) for name in ("feed", "current"))
    plan = superseded_deliveries(feed, current)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_laps_dealt_by_race_are_ranked_without_another_shuffle(spark):
    from gridform.operators.comparisons import lap_positions

    laps = laps_frame(spark, lap_rows(1, 7, [[90, 91]]) + lap_rows(1, 8, [[91, 90]]))
    ranked = lap_positions(current_laps(laps, whole_races=True))
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(ranked.collect()) == sorted(lap_positions(current_laps(laps)).collect())
