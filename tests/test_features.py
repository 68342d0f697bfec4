import pytest

from gridform.operators.cleaning import clean_laps, current_laps
from gridform.operators.features import driver_race_stats, stint_head_tail
from tests.builders import lap_rows, laps_frame

STINTS = [[90, 91, 92, 93, 94, 95], [92, 92, 92, 99, 91, 91, 91], [90, 92, 94], [100, 100]]


def stats_of(spark, rows, strict=False):
    clean = clean_laps(current_laps(laps_frame(spark, rows)), strict=strict)
    return driver_race_stats(clean).collect()


def test_stint_statistics_hand_case(spark):
    (row,) = stats_of(spark, lap_rows(1, 7, STINTS))
    assert row.total_laps == 18
    assert row.avg_lap_s == pytest.approx(93.277778, abs=1e-6)
    assert row.tire_deg_s == pytest.approx(1.0)
    assert row.long_stints == 2
    assert row.avg_stint_pace_s == pytest.approx(92.357143, abs=1e-6)


def test_one_lap(spark):
    (row,) = stats_of(spark, lap_rows(1, 7, [[90]]))
    assert (row.avg_lap_s, row.lap_std_s, row.lap_var_s) == (90.0, 0.0, 0.0)
    assert row.tire_deg_s is None and row.avg_stint_pace_s is None


def test_gaps_in_lap_numbers_are_ignored(spark):
    rows = lap_rows(1, 7, [[90, 91, 92, 93, 94, 95]])
    rows = [r for r in rows if r[5] != 2] + lap_rows(1, 7, [[96]], first_lap=9)
    stint_one = [r for r in rows]
    stint_one[-1] = tuple(list(stint_one[-1][:6]) + [1] + list(stint_one[-1][7:]))
    (st,) = stint_head_tail(clean_laps(current_laps(laps_frame(spark, stint_one)))).collect()
    assert st.n_laps == 6
    assert st.head_s == pytest.approx((90 + 92 + 93) / 3)
    assert st.tail_s == pytest.approx((94 + 95 + 96) / 3)


def test_null_sector_strict_vs_lenient(spark):
    rows = lap_rows(1, 7, [[90, 91, 92, 93, 94, 95]])
    first = list(rows[0])
    first[9] = None
    rows[0] = tuple(first)
    (lenient,) = stats_of(spark, rows)
    (strict,) = stats_of(spark, rows, strict=True)
    assert lenient.total_laps == 6 and lenient.tire_deg_s == pytest.approx(3.0)
    assert strict.total_laps == 5 and strict.tire_deg_s is None


def test_absent_sectors_give_null_means(spark):
    rows = lap_rows(1, 7, [[90, 91, 92]], sectors=False)
    clean = clean_laps(current_laps(laps_frame(spark, rows)), strict=True,
                       absent=["sector1_ms", "sector2_ms", "sector3_ms"])
    (row,) = driver_race_stats(clean).collect()
    assert row.total_laps == 3
    assert row.mean_sector1_s is None and row.mean_sector3_s is None


def test_stats_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for d in range(1, 6):
        stints = [[rnd.uniform(85, 100) for _ in range(rnd.randint(1, 9))] for _ in range(rnd.randint(1, 4))]
        rows += lap_rows(3, d, stints)
    got = {r.driver_id: r for r in stats_of(spark, rows)}
    for d in range(1, 6):
        mine = [r for r in rows if r[2] == d]
        times = [r[7] / 1000 for r in mine]
        by_stint = {}
        for r in mine:
            by_stint.setdefault(r[6], []).append(r[7] / 1000)
        degs = [sum(v[-3:]) / 3 - sum(v[:3]) / 3 for v in by_stint.values() if len(v) >= 6]
        paces = [sum(v) / len(v) for v in by_stint.values() if len(v) >= 3]
        g = got[d]
        assert g.avg_lap_s == pytest.approx(sum(times) / len(times))
        assert g.total_laps == len(times)
        assert (g.tire_deg_s is None) == (not degs)
        if degs:
            assert g.tire_deg_s == pytest.approx(sum(degs) / len(degs))
        if paces:
            assert g.avg_stint_pace_s == pytest.approx(sum(paces) / len(paces))


def test_one_shuffle_of_clean_laps(spark):
    clean = clean_laps(current_laps(laps_frame(spark, lap_rows(1, 7, STINTS))))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = driver_race_stats(clean)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The exchange that reduces deliveries to current laps also feeds the stint
    # windows and the per-driver aggregate.
    assert plan.count("Exchange hashpartitioning") == 1
