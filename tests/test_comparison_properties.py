"""Field comparisons against a plain Python statement of the same result,
over generated results, driver-race features and lap feeds."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridform.operators.cleaning import current_laps
from gridform.operators.comparisons import lap_positions, season_standings, team_mate_gap, team_standings
from gridform.schemas import RACE_CALENDAR, RACE_CLASSIFICATION
from tests.builders import T0, laps_frame

FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

TEAMS = ["A", "B", "C", None]
POSITIONS = ["1", "2", "3", "4", "DNF", ""]
POINTS = [0.0, 1.0, 10.0, 18.0, 25.0]

result = st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from(TEAMS), st.sampled_from(POSITIONS),
                   st.sampled_from(POINTS))
results = st.lists(result, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))
feature = st.tuples(st.integers(1, 2), st.integers(1, 6), st.sampled_from(TEAMS),
                    st.floats(min_value=60, max_value=120, allow_nan=False))
features = st.lists(feature, min_size=1, max_size=15, unique_by=lambda r: (r[0], r[1]))


def calendar(spark):
    rows = [(race, "C", 2024, race, f"R{race}", 1, datetime(2024, 3, race), "completed") for race in (1, 2, 3)]
    return spark.createDataFrame(rows, RACE_CALENDAR)


def results_frame(spark, rows):
    return spark.createDataFrame(
        [(race, d, f"D{d}", f"Driver {d}", str(d), team, pos, 1, "Finished", pts)
         for race, d, team, pos, pts in rows],
        RACE_CLASSIFICATION)


def number(text):
    return float(text) if text.strip().isdigit() else None


def expected_totals(rows, key):
    out = {}
    for race, d, team, pos, pts in rows:
        k = key(d, team)
        if k is None:
            continue
        t = out.setdefault(k, {"points": 0.0, "wins": 0, "podiums": 0, "best": None})
        p = number(pos)
        t["points"] += pts
        t["wins"] += p == 1
        t["podiums"] += p is not None and p <= 3
        if p is not None:
            t["best"] = p if t["best"] is None else min(t["best"], p)
    return out


def expected_order(totals):
    return sorted(totals, key=lambda k: (-totals[k]["points"], -totals[k]["wins"], -totals[k]["podiums"],
                                         totals[k]["best"] if totals[k]["best"] is not None else float("inf"), k))


@FAST
@given(rows=results)
def test_driver_standings_match_a_plain_statement(spark, rows):
    got = {r.driver_id: r for r in season_standings(results_frame(spark, rows), calendar(spark)).collect()}
    want = expected_totals(rows, lambda d, team: d)
    assert set(got) == set(want)
    for pos, d in enumerate(expected_order(want), start=1):
        assert got[d].standing == pos
        assert got[d].points == want[d]["points"] and got[d].wins == want[d]["wins"]


@FAST
@given(rows=results)
def test_team_standings_match_a_plain_statement(spark, rows):
    got = {r.team: r for r in team_standings(results_frame(spark, rows), calendar(spark)).collect()}
    want = expected_totals(rows, lambda d, team: team)
    assert set(got) == set(want)
    for pos, t in enumerate(expected_order(want), start=1):
        assert got[t].standing == pos and got[t].points == want[t]["points"]


@FAST
@given(rows=features)
def test_team_mate_gap_matches_a_plain_statement(spark, rows):
    df = spark.createDataFrame(rows, "race_id bigint, driver_id bigint, team string, avg_lap_s double")
    got = {(r.race_id, r.team): r for r in team_mate_gap(df.repartition(3)).collect()}
    groups = {}
    for race, d, team, lap in rows:
        if team is not None:
            groups.setdefault((race, team), []).append((lap, d))
    assert set(got) == set(groups)
    for k, members in groups.items():
        laps = [lap for lap, _ in members]
        assert got[k].drivers == len(members)
        assert got[k].fastest_driver_id == min(members)[1]
        if len(members) < 2:
            assert got[k].gap_s is None
        else:
            assert got[k].gap_s == pytest.approx(max(laps) - min(laps))


lap = st.tuples(st.integers(1, 3), st.integers(1, 5), st.one_of(st.none(), st.integers(80_000, 80_010)),
                st.integers(0, 3), st.booleans())
laps = st.lists(lap, min_size=1, max_size=25)


@FAST
@given(rows=laps)
def test_lap_positions_match_a_plain_statement(spark, rows):
    feed, current = [], {}
    for i, (lap_number, driver, lap_ms, start_s, copy) in enumerate(rows):
        start = T0 + timedelta(seconds=start_s)
        received = T0 + timedelta(hours=1, seconds=i)          # later rows correct earlier ones
        row = (i, 1, driver, f"D{driver}", "T", lap_number, 1, lap_ms, None, None, None, "SOFT", 1.0,
               start, received)
        feed += [row, row] if copy else [row]
        current[(lap_number, driver)] = (lap_ms, start)
    got = {(r.lap_number, r.driver_id): r for r in lap_positions(current_laps(laps_frame(spark, feed))).collect()}
    crossed = {k: (start - T0).total_seconds() * 1000 + ms for k, (ms, start) in current.items() if ms is not None}
    assert set(got) == set(crossed)
    for (lap_number, driver), t in crossed.items():
        field = sorted((c, d) for (n, d), c in crossed.items() if n == lap_number)
        assert got[(lap_number, driver)].position == field.index((t, driver)) + 1
        assert got[(lap_number, driver)].gap_to_leader_s == pytest.approx((t - field[0][0]) / 1000)
