from datetime import datetime

import pytest

from gridform.operators.cleaning import clean_laps, current_laps
from gridform.operators.comparisons import (
    compound_stints,
    grid_to_finish_gain,
    lap_positions,
    normalised_compound,
    pit_loss,
    qualifying_gap_to_fastest,
    season_standings,
    stint_compound_pace,
    team_mate_gap,
    team_standings,
    theoretical_best_lap,
)
from gridform.schemas import RACE_CALENDAR, RACE_CLASSIFICATION
from tests.builders import lap_rows, laps_frame

COMPOUND = 11  # position of ``compound`` in a lap row


def with_compounds(rows, compounds):
    return [tuple(list(r[:COMPOUND]) + [c] + list(r[COMPOUND + 1:])) for r, c in zip(rows, compounds)]


def clean_of(spark, rows):
    return clean_laps(current_laps(laps_frame(spark, rows)), keep=["compound"])


def test_compound_text_is_normalised(spark):
    df = spark.createDataFrame([(" Medium",), ("HARD ",), ("soft",), ("Süper Soft",), (None,), ("",),
                                ("TEST_PROTOTYPE",), ("WET",)], "compound string")
    got = [r[0] for r in df.select(normalised_compound()).collect()]
    assert got == ["MEDIUM", "HARD", "SOFT", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "WET"]


def test_stint_compound_is_the_majority_and_ties_go_later_in_the_alphabet(spark):
    rows = lap_rows(1, 7, [[90, 91, 92, 93], [95, 96]])
    rows = with_compounds(rows, ["soft", "SOFT", "junk", "MEDIUM", "HARD", "MEDIUM"])
    got = {r.stint: (r.compound, r.n_laps) for r in compound_stints(clean_of(spark, rows)).collect()}
    assert got == {1: ("SOFT", 4), 2: ("MEDIUM", 2)}


def test_compound_pace_uses_stints_of_three_or_more_laps(spark):
    rows = (lap_rows(1, 7, [[90, 92, 94], [100, 100]])
            + lap_rows(1, 8, [[91, 91, 91, 91]])
            + lap_rows(1, 9, [[95, 95, 95]], team="U"))
    rows = with_compounds(rows, ["SOFT"] * 3 + ["HARD"] * 2 + ["SOFT"] * 4 + ["HARD"] * 3)
    got = {r.compound: r for r in stint_compound_pace(clean_of(spark, rows)).collect()}
    assert set(got) == {"SOFT", "HARD"}
    soft, hard = got["SOFT"], got["HARD"]
    assert (soft.stints, soft.drivers, soft.laps) == (2, 2, 7)
    assert soft.avg_stint_pace_s == pytest.approx((92 + 91) / 2)
    assert soft.best_stint_pace_s == pytest.approx(91.0)
    # The two-lap hard stint of driver 7 is too short; only driver 9's counts.
    assert (hard.stints, hard.drivers, hard.laps) == (1, 1, 3)
    assert hard.avg_stint_pace_s == pytest.approx(95.0)


def test_repeated_and_corrected_deliveries_count_once(spark):
    rows = lap_rows(1, 7, [[90, 92, 94]])
    copy = rows[0]
    corrected = tuple(list(rows[1][:7]) + [80_000] + list(rows[1][8:14]) + [datetime(2030, 1, 1)])
    corrected = (copy[0] + 50,) + corrected[1:]
    (row,) = stint_compound_pace(clean_of(spark, rows + [copy, corrected])).collect()
    assert row.laps == 3
    assert row.avg_stint_pace_s == pytest.approx((90 + 80 + 94) / 3)


def features_frame(spark, rows):
    return spark.createDataFrame(rows, "race_id bigint, driver_id bigint, avg_lap_s double, team string")


def test_team_mate_gap(spark):
    feats = features_frame(spark, [
        (1, 7, 91.5, "A"), (1, 8, 90.0, "A"),
        (1, 9, 92.0, "B"),
        (1, 10, 93.0, None),
        (2, 7, 88.0, "A"), (2, 8, 88.0, "A"), (2, 11, 89.0, "A"),
    ])
    got = {(r.race_id, r.team): r for r in team_mate_gap(feats).collect()}
    assert set(got) == {(1, "A"), (1, "B"), (2, "A")}
    a1 = got[(1, "A")]
    assert (a1.drivers, a1.fastest_driver_id) == (2, 8)
    assert a1.gap_s == pytest.approx(1.5)
    b1 = got[(1, "B")]
    assert b1.drivers == 1 and b1.gap_s is None and b1.fastest_avg_lap_s == b1.slowest_avg_lap_s == 92.0
    a2 = got[(2, "A")]
    # Equal mean laps: the smaller driver id is the fastest; three drivers span 1 s.
    assert (a2.drivers, a2.fastest_driver_id) == (3, 7)
    assert a2.gap_s == pytest.approx(1.0)


def calendar_frame(spark, rows):
    return spark.createDataFrame(
        [(rid, "C", 2024, seq, f"R{rid}", 1, datetime(2024, 3, seq), status) for rid, seq, status in rows],
        RACE_CALENDAR)


def result(race_id, driver_id, position, grid):
    return (race_id, driver_id, f"D{driver_id}", f"Driver {driver_id}", str(driver_id), "A", position, grid,
            "Finished", 0.0)


def test_grid_to_finish_gain(spark):
    calendar = calendar_frame(spark, [(1, 1, "completed"), (2, 2, "completed"), (3, 3, "scheduled")])
    results = spark.createDataFrame([
        result(1, 7, "3", 5), result(1, 7, "3", 5),          # an exact repeat
        result(2, 7, "DNF", 2),                              # no finish: no gain
        result(1, 8, " 1 ", 1), result(2, 8, "4", None),     # no grid slot: no gain
        result(3, 7, "1", 1),                                # not a completed race
    ], RACE_CLASSIFICATION)
    got = {(r.race_id, r.driver_id): r for r in grid_to_finish_gain(results, calendar).collect()}
    assert set(got) == {(1, 7), (2, 7), (1, 8), (2, 8)}
    assert got[(1, 7)].positions_gained == 2.0
    assert got[(2, 7)].positions_gained is None and got[(2, 7)].finish_position is None
    assert got[(1, 8)].positions_gained == 0.0
    assert got[(2, 8)].positions_gained is None
    assert got[(1, 7)].season_avg_gained == 2.0 and got[(1, 7)].season_races_compared == 1
    assert got[(2, 8)].season_avg_gained == 0.0 and got[(2, 8)].season_races_compared == 1


LAP_TIME = 7  # position of ``lap_time_ms`` in a lap row


def test_pit_loss_hand_case(spark):
    odd_laps = lap_rows(1, 7, [[90, 91, 92, 100], [110, 92, 92]])        # 7 laps: median 92
    even_laps = lap_rows(1, 8, [[90, 94], [1, 1], [96, 98]])             # stint 2 has no lap time
    even_laps = [tuple(list(r[:LAP_TIME]) + [None] + list(r[LAP_TIME + 1:])) if r[6] == 2 else r
                 for r in even_laps]
    one_stint = lap_rows(1, 9, [[95, 96, 97]])
    clean = clean_laps(current_laps(laps_frame(spark, odd_laps + even_laps + one_stint)))
    got = {r.driver_id: r for r in pit_loss(clean).collect()}
    assert got[7].median_lap_s == 92.0 and got[7].stops == 1
    assert got[7].total_pit_loss_s == pytest.approx(100 + 110 - 2 * 92)
    # Four laps: the lower median; stint 1 pairs with stint 3 as stint 2 is dropped.
    assert got[8].clean_laps == 4 and got[8].median_lap_s == 94.0 and got[8].stops == 1
    assert got[8].avg_pit_loss_s == pytest.approx(94 + 96 - 2 * 94)
    assert got[9].stops == 0 and got[9].total_pit_loss_s is None and got[9].avg_pit_loss_s is None


SECTOR1 = 8  # position of ``sector1_ms`` in a lap row


def test_theoretical_best_lap(spark):
    rows = lap_rows(1, 7, [[92, 90, 91]])
    # Lap 3 gets a fast first sector; driver 8 never has a first-sector time.
    rows[2] = tuple(list(rows[2][:SECTOR1]) + [10_000] + list(rows[2][SECTOR1 + 1:]))
    no_s1 = [tuple(list(r[:SECTOR1]) + [None] + list(r[SECTOR1 + 1:])) for r in lap_rows(1, 8, [[95, 96]])]
    clean = clean_laps(current_laps(laps_frame(spark, rows + no_s1)))
    got = {r.driver_id: r for r in theoretical_best_lap(clean).collect()}
    seven = got[7]
    assert seven.best_lap_s == 90.0 and seven.best_sector1_s == 10.0
    assert seven.best_sector2_s == 45.0 and seven.best_sector3_s == 22.5
    assert seven.theoretical_best_s == pytest.approx(77.5)
    assert seven.gap_to_theoretical_s == pytest.approx(12.5)
    assert got[8].best_sector1_s is None and got[8].theoretical_best_s is None


def scored(race_id, driver_id, position, points, team="A"):
    return (race_id, driver_id, f"D{driver_id}", f"Driver {driver_id}", str(driver_id), team, position, 1,
            "Finished", points)


def test_season_standings(spark):
    calendar = calendar_frame(spark, [(1, 1, "completed"), (2, 2, "completed"), (3, 3, "scheduled")])
    results = spark.createDataFrame([
        scored(1, 7, "1", 25.0), scored(1, 7, "1", 25.0),   # an exact repeat
        scored(2, 7, "DNF", 0.0),
        scored(1, 8, "2", 18.0), scored(2, 8, "3", 7.0, team=None),
        scored(1, 9, "3", 15.0, team="B"), scored(2, 9, "2", 10.0, team="C"),
        scored(3, 9, "1", 25.0),                            # not a completed race
    ], RACE_CLASSIFICATION)
    got = {r.driver_id: r for r in season_standings(results, calendar).collect()}
    # 7 and 8 tie on 25 points; 7 has the win.
    assert [got[d].standing for d in (7, 8, 9)] == [1, 2, 3]
    assert (got[7].points, got[7].wins, got[7].podiums, got[7].races, got[7].best_finish) == (25.0, 1, 1, 2, 1.0)
    assert (got[8].wins, got[8].podiums) == (0, 2)
    # The latest known team: a null team in the last race does not hide the earlier one.
    assert got[8].team == "A" and got[9].team == "C"


def test_team_standings_credit_the_team_of_each_result(spark):
    calendar = calendar_frame(spark, [(1, 1, "completed"), (2, 2, "completed"), (3, 3, "scheduled")])
    results = spark.createDataFrame([
        scored(1, 7, "1", 25.0, team="A"), scored(1, 7, "1", 25.0, team="A"),   # an exact repeat
        scored(1, 8, "2", 18.0, team="B"),
        scored(2, 7, "3", 15.0, team="B"),                                        # driver 7 changed team
        scored(2, 8, "1", 25.0, team="B"),
        scored(2, 9, "2", 18.0, team=None),                                       # no team: left out
        scored(3, 8, "1", 25.0, team="A"),                                        # not completed
    ], RACE_CLASSIFICATION)
    got = {r.team: r for r in team_standings(results, calendar).collect()}
    assert set(got) == {"A", "B"}
    b, a = got["B"], got["A"]
    assert (b.points, b.wins, b.podiums, b.entries, b.drivers, b.standing) == (58.0, 1, 3, 3, 2, 1)
    assert (a.points, a.wins, a.entries, a.drivers, a.best_finish, a.standing) == (25.0, 1, 1, 1, 1.0, 2)


def test_qualifying_gap_to_fastest(spark):
    entrants = spark.createDataFrame(
        [(1, 7, 80.0), (1, 8, 80.8), (1, 9, 84.0), (2, 7, 100.0)],
        "race_id bigint, driver_id bigint, qualifying_time_s double")
    got = {(r.race_id, r.driver_id): r for r in qualifying_gap_to_fastest(entrants).collect()}
    assert got[(1, 7)].gap_s == 0.0 and got[(1, 7)].fastest_time_s == 80.0
    assert got[(1, 8)].gap_s == pytest.approx(0.8) and got[(1, 8)].gap_pct == pytest.approx(1.0)
    assert got[(1, 9)].gap_pct == pytest.approx(5.0)
    assert got[(2, 7)].gap_s == 0.0 and got[(2, 7)].gap_pct == 0.0


def test_lap_positions_order_by_line_crossing(spark):
    # Both drivers start each lap at the same moment in these rows; lap time decides.
    seven = lap_rows(1, 7, [[90.0, 91.0, 92.0]])
    eight = lap_rows(1, 8, [[90.5, 90.0, 92.0]])
    eight[1] = tuple(list(eight[1][:LAP_TIME]) + [None] + list(eight[1][LAP_TIME + 1:]))   # lap 2 untimed
    positions = lap_positions(current_laps(laps_frame(spark, seven + eight)))
    got = {(r.lap_number, r.driver_id): r for r in positions.collect()}
    assert set(got) == {(1, 7), (1, 8), (2, 7), (3, 7), (3, 8)}
    assert (got[(1, 7)].position, got[(1, 8)].position) == (1, 2)
    assert got[(1, 8)].gap_to_leader_s == pytest.approx(0.5) and got[(1, 7)].gap_to_leader_s == 0.0
    assert got[(2, 7)].position == 1
    # Equal crossing moments: the smaller driver id is ahead.
    assert (got[(3, 7)].position, got[(3, 8)].position) == (1, 2) and got[(3, 8)].gap_to_leader_s == 0.0
    assert (got[(1, 7)].crossed_at - seven[0][13]).total_seconds() == 90.0
