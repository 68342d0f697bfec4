import random

import pytest
from pyspark.sql import functions as F

from gridform.operators.entrants import entrant_form
from gridform.operators.form import driver_form_as_of, team_form_current, team_strength_as_of
from gridform.operators.history import as_of

TIMELINE = ("race_id bigint, driver_id bigint, championship string, season int, race_seq int, "
            "avg_lap_s double, lap_std_s double, lap_var_s double, total_laps bigint, tire_deg_s double, "
            "avg_stint_pace_s double, mean_sector1_s double, mean_sector2_s double, mean_sector3_s double, "
            "full_name string, driver_number string, team string, finish_position double")
ENTRANTS = ("race_id bigint, driver_id bigint, championship string, season int, race_seq int, "
            "driver string, team string, full_name string, driver_number string, "
            "qualifying_time_s double, qualifying_position double")


def row(race, driver, seq, lap, laps, team=None, name=None, number=None, finish=None):
    return (race, driver, "C", 2024, seq, lap, 1.0, 1.0, laps, None, lap, None, None, None,
            name, number, team, finish)


def entrant(race, driver, seq, team=None, name=None, number=None):
    return (race, driver, "C", 2024, seq, f"D{driver}", team, name, number, 80.0, 1.0)


def test_form_is_a_plain_mean_over_races(spark):
    tl = spark.createDataFrame([row(1, 7, 1, 90.0, 50), row(2, 7, 2, 100.0, 2)], TIMELINE)
    q = spark.createDataFrame([entrant(3, 7, 3)], ENTRANTS)
    (r,) = driver_form_as_of(tl, q).collect()
    assert (r.season_avg_lap_s, r.season_total_laps, r.races_used) == (95.0, 52, 2)


def test_history_is_strictly_earlier(spark):
    tl = spark.createDataFrame([row(1, 7, 1, 90.0, 5), row(2, 7, 2, 100.0, 5), row(3, 7, 3, 80.0, 5)],
                               TIMELINE)
    q = spark.createDataFrame([entrant(2, 7, 2), entrant(9, 7, 1), entrant(3, 7, 3)], ENTRANTS)
    got = {r.race_id: (r.season_avg_lap_s, r.races_used) for r in driver_form_as_of(tl, q).collect()}
    assert got == {2: (90.0, 1), 9: (None, None), 3: (95.0, 2)}


def test_latest_identity_each_column_independent(spark):
    tl = spark.createDataFrame([row(1, 7, 1, 90.0, 5, team="X", name="Ann"),
                                row(2, 7, 2, 90.0, 5, team="Y", number="7"),
                                row(3, 7, 3, 90.0, 5)], TIMELINE)
    q = spark.createDataFrame([entrant(4, 7, 4, team=None, name="Kept")], ENTRANTS)
    (r,) = entrant_form(q, tl).collect()
    assert (r.team, r.full_name, r.driver_number) == ("Y", "Kept", "7")


def test_team_grouping_current_versus_at_the_time(spark):
    # A drove for X (mean 90) and now qualifies for Y; B drove for Y (mean 94) and stays.
    tl = spark.createDataFrame([row(1, 1, 1, 90.0, 5, team="X"), row(1, 2, 1, 94.0, 5, team="Y")], TIMELINE)
    q = spark.createDataFrame([entrant(2, 1, 2, team="Y"), entrant(2, 2, 2, team="Y")], ENTRANTS)
    current = {r.team: r.team_form_s for r in team_form_current(tl, q).collect()}
    assert current == {"Y": pytest.approx(92.0)}
    teams = spark.createDataFrame([(2, "C", 2024, 2, "X"), (2, "C", 2024, 2, "Y")],
                                  "race_id bigint, championship string, season int, race_seq int, team string")
    strength = {r.team: r.team_avg_lap_s for r in team_strength_as_of(tl, teams).collect()}
    assert strength == {"X": 90.0, "Y": 94.0}


def test_backfilled_team_gets_its_strength(spark):
    tl = spark.createDataFrame([row(1, 1, 1, 90.0, 5, team="X", finish=3.0)], TIMELINE)
    q = spark.createDataFrame([entrant(2, 1, 2, team=None)], ENTRANTS)
    (r,) = team_strength_as_of(tl, entrant_form(q, tl)).collect()
    assert (r.team, r.team_avg_lap_s, r.team_avg_finish_pos) == ("X", 90.0, 3.0)


def test_as_of_matches_brute_force(spark):
    rnd = random.Random(3)
    hist = [(d, s, rnd.choice([None, rnd.uniform(0, 10)])) for d in range(4) for s in range(1, 12)
            if rnd.random() < 0.7]
    queries = [(100 + i, d, s) for i, (d, s) in enumerate((d, s) for d in range(5) for s in range(1, 13, 3))]
    h = spark.createDataFrame(hist, "k int, race_seq int, v double")
    q = spark.createDataFrame(queries, "qid int, k int, race_seq int")
    out = as_of(h, q, ["k"], {"mean": lambda w: F.avg("v").over(w), "n": lambda w: F.count("v").over(w)})
    got = {r.qid: (r.mean, r.n) for r in out.collect()}
    for qid, k, seq in queries:
        vals = [v for d, s, v in hist if d == k and s < seq and v is not None]
        mean, n = got[qid]
        assert n == len(vals)
        assert (mean is None) == (not vals)
        if vals:
            assert mean == pytest.approx(sum(vals) / len(vals))
