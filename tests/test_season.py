"""Season-long jobs on small rows that are made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gridform.operators import season
from gridform.operators.audit import timing_violations
from gridform.operators.cleaning import current_laps
from gridform.plans.ingest import roster_merge
from gridform.schemas import SCHEMAS
from tests.builders import T0, lap_rows, laps_frame


def frame(spark, table, rows):
    """Rows are dicts; columns that they lack are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def race(race_id, seq, status="completed", **more):
    return {"race_id": race_id, "championship": "C", "season": 2024, "race_seq": seq, "status": status, "circuit_id": 1,
            "race_start": datetime(2024, 1, seq), **more}


def test_absent_drivers_stay_listed_and_equal_totals_share_a_standing(spark):
    calendar = frame(spark, "race_calendar", [race(1, 1), race(2, 2), race(3, 3, "cancelled"), race(4, 4)])
    results = frame(spark, "race_classification", [{"race_id": r, "driver_id": d, "points": p} for r, d, p in [
        (1, 1, 10.0), (1, 1, 10.0), (1, 2, 6.0), (2, 2, 4.0), (3, 3, 25.0), (4, 3, 1.0)]])
    sprints = frame(spark, "sprint_classification", [{"race_id": r, "driver_id": d, "points": p} for r, d, p in [(4, 2, 0.5), (3, 1, 8.0)]])
    rows = {(r.race_id, r.driver_id): (r.race_points, r.sprint_points, r.total_points, r.gap_to_leader, r.standing)
            for r in season.championship_progress(calendar, results, sprints).collect()}
    assert rows == {(1, 1): (10, 0, 10, 0, 1), (1, 2): (6, 0, 6, 4, 2), (2, 1): (0, 0, 10, 0, 1), (2, 2): (4, 0, 10, 0, 1),
                    (4, 1): (0, 0, 10, 0.5, 2), (4, 2): (0, 0.5, 10.5, 0, 1), (4, 3): (1, 0, 1, 9.5, 3)}


def test_circuit_records_know_only_earlier_starts(spark):
    same = {"race_start": datetime(2024, 5, 1)}
    calendar = frame(spark, "race_calendar", [race(1, 1, championship="A"), race(2, 2, **same), race(3, 3, championship="B", **same), race(4, 9, "scheduled")])
    features = spark.createDataFrame([(1, 7, 90.0, 2.0), (1, 8, 110.0, None), (2, 7, 80.0, 4.0), (3, 7, 80.0, 6.0)],
                                     "race_id long, driver_id long, avg_lap_s double, finish_position double")
    entrants = spark.createDataFrame([(r, d) for r in (2, 3, 4) for d in (7, 9)], "race_id long, driver_id long")
    rows = {(r.race_id, r.driver_id): tuple(r)[2:] for r in season.circuit_record_form(entrants, calendar, features).collect()}
    # Race 4 starts before races 2 and 3, and these at the same time, so each knows race 1 alone.
    assert {rows[r, 7] for r in (2, 3, 4)} == {(1, 2.0, 2.0, 0.9)}
    assert {rows[r, 9] for r in (2, 3, 4)} == {(0, None, None, None)}


def test_equal_neighbours_are_one_period_and_a_delete_ends_it(spark, scratch):
    day = lambda n: datetime(2024, 1, n)
    changes = [(1, 7, 1, "upsert", "X"), (2, 7, 2, "upsert", "X"), (3, 7, 3, "upsert", None), (4, 7, 3, "upsert", "Y"), (5, 7, 5, "delete", None),
               (6, 7, 6, "delete", None), (7, 7, 8, "upsert", "Y"), (8, 8, 1, "delete", None), (9, 9, 1, "upsert", None), (10, 9, 2, "upsert", None)]
    feed = frame(spark, "driver_roster", [{"change_id": c, "driver_id": d, "changed_at": day(n), "op": op, "team": team} for c, d, n, op, team in changes])
    periods = season.roster_periods(feed.union(feed).orderBy(F.desc("change_id")))
    assert sorted((r.driver_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.team) for r in periods.collect()) == [
        (7, 1, 3, "X"), (7, 3, 5, "Y"), (7, 8, None, "Y"), (9, 1, None, None)]
    feed.write.parquet(f"{scratch}/driver_roster.parquet")
    now = roster_merge(spark, scratch).select("driver_id", "team")
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, periods.where("valid_to is null").select("driver_id", "team").collect()))


def test_each_rule_of_the_audit_finds_its_case(spark):
    laps = lap_rows(1, 1, [[90.0] * 3], team=" Red ") + lap_rows(1, 2, [[90.0]], first_lap=3, team="Blue") + lap_rows(5, 1, [[90.0]])
    wrong = list(lap_rows(2, 1, [[90.0]], team="Red")[0])
    wrong[8] += 1
    current = current_laps(laps_frame(spark, [*laps, tuple(wrong)]))
    result = lambda r, d, team: {"race_id": r, "driver_id": d, "team": team}
    results = frame(spark, "race_classification", [result(1, 1, "red"), result(1, 1, "red"), result(2, 1, "Green"), result(2, 3, None), result(6, 1, None)])
    qualifying = frame(spark, "qualifying_results", [{"race_id": 7, "driver_id": 1}])
    calendar = frame(spark, "race_calendar", [race(1, 1), race(2, 2), race(3, 3, "scheduled")])
    visit = {"visit_id": 1, "race_id": 1, "driver_id": 1, "pit_in_at": T0}
    visits = frame(spark, "pit_visits", [visit, visit, {**visit, "visit_id": 2, "pit_in_at": T0 + timedelta(seconds=95)}])
    messages = frame(spark, "track_status", [{"race_id": 1, "status_id": 1, "status": "clear", "changed_at": T0}])
    found = timing_violations(current, results, qualifying, calendar, visits, messages).collect()
    assert {(r.race_id, r.rule): r.violations for r in found} == {
        (5, "unknown_race"): 1, (6, "unknown_race"): 1, (7, "unknown_race"): 1, (6, "result_without_lap"): 1, (1, "lap_without_result"): 1,
        (2, "result_without_lap"): 1, (2, "no_track_status"): 1, (1, "pit_outside_laps"): 1, (1, "missing_lap"): 2, (2, "sector_sum"): 1,
        (2, "team_conflict"): 1}
