"""Following a season: the title race after every round, records at a circuit, identities over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.operators.history import SEASON, as_of

IDENTITY_COLUMNS = ["driver", "full_name", "driver_number", "team", "nationality"]


def championship_progress(calendar: DataFrame, results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Points, standing and gap to the leader of every driver after every completed round.

    A driver is listed from their first race or sprint of the season on, also in rounds they miss.  Equal totals share a
    standing.  A driver's first round decides how many rows they have, so no round is paired with drivers still to come."""
    season = Window.partitionBy(*SEASON)
    done = calendar.where(F.col("status") == "completed").select(
        "race_id", *SEASON, F.row_number().over(season.orderBy("race_seq", "race_id")).alias("round"))
    points = [table.groupBy("race_id", "driver_id").agg(F.max("points").alias(name))  # copies collapse
              for table, name in ((results, "race_points"), (sprints, "sprint_points"))]
    scored = points[0].join(points[1], ["race_id", "driver_id"], "full").fillna(0.0).join(done, "race_id")
    rounds = done.groupBy(*SEASON).agg(F.collect_list(F.struct("round", "race_id")).alias("rounds"))
    first = scored.groupBy(*SEASON, "driver_id").agg(F.min("round").alias("first")).join(rounds, SEASON)
    listed = first.select(*SEASON, "driver_id", F.inline(F.filter("rounds", lambda r: r["round"] >= F.col("first"))))
    filled = listed.join(scored.drop(*SEASON, "round"), ["race_id", "driver_id"], "left").fillna(0.0, ["race_points", "sprint_points"])
    so_far = Window.partitionBy(*SEASON, "driver_id").orderBy("round")
    total = F.round(F.sum(F.col("race_points") + F.col("sprint_points")).over(so_far), 3)
    field = Window.partitionBy("race_id")
    return filled.withColumn("total_points", total).select(
        "race_id", "driver_id", "race_points", "sprint_points", "total_points",
        (F.max("total_points").over(field) - F.col("total_points")).alias("gap_to_leader"),
        F.rank().over(field.orderBy(F.desc("total_points"))).alias("standing"))


def circuit_record_form(entrants: DataFrame, calendar: DataFrame, features: DataFrame) -> DataFrame:
    """How each race's entrants did in earlier races at the same circuit, in any championship and season.

    ``features`` has ``avg_lap_s`` and ``finish_position`` per race and driver.  ``pace_ratio`` compares a driver's mean lap with the field's
    in each visit: below 1 is faster.  Only races that started earlier count."""
    races = calendar.select("race_id", "circuit_id", F.unix_micros("race_start").alias("start"), "status")
    fields = features.groupBy("race_id").agg(F.avg("avg_lap_s").alias("field_s"))
    done = races.where(F.col("status") == "completed").drop("status")
    visits = features.join(fields, "race_id").join(done, "race_id").select(
        "circuit_id", "start", "driver_id", F.col("finish_position").alias("h_finish"), (F.col("avg_lap_s") / F.col("field_s")).alias("h_ratio"),
        F.lit(1).alias("h_visit"))
    asked = entrants.select("race_id", "driver_id").join(races.drop("status"), "race_id")
    found = as_of(visits, asked, ["circuit_id", "driver_id"], {
        "visits": lambda w: F.count("h_visit").over(w), "avg_finish": lambda w: F.avg("h_finish").over(w),
        "best_finish": lambda w: F.min("h_finish").over(w), "pace_ratio": lambda w: F.avg("h_ratio").over(w)}, order_col="start")
    return found.select("race_id", "driver_id", "visits", "avg_finish", "best_finish", "pace_ratio")


def pit_stop_performance(visits: DataFrame, calendar: DataFrame, results: DataFrame) -> DataFrame:
    """Each team's pit work over a season: visits, median and best time in the pit lane, median time at a standstill.

    A visit belongs to the team of the driver's race result; copies count once.  A visit without an exit has no time in the lane."""
    done = calendar.where(F.col("status") == "completed").select("race_id", *SEASON)
    teams = results.where(F.col("team").isNotNull()).select("race_id", "driver_id", "team").distinct()
    lane = (F.unix_micros("pit_out_at") - F.unix_micros("pit_in_at")) / 1e6
    owned = visits.distinct().withColumn("lane_s", lane).join(done, "race_id").join(teams, ["race_id", "driver_id"])
    return owned.groupBy(*SEASON, "team").agg(
        F.count("*").alias("visits"), F.median("lane_s").alias("median_lane_s"), F.min("lane_s").alias("best_lane_s"),
        F.median(F.col("stationary_ms") / 1000).alias("median_stationary_s"))


def roster_periods(changes: DataFrame) -> DataFrame:
    """The identity change feed as periods of unchanged identity, one row per driver and period.

    Changes apply in the order of ``changed_at``; of those at the same moment the largest ``change_id`` counts.  A change that alters nothing continues
    the period, a ``delete`` ends it, and ``valid_to`` is null while a period lasts."""
    identity = F.struct(*IDENTITY_COLUMNS)
    latest = changes.groupBy("driver_id", "changed_at").agg(
        F.max_by(F.struct((F.col("op") == "delete").alias("deleted"), identity.alias("identity")), "change_id").alias("_c"))
    driver = Window.partitionBy("driver_id").orderBy("changed_at")
    before = F.lag("_c").over(driver)
    marked = latest.select("driver_id", "changed_at", "_c.*", before.alias("_before"))
    same = F.col("_before").isNotNull() & ~F.col("_before.deleted") & F.col("identity").eqNullSafe(F.col("_before.identity"))
    # What is left either begins a period or ends one.
    borders = marked.where(F.col("deleted") | ~same).withColumn("valid_to", F.lead("changed_at").over(driver))
    return borders.where(~F.col("deleted")).select("driver_id", F.col("changed_at").alias("valid_from"), "valid_to", "identity.*")
