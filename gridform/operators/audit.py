"""Whether the feeds of a race agree with each other and with the calendar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.functions.columns import trimmed
from gridform.operators.lap_context import lap_bounds

ENTRY = ["race_id", "driver_id"]


def timing_violations(current: DataFrame, results: DataFrame, qualifying: DataFrame, calendar: DataFrame, visits: DataFrame,
                      messages: DataFrame) -> DataFrame:
    """Violations per ``race_id`` and ``rule``; pairs without any have no row.

    - ``unknown_race``: laps, results or qualifying of a race that the calendar lacks.
    - ``lap_without_result``, ``result_without_lap``: drivers that only one of the two feeds has (the first in completed races only).
    - ``no_track_status``: a completed race without race-control messages.
    - ``pit_outside_laps``: visits that begin within no lap of that driver.
    - ``missing_lap``: numbers below a driver's highest one without a lap.
    - ``sector_sum``: laps whose sectors don't add up.
    - ``team_conflict``: drivers with a lap for another team than their result's.

    Laps are reduced to one row per driver's race first; all rules about drivers read those rows."""
    start, end = lap_bounds()
    sectors = [F.col(f"sector{k}_ms") for k in (1, 2, 3)]
    team = F.lower(trimmed("team"))
    lap_rows = current.groupBy(*ENTRY).agg(
        F.max("lap_number").alias("highest"), F.count(F.when(F.col("lap_number") > 0, 1)).alias("numbered"),
        F.count(F.when(sum(sectors) != F.col("lap_time_ms"), 1)).alias("sector_sum"), F.collect_set(team).alias("teams"),
        F.collect_list(F.when(F.col("lap_time_ms").isNotNull(), F.struct(start.alias("start"), end.alias("end")))).alias("spans"))
    result_rows = results.groupBy(*ENTRY).agg(F.collect_set(team).alias("result_teams"), F.lit(True).alias("classified"))
    races = calendar.select("race_id", (F.col("status") == "completed").alias("completed"), F.lit(True).alias("known"))
    both = lap_rows.join(result_rows, ENTRY, "full").join(races, "race_id", "left")
    conflict = F.exists("teams", lambda a: F.exists("result_teams", lambda b: a != b))

    def per_race(rule: str, violations: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.coalesce(F.sum(violations), F.lit(0)).cast("long").alias("violations"))

    lapped = F.col("highest").isNotNull()
    drivers = both.groupBy("race_id").agg(F.array(
        per_race("lap_without_result", (F.col("completed") & lapped & F.col("classified").isNull()).cast("int")),
        per_race("result_without_lap", (~lapped).cast("int")),
        per_race("missing_lap", F.greatest(F.col("highest"), F.lit(0)) - F.col("numbered")),
        per_race("sector_sum", F.col("sector_sum")),
        per_race("team_conflict", conflict.cast("int"))).alias("found")).select("race_id", F.inline("found"))

    named = reduce(DataFrame.union, [t.select("race_id").distinct() for t in (current, results, qualifying)]).distinct()
    unknown = named.join(races, "race_id", "left_anti").select("race_id", F.lit("unknown_race").alias("rule"), F.lit(1).cast("long").alias("violations"))
    silent = races.where("completed").join(messages.select("race_id").distinct(), "race_id", "left_anti").select(
        "race_id", F.lit("no_track_status").alias("rule"), F.lit(1).cast("long").alias("violations"))
    moment = F.unix_micros("pit_in_at")
    inside = F.exists("spans", lambda s: (moment >= s["start"]) & (moment < s["end"]))
    outside = visits.distinct().join(lap_rows.select(*ENTRY, "spans"), ENTRY, "left").where(~F.coalesce(inside, F.lit(False)))
    outside = outside.groupBy("race_id").agg(F.count("*").alias("violations")).select("race_id", F.lit("pit_outside_laps").alias("rule"), "violations")
    return reduce(DataFrame.unionByName, [drivers, unknown, silent, outside]).where(F.col("violations") > 0)
