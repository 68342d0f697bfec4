"""What happened during each lap: pit entry and exit, and neutralised running.

A driver has a few pit visits in a race and a race a few dozen status messages, so both travel to the laps as short arrays, one
row per driver's race and one per race.  No lap is paired with a visit or a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.columns import ms_to_seconds, trimmed

CONTEXT_COLUMNS = ["race_id", "driver_id", "lap_number", "lap_time_s", "pit_in", "pit_out", "neutralised", "is_green"]


def neutral_periods(messages: DataFrame) -> DataFrame:
    """Per race the ``periods`` (``begin``, ``end`` in microseconds, ``end`` null while it lasts) in which the track was not clear.

    A status holds until the race's next message; of messages at the same moment the one with the largest
    ``status_id`` counts, and messages without a status are ignored."""
    known = messages.where(F.col("status").isNotNull())
    changes = known.groupBy("race_id", F.unix_micros("changed_at").alias("begin")).agg(F.max_by("status", "status_id").alias("status"))
    following = F.lead("begin").over(Window.partitionBy("race_id").orderBy("begin"))
    periods = changes.withColumn("end", following).where(F.lower(trimmed("status")) != "clear")
    return periods.groupBy("race_id").agg(F.collect_list(F.struct("begin", "end")).alias("periods"))


def lap_bounds() -> tuple[Column, Column]:
    """Start and end of a lap in microseconds; the end is not part of it."""
    start = F.unix_micros("lap_start")
    return start, start + F.col("lap_time_ms") * 1000


def annotated_laps(current: DataFrame, visits: DataFrame, messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Current laps with ``pit_in``, ``pit_out``, ``neutralised`` and ``is_green``.

    The flags are null without a lap time; ``is_green`` is true for a timed lap with none of them.  ``keep`` names lap
    columns to carry along."""
    start, end = lap_bounds()
    moments = visits.groupBy("race_id", "driver_id").agg(
        *[F.collect_set(F.unix_micros(f"{c}_at")).alias(f"_{c}") for c in ("pit_in", "pit_out")])
    laps = current.join(moments, ["race_id", "driver_id"], "left").join(neutral_periods(messages), "race_id", "left")

    def flag(found: Column) -> Column:
        return F.when(F.col("lap_time_ms").isNotNull(), F.coalesce(found, F.lit(False)))

    def during(moments: str) -> Column:
        return flag(F.exists(moments, lambda m: (m >= start) & (m < end)))

    neutral = F.exists("periods", lambda p: (p["begin"] < end) & (p["end"].isNull() | (p["end"] > start))) & (end > start)
    flagged = laps.select(
        "race_id", "driver_id", "lap_number", ms_to_seconds("lap_time_ms").alias("lap_time_s"), during("_pit_in").alias("pit_in"),
        during("_pit_out").alias("pit_out"), flag(neutral).alias("neutralised"), *(keep or []))
    green = F.coalesce(~(F.col("pit_in") | F.col("pit_out") | F.col("neutralised")), F.lit(False))
    return flagged.select(*CONTEXT_COLUMNS[:-1], green.alias("is_green"), *(keep or []))
