"""Cleaning of the raw feeds.

The lap feed delivers some rows twice and re-sends some laps as corrections,
so the first step is always to reduce it to *current laps*: one row per race,
driver and lap number, the latest delivery winning.  Results and qualifying
carry exact repeats and text positions; they are collapsed per race and
driver and their positions read leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.columns import latest_segment_time, lenient_number, ms_to_seconds
from gridform.schemas import SECTOR_COLUMNS

LAP_KEY = ["race_id", "driver_id", "lap_number"]
CLEAN_LAP_COLUMNS = ["race_id", "driver_id", "lap_number", "stint", "lap_time_s",
                     "sector1_s", "sector2_s", "sector3_s"]


def _latest_delivery_first() -> Window:
    return Window.partitionBy(*LAP_KEY).orderBy(F.col("received_at").desc(), F.col("lap_id").desc())


def number_deliveries(laps: DataFrame, whole_races: bool = False) -> DataFrame:
    """The feed with ``_delivery``, each row's place among the deliveries of its lap: 1 for the
    latest ``received_at``, ties broken by the larger ``lap_id``.  ``_redelivered`` marks every
    delivery of a lap that came more than once.

    Laps are dealt out once, by race and driver.  Everything that follows per lap, stint or
    driver's race keeps that partitioning, so the feed is shuffled only here.  With
    ``whole_races`` they are dealt by race, for what ranks a field or is stored per race.
    """
    latest_first = _latest_delivery_first()
    return (
        laps.repartition(*(["race_id"] if whole_races else ["race_id", "driver_id"]))
        .withColumn("_delivery", F.row_number().over(latest_first))
        .withColumn("_redelivered", (F.col("_delivery") > 1) | F.lead(F.lit(True)).over(latest_first).isNotNull())
    )


def current_laps(laps: DataFrame, whole_races: bool = False) -> DataFrame:
    """One row per race, driver and lap number: the delivery with the latest
    ``received_at``, ties broken by the larger ``lap_id``.  Rows without a
    driver are dropped.

    The feed is shuffled once for it, as ``number_deliveries`` says, and not at all when it comes
    from there.  The result does not depend on input order.
    """
    driven = laps.where(F.col("driver_id").isNotNull())
    if "_delivery" not in laps.columns:
        driven = number_deliveries(driven, whole_races)
    return driven.where(F.col("_delivery") == 1).drop("_delivery", "_redelivered")


def superseded_deliveries(laps: DataFrame, current: DataFrame) -> DataFrame:
    """Quarantine of the feed: one row per delivery (``lap_id``) that is not a
    current lap, with ``copies`` and a ``reason``: ``no_driver`` (null driver),
    ``superseded`` (an older delivery replaced by a correction) or ``repeat``
    (extra copies of the kept delivery; ``copies`` counts the extras).

    Every row of the feed meets the kept ``lap_id`` of its key in one shuffle, and only the few
    rows that are not current go on to be counted per delivery.
    """
    others = [c for c in laps.columns if c != "lap_id"]
    kept = current.select(*LAP_KEY, F.col("lap_id").alias("_kept"))
    copy = F.row_number().over(Window.partitionBy(*LAP_KEY, "lap_id").orderBy("received_at"))
    matched = laps.join(kept, LAP_KEY, "left").withColumn("_copy", copy)
    reason = (F.when(F.col("driver_id").isNull(), "no_driver").when(F.col("lap_id") != F.col("_kept"), "superseded")
              .when(F.col("_copy") > 1, "repeat"))
    rejected = matched.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (rejected.groupBy("lap_id", "reason")
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select("lap_id", *others, "copies", "reason"))


def clean_laps(current: DataFrame, strict: bool = False, absent: list[str] | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """Laps usable for features, with times in seconds.

    Lenient cleaning keeps current laps with a lap time and a stint; a null
    sector stays null.  Strict cleaning also drops laps with a null in any
    sector column the table carries; a sector column the table lacks
    (``absent``) is ignored rather than emptying the table.  Pit, first and
    slow laps stay: only nulls are filtered.
    """
    absent = set(absent or [])
    needed = ["lap_time_ms", "stint"]
    if strict:
        needed += [c for c in SECTOR_COLUMNS if c not in absent]
    cond = F.lit(True)
    for c in needed:
        present = F.col(c).isNotNull()
        if c in SECTOR_COLUMNS and "absent_sectors" in current.columns:
            # Rows from a session without this sector column keep the lap.
            present = present | F.array_contains("absent_sectors", c)
        cond = cond & present
    out = current.where(cond).select(
        "race_id", "driver_id", "lap_number", "stint",
        ms_to_seconds("lap_time_ms").alias("lap_time_s"),
        *[ms_to_seconds(c).alias(c.replace("_ms", "_s")) for c in SECTOR_COLUMNS],
        *(keep or []),
    )
    return out


def classification_ingest(results: DataFrame) -> DataFrame:
    """Race results, one row per race and driver, with a numeric
    ``finish_position`` (junk such as ``'R'``, ``'DNF'`` or ``''`` becomes null).
    Exact repeats collapse; other columns are copied unchanged."""
    return (
        results.dropDuplicates(["race_id", "driver_id"])
        .select("race_id", "driver_id", "driver", "full_name", "driver_number", "team",
                lenient_number("position").alias("finish_position"), "status", "points")
    )


def qualifying_ingest(qualifying: DataFrame) -> DataFrame:
    """Timed entrants, one row per race and driver.

    ``qualifying_time_s`` is the latest segment reached (Q3, else Q2, else Q1),
    not the fastest; entrants with no time are dropped.  ``qualifying_position``
    is the lenient number of the grid text and is not renumbered.
    """
    chosen = latest_segment_time("q3_ms", "q2_ms", "q1_ms")
    return (
        qualifying.dropDuplicates(["race_id", "driver_id"])
        .where(chosen.isNotNull())
        .select("race_id", "driver_id", "driver", "driver_number", "full_name", "team",
                ms_to_seconds(chosen).alias("qualifying_time_s"),
                lenient_number("position").alias("qualifying_position"))
    )


def qualifying_chosen_time(qualifying: DataFrame) -> DataFrame:
    """The chosen (latest-segment) time next to the fastest segment time."""
    segs = ["q1_ms", "q2_ms", "q3_ms"]
    chosen = latest_segment_time("q3_ms", "q2_ms", "q1_ms")
    fastest = F.least(*[F.col(s) for s in segs])
    return (
        qualifying.dropDuplicates(["race_id", "driver_id"])
        .where(chosen.isNotNull())
        .select("race_id", "driver_id",
                ms_to_seconds(chosen).alias("chosen_s"),
                ms_to_seconds(fastest).alias("fastest_s"))
        .withColumn("not_fastest", F.col("chosen_s") > F.col("fastest_s"))
    )


def finish_position_cast(results: DataFrame) -> DataFrame:
    """Each distinct position text with its lenient number and row count."""
    return (
        results.groupBy("position").agg(F.count(F.lit(1)).alias("rows"))
        .select("position", lenient_number("position").alias("finish_position"), "rows")
    )
