"""Lap-level jobs: cleaning, per-race driver features and feed diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators.cleaning import CLEAN_LAP_COLUMNS
from gridform.operators.features import FEATURE_COLUMNS, stint_head_tail as stint_ends
from gridform.plans.context import Context
from gridform.schemas import LAP_OPTIONAL, SCHEMAS
from gridform.sources.tables import table_path, tolerant_select

LAP_STATS_COLUMNS = ["race_id", "driver_id", "avg_lap_s", "lap_std_s", "lap_var_s", "total_laps",
                     "mean_sector1_s", "mean_sector2_s", "mean_sector3_s"]
LENIENT_FEATURE_COLUMNS = ["race_id", "driver_id", *FEATURE_COLUMNS,
                           "full_name", "driver_number", "team", "finish_position"]
STRICT_FEATURE_COLUMNS = ["race_id", "driver_id", *FEATURE_COLUMNS, "downforce_score"]


def clean_laps_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Current laps with a lap time and a stint, in seconds; null sectors kept."""
    return Context(spark, root).lenient.select(*CLEAN_LAP_COLUMNS)


def clean_laps_strict(spark: SparkSession, root: str) -> DataFrame:
    """Current laps with a lap time, a stint and all three sector times."""
    return Context(spark, root).strict.select(*CLEAN_LAP_COLUMNS)


def driver_race_lap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: mean, sample deviation and variance, lap count and
    sector means over lenient clean laps."""
    return Context(spark, root).lenient_stats.select(*LAP_STATS_COLUMNS)


def stint_head_tail(spark: SparkSession, root: str) -> DataFrame:
    """Per stint: lap count, mean lap and the means of its first and last three laps."""
    return stint_ends(Context(spark, root).lenient)


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: mean over stints of six or more laps of last-three
    minus first-three lap time, and how many such stints there were."""
    return Context(spark, root).lenient_stats.select("race_id", "driver_id", "tire_deg_s", "long_stints")


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: plain mean of stint mean laps over stints of three or more laps."""
    return Context(spark, root).lenient_stats.select("race_id", "driver_id", "avg_stint_pace_s")


def driver_race_features_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Score-pipeline features: lenient lap statistics joined to the race result."""
    return Context(spark, root).lenient_features.select(*LENIENT_FEATURE_COLUMNS)


def driver_race_features_strict(spark: SparkSession, root: str) -> DataFrame:
    """Model-pipeline features from strict laps, with the race's downforce class."""
    return Context(spark, root).strict_features.select(*STRICT_FEATURE_COLUMNS)


def results_join_features(spark: SparkSession, root: str) -> DataFrame:
    """Lap statistics of each race joined to that race's results (race in the key)."""
    return Context(spark, root).lenient_features.select(
        "race_id", "driver_id", "avg_lap_s", "team", "finish_position", "full_name", "driver_number")


def races_per_driver(spark: SparkSession, root: str) -> DataFrame:
    """Exact count of races with clean laps, and of those laps, per driver and
    championship season.  Counted from the per-race rows, so no distinct
    aggregate over laps is needed."""
    ctx = Context(spark, root)
    per_race = ctx.lenient_stats.select("race_id", "driver_id", "total_laps").join(
        ctx.tables.calendar.select("race_id", "championship", "season"), "race_id")
    return per_race.groupBy("championship", "season", "driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.sum("total_laps").alias("laps"))


def lap_coverage_by_race(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts per race: raw rows, distinct deliveries, rows without
    driver, current laps, superseded deliveries, and laps kept by lenient and
    strict cleaning."""
    ctx = Context(spark, root)
    raw = ctx.tables.laps
    # Distinct deliveries first collapse per (race, lap_id), which also removes
    # repeated deliveries before the per-race count.
    deliveries = raw.groupBy("race_id", "lap_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("driver_id").isNotNull().cast("int")).alias("has_driver"),
        F.sum(F.col("driver_id").isNull().cast("int")).alias("no_driver"))
    raw_counts = deliveries.groupBy("race_id").agg(
        F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_lap_ids"),
        F.sum("no_driver").alias("no_driver"), F.sum("has_driver").alias("_with_driver"))
    sectors = F.col("sector1_ms").isNotNull() & F.col("sector2_ms").isNotNull() & F.col("sector3_ms").isNotNull()
    usable = F.col("lap_time_ms").isNotNull() & F.col("stint").isNotNull()
    cur = ctx.current.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("current_laps"),
        F.count(F.when(usable, F.lit(1))).alias("lenient_laps"),
        F.count(F.when(usable & sectors, F.lit(1))).alias("strict_laps"))
    joined = raw_counts.join(cur, "race_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "race_id", F.col("raw_rows").cast("bigint").alias("raw_rows"), "distinct_lap_ids",
        F.col("no_driver").cast("bigint").alias("no_driver"),
        F.coalesce("current_laps", zero).alias("current_laps"),
        (F.col("_with_driver") - F.coalesce("current_laps", zero)).cast("bigint").alias("superseded"),
        F.coalesce("lenient_laps", zero).alias("lenient_laps"),
        F.coalesce("strict_laps", zero).alias("strict_laps"))


def late_lap_report(spark: SparkSession, root: str, allowance_s: int = 3600) -> DataFrame:
    """Per race: rows, rows received more than ``allowance_s`` after the lap
    ended (lap start plus lap time, or lap start when the time is null), and
    the largest delay in seconds.  Sizes the lateness allowance of streams."""
    laps = Context(spark, root).tables.laps
    start_us = F.unix_micros("lap_start")
    end_us = start_us + F.coalesce(F.col("lap_time_ms"), F.lit(0)) * F.lit(1000)
    delay_s = (F.unix_micros("received_at") - end_us) / F.lit(1_000_000.0)
    return laps.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_s > F.lit(float(allowance_s)), F.lit(1))).alias("late_rows"),
        F.max(delay_s).alias("max_delay_s"))


def approx_lap_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per circuit over
    lenient clean laps.  Each value is an actual lap time whose rank is within
    1/accuracy of the exact one; the sketch merges map-side, so a circuit with a
    large share of the laps does not gather in one task."""
    ctx = Context(spark, root)
    laps = ctx.lenient.select("race_id", "lap_time_s").join(
        ctx.tables.calendar.select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("lap_time_s", [0.1, 0.5, 0.9], accuracy)
    return laps.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q")).select(
        "circuit_id", "laps", F.col("_q")[0].alias("p10_s"), F.col("_q")[1].alias("p50_s"),
        F.col("_q")[2].alias("p90_s"))


def approx_distinct_drivers_per_team(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Per team (exact text): exact count of current laps and a HyperLogLog
    estimate of distinct drivers (relative standard deviation ``rsd``).  Both
    aggregate partially before the shuffle, so a team holding a large share of
    all laps is combined map-side."""
    cur = Context(spark, root).current
    return cur.groupBy("team").agg(F.count(F.lit(1)).alias("laps"),
                                   F.approx_count_distinct("driver_id", rsd).alias("approx_drivers"))


def schema_tolerant_read(spark: SparkSession, root: str) -> DataFrame:
    """The lap table with the required columns, then the optional ones (typed
    nulls when absent); a missing required column raises naming it."""
    raw = spark.read.parquet(table_path(root, "lap_timings"))
    required = ["race_id", "driver_id", "lap_number", "lap_time_ms", "stint"]
    return tolerant_select(raw, required, LAP_OPTIONAL, SCHEMAS["lap_timings"])
