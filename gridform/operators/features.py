"""Per race and driver features from clean laps.

All lap-level work shares one shuffle: current laps are hash-partitioned on
(race_id, driver_id), which satisfies both the stint windows on
(race_id, driver_id, stint) and the per-driver aggregate, so the stint
statistics and the lap statistics come out of a single aggregate with no
self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.columns import zero_if_null

STINT_KEY = ["race_id", "driver_id", "stint"]
DRIVER_RACE_KEY = ["race_id", "driver_id"]

# Stint length thresholds: a stint counts for tyre degradation from this many
# clean laps (its first and last three laps do not overlap) ...
DEGRADATION_MIN_LAPS = 6
# ... and for stint pace from this many.
STINT_PACE_MIN_LAPS = 3
# Laps averaged at each end of a stint.
STINT_END_LAPS = 3

FEATURE_COLUMNS = ["avg_lap_s", "lap_std_s", "lap_var_s", "total_laps", "tire_deg_s",
                   "avg_stint_pace_s", "mean_sector1_s", "mean_sector2_s", "mean_sector3_s"]


def stint_laps(clean: DataFrame) -> DataFrame:
    """Clean laps with their stint's statistics attached as window columns.

    ``stint_lap`` numbers the laps of a stint 1..n by lap number (surviving rows,
    so gaps in lap numbers are ignored); ``n_laps``, ``stint_mean_s``, ``head_s``
    (mean of the first three) and ``tail_s`` (mean of the last three) are the
    same on every lap of the stint.  Fewer than three laps: both ends use all.
    """
    stint = Window.partitionBy(*STINT_KEY)
    ordered = stint.orderBy("lap_number")
    t = F.col("lap_time_s")
    return (
        clean.withColumn("stint_lap", F.row_number().over(ordered))
        .withColumn("n_laps", F.count(F.lit(1)).over(stint))
        .withColumn("stint_mean_s", F.avg(t).over(stint))
        .withColumn("head_s", F.avg(F.when(F.col("stint_lap") <= STINT_END_LAPS, t)).over(stint))
        .withColumn("tail_s", F.avg(F.when(F.col("stint_lap") > F.col("n_laps") - STINT_END_LAPS,
                                           t)).over(stint))
    )


def stint_head_tail(clean: DataFrame) -> DataFrame:
    """One row per stint: lap count, mean lap and the means of both ends."""
    return (
        stint_laps(clean).where(F.col("stint_lap") == 1)
        .select(*STINT_KEY, F.col("n_laps").cast("bigint").alias("n_laps"),
                "stint_mean_s", "head_s", "tail_s")
    )


def driver_race_stats(clean: DataFrame,
                      degradation_min_laps: int = DEGRADATION_MIN_LAPS,
                      stint_pace_min_laps: int = STINT_PACE_MIN_LAPS) -> DataFrame:
    """One row per race and driver with at least one clean lap.

    Lap statistics: mean, sample deviation and variance (0 for a single lap),
    lap count and the three sector means (null when no sector value).
    Stint statistics: ``tire_deg_s`` is the plain mean over stints of at least
    ``degradation_min_laps`` laps of (last three - first three), null when
    there is none and possibly negative; ``avg_stint_pace_s`` the plain mean of
    stint means over stints of at least ``stint_pace_min_laps`` laps.  Laps are
    never pooled across races.
    """
    t = F.col("lap_time_s")
    first = F.col("stint_lap") == 1
    long_stint = first & (F.col("n_laps") >= degradation_min_laps)
    paced_stint = first & (F.col("n_laps") >= stint_pace_min_laps)
    return (
        stint_laps(clean)
        .groupBy(*DRIVER_RACE_KEY)
        .agg(
            F.avg(t).alias("avg_lap_s"),
            zero_if_null(F.stddev_samp(t)).alias("lap_std_s"),
            zero_if_null(F.var_samp(t)).alias("lap_var_s"),
            F.count(F.lit(1)).alias("total_laps"),
            F.avg(F.when(long_stint, F.col("tail_s") - F.col("head_s"))).alias("tire_deg_s"),
            F.count(F.when(long_stint, F.lit(1))).alias("long_stints"),
            F.avg(F.when(paced_stint, F.col("stint_mean_s"))).alias("avg_stint_pace_s"),
            F.avg("sector1_s").alias("mean_sector1_s"),
            F.avg("sector2_s").alias("mean_sector2_s"),
            F.avg("sector3_s").alias("mean_sector3_s"),
        )
    )


def attach_results(features: DataFrame, results: DataFrame) -> DataFrame:
    """Left join of driver-race features to the same race's result row, on the
    race and the driver; a classified driver without a clean lap gets no row."""
    res = results.select("race_id", "driver_id", "full_name", "driver_number", "team",
                         "finish_position")
    return features.join(res, DRIVER_RACE_KEY, "left")


def attach_downforce(features: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the race's downforce class (2 when the track is unknown)."""
    return features.join(tracks.select("race_id", "downforce_score"), "race_id", "left").withColumn(
        "downforce_score", F.coalesce(F.col("downforce_score"), F.lit(2)))
