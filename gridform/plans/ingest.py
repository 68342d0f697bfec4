"""Ingest jobs: normalise the raw feeds into the tables the pipelines read.

Each job reads with an explicit schema, writes its table partitioned for the
readers that follow, and returns the stored table.  Output is a pure function
of the input rows (never of their order or batching), so a rerun over the
same input writes the same table.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridform.operators import cleaning
from gridform.operators.features import FEATURE_COLUMNS
from gridform.operators.history import history_requests
from gridform.operators.ranking import grid_order as grid_keys, number_within
from gridform.plans.context import Context, with_bigint_race
from gridform.schemas import LAP_TIMINGS
from gridform.session import run_dir
from gridform.sources.tables import read_table

FEED_REQUIRED = ["lap_id", "race_id", "driver_id", "lap_number", "received_at", "lap_time_ms", "stint"]


def clustered_write(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, rebalanced first on those
    columns so each folder gets one file rather than one per task; AQE splits
    a skewed value over several tasks and merges small ones."""
    (df.hint("rebalance", *partition_by)
     .write.mode("errorifexists").partitionBy(*partition_by).parquet(path))


def _write_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    if partition_by:
        clustered_write(df, path, partition_by)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def lap_feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current lap table of the raw feed, with a quarantine of unusable rows.

    Repeated deliveries collapse, corrections replace older deliveries (latest
    ``received_at``, then larger ``lap_id``), rows without a driver are
    quarantined with reason ``no_driver`` and replaced deliveries with
    ``repeat`` or ``superseded``.  Values are copied unchanged; ``is_usable``
    marks laps with a lap time and a stint.  Writes ``laps`` partitioned by
    race_id and ``quarantine`` under a new run folder.
    """
    laps = read_table(spark, root, "lap_timings", required=FEED_REQUIRED)
    base = run_dir(spark, "lap_feed_ingest", out)
    # Both tables come from the same numbered deliveries, kept on the executors' disks in between, so the
    # feed is read and shuffled once.  Dealt by race, a folder's laps are in one task already.
    deliveries = cleaning.number_deliveries(laps, whole_races=True).persist(StorageLevel.DISK_ONLY)
    try:
        current = cleaning.current_laps(deliveries).withColumn(
            "is_usable", F.col("lap_time_ms").isNotNull() & F.col("stint").isNotNull())
        path = os.path.join(base, "laps")
        current.write.mode("errorifexists").partitionBy("race_id").parquet(path)
        # Laps that came once are not in the quarantine.
        doubtful = deliveries.where(F.col("driver_id").isNull() | F.col("_redelivered"))
        quarantine = cleaning.superseded_deliveries(doubtful.select(*laps.columns), cleaning.current_laps(doubtful))
        quarantine.write.mode("errorifexists").partitionBy("reason").parquet(os.path.join(base, "quarantine"))
    finally:
        deliveries.unpersist()
    stored = with_bigint_race(spark.read.parquet(path))
    cols = [f.name for f in LAP_TIMINGS.fields] + ["is_usable"]
    return stored.select(*cols)


def classification_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Results table: one row per race and driver with a numeric finishing
    position, written partitioned by race_id."""
    results = cleaning.classification_ingest(read_table(spark, root, "race_classification"))
    path = os.path.join(run_dir(spark, "classification_ingest", out), "results")
    stored = with_bigint_race(_write_read(results, path, ["race_id"]))
    return stored.select("race_id", "driver_id", "driver", "full_name", "driver_number", "team",
                         "finish_position", "status", "points")


def qualifying_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Entrants table: timed entrants with the latest-segment time and numeric
    grid position, written partitioned by race_id."""
    entrants = cleaning.qualifying_ingest(read_table(spark, root, "qualifying_results"))
    path = os.path.join(run_dir(spark, "qualifying_ingest", out), "entrants")
    stored = with_bigint_race(_write_read(entrants, path, ["race_id"]))
    return stored.select("race_id", "driver_id", "driver", "driver_number", "full_name", "team",
                         "qualifying_time_s", "qualifying_position")


def finish_position_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct finishing-position text, its number (or null) and row count."""
    return cleaning.finish_position_cast(read_table(spark, root, "race_classification"))


def qualifying_chosen_time(spark: SparkSession, root: str) -> DataFrame:
    """Latest-segment qualifying time next to the fastest segment time."""
    return cleaning.qualifying_chosen_time(read_table(spark, root, "qualifying_results"))


def grid_order(spark: SparkSession, root: str) -> DataFrame:
    """Each race's timed entrants numbered by grid position (nulls last, then driver)."""
    entrants = Context(spark, root).entrants
    return number_within(entrants, grid_keys(entrants), "grid_rank").select(
        "race_id", "driver_id", "qualifying_position", "grid_rank")


def qualifying_top_ten(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` entrants of each race's grid (fewer for a smaller field)."""
    entrants = Context(spark, root).entrants
    ranked = number_within(entrants, grid_keys(entrants), "grid_rank")
    return ranked.where(F.col("grid_rank") <= k).select(
        "race_id", "driver_id", "driver", "team", "qualifying_position", "grid_rank")


def roster_merge(spark: SparkSession, root: str, out: str | None = None,
                 dimension: DataFrame | None = None) -> DataFrame:
    """Apply the driver identity change feed to the driver dimension.

    Per driver the last change by ``changed_at`` (ties: larger ``change_id``)
    wins; a ``delete`` removes the driver.  Rows of an existing ``dimension``
    take part as earlier changes, so merging the same feed twice, in any
    order, gives the same dimension.  The table written under a new run folder
    keeps deletes as rows with ``op`` = ``delete``; given back as ``dimension``, it
    stops an older change from bringing a deleted driver back.
    """
    changes = read_table(spark, root, "driver_roster")
    cols = ["driver_id", "driver", "full_name", "driver_number", "team", "nationality",
            "changed_at", "change_id"]
    feed = changes.select(*cols, "op")
    if dimension is not None:
        op = F.col("op") if "op" in dimension.columns else F.lit("upsert")
        feed = feed.unionByName(dimension.select(*cols, op.alias("op")))
    latest = feed.groupBy("driver_id").agg(
        F.max_by(F.struct(*cols[1:], "op"), F.struct("changed_at", "change_id")).alias("_c"))
    path = os.path.join(run_dir(spark, "roster_merge", out), "drivers")
    return _write_read(latest.select("driver_id", "_c.*"), path).where(F.col("op") != "delete").select(*cols)


def tolerant_history_load(spark: SparkSession, root: str) -> DataFrame:
    """For each scheduled race, every earlier race of its championship season
    and whether it yields features (completed, with at least one driver-race
    row); ``all_skipped`` flags targets with no usable history."""
    ctx = Context(spark, root)
    return history_status(ctx)


def history_status(ctx: Context, target_races: DataFrame | None = None) -> DataFrame:
    cal = ctx.tables.calendar
    req = history_requests(cal, ctx.targets if target_races is None else target_races)
    with_rows = ctx.lenient_features.select("race_id").distinct().withColumn("_has", F.lit(True))
    flagged = req.join(with_rows, "race_id", "left").withColumn(
        "used", (F.col("status") == "completed") & F.coalesce(F.col("_has"), F.lit(False)))
    any_used = F.max(F.col("used").cast("int")).over(Window.partitionBy("target_race_id"))
    return flagged.select("target_race_id", "race_id", "race_seq", "used",
                          (any_used == 0).alias("all_skipped"))


def require_history(status: DataFrame, target_races: DataFrame | None = None) -> None:
    """Raise when any target has no usable history race.  ``status`` has no rows for
    the first race of a season; ``target_races`` names the targets, so that these count, too."""
    asked = status.select("target_race_id") if target_races is None else target_races.select(
        F.col("race_id").alias("target_race_id"))
    usable = status.where(~F.col("all_skipped")).select("target_race_id")
    bad = asked.distinct().join(usable, "target_race_id", "left_anti").limit(20).collect()
    if bad:
        ids = ", ".join(str(r[0]) for r in bad)
        raise ValueError(f"targets without usable history: {ids}")


HISTORY_COLUMNS = ["race_id", "driver_id", *FEATURE_COLUMNS, "team", "finish_position"]


def build_history(ctx: Context, out: str | None = None) -> tuple[DataFrame, str]:
    """Write the feature table of all completed races, partitioned by season,
    and the list of completed races without features; fail if none yields
    features.  Returns the stored table (with identity and season columns)
    and the run folder."""
    cal = ctx.tables.calendar.select("race_id", "championship", "season", "race_seq", "status")
    done = cal.where(F.col("status") == "completed").drop("status")
    features = ctx.lenient_features.join(done, "race_id")
    base = run_dir(ctx.spark, "history_feature_build", out)
    table = os.path.join(base, "features")
    clustered_write(features, table, ["season"])
    stored = with_bigint_race(ctx.spark.read.parquet(table))
    if stored.isEmpty():
        raise ValueError("no completed race yields features")
    skipped = done.join(stored.select("race_id").distinct(), "race_id", "left_anti")
    skipped.write.mode("errorifexists").parquet(os.path.join(base, "skipped_races"))
    return stored, base


def history_feature_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per race and driver feature table of all completed races (written
    partitioned by season, with the list of races that yield none)."""
    stored, _ = build_history(Context(spark, root), out)
    return stored.select(*HISTORY_COLUMNS)

