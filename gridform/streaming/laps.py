"""Streaming jobs over the lap feed.

The feed arrives as Parquet files in a landing folder.  Every job reads it
with the fixed lap schema through Structured Streaming and adds each
micro-batch to its stored table as a version of its own.  Current laps are also
partitioned by groups of races: a batch of one live race reads a small part of the
table, and a backlog of many thousand races does not leave a file for each.

Stored rows are never replaced, so a job that stops at any point loses
nothing.  Readers merge the versions: the current row of a lap is the delivery
with the latest ``received_at`` (then larger ``lap_id``) among everything seen,
which does not depend on batching, order or a replayed batch.  Progress lives
in the query's checkpoint folder; a restarted query resumes after the last
committed batch, and a batch replayed after a failure adds the same rows again.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridform.operators.cleaning import current_laps
from gridform.operators.comparisons import lap_positions
from gridform.schemas import LAP_TIMINGS
from gridform.sources.tables import bounded_broadcast

UPSERT_COLUMNS = ["race_id", "driver_id", "lap_number", "lap_id", "stint", "lap_time_ms",
                  "sector1_ms", "sector2_ms", "sector3_ms", "lap_start", "received_at"]
BOARD_COLUMNS = ["race_id", "driver_id", "laps_done", "last_lap_start", "running_position"]
# A batch has fixed costs and touches races of many championships, so a backlog of any size is worked off in about so many.
BACKLOG_BATCHES = 8
# Folders for the races of a version.
RACE_GROUPS = 32
# The folder in which a version lists its races, as rows without a driver.  Such a version has its laps in
# the folders from ``RACE_GROUPS`` on.
RACE_LIST = -1
# Races that are sent to every task; more are joined through a shuffle.
MOST_SENT_RACES = 1_000_000
POSITION_COLUMNS = ["race_id", "lap_number", "driver_id", "crossed_at", "position", "gap_to_leader_s"]
WINDOW_COLUMNS = ["race_id", "driver_id", "window_start", "window_end", "laps", "mean_lap_s",
                  "best_lap_s"]


def read_feed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream with the explicit lap schema, oldest
    files first.  Unless told otherwise, a batch takes one file, and more where more than
    ``BACKLOG_BATCHES`` lie in the folder at the start."""
    if max_files_per_trigger is None:
        files = len(spark.read.schema(LAP_TIMINGS).parquet(landing).inputFiles())
        max_files_per_trigger = max(1, -(-files // BACKLOG_BATCHES))
    return (spark.readStream.schema(LAP_TIMINGS)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def _version(batch_id: int) -> str:
    """Name of one attempt at a batch; later batches and later attempts sort higher."""
    return f"v{batch_id:012d}-{time.time_ns():020d}"


def _append(rows: DataFrame, target: str, version: str, *folders: str) -> None:
    """Add ``rows`` as a version, partitioned by the columns ``folders`` as well."""
    (rows.withColumn("version", F.lit(version)).hint("rebalance", *folders)
     .write.mode("append").partitionBy("version", *folders).parquet(target))


def _race_group() -> Column:
    return F.pmod("race_id", F.lit(RACE_GROUPS)).cast("int")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "false").parquet(path)


def _newest(table: DataFrame) -> DataFrame:
    """Each race's rows of the last version that touched it."""
    last = table.groupBy("race_id").agg(F.max("version").alias("version"))
    return table.join(last, ["race_id", "version"]).where(F.col("driver_id").isNotNull())


def _folders_of_races(stored: DataFrame, races: DataFrame) -> Column:
    """Condition for the folders that can hold laps of ``races``: those of their groups, but where versions
    list their races, only in versions that have one of them."""
    groups = [r[0] for r in races.select(_race_group()).distinct().collect()]
    folders = F.col("race_id_group").isin(groups)
    held = (stored.where(F.col("race_id_group") == RACE_LIST).join(races, "race_id", "left_semi")
            .select("version", _race_group() + RACE_GROUPS).distinct().collect())
    if held:
        folders |= F.col("version").isin({r[0] for r in held}) & F.col("race_id_group").isin({r[1] for r in held})
    return folders


def laps_of_races(spark: SparkSession, target: str, races: DataFrame, fresh: DataFrame | None = None,
                  version: str | None = None) -> DataFrame:
    """Stored current laps of ``races``.  The scan opens only folders that can hold them.
    ``fresh`` gives the laps stored last, as ``version``, which are then not read back."""
    races = races.select("race_id").distinct()
    stored = _stored(spark, target)
    if version is not None:
        stored = stored.where(F.col("version") != version)
    stored = stored.where(_folders_of_races(stored, races)).select(*UPSERT_COLUMNS)
    laps = stored.join(bounded_broadcast(races, MOST_SENT_RACES), "race_id", "left_semi")
    return current_laps(laps if fresh is None else laps.unionByName(fresh), whole_races=True)


class LapUpsert:
    """``foreachBatch`` sink adding a batch's current laps to the table at
    ``target``.  ``after`` is called with the current laps of the races the batch
    touched, these races and the version, for tables derived from current laps.
    Versions then list their races, so that a later batch opens only those with its own."""

    def __init__(self, target: str, after: Callable[[DataFrame, DataFrame, str], None] | None = None):
        self.target = target
        self.after = after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = current_laps(batch).select(*UPSERT_COLUMNS).persist()
        races = fresh.select("race_id").distinct().persist()
        try:
            if fresh.isEmpty():
                return
            version = _version(batch_id)
            if self.after is None:
                _append(fresh.withColumn("race_id_group", _race_group()), self.target, version, "race_id_group")
                return
            added = fresh.withColumn("race_id_group", _race_group() + RACE_GROUPS).unionByName(
                races.withColumn("race_id_group", F.lit(RACE_LIST)), allowMissingColumns=True)
            _append(added, self.target, version, "race_id_group")
            self.after(laps_of_races(batch.sparkSession, self.target, races, fresh, version), races, version)
        finally:
            races.unpersist()
            fresh.unpersist()


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(
        output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until(query: StreamingQuery, batches: int | None = None, timeout_s: float | None = None) -> None:
    """Wait for the query to finish, or stop it once ``batches`` micro-batches
    have reported progress (possibly part-way through the next one).

    There is no limit on the time unless ``timeout_s`` gives one; when that is
    reached, the query is stopped and ``TimeoutError`` raised, as its table is partial."""
    deadline = None if timeout_s is None else time.time() + timeout_s
    while query.isActive:
        if batches is not None and len(query.recentProgress) >= batches:
            query.stop()
            return
        if deadline is not None and time.time() >= deadline:
            query.stop()
            raise TimeoutError(f"the stream did not finish within {timeout_s} s")
        query.awaitTermination(0.05)
    query.awaitTermination()  # raises what made the query fail


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current laps among all stored versions."""
    return current_laps(_stored(spark, target).select(*UPSERT_COLUMNS))


def lap_upsert(spark: SparkSession, landing: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Stream the landing folder into the current-lap table and return it.

    With ``stop_after_batches`` the query is stopped after that many batches
    and then restarted from its checkpoint to the end of the feed."""
    sink = LapUpsert(target)
    q = start(read_feed(spark, landing, max_files_per_trigger), sink, checkpoint)
    run_until(q, stop_after_batches)
    if stop_after_batches is not None:
        q = start(read_feed(spark, landing, max_files_per_trigger), sink, checkpoint)
        run_until(q)
    return read_upserted(spark, target)


def running_order(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Live timing board: per race and driver the laps completed and when the
    last one started, and the running position (most laps, then earliest start
    of the last lap, then driver).

    A streaming aggregation in update mode keeps, per race and driver, the
    largest (lap_number, received_at, lap_id, lap_start): the last lap's
    current delivery.  Its state is checkpointed with the query; no row is
    dropped for lateness.  Every batch stores the drivers it changed, and the
    board is their newest rows."""
    feed = read_feed(spark, landing, max_files_per_trigger).where(F.col("driver_id").isNotNull())
    agg = feed.groupBy("race_id", "driver_id").agg(
        F.max(F.struct("lap_number", "received_at", "lap_id", "lap_start")).alias("last"))
    q = start(agg, lambda updates, batch_id: _append(updates, target, _version(batch_id)), checkpoint,
              output_mode="update")
    run_until(q)
    board = _stored(spark, target).groupBy("race_id", "driver_id").agg(F.max("last").alias("last")).select(
        "race_id", "driver_id", F.col("last.lap_number").alias("laps_done"),
        F.col("last.lap_start").alias("last_lap_start"))
    order = Window.partitionBy("race_id").orderBy(
        F.col("laps_done").desc(), F.col("last_lap_start").asc(), F.col("driver_id").asc())
    return board.withColumn("running_position", F.row_number().over(order)).select(*BOARD_COLUMNS)


def pace_windows(current: DataFrame, minutes: int = 5) -> DataFrame:
    """Tumbling windows of ``minutes`` by lap start, aligned to whole marks:
    laps, mean and best lap time per race, driver and window over current laps
    with a lap time and a stint."""
    clean = current.where(F.col("lap_time_ms").isNotNull() & F.col("stint").isNotNull())
    t = F.col("lap_time_ms") / F.lit(1000.0)
    return (clean.groupBy("race_id", "driver_id", F.window("lap_start", f"{minutes} minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("laps"), F.avg(t).alias("mean_lap_s"), F.min(t).alias("best_lap_s"))
            .select("race_id", "driver_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "laps", "mean_lap_s", "best_lap_s"))


class RaceRefresh:
    """Recompute a derived table for the races a batch touched.  A race left
    without rows is stored as one row without a driver, which hides its
    earlier versions."""

    def __init__(self, target: str, derive: Callable[[DataFrame], DataFrame]):
        self.target = target
        self.derive = derive

    def __call__(self, laps: DataFrame, races: DataFrame, version: str) -> None:
        _append(races.join(self.derive(laps), "race_id", "left"), self.target, version)


def live_pace_windows(spark: SparkSession, landing: str, laps_target: str, windows_target: str,
                      checkpoint: str, minutes: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute pace windows per race and driver kept current from the
    stream.  Corrections replace a lap's earlier delivery, so windows are
    recomputed for touched races from the current-lap table rather than
    accumulated; late rows still count."""
    sink = LapUpsert(laps_target, after=RaceRefresh(windows_target, lambda laps: pace_windows(laps, minutes)))
    q = start(read_feed(spark, landing, max_files_per_trigger), sink, checkpoint)
    run_until(q)
    return _newest(_stored(spark, windows_target)).select(*WINDOW_COLUMNS)


def live_lap_positions(spark: SparkSession, landing: str, laps_target: str, positions_target: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order and gaps at the end of every lap, kept current from the
    stream.  A correction can move a driver on a lap already ranked, so the
    positions of every race a batch touches are recomputed from its current
    laps rather than accumulated; late rows still count."""
    sink = LapUpsert(laps_target, after=RaceRefresh(positions_target, lap_positions))
    q = start(read_feed(spark, landing, max_files_per_trigger), sink, checkpoint)
    run_until(q)
    return _newest(_stored(spark, positions_target)).select(*POSITION_COLUMNS)
