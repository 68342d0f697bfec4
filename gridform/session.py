"""Session helpers: a local session for development, and the shared folder
where jobs write their tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "gridform") -> SparkSession:
    """A local[cores] session configured the way the jobs expect.

    AQE is on so shuffle partitions coalesce and skewed joins split at run
    time; the UI is off; timestamps are UTC.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in
    local mode when none is configured.  On a cluster the folder must be set
    (``spark.checkpoint.dir``) to shared storage, so an unset one is an error."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    local = tempfile.mkdtemp(prefix="gridform-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new folder for one run of a job: under ``base`` when given, else under
    the shared checkpoint folder.  Each call names a fresh folder, so a run never
    overwrites or removes output it did not make."""
    root = base or os.path.join(ensure_checkpoint_dir(spark), "gridform-runs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


_equipped: set[str] = set()


def equip_workers(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that functions run there
    can import it wherever it is installed on the driver."""
    application = spark.sparkContext.applicationId
    if application not in _equipped:
        package = Path(__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="package-")) / package.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _equipped.add(application)


def materialize(df):
    """Store ``df`` in the session's checkpoint folder and continue from the
    stored copy.

    Used where a result is read several times (self-joins with its own
    aggregates, history read by several as-of steps): later plans start from
    the stored rows instead of repeating the work, and the stored copy lives on
    shared storage, so a lost executor does not force a recompute."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
