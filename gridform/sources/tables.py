"""Reading the timing tables.

Every table is read with its explicit schema, never by inference.  A table
lives at ``<root>/<name>.parquet``, which may be one file or a folder of files
(for instance partitioned by ``race_id``).  Before the scan, the file schema is
checked: a missing required column is an error naming it, and a missing
optional column becomes a typed null, so later steps see one fixed shape.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform.schemas import REQUIRED, SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def tolerant_select(df: DataFrame, required: Iterable[str], optional: Iterable[str],
                    schema: T.StructType | None = None) -> DataFrame:
    """Keep the wanted columns that exist, in the order given (required first).

    A missing required column raises ``ValueError`` naming it; a missing
    optional one is added as a null of the schema's type (string when no schema
    is given).  Rows are passed through unchanged, repeats included.
    """
    required = list(required)
    optional = list(optional)
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    cols: list[Column] = []
    for name in required + optional:
        dtype = types.get(name, T.StringType())
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name) if name in types else F.col(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def absent_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Schema columns that the files at ``path`` do not carry (reads footers only)."""
    found = set(spark.read.parquet(path).columns)
    return [f.name for f in schema.fields if f.name not in found]


def read_table(spark: SparkSession, root: str, name: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Scan one table with its explicit schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so only the columns and row groups a query needs are read.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    need = list(REQUIRED[name] if required is None else required)
    absent = absent_columns(spark, path, schema)
    missing = [c for c in need if c in absent]
    if missing:
        raise ValueError(f"{name}: missing required column(s): {', '.join(missing)}")
    # Absent optional columns come back as typed nulls from the schema-ed scan.
    return spark.read.schema(schema).parquet(path)


def read_lap_sessions(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Several lap files whose columns vary, as one table.

    Each file is read on its own with the tolerant projection (a missing
    required column is an error naming it, a missing optional one a typed
    null) and the results are unioned by name, repeats kept.  Which sector
    columns each file lacks is kept per row in ``absent_sectors``, so strict
    cleaning can ignore a sector a session never had instead of dropping all
    of its laps."""
    schema = SCHEMAS["lap_timings"]
    required = REQUIRED["lap_timings"]
    optional = [f.name for f in schema.fields if f.name not in required]
    frames = []
    for path in paths:
        raw = spark.read.parquet(path)
        missing = [c for c in ("sector1_ms", "sector2_ms", "sector3_ms") if c not in raw.columns]
        frames.append(tolerant_select(raw, required, optional, schema).withColumn(
            "absent_sectors", F.array(*[F.lit(c) for c in missing]).cast("array<string>")))
    if not frames:
        raise ValueError("no lap files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking it has at most
    ``max_rows`` rows; a larger side is left to the planner (sort-merge or a
    run-time broadcast decided by AQE from real sizes)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Tables:
    """The timing tables under one root, each read with its schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def laps(self) -> DataFrame:
        return self.read("lap_timings")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read("race_calendar")

    @cached_property
    def circuits(self) -> DataFrame:
        return self.read("circuits")

    @cached_property
    def results(self) -> DataFrame:
        return self.read("race_classification")

    @cached_property
    def qualifying(self) -> DataFrame:
        return self.read("qualifying_results")

    @cached_property
    def roster(self) -> DataFrame:
        return self.read("driver_roster")

    @cached_property
    def pit_visits(self) -> DataFrame:
        return self.read("pit_visits")

    @cached_property
    def track_status(self) -> DataFrame:
        return self.read("track_status")

    @cached_property
    def sprints(self) -> DataFrame:
        return self.read("sprint_classification")

    @cached_property
    def absent_lap_columns(self) -> list[str]:
        return absent_columns(self.spark, table_path(self.root, "lap_timings"),
                              SCHEMAS["lap_timings"])
