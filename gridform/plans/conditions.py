"""Jobs over laps in their context: pit visits, neutralised running, and what pace is left without them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridform.operators import pace_effects
from gridform.operators.lap_context import CONTEXT_COLUMNS, annotated_laps
from gridform.plans.context import Context, with_bigint_race
from gridform.plans.ingest import clustered_write
from gridform.session import run_dir


def _annotated(ctx: Context, keep: list[str] | None = None) -> DataFrame:
    return annotated_laps(ctx.current, ctx.tables.pit_visits, ctx.tables.track_status, keep)


def lap_context_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Annotated lap table: every current lap with its pit entry and exit and whether the race was neutralised while it ran.

    Written partitioned by race_id under a new run folder."""
    path = os.path.join(run_dir(spark, "lap_context_build", out), "laps")
    clustered_write(_annotated(Context(spark, root)), path, ["race_id"])
    return with_bigint_race(spark.read.parquet(path)).select(*CONTEXT_COLUMNS)


def track_neutral_pace(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's season pace freed from which races they drove, pit stops and neutralised laps."""
    ctx = Context(spark, root)
    return pace_effects.track_neutral_pace(_annotated(ctx), ctx.tables.calendar)


def tyre_compound_model(spark: SparkSession, root: str) -> DataFrame:
    """Tyre wear by compound for each race, apart from the gain of a lightening fuel load."""
    return pace_effects.tyre_compound_model(_annotated(Context(spark, root), ["compound", "tyre_life"]))
