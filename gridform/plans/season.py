"""Jobs that follow a season: title race, circuit records, identity history, readiness and agreement of the feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators import season
from gridform.operators.audit import timing_violations
from gridform.operators.history import SEASON, as_of
from gridform.plans.context import Context
from gridform.session import run_dir
from gridform.sources.tables import read_table


def _written(df: DataFrame, job: str, table: str, out: str | None) -> DataFrame:
    path = os.path.join(run_dir(df.sparkSession, job, out), table)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def championship_progress(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's points, standing and gap to the leader after every round, sprint points kept apart."""
    tables = Context(spark, root).tables
    return season.championship_progress(tables.calendar, tables.results, tables.sprints)


def circuit_record_form(spark: SparkSession, root: str) -> DataFrame:
    """How the entrants of each race, past or scheduled, did in earlier races at the same circuit."""
    ctx = Context(spark, root)
    return season.circuit_record_form(ctx.entrants, ctx.tables.calendar, ctx.lenient_features)


def pit_stop_performance(spark: SparkSession, root: str) -> DataFrame:
    """Teams' pit work compared over each season."""
    tables = Context(spark, root).tables
    return season.pit_stop_performance(tables.pit_visits, tables.calendar, tables.results)


def roster_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Driver identities with the periods in which they held, so that any past race finds the identity of its day."""
    return _written(season.roster_periods(read_table(spark, root, "driver_roster")), "roster_history", "drivers", out)


def timing_data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations per race and rule where laps, results, qualifying, pit and track feeds and the calendar disagree."""
    ctx = Context(spark, root)
    t = ctx.tables
    return timing_violations(ctx.current, t.results, t.qualifying, t.calendar, t.pit_visits, t.track_status)


def target_readiness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which scheduled races can be ranked: entrants, usable earlier rounds and newcomers of each.

    Writes the races held back, with the reason, under a new run folder."""
    ctx = Context(spark, root)
    driven = ctx.lenient.select("race_id", "driver_id").distinct()
    timeline = ctx.timeline(driven)
    rounds = timeline.select(*SEASON, "race_seq", F.col("race_id").alias("h_race")).distinct()
    targets = as_of(rounds, ctx.targets, SEASON, {"usable_history": lambda w: F.count("h_race").over(w)})
    known = timeline.select(*SEASON, "race_seq", "driver_id", F.col("race_id").alias("h_race"))
    entrants = as_of(known, ctx.target_entrants().select("race_id", *SEASON, "race_seq", "driver_id"), [*SEASON, "driver_id"],
                     {"driven": lambda w: F.count("h_race").over(w)})
    fields = entrants.groupBy("race_id").agg(F.count("*").alias("entrants"), F.count_if(F.col("driven") == 0).alias("newcomers"))
    circuits = ctx.tables.circuits.select("circuit_id", F.lit(True).alias("_known")).distinct()
    found = targets.join(fields, "race_id", "left").join(circuits, "circuit_id", "left").fillna(0, ["entrants", "newcomers"])
    found = found.select("race_id", "entrants", "usable_history", "newcomers", F.col("_known").isNotNull().alias("circuit_known"),
                         ((F.col("entrants") > 0) & (F.col("usable_history") > 0)).alias("ready"))
    reason = F.when(F.col("entrants") == 0, "no entrants").otherwise("no usable history")
    _written(found.where("not ready").select("race_id", reason.alias("reason")), "target_readiness", "held_back", out)
    return found
