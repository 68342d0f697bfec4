"""Shared building blocks of the jobs over one set of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators.cleaning import (
    classification_ingest,
    clean_laps,
    current_laps,
    qualifying_ingest,
)
from gridform.operators.entrants import target_entrants
from gridform.operators.features import attach_results, driver_race_stats
from gridform.operators.history import SEASON, completed_history, targets
from gridform.operators.tracks import attach_downforce
from gridform.session import materialize
from gridform.sources.tables import Tables


class Context:
    """Lazily built frames shared by the jobs: nothing runs until an action.

    With ``target_seasons`` only laps from seasons with a scheduled race are read, which is all that a prediction of
    those races needs."""

    def __init__(self, spark: SparkSession, root: str, target_seasons: bool = False):
        self.spark = spark
        self.root = root
        self.target_seasons = target_seasons
        self.tables = Tables(spark, root)

    @cached_property
    def current(self) -> DataFrame:
        laps = self.tables.laps
        if self.target_seasons:
            seasons = self.targets.select(*SEASON).distinct()
            laps = laps.join(self.tables.calendar.join(seasons, SEASON).select("race_id"), "race_id", "left_semi")
        return current_laps(laps)

    @cached_property
    def lenient(self) -> DataFrame:
        return clean_laps(self.current)

    @cached_property
    def strict(self) -> DataFrame:
        return clean_laps(self.current, strict=True, absent=self.tables.absent_lap_columns)

    @cached_property
    def results(self) -> DataFrame:
        return classification_ingest(self.tables.results)

    @cached_property
    def entrants(self) -> DataFrame:
        return qualifying_ingest(self.tables.qualifying)

    @cached_property
    def lenient_stats(self) -> DataFrame:
        return driver_race_stats(self.lenient)

    @cached_property
    def strict_stats(self) -> DataFrame:
        return driver_race_stats(self.strict)

    @cached_property
    def lenient_features(self) -> DataFrame:
        """Score-pipeline driver-race features: lenient laps joined to results.
        Stored once, since form, team strength and history all read it."""
        return materialize(attach_results(self.lenient_stats, self.results))

    @cached_property
    def strict_features(self) -> DataFrame:
        """Model-pipeline driver-race features: strict laps with downforce class.
        Stored once, since driver form and team form both read it."""
        with_circuit = self.strict_stats.join(
            self.tables.calendar.select("race_id", "circuit_id"), "race_id", "left")
        return materialize(attach_downforce(with_circuit, self.tables.circuits).drop("circuit_id"))

    def timeline(self, features: DataFrame) -> DataFrame:
        """Feature rows of completed races with their season and round."""
        return completed_history(self.tables.calendar, features)

    @cached_property
    def targets(self) -> DataFrame:
        return targets(self.tables.calendar)

    def target_entrants(self, target_races: DataFrame | None = None) -> DataFrame:
        return target_entrants(self.entrants, self.targets if target_races is None else target_races)


def with_bigint_race(df: DataFrame) -> DataFrame:
    """Partition discovery reads ``race_id`` folders back as int; restore bigint."""
    return df.withColumn("race_id", F.col("race_id").cast("bigint")) if "race_id" in df.columns else df
