"""The model pipeline: prediction set, training rows, median imputation,
boosted trees and the predicted order of every scheduled race."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.config import ModelSettings
from gridform.operators import model as pace
from gridform.operators.entrants import MODEL_FEATURES
from gridform.operators.entrants import prediction_set_model as build_set
from gridform.operators.history import backtest_targets
from gridform.operators.metrics import spearman
from gridform.operators.ranking import number_within, pace_order, pace_report_lines
from gridform.plans.context import Context, with_bigint_race
from gridform.plans.ingest import clustered_write
from gridform.session import materialize, run_dir

SET_COLUMNS = ["race_id", "driver_id", "team", *MODEL_FEATURES]
KEEP = ["race_id", "driver_id", "driver", "team", "qualifying_position"]


def _prediction_set(ctx: Context, target_races: DataFrame | None = None) -> DataFrame:
    return materialize(build_set(ctx.target_entrants(target_races), ctx.timeline(ctx.strict_features),
                                 ctx.tables.circuits))


def prediction_set_model(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled race's timed entrants with the thirteen model features."""
    return _prediction_set(Context(spark, root, target_seasons=True)).select(*SET_COLUMNS)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Entrants with a known label (past mean lap), pooled over all targets;
    fewer than five is an error."""
    train = pace.training_rows(_prediction_set(Context(spark, root, target_seasons=True)))
    return train.select("race_id", "driver_id", "label", "qualifying_time_s", "team_form_s",
                        "downforce_score", "season_total_laps")


def median_imputation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every entrant with null features replaced by training medians; the
    medians are saved."""
    pset = _prediction_set(Context(spark, root, target_seasons=True))
    medians = pace.fit_medians(pace.training_rows(pset), MODEL_FEATURES)
    path = os.path.join(run_dir(spark, "median_imputation", out), "medians")
    pace.medians_frame(spark, medians).coalesce(1).write.mode("errorifexists").parquet(path)
    return pace.impute(pset, medians, ["race_id", "driver_id"])


@dataclass
class ModelRun:
    prediction_set: DataFrame
    training: DataFrame
    model: pace.PaceModel
    ranking: DataFrame


def run_model_pipeline(ctx: Context, settings: ModelSettings = ModelSettings(),
                       features: list[str] = MODEL_FEATURES,
                       target_races: DataFrame | None = None) -> ModelRun:
    """Fit one pooled model on the targets' entrants and rank each field by
    predicted pace (ascending; then qualifying time, grid position, driver)."""
    pset = _prediction_set(ctx, target_races)
    train = pace.training_rows(pset, min_rows=settings.min_training_rows)
    fitted = pace.fit_pace_model(train, features, settings)
    predicted = fitted.predict(pset, KEEP)
    ranked = number_within(predicted, pace_order(), "predicted_position")
    return ModelRun(pset, train, fitted, ranked)


def pace_model_fit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """In-sample fit of the pace model on its training rows (the model is saved).
    The label is a feature, so this fit is not forecast accuracy."""
    ctx = Context(spark, root, target_seasons=True)
    pset = _prediction_set(ctx)
    train = pace.training_rows(pset)
    fitted = pace.fit_pace_model(train)
    fitted.save(run_dir(spark, "pace_model_fit", out))
    fits = fitted.predict(train, ["race_id", "driver_id", "label"], "fitted_pace_s")
    return fits.select("race_id", "driver_id", "label", "fitted_pace_s")


def pace_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted race pace of every entrant, newcomers included, and the order it gives."""
    run = run_model_pipeline(Context(spark, root, target_seasons=True))
    return run.ranking.select("race_id", "driver_id", "qualifying_time_s", "predicted_pace_s",
                              "predicted_position")


def model_ranking_all_targets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank every scheduled race's entrants by predicted race pace; saves the
    model and medians and writes the ranking partitioned by race_id."""
    run = run_model_pipeline(Context(spark, root, target_seasons=True))
    base = run_dir(spark, "model_ranking", out)
    run.model.save(base)
    cols = ["race_id", "driver_id", "driver", "team", "qualifying_time_s", "predicted_pace_s",
            "predicted_position"]
    path = os.path.join(base, "rankings")
    clustered_write(run.ranking.select(*cols), path, ["race_id"])
    return with_bigint_race(spark.read.parquet(path)).select(*cols)


def model_ranking_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Podium, top ten and full order of each scheduled race by predicted pace, as report lines written partitioned by race_id.

    Names are those of the qualifying table."""
    ctx = Context(spark, root, target_seasons=True)
    names = ctx.entrants.select("race_id", "driver_id", "full_name")
    ranking = run_model_pipeline(ctx).ranking.join(names, ["race_id", "driver_id"], "left")
    path = os.path.join(run_dir(spark, "model_ranking_report", out), "report")
    lines = pace_report_lines(ranking)
    clustered_write(lines, path, ["race_id"])
    return with_bigint_race(spark.read.parquet(path)).select(*lines.columns)


def model_ranking_no_label_feature(spark: SparkSession, root: str) -> DataFrame:
    """The model ranking with the label (past mean lap) removed from the features."""
    features = [f for f in MODEL_FEATURES if f != pace.LABEL]
    run = run_model_pipeline(Context(spark, root, target_seasons=True), features=features)
    return run.ranking.select("race_id", "driver_id", "predicted_pace_s", "predicted_position")


def model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Pace model on every completed race (trained on earlier rounds, one
    pooled model) against the drivers' actual strict mean lap in that race."""
    ctx = Context(spark, root)
    targets = backtest_targets(ctx.tables.calendar)
    run = run_model_pipeline(ctx, target_races=targets)
    actual = ctx.strict_stats.select("race_id", "driver_id", F.col("avg_lap_s").alias("actual_s"))
    both = run.ranking.select("race_id", "driver_id", "predicted_pace_s").join(
        actual, ["race_id", "driver_id"]).where(F.col("predicted_pace_s").isNotNull())
    errors = both.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("compared"),
        F.avg(F.abs(F.col("predicted_pace_s") - F.col("actual_s"))).alias("mae_s"))
    found = errors.join(spearman(both, "predicted_pace_s", "actual_s"), "race_id")
    # A race with nobody to compare keeps its row.
    return targets.select("race_id").join(found, "race_id", "left").fillna(0, ["compared"]).select(
        "race_id", "compared", "mae_s", "spearman")
