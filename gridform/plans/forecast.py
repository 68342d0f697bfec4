"""Finishing order learnt from past results and tested on races that the model has not seen."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridform.config import ModelSettings
from gridform.operators import model
from gridform.operators.entrants import NORM_COLUMNS
from gridform.operators.entrants import prediction_set_score as build_set
from gridform.operators.history import SEASON
from gridform.operators.ranking import grid_order, number_within
from gridform.plans.context import Context
from gridform.session import materialize, run_dir

#: Times that mean something only against the rest of the field, since circuits differ.
FIELD_TIMES = ["qualifying_time_s", "season_avg_lap_s", "season_avg_stint_pace_s", "team_avg_lap_s"]
FEATURES = [*[f"{c}_gap" for c in FIELD_TIMES], "grid_rank", "qualifying_position", "avg_finish_position", "team_avg_finish_pos",
            "season_lap_std_s", "season_tire_deg_s", *NORM_COLUMNS]


def forecast_targets(calendar: DataFrame) -> DataFrame:
    """Completed and scheduled races with an earlier completed round in their season, and their ``split``.

    A season's last completed round is held out; ``train`` races are those before it."""
    done = calendar.where(F.col("status") == "completed").groupBy(*SEASON).agg(
        F.min("race_seq").alias("first"), F.max("race_seq").alias("last"))
    split = F.when(F.col("status") == "scheduled", "forecast").when(F.col("race_seq") == F.col("last"), "holdout").otherwise("train")
    return calendar.where(F.col("status").isin("completed", "scheduled")).join(done, SEASON).where(F.col("race_seq") > F.col("first")).select(
        "race_id", *SEASON, "race_seq", "circuit_id", split.alias("split"))


def _labelled_entrants(ctx: Context) -> DataFrame:
    """Entrants of all targets with features that know only qualifying, the circuit and earlier rounds, and their actual finish."""
    targets = forecast_targets(ctx.tables.calendar)
    entrants = build_set(ctx.target_entrants(targets), ctx.timeline(ctx.lenient_features), ctx.tables.circuits)
    field = Window.partitionBy("race_id")
    gaps = {f"{c}_gap": F.col(c) - F.avg(c).over(field) for c in FIELD_TIMES}
    finishes = ctx.results.select("race_id", "driver_id", F.col("finish_position").alias("actual"))
    ranked = number_within(entrants.withColumns(gaps), grid_order(entrants), "grid_rank")
    joined = ranked.join(targets.select("race_id", "split"), "race_id").join(finishes, ["race_id", "driver_id"], "left")
    finish = F.when(F.col("split") != "forecast", F.col("actual"))
    return materialize(joined.select("race_id", "driver_id", "split", "qualifying_time_s", finish.alias("finish_position"), *FEATURES))


def holdout_error(forecast: DataFrame) -> DataFrame:
    """Places by which the forecast and plain grid order miss the finish in the races held out, on average."""
    known = forecast.where("split = 'holdout' and finish_position is not null")
    return known.agg(F.count("*").alias("entrants"), *[F.avg(F.abs(F.col(c) - F.col("finish_position"))).alias(name) for c, name in (
        ("predicted_position", "forecast_error"), ("grid_rank", "grid_error"))])


def finish_order_forecast(spark: SparkSession, root: str, out: str | None = None, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Predicted finishing order of every race with an earlier round in its season.

    One model of boosted trees learns from all results but those of each season's last round.  Saves the model, and its error in
    the races held out beside that of grid order, under a new run folder."""
    entrants = _labelled_entrants(Context(spark, root))
    train = model.training_rows(entrants.where("split = 'train'"), "finish_position", settings.min_training_rows)
    fitted = model.fit_pace_model(train, FEATURES, settings)
    base = run_dir(spark, "finish_order_forecast", out)
    fitted.save(base)
    predicted = fitted.predict(entrants, ["race_id", "driver_id", "split", "qualifying_time_s", "finish_position"], "predicted_finish")
    order = [F.col("predicted_finish"), F.col("qualifying_time_s"), F.col("driver_id")]
    forecast = materialize(number_within(predicted, order, "predicted_position"))
    holdout_error(forecast).write.parquet(os.path.join(base, "holdout_error"))
    return forecast.select("race_id", "driver_id", "split", "finish_position", "predicted_finish", "predicted_position")
