"""The score pipeline: prediction set, weighted score, guardrails, ranking
and report, for every scheduled race at once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.config import ScoreSettings
from gridform.operators import scoring
from gridform.operators.entrants import (
    NORM_COLUMNS,
    SCORE_FORM_COLUMNS,
    TEAM_COLUMNS,
)
from gridform.operators.entrants import prediction_set_score as build_set
from gridform.operators.history import backtest_targets
from gridform.operators.metrics import average_rank, pearson
from gridform.operators.ranking import number_within, report_lines, score_order
from gridform.plans.context import Context, with_bigint_race
from gridform.plans.ingest import build_history, clustered_write, history_status, require_history
from gridform.session import materialize, run_dir

SET_COLUMNS = ["race_id", "driver_id", "team", "qualifying_time_s", "qualifying_position",
               *SCORE_FORM_COLUMNS, *TEAM_COLUMNS, *NORM_COLUMNS]
RANKING_COLUMNS = ["race_id", "driver_id", "driver", "full_name", "team", "qualifying_position",
                   "adjusted_race_score", "predicted_position"]


def _prediction_set(ctx: Context, target_races: DataFrame | None = None,
                    timeline: DataFrame | None = None) -> DataFrame:
    timeline = ctx.timeline(ctx.lenient_features) if timeline is None else timeline
    # Stored: the scoring steps join the set with its own per-field statistics.
    return materialize(build_set(ctx.target_entrants(target_races), timeline, ctx.tables.circuits))


def _scored(ctx: Context, settings: ScoreSettings = ScoreSettings(),
            target_races: DataFrame | None = None, timeline: DataFrame | None = None) -> DataFrame:
    return scoring.score_entrants(_prediction_set(ctx, target_races, timeline), settings)


def rank_scored(scored: DataFrame) -> DataFrame:
    return number_within(scored, score_order(), "predicted_position")


def prediction_set_score(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled race's timed entrants with backfilled identity, driver
    form, team strength and normalised track attributes."""
    return _prediction_set(Context(spark, root, target_seasons=True)).select(*SET_COLUMNS)


def minmax_scale_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Reversed per-field min-max scaling of the fifteen score inputs."""
    pset = _prediction_set(Context(spark, root, target_seasons=True))
    scaled = scoring.reversed_minmax(pset, scoring.SCALED_INPUTS)
    return scaled.select("race_id", "driver_id", *[f"r_{c}" for c in scoring.SCALED_INPUTS])


def _components(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return _scored(Context(spark, root, target_seasons=True)).select("race_id", "driver_id", *columns)


def qualifying_score(spark: SparkSession, root: str) -> DataFrame:
    """0.65 scaled qualifying time + 0.35 scaled grid position."""
    return _components(spark, root, "qualifying_score")


def driver_form_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted scaled season pace, stint pace and average finish."""
    return _components(spark, root, "driver_form_score")


def team_strength_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted scaled team lap pace, team stint pace and team finish."""
    return _components(spark, root, "team_pace_score", "team_strength_score")


def race_management_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted scaled tyre degradation, lap consistency and lap variance."""
    return _components(spark, root, "consistency_score", "race_management_score")


def reliability_score(spark: SparkSession, root: str) -> DataFrame:
    """Scaled season lap total, reversed: fewer completed laps scores higher."""
    return _components(spark, root, "reliability_score")


def driver_track_fit_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted scaled season sector means."""
    return _components(spark, root, "driver_track_fit_score")


def track_demand_impacts(spark: SparkSession, root: str) -> DataFrame:
    """Component scores weighted by the target track's normalised demands."""
    return _components(spark, root, "energy_demand_impact", "throttle_demand_impact",
                       "recovery_demand_impact", "balance_demand_impact")


def track_adjusted_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted sum of the four track-demand impacts."""
    return _components(spark, root, "track_adjusted_score")


def final_hybrid_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted blend of the six component and track-adjusted scores."""
    return _components(spark, root, "final_hybrid_score")


def field_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled race: exact median and 0.65 quantile of team and driver scores."""
    scaled = scoring.reversed_minmax(_prediction_set(Context(spark, root, target_seasons=True)), scoring.SCALED_INPUTS)
    return scoring.field_thresholds(scoring.component_scores(scaled))


def guardrail_penalty(spark: SparkSession, root: str) -> DataFrame:
    """The realism penalty of each entrant and the adjusted score."""
    return _components(spark, root, "guardrail_penalty", "adjusted_race_score")


def score_order_positions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted position of each scheduled race's entrants by adjusted score."""
    return rank_scored(_scored(Context(spark, root, target_seasons=True))).select(*RANKING_COLUMNS)


def podium_prediction(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The top ``k`` predicted finishers of each scheduled race."""
    ranked = rank_scored(_scored(Context(spark, root, target_seasons=True)))
    return ranked.where(F.col("predicted_position") <= k).select(
        "race_id", "predicted_position", "driver_id", "driver", "full_name", "team",
        "adjusted_race_score")


def score_ranking_reliability_forward(spark: SparkSession, root: str) -> DataFrame:
    """The score ranking with reliability scoring more completed laps higher."""
    settings = ScoreSettings(reliability_forward=True)
    ranked = rank_scored(_scored(Context(spark, root, target_seasons=True), settings))
    return ranked.select("race_id", "driver_id", "reliability_score", "adjusted_race_score",
                         "predicted_position")


def ranking_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Podium, top ten and full-order report lines of each scheduled race,
    written partitioned by race_id."""
    ranked = rank_scored(_scored(Context(spark, root, target_seasons=True)))
    path = os.path.join(run_dir(spark, "ranking_report", out), "report")
    clustered_write(report_lines(ranked), path, ["race_id"])
    return with_bigint_race(spark.read.parquet(path)).select("race_id", "section", "position", "line")


def run_score_pipeline(ctx: Context, settings: ScoreSettings = ScoreSettings(),
                       out: str | None = None) -> tuple[DataFrame, str]:
    """End to end: check history, write the history feature table, score and
    rank every scheduled race, write rankings and report lines.  Returns the
    stored ranking and the run folder."""
    require_history(history_status(ctx), ctx.targets)
    timeline_src, base = build_history(ctx, out)
    timeline = timeline_src.select(
        "race_id", "driver_id", "championship", "season", "race_seq",
        "avg_lap_s", "lap_std_s", "lap_var_s", "total_laps", "tire_deg_s", "avg_stint_pace_s",
        "mean_sector1_s", "mean_sector2_s", "mean_sector3_s",
        "full_name", "driver_number", "team", "finish_position")
    ranked = rank_scored(_scored(ctx, settings, timeline=timeline))
    rankings = os.path.join(base, "rankings")
    clustered_write(ranked.select(*RANKING_COLUMNS), rankings, ["race_id"])
    stored = with_bigint_race(ctx.spark.read.parquet(rankings))
    report = os.path.join(base, "report")
    clustered_write(report_lines(stored), report, ["race_id"])
    return stored.select(*RANKING_COLUMNS), base


def score_ranking_all_targets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank every scheduled race's timed entrants by the track-aware weighted
    score with guardrails; writes history, rankings and report."""
    ranking, _ = run_score_pipeline(Context(spark, root), out=out)
    return ranking


def prediction_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Score ranking of every completed race (history: its earlier completed
    rounds) compared with the actual finishes: rank correlation and podium hits."""
    ctx = Context(spark, root)
    targets = backtest_targets(ctx.tables.calendar)
    ranked = rank_scored(_scored(ctx, target_races=targets))
    actual = ctx.results.select("race_id", "driver_id", "finish_position").where(
        F.col("finish_position").isNotNull())
    compared = ranked.select("race_id", "driver_id", "predicted_position").join(
        actual, ["race_id", "driver_id"])
    # A race with nobody to compare keeps its row.
    return targets.select("race_id").join(rank_agreement(compared), "race_id", "left").fillna(
        0, ["compared", "podium_hits"])


def rank_agreement(compared: DataFrame) -> DataFrame:
    """Per race: compared rows, Pearson correlation of predicted position with
    the average ranks of the finishing positions (null below 2 rows), and
    predicted top three who finished in the top three."""
    ranked = average_rank(compared, "finish_position", "_finish_rank")
    return ranked.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("compared"),
        pearson("predicted_position", "_finish_rank").alias("spearman"),
        F.count(F.when((F.col("predicted_position") <= 3) & (F.col("finish_position") <= 3),
                       F.lit(1))).alias("podium_hits"))
