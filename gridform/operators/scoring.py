"""The track-aware weighted score.

Fifteen inputs are min-max scaled per field of entrants (reversed, so a lower
raw value scores higher), blended into six component scores, weighted by the
target track's demands, and combined into a hybrid score from which the
realism rules subtract a penalty.

Per-field statistics are computed by aggregation (partial aggregation before
the shuffle) and joined back on the field key, not with unbounded windows, so
a very large field does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.config import GuardrailRules, ScoreSettings, ScoreWeights
from gridform.functions.columns import score_round

FIELD = ["race_id"]

# The fifteen scaled inputs, all reversed (lower raw value scores higher).
SCALED_INPUTS = [
    "qualifying_time_s", "qualifying_position",
    "season_avg_lap_s", "season_avg_stint_pace_s", "avg_finish_position",
    "team_avg_lap_s", "team_avg_stint_pace_s", "team_avg_finish_pos",
    "season_tire_deg_s", "season_lap_std_s", "season_lap_var_s",
    "season_total_laps",
    "season_mean_sector1_s", "season_mean_sector2_s", "season_mean_sector3_s",
]


def reversed_minmax(df: DataFrame, columns: list[str], by: list[str] = FIELD,
                    constant_range: float = 1e-9, prefix: str = "r_") -> DataFrame:
    """Add ``r_<c>`` for each column: reversed min-max scaling within ``by``.

    With min and max of the non-null values of the group: 0.5 for every row when
    all are null or max - min < ``constant_range``; else 1 - (x - min)/(max - min),
    a null x taking the mean of the scaled non-null values.  Scaling is affine,
    so that mean is the scaled mean of x, and one aggregate gives everything.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"_min_{c}"), F.max(x).alias(f"_max_{c}"), F.avg(x).alias(f"_avg_{c}")]
    stats = df.groupBy(*by).agg(*aggs)
    joined = df.join(stats, by, "left")
    scaled = []
    for c in columns:
        lo, hi, mean = F.col(f"_min_{c}"), F.col(f"_max_{c}"), F.col(f"_avg_{c}")
        rng = hi - lo
        x = F.col(c).cast("double")
        value = F.lit(1.0) - (F.coalesce(x, mean) - lo) / rng
        flat = hi.isNull() | (rng < F.lit(constant_range))
        scaled.append(F.when(flat, F.lit(0.5)).otherwise(value).alias(f"{prefix}{c}"))
    return joined.select(*df.columns, *scaled)


def _wsum(*pairs: tuple[float, Column | str]) -> Column:
    total = None
    for w, c in pairs:
        term = F.lit(w) * (F.col(c) if isinstance(c, str) else c)
        total = term if total is None else total + term
    return total


def component_scores(scaled: DataFrame, w: ScoreWeights = ScoreWeights(),
                     reliability_forward: bool = False) -> DataFrame:
    """The six component scores from the ``r_*`` columns.

    Reliability scores fewer completed laps higher by default (the reversed
    scaling); ``reliability_forward`` flips it to 1 - r.
    """
    reliability = F.col("r_season_total_laps")
    if reliability_forward:
        reliability = F.lit(1.0) - reliability
    return scaled.withColumns({
        "qualifying_score": _wsum((w.quali_time, "r_qualifying_time_s"),
                                  (w.quali_position, "r_qualifying_position")),
        "driver_form_score": _wsum((w.form_pace, "r_season_avg_lap_s"),
                                   (w.form_stint_pace, "r_season_avg_stint_pace_s"),
                                   (w.form_finish, "r_avg_finish_position")),
        "team_pace_score": F.col("r_team_avg_lap_s"),
        "team_strength_score": _wsum((w.team_pace, "r_team_avg_lap_s"),
                                     (w.team_stint_pace, "r_team_avg_stint_pace_s"),
                                     (w.team_finish, "r_team_avg_finish_pos")),
        "consistency_score": F.col("r_season_lap_std_s"),
        "race_management_score": _wsum((w.mgmt_degradation, "r_season_tire_deg_s"),
                                       (w.mgmt_consistency, "r_season_lap_std_s"),
                                       (w.mgmt_variance, "r_season_lap_var_s")),
        "reliability_score": reliability,
        "driver_track_fit_score": _wsum((w.fit_sector1, "r_season_mean_sector1_s"),
                                        (w.fit_sector2, "r_season_mean_sector2_s"),
                                        (w.fit_sector3, "r_season_mean_sector3_s")),
    })


def track_impacts(scored: DataFrame, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    """Four track-demand impacts, the track-adjusted score and the hybrid score.
    A null normalised attribute (unknown track) makes its impact, the adjusted
    score and the hybrid score null."""
    one = F.lit(1.0)
    impacts = scored.withColumns({
        "energy_demand_impact": F.col("energy_norm") * _wsum(
            (w.energy_team, "team_strength_score"), (w.energy_driver, "driver_form_score")),
        "throttle_demand_impact": F.col("full_throttle_norm") * _wsum(
            (w.throttle_team_pace, "team_pace_score"), (w.throttle_qualifying, "qualifying_score")),
        "recovery_demand_impact": (one - F.col("recovery_index_norm")) * _wsum(
            (w.recovery_management, "race_management_score"),
            (w.recovery_reliability, "reliability_score")),
        "balance_demand_impact": (one - F.col("ratio_norm")) * _wsum(
            (w.balance_track_fit, "driver_track_fit_score"), (w.balance_consistency, "consistency_score")),
    })
    adjusted = impacts.withColumn("track_adjusted_score", _wsum(
        (w.adjusted_energy, "energy_demand_impact"), (w.adjusted_throttle, "throttle_demand_impact"),
        (w.adjusted_recovery, "recovery_demand_impact"), (w.adjusted_balance, "balance_demand_impact")))
    return adjusted.withColumn("final_hybrid_score", _wsum(
        (w.hybrid_qualifying, "qualifying_score"), (w.hybrid_team, "team_strength_score"),
        (w.hybrid_driver, "driver_form_score"), (w.hybrid_management, "race_management_score"),
        (w.hybrid_reliability, "reliability_score"), (w.hybrid_track, "track_adjusted_score")))


def field_thresholds(scored: DataFrame, rules: GuardrailRules = GuardrailRules(),
                     by: list[str] = FIELD) -> DataFrame:
    """Exact, linearly interpolated median and upper quantile of the team and
    driver scores over each field's entrants (a two-entrant team counts twice),
    rounded to 9 decimals."""
    qs = [0.5, rules.strong_quantile]
    t = F.percentile("team_strength_score", qs)
    d = F.percentile("driver_form_score", qs)
    return scored.groupBy(*by).agg(t.alias("_t"), d.alias("_d")).select(
        *by,
        score_round(F.col("_t")[0]).alias("team_median"), score_round(F.col("_t")[1]).alias("team_q65"),
        score_round(F.col("_d")[0]).alias("driver_median"), score_round(F.col("_d")[1]).alias("driver_q65"))


def guardrails(scored: DataFrame, rules: GuardrailRules = GuardrailRules(),
               by: list[str] = FIELD) -> DataFrame:
    """Add ``guardrail_penalty`` and ``adjusted_race_score`` (hybrid - penalty,
    not clamped).  Scores and thresholds are compared at 9 decimals; a null
    grid position fails both position tests."""
    joined = scored.join(field_thresholds(scored, rules, by), by, "left")
    team = score_round("team_strength_score")
    driver = score_round("driver_form_score")
    pos = F.col("qualifying_position")
    weak_team = team < F.col("team_median")
    penalty = (
        F.when(weak_team & (pos > F.lit(rules.weak_team_grid_slot)),
               F.lit(rules.weak_team_grid_penalty)).otherwise(F.lit(0.0))
        + F.when(weak_team & (driver < F.col("driver_median")),
                 F.lit(rules.weak_team_driver_penalty)).otherwise(F.lit(0.0))
        - F.when((pos <= F.lit(rules.strong_grid_slot)) & (team >= F.col("team_q65"))
                 & (driver >= F.col("driver_q65")), F.lit(rules.strong_bonus)).otherwise(F.lit(0.0))
    )
    return (joined.withColumn("guardrail_penalty", penalty)
            .withColumn("adjusted_race_score", F.col("final_hybrid_score") - F.col("guardrail_penalty"))
            .drop("team_median", "team_q65", "driver_median", "driver_q65"))


def score_entrants(prediction_set: DataFrame, settings: ScoreSettings = ScoreSettings()) -> DataFrame:
    """Scaled inputs, components, impacts, hybrid score and guardrails."""
    scaled = reversed_minmax(prediction_set, SCALED_INPUTS, constant_range=settings.constant_range)
    scored = component_scores(scaled, settings.weights, settings.reliability_forward)
    return guardrails(track_impacts(scored, settings.weights), settings.rules)
