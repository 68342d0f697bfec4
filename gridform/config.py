"""Weights, rules and model settings, with the defaults the rankings use."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the component scores; each set sums to 1."""

    # qualifying_score
    quali_time: float = 0.65
    quali_position: float = 0.35
    # driver_form_score
    form_pace: float = 0.45
    form_stint_pace: float = 0.35
    form_finish: float = 0.20
    # team_strength_score
    team_pace: float = 0.45
    team_stint_pace: float = 0.25
    team_finish: float = 0.30
    # race_management_score
    mgmt_degradation: float = 0.45
    mgmt_consistency: float = 0.30
    mgmt_variance: float = 0.25
    # driver_track_fit_score
    fit_sector1: float = 0.30
    fit_sector2: float = 0.40
    fit_sector3: float = 0.30
    # track-demand impacts
    energy_team: float = 0.55
    energy_driver: float = 0.45
    throttle_team_pace: float = 0.70
    throttle_qualifying: float = 0.30
    recovery_management: float = 0.60
    recovery_reliability: float = 0.40
    balance_track_fit: float = 0.55
    balance_consistency: float = 0.45
    # track_adjusted_score
    adjusted_energy: float = 0.30
    adjusted_throttle: float = 0.30
    adjusted_recovery: float = 0.20
    adjusted_balance: float = 0.20
    # final_hybrid_score
    hybrid_qualifying: float = 0.32
    hybrid_team: float = 0.24
    hybrid_driver: float = 0.19
    hybrid_management: float = 0.08
    hybrid_reliability: float = 0.04
    hybrid_track: float = 0.13


@dataclass(frozen=True)
class GuardrailRules:
    """The three realism rules applied after the hybrid score."""

    # Weak team and a poor grid slot: team below the field median, grid > 8.
    weak_team_grid_slot: float = 8.0
    weak_team_grid_penalty: float = 0.035
    # Weak team and weak driver: both below the field median.
    weak_team_driver_penalty: float = 0.020
    # Strong all round: grid <= 4, team and driver at or above the 0.65 quantile.
    strong_grid_slot: float = 4.0
    strong_quantile: float = 0.65
    strong_bonus: float = 0.015


@dataclass(frozen=True)
class ScoreSettings:
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    rules: GuardrailRules = field(default_factory=GuardrailRules)
    # Reliability scores fewer completed laps higher by default; set True to
    # score more completed laps higher.
    reliability_forward: bool = False
    # A scaling range below this is treated as constant.
    constant_range: float = 1e-9


@dataclass(frozen=True)
class ModelSettings:
    """Boosted regression trees on entrant form."""

    n_trees: int = 250
    max_depth: int = 3
    learning_rate: float = 0.08
    seed: int = 42
    min_training_rows: int = 5
    # Spark's gradient boosting fits each tree to the gradient of the squared
    # error, twice the residual, so its step size is half the learning rate of
    # a residual-fitting booster.
    step_scale: float = 0.5
    max_bins: int = 32
    checkpoint_interval: int = 10
    # Training rows per partition of the persisted training set.
    rows_per_partition: int = 200_000
