"""Prediction sets: each target race's timed entrants with their form.

Score pipeline: driver form with results, identity backfilled from history
before the team join, team strength by the backfilled team, and the target
track's normalised attributes.  Model pipeline: strict-lap driver form, team
form by the qualifying team (no backfill) and the downforce class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.operators.form import (
    DRIVER_FORM_COLUMNS,
    IDENTITY,
    driver_form_as_of,
    team_form_current,
    team_strength_as_of,
)
from gridform.operators.history import SEASON
from gridform.operators.tracks import attach_downforce, attach_track_norms

SCORE_FORM_COLUMNS = DRIVER_FORM_COLUMNS[:-1] + ["avg_finish_position"]
TEAM_COLUMNS = ["team_avg_lap_s", "team_avg_stint_pace_s", "team_avg_finish_pos"]
NORM_COLUMNS = ["energy_norm", "full_throttle_norm", "ratio_norm", "recovery_index_norm"]
MODEL_FEATURES = ["qualifying_time_s", "team_form_s", "downforce_score"] + DRIVER_FORM_COLUMNS


def target_entrants(entrants: DataFrame, target_races: DataFrame) -> DataFrame:
    """Timed entrants of the targets, with each target's season, round and circuit."""
    return entrants.join(target_races.select("race_id", *SEASON, "race_seq", "circuit_id"), "race_id")


def entrant_form(entrants: DataFrame, timeline: DataFrame) -> DataFrame:
    """Entrants with score-pipeline driver form (null for newcomers) and the
    identity backfilled from history: a null qualifying team, name or number
    takes the latest known history value; a non-null one is never replaced."""
    form = driver_form_as_of(timeline, entrants, with_results=True)
    backfilled = form.select(
        *[c for c in form.columns if c not in IDENTITY and not c.startswith("hist_")],
        *[F.coalesce(F.col(c), F.col(f"hist_{c}")).alias(c) for c in IDENTITY])
    return backfilled


def prediction_set_score(entrants: DataFrame, timeline: DataFrame, circuits: DataFrame) -> DataFrame:
    """One row per timed entrant of each target with everything the weighted
    score reads.  ``entrants`` come from :func:`target_entrants`."""
    formed = entrant_form(entrants, timeline)
    with_team = team_strength_as_of(timeline, formed)
    return attach_track_norms(with_team, circuits)


def prediction_set_model(entrants: DataFrame, timeline: DataFrame, circuits: DataFrame) -> DataFrame:
    """One row per timed entrant of each target with the thirteen model
    features: qualifying time, team form by qualifying team (exact text), the
    target's downforce class and ten strict-lap driver form columns."""
    formed = driver_form_as_of(timeline, entrants)
    teams = team_form_current(timeline, entrants)
    with_team = formed.join(teams, ["race_id", "team"], "left")
    return attach_downforce(with_team, circuits)
