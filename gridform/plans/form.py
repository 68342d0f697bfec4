"""Form jobs: tracks, driver and team form per target race, and identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.operators import form, tracks
from gridform.operators.entrants import entrant_form
from gridform.operators.form import DRIVER_FORM_COLUMNS, IDENTITY
from gridform.operators.history import SEASON, history_requests, query_rows
from gridform.operators.ranking import number_within
from gridform.plans.context import Context

FORM_RESULT_COLUMNS = DRIVER_FORM_COLUMNS + ["avg_finish_position", "best_finish_position"]


def track_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every race with its track's downforce class (default 2) and attributes."""
    ctx = Context(spark, root)
    return tracks.track_profiles(ctx.tables.calendar, ctx.tables.circuits)


def track_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Every race with its track attributes min-max normalised over all circuits."""
    ctx = Context(spark, root)
    return tracks.track_normalisation(ctx.tables.calendar, ctx.tables.circuits)


def driver_form(spark: SparkSession, root: str) -> DataFrame:
    """Model-pipeline driver form per scheduled race: plain means over history
    races of strict driver-race features, summed laps and races used."""
    ctx = Context(spark, root, target_seasons=True)
    timeline = ctx.timeline(ctx.strict_features)
    queries = query_rows(ctx.targets, timeline, "driver_id")
    out = form.driver_form_as_of(timeline, queries)
    return out.where(F.col("races_used") > 0).select("race_id", "driver_id", *DRIVER_FORM_COLUMNS)


def driver_form_with_results(spark: SparkSession, root: str) -> DataFrame:
    """Score-pipeline driver form per scheduled race: lenient feature means,
    finishing statistics and latest known identity."""
    ctx = Context(spark, root, target_seasons=True)
    timeline = ctx.timeline(ctx.lenient_features)
    queries = query_rows(ctx.targets, timeline, "driver_id")
    out = form.driver_form_as_of(timeline, queries, with_results=True)
    return out.where(F.col("races_used") > 0).select(
        "race_id", "driver_id", *FORM_RESULT_COLUMNS,
        *[F.col(f"hist_{c}").alias(c) for c in IDENTITY])


def latest_identity(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-null name, number and team per driver and championship season."""
    ctx = Context(spark, root)
    return form.latest_identity(ctx.results, ctx.tables.calendar)


def current_team_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each history driver-race row of each scheduled race with the driver's
    team in that race's qualifying (null when not a timed entrant)."""
    ctx = Context(spark, root, target_seasons=True)
    req = history_requests(ctx.tables.calendar, ctx.targets).where(F.col("status") == "completed")
    rows = req.select(F.col("target_race_id").alias("race_id"), F.col("race_id").alias("history_race_id")).join(
        ctx.strict_features.select(F.col("race_id").alias("history_race_id"), "driver_id", "avg_lap_s"),
        "history_race_id")
    teams = ctx.entrants.select("race_id", "driver_id", F.col("team").alias("current_team"))
    return rows.join(teams, ["race_id", "driver_id"], "left").select(
        "race_id", "history_race_id", "driver_id", "avg_lap_s", "current_team")


def team_form_current(spark: SparkSession, root: str) -> DataFrame:
    """Model-pipeline team form: mean history lap of the drivers each team
    fields in the target's qualifying."""
    ctx = Context(spark, root, target_seasons=True)
    return form.team_form_current(ctx.timeline(ctx.strict_features), ctx.target_entrants())


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Score-pipeline team strength per scheduled race, history rows grouped by
    the team each driver had in that race."""
    ctx = Context(spark, root, target_seasons=True)
    timeline = ctx.timeline(ctx.lenient_features)
    queries = query_rows(ctx.targets, timeline, "team")
    out = form.team_strength_as_of(timeline, queries)
    return out.where(F.col("team_race_count") > 0).select(
        "race_id", "team", "team_avg_lap_s", "team_avg_stint_pace_s", "team_avg_finish_pos",
        "team_best_finish_pos", "team_total_laps", "team_race_count")


def _entrant_form(ctx: Context) -> DataFrame:
    return entrant_form(ctx.target_entrants(), ctx.timeline(ctx.lenient_features))


def entrant_form_join(spark: SparkSession, root: str) -> DataFrame:
    """Every timed entrant of each scheduled race with its driver form (nulls for newcomers)."""
    out = _entrant_form(Context(spark, root, target_seasons=True))
    return out.select("race_id", "driver_id", "qualifying_time_s", "qualifying_position",
                      "season_avg_lap_s", "season_total_laps", "avg_finish_position")


def identity_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Entrants' team, name and number, nulls filled from the latest history value."""
    out = _entrant_form(Context(spark, root, target_seasons=True))
    return out.select("race_id", "driver_id", "team", "full_name", "driver_number")


def entrant_team_join(spark: SparkSession, root: str) -> DataFrame:
    """Entrants with the team strength of their backfilled team (exact text)."""
    ctx = Context(spark, root, target_seasons=True)
    out = form.team_strength_as_of(ctx.timeline(ctx.lenient_features), _entrant_form(ctx))
    return out.select("race_id", "driver_id", "team", "team_avg_lap_s", "team_avg_stint_pace_s",
                      "team_avg_finish_pos")


def entrants_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Newcomers: timed entrants of each scheduled race with no driver-race
    features in its history."""
    out = _entrant_form(Context(spark, root, target_seasons=True))
    return out.where(F.col("races_used").isNull()).select("race_id", "driver_id", "driver", "team")


def drivers_in_two_teams(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who raced for two or more teams in a championship season."""
    ctx = Context(spark, root)
    return form.drivers_in_two_teams(ctx.results, ctx.tables.calendar)


def season_form_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Driver form after every round: running means up to and including it."""
    ctx = Context(spark, root)
    timeline = ctx.lenient_features.join(
        ctx.tables.calendar.select("race_id", *SEASON, "race_seq"), "race_id")
    return form.season_form_trajectory(timeline)


def pace_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Each scheduled race's timed entrants ordered by average lap time so far
    in the season (lenient laps, plain mean over history races), newcomers
    last, then by grid position and driver: the simplest form ranking."""
    out = _entrant_form(Context(spark, root, target_seasons=True))
    order = [F.col("season_avg_lap_s").asc_nulls_last(), F.col("qualifying_position").asc_nulls_last(),
             F.col("driver_id").asc()]
    return number_within(out, order, "pace_position").select(
        "race_id", "driver_id", "driver", "season_avg_lap_s", "qualifying_position", "pace_position")
