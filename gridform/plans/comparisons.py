"""Field comparison jobs: tyre compounds, team-mates and grid against finish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridform.operators import comparisons
from gridform.operators.cleaning import clean_laps
from gridform.plans.context import Context

COMPOUND_PACE_COLUMNS = ["race_id", "compound", "stints", "drivers", "laps", "avg_stint_pace_s",
                         "best_stint_pace_s"]
TEAM_MATE_COLUMNS = ["race_id", "team", "drivers", "fastest_driver_id", "fastest_avg_lap_s",
                     "slowest_avg_lap_s", "gap_s"]
PIT_LOSS_COLUMNS = ["race_id", "driver_id", "clean_laps", "median_lap_s", "stops", "total_pit_loss_s",
                    "avg_pit_loss_s"]
BEST_LAP_COLUMNS = ["race_id", "driver_id", "best_lap_s", "best_sector1_s", "best_sector2_s",
                    "best_sector3_s", "theoretical_best_s", "gap_to_theoretical_s"]
STANDINGS_COLUMNS = ["championship", "season", "driver_id", "team", "points", "wins", "podiums", "races",
                     "best_finish", "standing"]
TEAM_STANDINGS_COLUMNS = ["championship", "season", "team", "points", "wins", "podiums", "entries",
                          "drivers", "best_finish", "standing"]
QUALIFYING_GAP_COLUMNS = ["race_id", "driver_id", "driver", "team", "qualifying_position",
                          "qualifying_time_s", "fastest_time_s", "gap_s", "gap_pct"]
LAP_POSITION_COLUMNS = ["race_id", "lap_number", "driver_id", "crossed_at", "position", "gap_to_leader_s"]
GAIN_COLUMNS = ["race_id", "championship", "season", "driver_id", "driver", "team", "grid",
                "finish_position", "positions_gained", "season_avg_gained", "season_races_compared"]


def stint_compound_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per race and tyre compound: mean stint pace over stints of three or more
    lenient clean laps, with the compound text normalised, to compare tyre
    choices across a field."""
    ctx = Context(spark, root)
    clean = clean_laps(ctx.current, keep=["compound"])
    return comparisons.stint_compound_pace(clean).select(*COMPOUND_PACE_COLUMNS)


def team_mate_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per race and team: the gap in mean lap between the team's fastest and
    slowest driver, the usual way to separate driver from car."""
    return comparisons.team_mate_gap(Context(spark, root).lenient_features).select(*TEAM_MATE_COLUMNS)


def pit_loss_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: time lost at each stint change (in-lap plus
    out-lap against the driver's typical lap) over lenient clean laps, to
    size pit-stop cost."""
    return comparisons.pit_loss(Context(spark, root).lenient).select(*PIT_LOSS_COLUMNS)


def grid_to_finish_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per completed race and driver: places gained from grid to finish, and
    the driver's mean gain over the season's completed races."""
    ctx = Context(spark, root)
    return comparisons.grid_to_finish_gain(ctx.tables.results, ctx.tables.calendar).select(*GAIN_COLUMNS)


def theoretical_best_lap(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: the best lap against the sum of the best sectors
    over lenient clean laps, the time a perfect lap would have saved."""
    return comparisons.theoretical_best_lap(Context(spark, root).lenient).select(*BEST_LAP_COLUMNS)


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings of every championship season over its completed races."""
    ctx = Context(spark, root)
    return comparisons.season_standings(ctx.tables.results, ctx.tables.calendar).select(*STANDINGS_COLUMNS)


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Team standings of every championship season over its completed races."""
    ctx = Context(spark, root)
    return comparisons.team_standings(ctx.tables.results, ctx.tables.calendar).select(*TEAM_STANDINGS_COLUMNS)


def qualifying_gap_to_fastest(spark: SparkSession, root: str) -> DataFrame:
    """Per race and timed entrant: the gap to the field's fastest qualifying time."""
    return comparisons.qualifying_gap_to_fastest(Context(spark, root).entrants).select(*QUALIFYING_GAP_COLUMNS)


def lap_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per race and lap: the running order at the line and each driver's gap
    to that lap's leader, from the current laps of the feed."""
    return comparisons.lap_positions(Context(spark, root).current).select(*LAP_POSITION_COLUMNS)
