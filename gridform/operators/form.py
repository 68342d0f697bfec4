"""Season form of drivers and teams as of each target race.

Driver form is a plain mean over history races of per-race features: each
race weighs the same and laps are never pooled.  Team form groups history
rows either by the team each driver had in that race (team strength, score
pipeline) or by the driver's team in the target's qualifying (team form,
model pipeline).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.operators.history import SEASON, as_of

# Per-race feature -> season column: plain means over history races.
SEASON_MEANS = {
    "avg_lap_s": "season_avg_lap_s",
    "lap_std_s": "season_lap_std_s",
    "lap_var_s": "season_lap_var_s",
    "tire_deg_s": "season_tire_deg_s",
    "avg_stint_pace_s": "season_avg_stint_pace_s",
    "mean_sector1_s": "season_mean_sector1_s",
    "mean_sector2_s": "season_mean_sector2_s",
    "mean_sector3_s": "season_mean_sector3_s",
}
DRIVER_FORM_COLUMNS = list(SEASON_MEANS.values()) + ["season_total_laps", "races_used"]
IDENTITY = ["full_name", "driver_number", "team"]


def _history_events(timeline: DataFrame, key: str, values: list[str]) -> DataFrame:
    """History rows renamed so they cannot clash with query columns."""
    return timeline.select(*SEASON, "race_seq", key,
                           F.col("race_id").alias("h_race_id"),
                           *[F.col(v).alias(f"h_{v}") for v in values])


def driver_form_as_of(timeline: DataFrame, queries: DataFrame, with_results: bool = False) -> DataFrame:
    """Add driver form to ``queries`` (rows with championship, season,
    race_seq and driver_id of a target).

    ``timeline`` holds one row per completed race and driver with the race's
    championship, season and race_seq.  Adds the eight ``season_*`` means,
    ``season_total_laps`` (sum) and ``races_used`` (races counted); with
    ``with_results`` also ``avg_finish_position`` (mean), ``best_finish_position``
    (min) and the latest non-null ``full_name``, ``driver_number`` and ``team``
    as ``hist_*`` columns, each chosen independently.
    """
    values = list(SEASON_MEANS) + ["total_laps"]
    if with_results:
        values += ["finish_position"] + IDENTITY
    events = _history_events(timeline, "driver_id", values)
    aggs = {name: (lambda w, c=f"h_{src}": F.avg(c).over(w)) for src, name in SEASON_MEANS.items()}
    aggs["season_total_laps"] = lambda w: F.sum("h_total_laps").over(w)
    # Null, not 0, for a driver without history, like every other form column.
    aggs["races_used"] = lambda w: F.nullif(F.count("h_race_id").over(w), F.lit(0))
    if with_results:
        aggs["avg_finish_position"] = lambda w: F.avg("h_finish_position").over(w)
        aggs["best_finish_position"] = lambda w: F.min("h_finish_position").over(w)
        for c in IDENTITY:
            aggs[f"hist_{c}"] = lambda w, c=c: F.last(f"h_{c}", ignorenulls=True).over(w)
    return as_of(events, queries, [*SEASON, "driver_id"], aggs)


def team_race_totals(timeline: DataFrame) -> DataFrame:
    """Partial sums of the team statistics per (team, history race).

    Pre-aggregating per race bounds every later window partition by the
    number of races in a season, however many drivers a team fields."""
    return (
        timeline.where(F.col("team").isNotNull())
        .groupBy(*SEASON, "race_seq", "race_id", "team")
        .agg(F.sum("avg_lap_s").alias("sum_lap"), F.count("avg_lap_s").alias("n_lap"),
             F.sum("avg_stint_pace_s").alias("sum_stint"), F.count("avg_stint_pace_s").alias("n_stint"),
             F.sum("finish_position").alias("sum_finish"), F.count("finish_position").alias("n_finish"),
             F.min("finish_position").alias("best_finish"), F.sum("total_laps").alias("laps"))
    )


def team_strength_as_of(timeline: DataFrame, queries: DataFrame, team_col: str = "team") -> DataFrame:
    """Add team strength to ``queries`` keyed by ``team_col`` (exact text).

    History rows are grouped by the team the driver had in that race; a
    driver who changed team counts for each team in its own races.  Means and
    the minimum skip nulls; ``team_race_count`` counts distinct races.
    """
    totals = team_race_totals(timeline).withColumnRenamed("race_id", "h_race_id")
    values = ["sum_lap", "n_lap", "sum_stint", "n_stint", "sum_finish", "n_finish",
              "best_finish", "laps"]
    events = totals.select(*SEASON, "race_seq", F.col("team").alias(team_col), "h_race_id",
                           *[F.col(v).alias(f"h_{v}") for v in values])

    def ratio(num: str, den: str):
        return lambda w: F.try_divide(F.sum(num).over(w), F.sum(den).over(w).cast("double"))

    aggs = {
        "team_avg_lap_s": ratio("h_sum_lap", "h_n_lap"),
        "team_avg_stint_pace_s": ratio("h_sum_stint", "h_n_stint"),
        "team_avg_finish_pos": ratio("h_sum_finish", "h_n_finish"),
        "team_best_finish_pos": lambda w: F.min("h_best_finish").over(w),
        "team_total_laps": lambda w: F.sum("h_laps").over(w),
        "team_race_count": lambda w: F.count("h_race_id").over(w),
    }
    return as_of(events, queries, [*SEASON, team_col], aggs)


def team_form_current(timeline: DataFrame, entrants: DataFrame) -> DataFrame:
    """Mean driver-race mean lap over history, grouped by each driver's team in
    the target's qualifying (exact text).  ``entrants`` are the timed entrants
    of the targets with championship, season, race_seq, driver_id and team;
    a past driver who is not one of them counts for no team."""
    events = _history_events(timeline, "driver_id", ["avg_lap_s"])
    sums = as_of(events, entrants.where(F.col("team").isNotNull())
                 .select("race_id", *SEASON, "race_seq", "driver_id", "team"),
                 [*SEASON, "driver_id"],
                 {"_sum": lambda w: F.sum("h_avg_lap_s").over(w),
                  "_n": lambda w: F.count("h_avg_lap_s").over(w)})
    return (
        sums.groupBy("race_id", "team")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
        .select("race_id", "team", (F.col("_sum") / F.col("_n")).alias("team_form_s"))
    )


def latest_identity(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest known name, number and team of each driver in each championship
    season: for each column independently, the value in the race with the
    largest race_seq where it is non-null."""
    joined = results.join(calendar.select("race_id", *SEASON, "race_seq"), "race_id")
    return joined.groupBy(*SEASON, "driver_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("race_seq"))).alias(c) for c in IDENTITY])


def season_form_trajectory(timeline: DataFrame) -> DataFrame:
    """Running form after every round, the round itself included."""
    w = (Window.partitionBy(*SEASON, "driver_id").orderBy("race_seq")
         .rangeBetween(Window.unboundedPreceding, 0))
    return timeline.select(
        "race_id", "driver_id", "race_seq",
        F.count("race_id").over(w).alias("races_so_far"),
        F.avg("avg_lap_s").over(w).alias("avg_lap_s_so_far"),
        F.avg("avg_stint_pace_s").over(w).alias("avg_stint_pace_s_so_far"),
        F.sum("total_laps").over(w).alias("laps_so_far"),
        F.avg("finish_position").over(w).alias("avg_finish_so_far"),
    )


def drivers_in_two_teams(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Drivers with at least two distinct team texts in a championship season,
    teams listed by first appearance (smallest race_seq, ties by text)."""
    joined = results.where(F.col("team").isNotNull()).join(
        calendar.select("race_id", *SEASON, "race_seq"), "race_id")
    firsts = joined.groupBy(*SEASON, "driver_id", "team").agg(F.min("race_seq").alias("first_seq"))
    grouped = firsts.groupBy(*SEASON, "driver_id").agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "team"))).alias("_teams"),
        F.count(F.lit(1)).alias("n_teams"))
    return grouped.where(F.col("n_teams") >= 2).select(
        *SEASON, "driver_id", F.transform("_teams", lambda s: s["team"]).alias("teams"), "n_teams")
