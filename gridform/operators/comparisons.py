"""Comparisons within a race's field and across a season: tyre compounds,
team-mates, pit loss, best sectors, grid against finish, standings,
qualifying gaps and the order at the end of every lap.

Each is a chain of partial-aggregating group-bys and none forms pairs of
drivers, so a team, compound or driver holding a large share of the rows
still costs one small row per map task before the shuffle.  No window holds a
group's laps: windows run over one row per stint (pit loss), one row per
driver or team of a season (standings) or one row per driver of a lap's
field (lap positions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.columns import lenient_number
from gridform.operators.features import DRIVER_RACE_KEY, STINT_KEY, STINT_PACE_MIN_LAPS
from gridform.operators.history import SEASON
from gridform.operators.ranking import number_within

# Tyre compounds a timing feed names; any other text (blank, a misspelling, a
# test or prototype label) is read as the unknown compound.
COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]
UNKNOWN_COMPOUND = "UNKNOWN"


def normalised_compound(col: str = "compound") -> F.Column:
    """Upper-cased, trimmed compound name; text outside ``COMPOUNDS`` (null
    included) becomes ``UNKNOWN``."""
    text = F.upper(F.trim(F.col(col)))
    return F.when(text.isin(*COMPOUNDS), text).otherwise(F.lit(UNKNOWN_COMPOUND))


def compound_stints(clean: DataFrame) -> DataFrame:
    """One row per stint of clean laps (which carry ``compound``): lap count,
    mean lap and the stint's compound, the normalised name most of its laps
    carry (ties go to the name later in the alphabet).

    One aggregate on the stint key: the compound vote is a conditional count
    per known name, so no second shuffle on (stint, compound) is needed."""
    names = [*COMPOUNDS, UNKNOWN_COMPOUND]
    c = normalised_compound()
    votes = [F.count(F.when(c == n, F.lit(1))).alias(f"_n_{n}") for n in names]
    per_stint = clean.groupBy(*STINT_KEY).agg(
        F.count(F.lit(1)).alias("n_laps"), F.avg("lap_time_s").alias("stint_mean_s"), *votes)
    winner = F.greatest(*[F.struct(F.col(f"_n_{n}").alias("n"), F.lit(n).alias("name")) for n in names])
    return per_stint.select(*STINT_KEY, "n_laps", "stint_mean_s", winner.getField("name").alias("compound"))


def stint_compound_pace(clean: DataFrame, min_laps: int = STINT_PACE_MIN_LAPS) -> DataFrame:
    """Per race and compound, over stints of at least ``min_laps`` clean laps
    (the stint-pace rule): stints, distinct drivers, laps, the plain mean of
    stint mean laps and the fastest stint mean."""
    paced = compound_stints(clean).where(F.col("n_laps") >= min_laps)
    return paced.groupBy("race_id", "compound").agg(
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct("driver_id").alias("drivers"),
        F.sum("n_laps").alias("laps"),
        F.avg("stint_mean_s").alias("avg_stint_pace_s"),
        F.min("stint_mean_s").alias("best_stint_pace_s"),
    )


def team_mate_gap(features: DataFrame) -> DataFrame:
    """Per race and team (from the race result; rows without a team are left
    out): drivers with clean laps, the fastest of them by mean lap (ties to
    the smaller driver id), the fastest and slowest mean lap and the gap
    between them, null for a team with one such driver."""
    rows = features.where(F.col("team").isNotNull() & F.col("avg_lap_s").isNotNull())
    out = rows.groupBy("race_id", "team").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.min_by("driver_id", F.struct("avg_lap_s", "driver_id")).alias("fastest_driver_id"),
        F.min("avg_lap_s").alias("fastest_avg_lap_s"),
        F.max("avg_lap_s").alias("slowest_avg_lap_s"),
    )
    return out.withColumn("gap_s", F.when(F.col("drivers") >= 2,
                                          F.col("slowest_avg_lap_s") - F.col("fastest_avg_lap_s")))


def grid_to_finish_gain(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per completed race and classified driver: grid slot, numeric finish,
    ``positions_gained`` = grid - finish (null when either is unknown), and
    the driver's mean gain and number of compared races over the completed
    races of that championship season.

    The season figures are an aggregate joined back on (championship,
    season, driver), not a window, so a driver with many races is
    pre-aggregated per map task."""
    done = calendar.where(F.col("status") == "completed").select("race_id", *SEASON)
    rows = (
        results.dropDuplicates(["race_id", "driver_id"])
        .join(done, "race_id")
        .select("race_id", *SEASON, "driver_id", "driver", "team", "grid",
                lenient_number("position").alias("finish_position"))
        .withColumn("positions_gained", F.col("grid") - F.col("finish_position"))
    )
    season = rows.groupBy(*SEASON, "driver_id").agg(
        F.avg("positions_gained").alias("season_avg_gained"),
        F.count("positions_gained").alias("season_races_compared"))
    return rows.join(season, [*SEASON, "driver_id"])


def pit_loss(clean: DataFrame) -> DataFrame:
    """Per race and driver with clean laps: the typical lap (lower median of
    the clean laps), the stops (a stint followed by another), and the time
    lost per stop: the stint's last clean lap (in-lap) plus the next stint's
    first clean lap (out-lap), minus twice the typical lap.  ``stops`` is 0
    and the losses null for a driver who never changed stint.

    Laps are reduced per stint and per driver-race in partial aggregates
    (the median is exact; one driver's race is small), so only a few rows per
    driver and race reach the window that pairs each stint with the next."""
    t = F.col("lap_time_s")
    ends = clean.groupBy(*STINT_KEY).agg(F.max_by(t, "lap_number").alias("in_lap_s"),
                                         F.min_by(t, "lap_number").alias("out_lap_s"))
    typical = clean.groupBy(*DRIVER_RACE_KEY).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lap_time_s)").alias("median_lap_s"),
        F.count(F.lit(1)).alias("clean_laps"))
    following = Window.partitionBy(*DRIVER_RACE_KEY).orderBy("stint")
    stops = (ends.withColumn("next_out_lap_s", F.lead("out_lap_s").over(following))
             .where(F.col("next_out_lap_s").isNotNull())
             .join(typical.select(*DRIVER_RACE_KEY, "median_lap_s"), DRIVER_RACE_KEY)
             .select(*DRIVER_RACE_KEY, (F.col("in_lap_s") + F.col("next_out_lap_s")
                                        - 2 * F.col("median_lap_s")).alias("loss_s")))
    losses = stops.groupBy(*DRIVER_RACE_KEY).agg(
        F.count(F.lit(1)).alias("stops"), F.sum("loss_s").alias("total_pit_loss_s"),
        F.avg("loss_s").alias("avg_pit_loss_s"))
    return (typical.join(losses, DRIVER_RACE_KEY, "left")
            .withColumn("stops", F.coalesce(F.col("stops"), F.lit(0)).cast("bigint")))


def theoretical_best_lap(clean: DataFrame) -> DataFrame:
    """Per race and driver with clean laps: the best lap, the best time in each
    sector over all clean laps, their sum (null when a sector has no time)
    and how far the best lap is from that sum."""
    best = clean.groupBy(*DRIVER_RACE_KEY).agg(
        F.min("lap_time_s").alias("best_lap_s"),
        *[F.min(f"sector{i}_s").alias(f"best_sector{i}_s") for i in (1, 2, 3)])
    ideal = F.col("best_sector1_s") + F.col("best_sector2_s") + F.col("best_sector3_s")
    return (best.withColumn("theoretical_best_s", ideal)
            .withColumn("gap_to_theoretical_s", F.col("best_lap_s") - F.col("theoretical_best_s")))


def completed_results(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Result rows of completed races (exact repeats collapsed) with the
    race's championship, season and round and a numeric finish position."""
    done = calendar.where(F.col("status") == "completed").select("race_id", *SEASON, "race_seq")
    return (results.dropDuplicates(["race_id", "driver_id"]).join(done, "race_id")
            .withColumn("finish_position", lenient_number("position")))


def _standing_totals(pos: F.Column) -> list[F.Column]:
    return [F.sum("points").alias("points"),
            F.count(F.when(pos == 1, F.lit(1))).alias("wins"),
            F.count(F.when(pos <= 3, F.lit(1))).alias("podiums"),
            F.min(pos).alias("best_finish")]


def _standing_order(tie_break: str) -> list[F.Column]:
    return [F.col("points").desc(), F.col("wins").desc(), F.col("podiums").desc(),
            F.col("best_finish").asc_nulls_last(), F.col(tie_break).asc()]


def season_standings(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Driver standings of each championship season over its completed races:
    points, wins, podiums, races classified and best finish, and the
    standing position (more points, then more wins, then more podiums, then
    the better best finish, then the smaller driver id).  The latest
    non-null team of the season is shown.

    Results are first aggregated per (championship, season, driver); only
    those rows, one per driver, are ranked per season."""
    rows = completed_results(results, calendar)
    totals = rows.groupBy(*SEASON, "driver_id").agg(
        *_standing_totals(F.col("finish_position")),
        F.count(F.lit(1)).alias("races"),
        F.max_by("team", F.when(F.col("team").isNotNull(), F.col("race_seq"))).alias("team"))
    return number_within(totals, _standing_order("driver_id"), "standing", by=SEASON)


def team_standings(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Team standings of each championship season over its completed races.
    Each result counts for the team named in that result row (rows without
    a team are left out), so a driver who changed team scores for both:
    points, wins, podiums, entries, distinct drivers and best finish, ranked
    as the driver standings with the team name as the last tie-break."""
    rows = completed_results(results, calendar).where(F.col("team").isNotNull())
    totals = rows.groupBy(*SEASON, "team").agg(
        *_standing_totals(F.col("finish_position")),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("driver_id").alias("drivers"))
    return number_within(totals, _standing_order("team"), "standing", by=SEASON)


def qualifying_gap_to_fastest(entrants: DataFrame) -> DataFrame:
    """Each timed entrant's gap to the fastest chosen qualifying time of its
    race, in seconds and in percent of that time.  The chosen time is the
    latest segment reached, as everywhere in the pipelines.  The per-race
    minimum is an aggregate joined back, not a window over the field."""
    fastest = entrants.groupBy("race_id").agg(F.min("qualifying_time_s").alias("fastest_time_s"))
    gap = F.col("qualifying_time_s") - F.col("fastest_time_s")
    return (entrants.join(fastest, "race_id")
            .withColumn("gap_s", gap)
            .withColumn("gap_pct", F.lit(100.0) * gap / F.col("fastest_time_s")))


def lap_positions(current: DataFrame) -> DataFrame:
    """The order at the end of every lap: per race and lap number, each driver
    who completed it (a current lap with a start and a lap time), the moment
    they crossed the line (lap start plus lap time, in whole milliseconds),
    their position by that moment (ties to the smaller driver id) and the gap
    to the leader of that lap.

    The window runs per (race, lap): current laps are unique per driver and
    lap number, so a partition holds at most one row per driver of the field."""
    crossed_ms = F.unix_millis("lap_start") + F.col("lap_time_ms")
    lap = Window.partitionBy("race_id", "lap_number")
    return (
        current.where(F.col("lap_time_ms").isNotNull() & F.col("lap_start").isNotNull())
        .select("race_id", "lap_number", "driver_id", crossed_ms.alias("_crossed_ms"))
        .withColumn("crossed_at", F.timestamp_millis("_crossed_ms"))
        .withColumn("position", F.row_number().over(lap.orderBy("_crossed_ms", "driver_id")))
        .withColumn("gap_to_leader_s",
                    (F.col("_crossed_ms") - F.min("_crossed_ms").over(lap)) / F.lit(1000.0))
        .drop("_crossed_ms")
    )
