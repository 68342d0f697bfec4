"""Targets, their history, and as-of aggregation over history.

A *target* is a race to predict; its *history* is the completed races of the
same championship and season with a smaller ``race_seq``.  Form "as of" a
target is an aggregate over the history rows of one driver (or team).

Instead of joining every target to each of its history races (which grows
with the square of the rounds in a season), history aggregates are computed
with one running window: history rows and target rows are unioned, ordered by
``race_seq`` within the driver's (or team's) season, and every target row
aggregates the rows strictly before it.  The work is linear in the rows, and
a window partition holds one driver's (or team's) season.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEASON = ["championship", "season"]


def targets(calendar: DataFrame, status: str = "scheduled") -> DataFrame:
    """Races to predict: by default every race with status ``scheduled``."""
    return calendar.where(F.col("status") == status).select(
        "race_id", "championship", "season", "race_seq", "circuit_id")


def backtest_targets(calendar: DataFrame) -> DataFrame:
    """Completed races with at least one completed earlier round in their
    championship season: the races a backtest can predict."""
    done = calendar.where(F.col("status") == "completed")
    first = done.groupBy(*SEASON).agg(F.min("race_seq").alias("_first_seq"))
    return done.join(first, SEASON).where(F.col("race_seq") > F.col("_first_seq")).select(
        "race_id", "championship", "season", "race_seq", "circuit_id")


def history_requests(calendar: DataFrame, target_races: DataFrame) -> DataFrame:
    """Each target with every earlier race of its championship season, whatever
    its status: (target_race_id, race_id, race_seq, status).  The output has one
    row per requested race, so its size is that of the request list itself."""
    t = target_races.select(F.col("race_id").alias("target_race_id"), *SEASON,
                            F.col("race_seq").alias("target_seq"))
    c = calendar.select("race_id", *SEASON, "race_seq", "status")
    return t.join(c, SEASON).where(F.col("race_seq") < F.col("target_seq")).select(
        "target_race_id", "race_id", "race_seq", "status", *SEASON)


def completed_history(calendar: DataFrame, per_race: DataFrame) -> DataFrame:
    """Rows of ``per_race`` (keyed by race_id) for completed races, with the
    race's championship, season and race_seq."""
    done = calendar.where(F.col("status") == "completed").select("race_id", *SEASON, "race_seq")
    return per_race.join(done, "race_id")


def as_of(history: DataFrame, queries: DataFrame, keys: list[str],
          aggregates: dict[str, Callable[[Window], Column]],
          order_col: str = "race_seq") -> DataFrame:
    """For every row of ``queries``, aggregate the ``history`` rows with the same
    ``keys`` and a strictly smaller ``order_col``.

    ``history`` carries ``keys``, ``order_col`` and the value columns the
    aggregates read; ``queries`` carries ``keys``, ``order_col`` and any payload.
    The two may not share other column names.  Each aggregate is a function of
    the window, e.g. ``lambda w: F.avg("avg_lap_s").over(w)``; aggregates skip
    nulls, and query rows carry nulls in every history column, so they never
    count.  Returns the query rows with one column per aggregate.
    """
    shared = (set(history.columns) & set(queries.columns)) - set(keys) - {order_col}
    if shared:
        raise ValueError(f"history and queries share columns: {sorted(shared)}")
    marked_h = history.withColumn("_query", F.lit(False))
    marked_q = queries.withColumn("_query", F.lit(True))
    both = marked_h.unionByName(marked_q, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy(order_col)
         .rangeBetween(Window.unboundedPreceding, -1))
    out = both.select(*queries.columns, "_query",
                      *[fn(w).alias(name) for name, fn in aggregates.items()])
    return out.where(F.col("_query")).drop("_query")


def query_rows(target_races: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """(target, key) for every key that has history in the target's season:
    the rows a per-target form table reports.  Its size is that of the report."""
    seen = history.select(*SEASON, key).where(F.col(key).isNotNull()).distinct()
    return target_races.select("race_id", *SEASON, "race_seq").join(seen, SEASON)
