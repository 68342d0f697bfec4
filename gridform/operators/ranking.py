"""Orders, positions, top-k and report lines.

Positions are numbered 1..n per field with no shared ranks; every order ends
with the driver key so it is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridform.functions.columns import na_text, score_round

FIELD = ["race_id"]

MEDALS = {1: "🥇", 2: "🥈", 3: "🥉"}  # gold, silver, bronze for positions 1 to 3


def number_within(df: DataFrame, order: list[Column], name: str, by: list[str] = FIELD) -> DataFrame:
    """Add ``name`` = 1..n within each ``by`` group in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def grid_order(entrants: DataFrame) -> list[Column]:
    return [F.col("qualifying_position").asc_nulls_last(), F.col("driver_id").asc()]


def score_order() -> list[Column]:
    """Adjusted score (at 9 decimals) descending, then grid position and
    qualifying time ascending, nulls last, then driver."""
    return [score_round("adjusted_race_score").desc_nulls_last(),
            F.col("qualifying_position").asc_nulls_last(),
            F.col("qualifying_time_s").asc_nulls_last(),
            F.col("driver_id").asc()]


def pace_order() -> list[Column]:
    """Predicted pace ascending, then qualifying time and grid position, nulls last, then driver."""
    return [F.col("predicted_pace_s").asc_nulls_last(),
            F.col("qualifying_time_s").asc_nulls_last(),
            F.col("qualifying_position").asc_nulls_last(),
            F.col("driver_id").asc()]


def top_k(df: DataFrame, position_col: str, k: int) -> DataFrame:
    """Rows whose position is at most k; a smaller field returns all its rows."""
    return df.where(F.col(position_col) <= k)


def _score_text() -> Column:
    s = score_round(score_round("adjusted_race_score"), 4)
    return F.when(s.isNull(), F.lit("NA")).otherwise(F.format_string("%.4f", s))


def report_lines(ranking: DataFrame) -> DataFrame:
    """Report lines of a score ranking: ``podium`` (positions 1-3),
    ``top10`` (1-10, with grid position) and ``full`` (every entrant).
    Padding never truncates; a null text or score shows as NA.  All lines of
    an entrant are built from one pass over the ranking and exploded."""
    p = F.col("predicted_position")
    score = _score_text()
    driver, name, team = na_text("driver"), na_text("full_name"), na_text("team")
    podium = F.concat(_medal(), F.lit(" P"), p.cast("string"), F.lit(": "), driver, F.lit(" | "), name,
                      F.lit(" | "), team, F.lit(" | Score: "), score)
    qpos = F.when(F.col("qualifying_position").isNull(), F.lit("NA")).otherwise(
        F.format_string("%2d", F.col("qualifying_position").cast("int")))
    lead = F.format_string("%2d. %-3s | %-24s | %-18s", p, driver, name, team)
    top10 = F.concat(lead, F.lit(" | Q Pos: "), F.format_string("%2s", qpos), F.lit(" | Score: "), score)
    full = F.concat(lead, F.lit(" | Score: "), score)

    return _in_sections(ranking, podium, top10, full).select("race_id", "section", "position", "line")


def _in_sections(ranking: DataFrame, podium: Column, top10: Column, full: Column) -> DataFrame:
    """Each entrant once per section that lists them, with the ``line`` of that section."""
    p = F.col("predicted_position")
    sections = [("podium", podium, p <= 3), ("top10", top10, p <= 10), ("full", full, F.lit(True))]
    lines = F.array(*[F.when(listed, F.struct(F.lit(name).alias("section"), line.alias("line"))) for name, line, listed in sections])
    return ranking.withColumn("position", p).select(
        *ranking.columns, "position", F.inline(F.filter(lines, lambda x: x.isNotNull())))


def _medal() -> Column:
    p = F.col("predicted_position")
    return F.coalesce(*[F.when(p == k, F.lit(m)) for k, m in MEDALS.items()], F.lit(""))


def pace_report_lines(ranking: DataFrame) -> DataFrame:
    """Report lines of a model ranking, in the same sections, with the predicted pace in seconds to 3 decimals.

    A null text shows as NA in the line and stays null in its column."""
    p = F.col("predicted_position")
    pace = F.coalesce(F.format_string("%.3f", F.col("predicted_pace_s")), F.lit("NA"))
    driver, name, team = na_text("driver"), na_text("full_name"), na_text("team")
    podium = F.concat(_medal(), F.format_string(" P%d: %s - %s (%s)", p, driver, name, team))
    top10 = F.concat_ws(" | ", p.cast("string"), driver, name, team, pace)
    full = F.format_string("%2d. %-3s | %-24s | %-18s | %ss", p, driver, name, team, pace)
    return _in_sections(ranking, podium, top10, full).select(
        "race_id", "section", "position", "driver", "full_name", "team", "predicted_pace_s", "line")
