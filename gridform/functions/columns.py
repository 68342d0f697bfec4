"""Scalar column expressions.

All are compositions of built-in functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent:
# '7', '7.0', '.5', '-3', '1e2'.  Anything else reads as null.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Scores and thresholds are compared and ranked at this many decimals, so a
# last-bit difference in summation order cannot flip a rule or an order.
SCORE_DECIMALS = 9


def ms_to_seconds(col: str | Column) -> Column:
    """BIGINT milliseconds to fractional seconds; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / F.lit(1000.0)


def trimmed(col: str | Column) -> Column:
    """Text without white space around it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")


def lenient_number(col: str | Column) -> Column:
    """Read a text as a number: surrounding white space is ignored, a finite decimal
    number gives its value, anything else (``''``, ``'R'``, ``'DNF'``, ``'NaN'``,
    ``'NC'``) gives null."""
    c = F.col(col) if isinstance(col, str) else col
    text = trimmed(c)
    value = text.try_cast("double")
    ok = text.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def latest_segment_time(*segments: str | Column) -> Column:
    """The time of the latest segment reached: the first non-null of the
    segments given from last to first (Q3, Q2, Q1).  Not the fastest."""
    return F.coalesce(*[F.col(s) if isinstance(s, str) else s for s in segments])


def zero_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0.0))


def score_round(col: str | Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round half to even at ``decimals`` places."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, decimals)


def na_text(col: str | Column) -> Column:
    """Text for a report line: the value, or ``NA`` when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("NA"))
