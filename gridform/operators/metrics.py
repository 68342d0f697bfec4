"""Agreement measures between predicted and actual orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, col: str, name: str, by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the rank of ``col`` within ``by`` (default race_id),
    ascending, tied values sharing the average of their ranks."""
    by = by or ["race_id"]
    ordered = Window.partitionBy(*by).orderBy(col)
    ties = Window.partitionBy(*by, col)
    return df.withColumn(name, F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)


def pearson(a: str, b: str):
    """Aggregate: Pearson correlation of two columns, null when fewer than two
    rows or when either side is constant.  Built from sums so that a constant
    side yields null instead of a division error."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    n = F.count(F.lit(1)).cast("double")
    sxy = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    sxx = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    syy = n * F.sum(y * y) - F.sum(y) * F.sum(y)
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, sxy / F.sqrt(F.when(ok, sxx * syy)))


def spearman(df: DataFrame, a: str, b: str, by: list[str] | None = None) -> DataFrame:
    """Per group: Spearman rank correlation of ``a`` and ``b`` (average ranks
    for ties), null when fewer than two rows."""
    by = by or ["race_id"]
    ranked = average_rank(average_rank(df, a, "_ra", by), b, "_rb", by)
    return ranked.groupBy(*by).agg(pearson("_ra", "_rb").alias("spearman"))
