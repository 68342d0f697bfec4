"""Boilerplate lines: lines that a large part of a site's pages share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored, text_or_empty
from gridform.sources.tables import bounded_broadcast


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    """Hash of a line without surrounding white space; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, max_ratio: float, least_pages: int, site_column: str = "source") -> DataFrame:
    """Per site (``_site``), the hashes (``_lines``) of lines on more than ``max_ratio`` of its pages and on at
    least ``least_pages``. A site has at most (lines per page / ``max_ratio``) of them, however large it is."""
    site = F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("_site")
    pages = docs.select(site, F.array_distinct(F.transform(_lines(text_or_empty()), _key)).alias("_keys"))
    totals = docs.groupBy(site).agg(F.count("*").alias("_pages"))
    counts = pages.select("_site", F.explode("_keys").alias("_key")).where("_key is not null")
    counts = counts.groupBy("_site", "_key").agg(F.count("*").alias("_n")).where(F.col("_n") >= least_pages)
    common = counts.join(totals, "_site").where(F.col("_n") > max_ratio * F.col("_pages"))
    return common.groupBy("_site").agg(F.collect_list("_key").alias("_lines"))


def without_boilerplate(docs: DataFrame, max_ratio: float = 0.05, least_pages: int = 5, id_column: str = "doc_id",
                        site_column: str = "source") -> DataFrame:
    """Each document's text without its site's boilerplate lines.

    Returns ``id_column``, ``text`` (what is left, line breaks kept), ``n_lines`` and ``n_removed``, one row
    per input row. Blank lines stay. A null text is an empty one of one line; documents without a site form a
    site of their own; on sites of fewer than ``least_pages`` pages nothing is boilerplate."""
    lines = stored(boilerplate_lines(docs, max_ratio, least_pages, site_column), "boilerplate")
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(site_column).cast("string"), F.lit("")).alias("_site"),
                       _lines(text_or_empty()).alias("_all"))
    rows = rows.join(bounded_broadcast(lines, 100_000), "_site", "left")
    kept = F.filter("_all", lambda x: F.coalesce(~F.array_contains("_lines", _key(x)), F.lit(True)))
    rows = rows.select("_id", "_all", F.when(F.col("_lines").isNull(), F.col("_all")).otherwise(kept).alias("_kept"))
    return rows.select(F.col("_id").alias(id_column), F.array_join("_kept", "\n").alias("text"),
                       F.size("_all").alias("n_lines"), (F.size("_all") - F.size("_kept")).alias("n_removed"))
