"""Exact duplicates: rows grouped by a 128-bit content hash, with bytes compared inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored, text_or_empty, without_ids
from gridform.sources.tables import bounded_broadcast


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     normalise: Callable[[Column], Column] = without_white_space,
                     digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The row that stays for every document, one row per input row.

    Documents are equal when their normalised texts are. Of equal ones the longest original text
    stays, then the smallest id (a missing id counts as the largest). Returns ``id_column``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. A null text is an empty one; repeated
    rows count as members and carry the same flags. Other columns are ignored.

    Only short fingerprints are shuffled. Texts are read again for the groups of two and more, and
    compared as (hash, text) keys, so copies collapse before the shuffle; should different texts share
    a hash, their groups are told apart by the text itself."""
    texts = docs.select(F.col(id_column).alias("_id"), text_or_empty(text_column).alias("_text"))
    texts = texts.select("_id", F.length("_text").cast("long").alias("_length"), normalise(F.col("_text")).alias("_text"))
    hashed = texts.withColumn("_hash", digest(F.col("_text")))
    prints = stored(hashed.select("_id", "_length", "_hash", F.sha2(F.col("_text").cast("binary"), 256).alias("_sha")),
                    "fingerprints")

    best = F.min(F.struct((-F.col("_length")).alias("l"), F.col("_id").isNull().alias("n"), F.col("_id").alias("i")))
    groups = prints.groupBy("_hash").agg(F.count("*").alias("_size"), best.alias("_best")).where("_size > 1")
    groups = stored(groups.select("_hash", "_size", F.col("_best.i").alias("_keep")), "copies")

    members = hashed.join(bounded_broadcast(groups.select("_hash"), 2_000_000), "_hash", "left_semi")
    distinct = members.groupBy("_hash", "_text").agg(F.lit(1).alias("_one"))
    collided = stored(distinct.groupBy("_hash").count().where("count > 1").select("_hash"), "collisions")
    plain = groups.join(collided, "_hash", "left_anti")
    flagged = prints.join(collided, "_hash", "left_anti").join(bounded_broadcast(plain, 1_000_000), "_hash", "left")

    apart = members.join(collided, "_hash", "left_semi").withColumn("_sha", F.sha2(F.col("_text").cast("binary"), 256))
    exact = apart.groupBy("_hash", "_text").agg(F.count("*").alias("_size"), best.alias("_best"))
    exact = exact.select("_hash", "_text", "_size", F.col("_best.i").alias("_keep"))
    columns = ["_id", "_sha", "_size", "_keep"]
    out = flagged.select(*columns).unionByName(apart.join(exact, ["_hash", "_text"]).select(*columns))
    single = F.col("_size").isNull()
    keep = F.when(single, F.col("_id")).otherwise(F.col("_keep"))
    return out.select(F.col("_id").alias(id_column), keep.alias("keep_id"),
                      F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                      keep.eqNullSafe(F.col("_id")).alias("kept"), F.col("_sha").alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with one row for each normalised text.

    Rows repeated with their id become one. An id that rows of different texts share goes only if all
    of its rows do."""
    found = exact_duplicates(docs).groupBy("doc_id").agg(F.bool_and(~F.col("kept")).alias("gone"), F.count("*").alias("rows"))
    found = stored(found.where("gone or rows > 1"), "duplicates")
    left = without_ids(docs, found.where("gone"))
    repeated = found.where("not gone")
    same = F.col("doc_id").eqNullSafe(F.col("_again"))
    again = bounded_broadcast(repeated.select(F.col("doc_id").alias("_again")), 2_000_000)
    return left.join(again, same, "left_anti").unionByName(
        left.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
