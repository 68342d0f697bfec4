"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored
from gridform.sources.tables import bounded_broadcast

SHARD_COLUMNS = ["shard", "depth", "n_bytes", "shard_bytes"]


def bits(number: str, first: int, count: int) -> Column:
    """``count`` bits of a 64-bit column as text, from bit ``first`` (1: the highest)."""
    return F.substring(F.lpad(F.bin(number), 64, "0"), first, count)


def shard_by_size(docs: DataFrame, max_bytes: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` with the shard that each belongs to; a shard holds at most ``max_bytes`` text bytes.

    A directory over the leading bits of each row's hash starts with as many buckets as the total
    size asks for; only buckets over the limit are split, on one more bit, until all fit. Adds
    ``shard`` (bits of the bucket as text), ``depth`` (their number), ``n_bytes`` of the row
    and ``shard_bytes``; columns of ``docs`` with these names are replaced.

    The hash is that of the id, so a document's shard does not depend on the row order. Rows that share
    an id (or lack one) cannot be split that way: a bucket of one single id is split on by row
    numbers, so that no hot id overfills a shard. One text over the limit gets a shard of its own. An
    empty table gives no rows; a null text has no bytes."""
    # Rows may share their id, so each gets a number, under which its text is found again.
    documents = stored(docs.select(
        F.struct("*").alias("_doc"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("_row")), "documents")
    rows = documents.select(F.col("_doc")[id_column].alias("_id"), "n_bytes", "_row")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = math.ceil(math.log2(max(1, total / max_bytes)))
    rest = rows.withColumn("_hash", F.xxhash64("_id")).withColumn("_path", bits("_hash", 1, depth))
    leaves = []
    while True:
        buckets = stored(rest.groupBy("_path").agg(
            F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("_rows"),
            (F.min("_hash") == F.max("_hash")).alias("_one_hash")), "directory")
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("_rows") == 1)
        placed = rest.join(bounded_broadcast(buckets, 1_000_000), "_path")
        leaves.append(placed.where(fits).select("_row", "_path", "shard_bytes"))
        if buckets.where(~fits).isEmpty():
            break
        # A bucket with one hash holds the rows of one id: from here on their row numbers are hashed.
        rest = placed.where(~fits).withColumn(
            "_hash", F.when(F.col("_one_hash"), F.xxhash64("_hash", "_row")).otherwise(F.col("_hash")))
        depth += 1
        rest = rest.withColumn("_path", F.concat("_path", bits("_hash", (depth - 1) % 64 + 1, 1)))
        rest = stored(rest.select("_id", "n_bytes", "_row", "_hash", "_path"), "oversized")
    placed = reduce(DataFrame.unionByName, leaves).select("_row", F.col("_path").alias("shard"), F.length("_path").alias("depth"), "shard_bytes")
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in SHARD_COLUMNS]
    return documents.join(placed, "_row").select(*own, *SHARD_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one file in a folder of its own, ``shard=<bits>``, under the new folder ``path``."""
    sharded.repartition("shard").drop("depth", "n_bytes", "shard_bytes").write.partitionBy("shard").parquet(path)
