"""Every corpus operator applied to its whole table, with production settings.

Each function takes the session and the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridform.llm import decontamination, exact_dedup, html_text, jaccard_join, line_dedup, lm_score, packing, sharding, simhash, suffix_dedup, toxicity
from gridform.sources.tables import table_path

SHARD_BYTES = 64 * 1024 * 1024
SEQUENCE_TOKENS = 4096
TOXIC_FROM = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(parts: int) -> Column:
    """A fixed pseudo-random part of the documents, 0 to ``parts`` - 1; 0 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names; workers read it at the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents, each with its shard of at most 64 MB of text."""
    return sharding.shard_by_size(table(spark, root, "documents"), SHARD_BYTES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents lie in token sequences of 4096, as few as possible, with a checksum of each piece's ids."""
    packed = packing.packed_documents(table(spark, root, "documents"), tokenizer_file(), SEQUENCE_TOKENS)

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(piece.values.to_numpy().astype("<u4")) for piece in ids], pa.int64())

    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for each one, when white space does not count."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that over a twentieth of their source's documents share."""
    return line_dedup.without_boilerplate(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the strings of 400 bytes that occur more than once."""
    found = suffix_dedup.without_repeated_strings(table(spark, root, "documents"), 400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 on three-word shingles."""
    return jaccard_join.near_duplicate_components(table(spark, root, "documents"), 3, 90)


def similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.similar_fingerprints(table(spark, root, "documents"))


def contaminated(hits: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words stem from a benchmark."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document inside any thirteen consecutive words of a benchmark item."""
    found = decontamination.benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"), "hits")
    hits = F.col("hits")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated(hits).alias("contaminated"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model learnt from all but a held-out quarter of the documents."""
    return toxicity.train(docs.where(fold(4) != 2), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being toxic; a quarter of the documents is held out from training."""
    docs = table(spark, root, "documents")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, table(spark, root, "labels")), "score")
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.with_main_text(table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh is held out from training."""
    return lm_score.language_scores(table(spark, root, "documents"), fold(7) == 2)
