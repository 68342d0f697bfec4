"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before kept and the
folder of the tables; ``run`` writes every step's result as Parquet and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridform.llm import decontamination, exact_dedup, jaccard_join, packing, queries, toxicity
from gridform.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = queries.toxicity_model(docs, queries.table(spark, root, "labels"))
    scored = toxicity.with_toxicity(docs, model, "_toxicity")
    return scored.where(scored["_toxicity"] < queries.TOXIC_FROM).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with the same text, white space aside."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by 80 % common five-word shingles."""
    return jaccard_join.without_near_duplicates(docs, 5, 80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth stems from benchmark items."""
    found = decontamination.benchmark_hits(docs, queries.table(spark, root, "benchmark"), "_hits")
    return found.where(~queries.contaminated(found["_hits"])).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.packed_documents(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = queries.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage")
    return docs
