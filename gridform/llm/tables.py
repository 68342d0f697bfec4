"""Intermediate tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.session import run_dir
from gridform.sources.tables import bounded_broadcast


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back.

    Later steps start from the stored rows, and no lost executor can take them away."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def without_ids(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``; rows without an id stay.

    The dropped ids are broadcast while they are few; beyond that both sides are shuffled."""
    ids = dropped.select(F.col(id_column).alias("_dropped_id"))
    return docs.join(bounded_broadcast(ids, 2_000_000), docs[id_column] == F.col("_dropped_id"), "left_anti")


def text_chunks(texts: pa.Array, limit: int = 4_000_000):
    """Cut an Arrow text column into runs of whole texts of about ``limit`` bytes.

    Yields ``(first row, bytes of the run, text boundaries within it)``; nulls are empty texts.
    A single text longer than the limit is a run of its own."""
    texts = pa.array([], pa.large_binary()) if len(texts) == 0 else texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        row = last


def index_counts(docs: DataFrame, column: str, size: int, indices: Callable[[pa.Array], Iterator[np.ndarray]],
                 chunk: int = 1 << 16) -> np.ndarray:
    """How often each number below ``size`` comes up in what ``indices`` yields for all values of ``column``.

    Every task keeps one array of counts; these are added up chunk by chunk, so that only the sums,
    ``size`` numbers whatever the table's size, reach the driver."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for found in indices(batch.column(0)):
                total += np.bincount(found, minlength=size)
        first = range(0, size, chunk)
        yield pa.RecordBatch.from_arrays([pa.array([i // chunk for i in first], pa.int32()),
                                          pa.array([total[i:i + chunk].astype("<i8").tobytes() for i in first], pa.binary())],
                                         names=["chunk", "counts"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<i8") for c in frame["counts"])
        return pd.DataFrame({"chunk": frame["chunk"][:1], "counts": [total.tobytes()]})

    kind = "chunk int, counts binary"
    rows = docs.select(column).mapInArrow(count, kind).groupBy("chunk").applyInPandas(add, kind).collect()
    parts = [np.frombuffer(r.counts, "<i8") for r in sorted(rows, key=lambda r: r.chunk)]
    return np.concatenate(parts) if parts else np.zeros(size, np.int64)
