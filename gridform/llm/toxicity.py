"""Toxic documents, scored by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored
from gridform.session import equip_workers

BUCKETS = 1 << 22


class Model(NamedTuple):
    terms: np.ndarray  # sorted hashed terms that carry weight
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row per term


def word_terms(word: bytes) -> tuple[int, ...]:
    """A word and its first 4, 5 and 6 letters, hashed: inflected forms of an insult share a beginning."""
    word = word.strip(b".,;:!?\"'()[]{}*#$%&|")
    letters = word.decode("utf-8", "ignore")
    return tuple({crc32(part.encode()) % BUCKETS for part in
                  (f"={letters}", *(f"{n}{letters[:n]}" for n in (4, 5, 6) if len(letters) >= n))} if letters else ())


def text_terms(text: str | None, terms: Callable[[bytes], tuple[int, ...]] = word_terms) -> np.ndarray:
    """Sorted distinct ``terms`` of a text's words; case counts only outside A-Z."""
    found: set[int] = set()
    for word in set((text or "").encode("utf-8", "replace").lower().split()):
        if some := terms(word):
            found.update(some)
    return np.array(sorted(found), np.int64)


class _Places(dict):
    """Where a word's terms are in a model, for the words met so far."""

    def __init__(self, model: Model, kept: int = 200_000):
        self.at = {term: i for i, term in enumerate(model.terms.tolist())}
        self.kept = kept

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.kept:
            self.clear()
        self[word] = found = tuple(self.at[t] for t in word_terms(word) if t in self.at)
        return found


def probabilities(model: Model, present: list[np.ndarray]) -> np.ndarray:
    """Chance of label 1 for texts given by the positions of their terms in the model."""
    raw = np.full(len(present), model.bias)
    for i, at in enumerate(present):
        if len(at):
            rows = model.factors[at]
            total = rows.sum(0)
            raw[i] += model.weights[at].sum() + 0.5 * (total @ total - (rows * rows).sum())
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(terms: np.ndarray, present: list[np.ndarray], labels: np.ndarray, rank: int = 4, rounds: int = 300,
        rate: float = 0.05, decay: float = 1e-4, batch: int = 1024, seed: int = 7) -> Model:
    """Fit weights and pairwise factors by Adam on the logistic loss."""
    random = np.random.default_rng(seed)
    size = len(terms)
    values = np.zeros((size + 1, rank + 1))
    values[:size, 1:] = random.normal(0, 0.05, (size, rank))
    mean = np.clip(labels.mean() if len(labels) else 0, 1e-4, 1 - 1e-4)
    values[size, 0] = np.log(mean / (1 - mean))
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1 if len(labels) else 1):
        chosen = random.integers(0, len(labels), batch)
        x = np.zeros((batch, size + 1))
        for row, i in enumerate(chosen):
            x[row, present[i]] = 1
        x[:, size] = 1
        sums = x[:, :size] @ values[:size, 1:]
        raw = x @ values[:, 0] + 0.5 * ((sums**2).sum(1) - x[:, :size] @ (values[:size, 1:] ** 2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / batch
        slope = np.zeros_like(values)
        slope[:, 0] = error @ x
        slope[:size, 1:] = x[:, :size].T @ (error[:, None] * sums) - (error @ x[:, :size])[:, None] * values[:size, 1:]
        slope[:size] += decay * values[:size]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(terms, float(values[size, 0]), values[:size, 0].copy(), values[:size, 1:].copy())


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000, max_terms: int = 1500,
          least_ratio: float = 10.0) -> Model:
    """Learn from documents with a label (0 or 1 in ``toxic``), at most ``sample_rows`` of them.

    Rows without id or label are left out; of several labels for an id the highest counts. The
    ``max_terms`` terms whose frequency differs most between the labels get weights, if the log likelihood
    ratio is at least ``least_ratio``: less can be chance, given the many terms. Texts are turned
    into terms inside Spark's tasks; only chosen terms reach the fit."""
    equip_workers(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_label"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    kind = pa.list_(pa.int32())

    @F.arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        return pa.array([text_terms(t.as_py()) for t in texts], kind)

    sample = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
                    .select("doc_id", "_label", terms_of("text").alias("terms")), "labelled-terms")
    rows = sample.groupBy("_label").count().toPandas().set_index("_label")["count"]
    ones, zeros = int(rows.get(1, 0)), int(rows.get(0, 0))
    if not ones or not zeros:
        return Model(np.zeros(0, np.int64), -30.0 if not ones else 30.0, np.zeros(0), np.zeros((0, 1)))

    def part(a, b) -> F.Column:
        return F.when(a > 0, a * F.log(a / b)).otherwise(0.0)

    a, b = F.sum("_label").cast("double"), F.sum(1 - F.col("_label")).cast("double")
    each = sample.select("_label", F.explode("terms").alias("term")).groupBy("term").agg(a.alias("a"), b.alias("b"))
    a, b, share = F.col("a"), F.col("b"), F.lit(ones / (ones + zeros))
    ratio = (part(a, (a + b) * share) + part(b, (a + b) * (1 - share)) + part(ones - a, (ones + zeros - a - b) * share)
             + part(zeros - b, (ones + zeros - a - b) * (1 - share)))
    chosen = each.withColumn("_ratio", ratio).where(F.col("_ratio") >= least_ratio).orderBy(F.desc("_ratio"), "term").limit(max_terms)
    terms = np.sort(np.array([row.term for row in chosen.select("term").collect()], np.int64))
    wanted = F.array(*[F.lit(int(t)) for t in terms])
    frame = sample.select("_label", F.array_intersect("terms", wanted).alias("terms")).orderBy("doc_id").toPandas()
    present = [np.searchsorted(terms, np.array(t, np.int64)) for t in frame["terms"]]
    return fit(terms, present, frame["_label"].to_numpy(np.float64))


def with_toxicity(docs: DataFrame, model: Model, column: str, text_column: str = "text") -> DataFrame:
    """Add ``column``: the chance, from 0 to 1, that each whole text is toxic; null texts count as empty."""
    equip_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    places: list[_Places] = []  # filled by each task for itself

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not places:
            places.append(_Places(shared.value))
        present = [text_terms(text.as_py(), places[0].__getitem__) for text in texts]
        return pa.array(probabilities(shared.value, present), pa.float64())

    return docs.withColumn(column, score.asNondeterministic()(F.col(text_column)))
