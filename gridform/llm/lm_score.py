"""Texts scored by a log-bilinear neural language model.

The model predicts each word from the one before, in two steps: first a symbol, then a word of that symbol. The
most frequent words are symbols of their own; all others share one with the words of the same ending. Within an
ending every word seen often enough has a vector, whose product with the context's vector says how much likelier
the word is there than elsewhere; the others count with their share of the ending. The vocabulary with vectors
grows with the texts. Every word, seen or not, has a probability, and those of all words sum to one. Both steps
are trained by noise-contrastive estimation on the word pairs of all training texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import index_counts, stored, text_chunks
from gridform.llm.words import Words, words_of
from gridform.session import equip_workers

ENDINGS = 256
FREQUENT = 767
SYMBOLS = 1 + FREQUENT + ENDINGS  # symbol 0: the end of a text
#: Bytes of text that a task works on at a time; some 100 times as much memory is needed.
CHUNK = 1_000_000
#: Words whose counts and vectors every worker holds, at most (some 30 MB); counts of the others are joined.
HELD_WORDS = 200_000
#: A word seen less often has no vector: its contexts say too little.
LEAST_SEEN = 20
#: Word vectors that one task trains at a time.
TRAINED_WORDS = 512


class Vocabulary(NamedTuple):
    hashes: np.ndarray  # sorted
    counts: np.ndarray
    symbols: np.ndarray  # symbol of each held word, 0 if it has none of its own
    places: np.ndarray  # row of each held word in the table of word vectors, 0 if it has none


def endings_of(data: np.ndarray, words: Words) -> np.ndarray:
    """A number below ``ENDINGS`` from the last three bytes of every word, A-Z as a-z."""
    out = np.zeros(len(words.starts), np.int64)
    for k in (1, 2, 3):
        at = words.ends - k
        byte = np.where(at >= words.starts, data[np.maximum(at, 0)], 0).astype(np.int64)
        out = out * 37 + np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return out * 2654435761 % (1 << 32) >> 24


def _find(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary, and whether it is there."""
    if not len(vocabulary.hashes):
        return np.zeros(len(words.hashes), np.int64), np.zeros(len(words.hashes), bool)
    at = np.minimum(np.searchsorted(vocabulary.hashes, words.hashes), len(vocabulary.hashes) - 1)
    return at, vocabulary.hashes[at] == words.hashes


def symbols_of(data: np.ndarray, words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts one after another, each closed by 0, and the places of the words among them."""
    at, known = _find(words, vocabulary)
    own = np.where(known, vocabulary.symbols[at], 0) if len(vocabulary.hashes) else at
    texts = len(words.bounds) - 1
    places = np.arange(len(own)) + np.repeat(np.arange(texts), np.diff(words.bounds))
    out = np.zeros(len(own) + texts, np.int64)
    out[places] = np.where(own > 0, own, 1 + FREQUENT + endings_of(data, words))
    return out, places


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``n`` and ``ending`` of every word of ``docs``."""

    def count(batches):
        for batch in batches:
            found = []
            for _, data, bounds in text_chunks(batch.column(0), CHUNK):
                words = words_of(data, bounds)
                hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                found.append((hashes, n, endings_of(data, words)[first]))
            if found:
                hashes, n, ending = map(np.concatenate, zip(*found))
                whole, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                total = np.bincount(inverse, n, len(whole)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(total), pa.array(ending[first], pa.int32())],
                                                 names=["word", "n", "ending"])

    rows = docs.select("text").mapInArrow(count, "word long, n long, ending int")
    return stored(rows.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "word-counts")


def held_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, ``most`` of them or fewer: of equally frequent words all are held or none.

    Only the number of words for each count and the held words themselves reach the driver."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fitting = sizes["n"][sizes["words"].cumsum() <= most]
    least = int(fitting.min()) if len(fitting) else None
    held = counts.where(F.col("n") >= least if least else F.lit(False)).toPandas()
    return held.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def train_symbols(pairs: np.ndarray, width: int = 32, noise: int = 10, steps: int = 400, rate: float = 0.02,
                  seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probabilities of every symbol (column) after every symbol (row), and the context vectors behind them.

    A symbol's score after another is the product of its vector with the other's, moved by a context matrix,
    plus its bias. Noise-contrastive estimation fits them: pairs that occur are told from ``noise`` times as many
    with a second symbol drawn by frequency. All pairs enter every step by their counts."""
    random = np.random.default_rng(seed)
    size = len(pairs)
    # Rare contexts lean on the plain frequencies, as if they had been seen before a few more symbols.
    pairs = pairs + 50 * pairs.sum(0) / max(1, pairs.sum())
    seen = pairs / max(1, pairs.sum())
    after = seen.sum(0) + 1e-7
    after /= after.sum()
    before = seen.sum(1)
    weights = [random.normal(0, 0.1, (size, width)), np.eye(width), random.normal(0, 0.1, (size, width)), np.log(after)]
    weights = [w.astype(np.float32) for w in weights]
    seen = seen.astype(np.float32)
    false = (noise * before[:, None] * after[None, :]).astype(np.float32)
    usual = np.log(noise * after).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        context, matrix, words, bias = weights
        moved = context @ matrix
        true = 1 / (1 + np.exp(np.minimum(usual - bias - moved @ words.T, 60)))
        slope = true * (seen + false) - seen
        down = slope @ words
        slopes = [down @ matrix.T, context.T @ down, slope.T @ moved, slope.sum(0)]
        for w, g, (m, v) in zip(weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-10)
    context, matrix, words, bias = weights
    scores = (context @ matrix @ words.T + bias).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10), context @ matrix


def train_words(seen: np.ndarray, usual: np.ndarray, contexts: np.ndarray, noise: int = 10, steps: int = 100,
                rate: float = 0.1, prior: float = 5.0) -> np.ndarray:
    """One vector per word (column of ``seen``) from its counts after every context (row).

    ``usual`` holds the counts to expect if the word kept its share of its ending everywhere. Noise-contrastive
    estimation tells the real pairs from ``noise`` times as many usual ones, so each word's vector is fitted apart
    from all others. ``prior`` draws the vectors of words with few pairs to zero, the usual share."""
    vectors = np.zeros((contexts.shape[1], seen.shape[1]), np.float32)
    every = seen + noise * usual
    first, second = np.zeros_like(vectors), np.zeros_like(vectors)
    for step in range(1, steps + 1):
        true = 1 / (1 + noise * np.exp(-np.clip(contexts @ vectors, -20, 20)))
        slope = contexts.T @ (true * every - seen) + prior * vectors
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        vectors -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
    return vectors.T


def gains(contexts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Natural logarithm of how much likelier each word is after its context, row by row."""
    return np.clip(np.einsum("ij,ij->i", contexts, vectors), -10, 10)


def ending_totals(contexts: np.ndarray, vectors: np.ndarray, shares: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """What the words of every ending (column) sum to after every context (row), with their gains applied."""
    total = np.ones((ENDINGS, len(contexts)))
    for i in range(0, len(vectors), 4096):
        part = slice(i, i + 4096)
        gained = np.expm1(np.clip(vectors[part] @ contexts.T, -10, 10))
        np.add.at(total, endings[part], shares[part, None] * gained)
    return total.T


def word_vectors(training: DataFrame, vocabulary: Broadcast, contexts: np.ndarray, seen: np.ndarray, shares: np.ndarray,
                 endings: np.ndarray) -> np.ndarray:
    """The table of word vectors, row 0 being zeros, trained in Spark's tasks some words at a time.

    ``seen`` counts the endings (columns) after every context; ``shares`` and ``endings`` belong to the words from row 1 on."""
    vectors = np.zeros((len(shares) + 1, contexts.shape[1]), np.float32)
    if not len(shares):
        return vectors
    given = training.sparkSession.sparkContext.broadcast((contexts, seen, shares, endings))

    def after_contexts(batches):
        for batch in batches:
            for _, data, bounds in text_chunks(batch.column(0), CHUNK):
                words = words_of(data, bounds)
                symbols, places = symbols_of(data, words, vocabulary.value)
                at, known = _find(words, vocabulary.value)
                place = np.where(known, vocabulary.value.places[at], 0)
                own = np.flatnonzero(place)
                before = np.concatenate([[0], symbols[:-1]])[places[own]]
                pairs, n = np.unique(place[own] * SYMBOLS + before, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    # Frequent words have consecutive places, so the remainder spreads them over the groups.
    groups = -(-len(shares) // TRAINED_WORDS)

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        contexts, seen, shares, endings = given.value
        place, context = np.divmod(frame["pair"].to_numpy(), SYMBOLS)
        trained, column = np.unique(place, return_inverse=True)
        found = np.zeros((SYMBOLS, len(trained)), np.float32)
        found[context, column] = frame["n"]
        usual = (seen[:, endings[trained - 1]] * shares[trained - 1]).astype(np.float32)
        return pd.DataFrame({"place": trained, "vector": [v.tobytes() for v in train_words(found, usual, contexts)]})

    counted = training.select("text").mapInArrow(after_contexts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    group = F.floor(F.col("pair") / SYMBOLS) % groups
    trained = counted.groupBy(group.alias("group")).applyInPandas(train, "place long, vector binary").toPandas()
    if len(trained):
        vectors[trained["place"]] = np.stack([np.frombuffer(v, np.float32) for v in trained["vector"]])
    return vectors


def language_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts, learnt from those that are not ``held_out``.

    Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (this model).
    A null or empty text is its end alone. Repeated rows count and are scored each; other columns are
    ignored. Without any training text all words are unseen."""
    equip_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts, texts = word_counts(training), training.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, distinct = sums[0] + texts, sums[1] + (texts > 0)

    held = held_words(counts, HELD_WORDS)
    held["symbol"] = np.where(np.arange(len(held)) < FREQUENT, np.arange(len(held)) + 1, 0)
    placed = (held["symbol"] == 0) & (held["n"] >= LEAST_SEEN)
    held["place"] = np.where(placed, placed.cumsum(), 0)
    hashes = held["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], *(held[c].to_numpy(np.int64)[order] for c in ("n", "symbol", "place")))
    own = held[held["symbol"] > 0].groupby("ending")["n"].agg(["sum", "count"]).reindex(range(ENDINGS), fill_value=0)
    every = counts.groupBy("ending").agg(F.sum("n").alias("sum"), F.count("*").alias("count")).toPandas()
    every = every.set_index("ending").reindex(range(ENDINGS), fill_value=0)
    ending_size = (every["sum"] + every["count"] - own["sum"] - own["count"] + 1).to_numpy(np.float64)

    spark = docs.sparkSession.sparkContext
    words_held = spark.broadcast(vocabulary)

    def pairs(column: pa.Array):
        for _, data, bounds in text_chunks(column, CHUNK):
            symbols, _ = symbols_of(data, words_of(data, bounds), words_held.value)
            yield np.concatenate([[0], symbols[:-1]]) * SYMBOLS + symbols

    seen = index_counts(training, "text", SYMBOLS * SYMBOLS, pairs).reshape(SYMBOLS, SYMBOLS)
    table, contexts = train_symbols(seen)
    contexts = contexts / (np.sqrt((contexts**2).mean(0)) + 1e-6)
    contexts = np.column_stack([contexts, np.ones(SYMBOLS)]).astype(np.float32)
    rows = held[placed]
    endings = rows["ending"].to_numpy(np.int64)
    shares = (rows["n"].to_numpy() + 1) / ending_size[endings]
    vectors = word_vectors(training, words_held, contexts, seen[:, 1 + FREQUENT:], shares, endings)
    log_total = np.log10(ending_totals(contexts, vectors[1:], shares, endings))
    model = spark.broadcast((table.astype(np.float32), np.log10(ending_size), contexts, vectors, log_total))
    end_known, end_part = int(texts > 0), float(np.log10(texts + 1))

    def score(batches):
        vocabulary = words_held.value
        table, log_size, contexts, vectors, log_total = model.value
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text"), CHUNK):
                words = words_of(data, bounds)
                symbols, places = symbols_of(data, words, vocabulary)
                at, known = _find(words, vocabulary)
                part = np.where(known, np.log10(vocabulary.counts[at] + 1.0), 0) if len(vocabulary.hashes) else np.zeros(len(at))
                before = np.concatenate([[0], symbols[:-1]])
                chance = table[before, symbols].astype(np.float64)
                ending = symbols[places] - 1 - FREQUENT
                shared = np.flatnonzero(ending >= 0)
                ending, context = ending[shared], before[places[shared]]
                chance[places[shared]] += part[shared] - log_size[ending] - log_total[context, ending]
                if len(vocabulary.hashes):
                    place = np.where(known[shared], vocabulary.places[at[shared]], 0)
                    own = np.flatnonzero(place)
                    chance[places[shared[own]]] += gains(contexts[context[own]], vectors[place[own]]) / np.log(10)
                texts = len(bounds) - 1

                def each(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[ends])

                rare = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, texts) for c in ("doc_id", "held_out")),
                     pa.array(np.diff(words.bounds) + 1), pa.array(each(known, words.bounds).astype(np.int64) + end_known),
                     pa.array(each(part, words.bounds) + end_part), pa.array(each(chance, words.bounds + np.arange(texts + 1))),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.bounds), pa.int32()),
                                              pa.array(words.hashes[rare].view(np.int64)))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("part"))
    out = scored.drop("rare").join(rare, "row", "left").fillna({"more": 0, "part": 0.0})
    return out.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("more")).alias("n_known"),
                      F.lit(n).cast("long").alias("train_tokens"),
                      (F.col("base") + F.col("part") - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
                      (F.col("score") + F.col("part")).alias("score"))
