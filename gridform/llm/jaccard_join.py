"""Near duplicates: an exact Jaccard join on word n-grams with adaptive prefixes.

Two sets that are similar enough share tokens among their first ones in any common order: at least
one in their shortest prefixes, and ``m`` in prefixes longer by ``m - 1``. The order puts tokens of frequent
hash buckets last. A document whose prefix would meet many others takes a longer one and asks for
more shared tokens before a pair is compared.
"""

from __future__ import annotations

import hashlib
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.components import connected
from gridform.llm.tables import index_counts, stored, text_chunks, without_ids
from gridform.llm.words import shingles_of, words_of
from gridform.session import equip_workers
from gridform.sources.tables import bounded_broadcast

#: Tokens that more sets than this share are compared in blocks, not pair by pair.
LONG_LIST = 64
#: Sets and tokens that are compared in one place.
BLOCK_SETS, BLOCK_TOKENS = 3000, 2_000_000
#: Tokens of small groups that travel together.
BUNDLE_TOKENS = 500_000


def shingle_sets(texts: pa.Array, size: int):
    """The sorted distinct shingle hashes of every text, in order."""
    for _, data, bounds in text_chunks(texts, 500_000):
        words = words_of(data, bounds)
        for i in range(len(bounds) - 1):
            yield shingles_of(words.hashes[words.bounds[i]:words.bounds[i + 1]], size)


def bucket_counts(docs: DataFrame, size: int, buckets: int) -> np.ndarray:
    """How many (document, shingle) pairs fall into each hash bucket, over all documents."""

    def indices(texts: pa.Array):
        for found in batched(shingle_sets(texts, size), 1000):
            yield (np.concatenate(found) % np.uint64(buckets)).astype(np.int64)

    return index_counts(docs, "text", buckets, indices)


def prefix_of(tokens: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray]:
    """The number of shared tokens to ask for (1 to 8), and the prefix that goes with it.

    ``counts`` holds the tokens' bucket counts, ``usual`` the mean count, which is what unrelated tokens
    add. A token is estimated to meet the excess over it and one unrelated set."""
    shortest = len(tokens) - -(-len(tokens) * percent // 100) + 1
    order = np.argsort(counts, kind="stable")
    met = np.cumsum(np.maximum(counts[order] - 2 * usual - 8, 0) + 1)
    costs = [(met[min(shortest + m - 1, len(tokens)) - 1] * (1 + 20 / m), m) for m in range(1, 9) if shortest + m - 1 <= len(tokens)]
    asked = min(costs)[1]
    return asked, tokens[order[:shortest + asked - 1]]


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs``: a row number, the set's size and 128-bit digest, and its prefix."""
    rows = docs.count()
    buckets = 1 << min(24, max(16, (4 * rows).bit_length()))
    counts = bucket_counts(docs, size, buckets)
    shared, usual = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**31 - 1).astype(np.int32)), counts.mean()

    def sign(batches):
        counts = shared.value
        for batch in batches:
            out = []
            for tokens in shingle_sets(batch.column("text"), size):
                if not len(tokens):
                    out.append((0, None, 0, []))
                    continue
                asked, prefix = prefix_of(tokens, counts[(tokens % np.uint64(buckets)).astype(np.int64)], usual, percent)
                out.append((len(tokens), _digest(tokens), asked, prefix.view(np.int64)))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "n_shingles", "digest", "asked", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, digest binary, asked int, prefix array<long>")
    return stored(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")


def _digest(tokens: np.ndarray) -> bytes | None:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``wanted`` (``doc_id``, ``digest``, ``root``, ``bundle``) with the ``tokens`` of its documents, without the ids."""

    def read(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                tokens = list(shingle_sets(part.column("text"), size))
                # Rows of another text may share the id.
                right = [i for i, (d, t) in enumerate(zip(part.column("digest").to_pylist(), tokens)) if d == _digest(t)]
                rows = pa.array(right, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(rows) for c in ("digest", "root", "bundle")),
                     pa.array([tokens[i].view(np.int64) for i in right], pa.list_(pa.int64()))], names=["digest", "root", "bundle", "tokens"])

    same = docs["doc_id"].eqNullSafe(F.col("_wanted"))
    chosen = docs.select("doc_id", "text").join(
        bounded_broadcast(wanted.withColumnRenamed("doc_id", "_wanted"), 1_000_000), same)
    return chosen.select("text", "digest", "root", "bundle").mapInArrow(
        read, "digest binary, root binary, bundle long, tokens array<long>")


def links_in_block(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect what similar pairs connect: within ``left``, or between ``left`` and ``right``.

    Positions in ``right`` go on after those in ``left``. Shared tokens of all pairs are counted by matrix
    products, a few hundred tokens at a time."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    who = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    who, token = who[count[token] > 1], token[count[token] > 1]
    order = np.argsort(token, kind="stable")
    who, token = who[order], token[order]
    token = np.cumsum(np.concatenate([[0], token[1:] != token[:-1]])) if len(token) else token
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, 512):
        a, b = np.searchsorted(token, [first, first + 512])
        has = np.zeros((len(sets), 512), np.float32)
        has[who[a:b], token[a:b] - first] = 1
        overlap += has @ has.T
    similar = np.empty(overlap.shape, bool)
    for first in range(0, len(sets), 256):  # in stripes, as the exact products take far more room than the counts
        both = overlap[first:first + 256].astype(np.float64)
        similar[first:first + 256] = (100 + percent) * both >= percent * (sizes[first:first + 256, None] + sizes)
    del overlap
    if right is not None:
        similar[:len(left), :len(left)] = similar[len(left):, len(left):] = False
    np.fill_diagonal(similar, False)
    links, seen = [], np.zeros(len(sets), bool)
    for start in range(len(sets)):
        if seen[start]:
            continue
        seen[start], waiting = True, [start]
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(similar[at] & ~seen)
            seen[new] = True
            waiting.extend(new.tolist())
            links.extend((at, int(k)) for k in new)
    return links


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of distinct ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100; a shorter text is one shingle. ``component_id`` is the smallest id that links
    reach. Texts without words, null or empty, link with nothing. Equal sets are joined by their digest
    and compared once, so repeated rows cost nothing more. A row without an id can link others, and
    has their component's id. Other columns are ignored."""
    equip_workers(docs.sparkSession)
    signed = signatures(docs, shingle_words, percent)
    copies = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.count("*").alias("n"), F.min("row").alias("first_row"), F.min("doc_id").alias("least_id")).where("n > 1"), "copies")
    few = bounded_broadcast(copies.select("digest", "first_row"), 1_000_000)
    sets = signed.where("digest is not null").join(few, "digest", "left").where("first_row is null or first_row = row")

    # One narrow shuffle brings equal tokens together; only tokens of two sets and more go on.
    tokens = sets.select("row", F.explode("prefix").alias("token")).repartition("token")
    shared = tokens.groupBy("token").agg(F.min("row").alias("low"), F.max("row").alias("high")).where("low < high")
    shared = stored(tokens.join(shared.select("token"), "token", "left_semi"), "shared-tokens")
    facts = sets.select("row", "digest", "doc_id", "n_shingles", "asked")
    postings = stored(shared.join(facts, "row"), "postings")
    lists = postings.groupBy("token").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_tokens"))
    postings = stored(postings.join(lists, "token"), "posting-lists")

    short = postings.where(F.col("n_sets") <= LONG_LIST).select("token", "digest", "n_shingles", "asked")
    other = short.select("token", *(F.col(c).alias(f"{c}_b") for c in ("digest", "n_shingles", "asked")))
    alike = ((F.col("digest") < F.col("digest_b")) & (F.col("n_shingles") * 100 >= F.col("n_shingles_b") * percent)
             & (F.col("n_shingles_b") * 100 >= F.col("n_shingles") * percent))
    pairs = short.join(other, "token").where(alike).groupBy("digest", "digest_b").agg(
        F.count("*").alias("shared"), F.min(F.least("asked", "asked_b")).alias("least"))
    pairs = stored(pairs.where("shared >= least").select(F.col("digest").alias("a"), F.col("digest_b").alias("b")), "candidates")

    long = postings.where(F.col("n_sets") > LONG_LIST).select("token", "digest", "n_sets", "n_tokens")
    roots = connected(_links(docs, pairs, long, postings.select("digest", "doc_id", "n_shingles").distinct(), shingle_words, percent))
    least = signed.join(roots, signed["digest"] == roots["node"]).groupBy("root").agg(F.min("doc_id").alias("component"))
    reached = stored(roots.join(least, "root").select(F.col("node").alias("digest"), "component"), "components")
    out = signed.join(bounded_broadcast(copies.select("digest", "least_id"), 1_000_000), "digest", "left")
    out = out.join(bounded_broadcast(reached, 1_000_000), "digest", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "least_id", "doc_id").alias("component_id"))


def _links(docs: DataFrame, pairs: DataFrame, long: DataFrame, facts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among candidate ``pairs`` and among the sets of each ``long`` posting list.

    Groups that candidates connect are compared in one place while they fit a task, so that each set
    travels once. In larger groups the pairs and lists are compared one by one, long lists in blocks."""
    stars = long.join(long.groupBy("token").agg(F.min("digest").alias("a")), "token").select("a", F.col("digest").alias("b"))
    groups = connected(pairs.unionByName(stars)).join(facts.withColumnRenamed("digest", "node"), "node")
    sizes = groups.groupBy("root").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_tokens"))
    fits = (F.col("n_sets") <= BLOCK_SETS) & (F.col("n_tokens") <= BLOCK_TOKENS)
    groups = stored(groups.join(sizes, "root").select(
        F.col("node").alias("digest"), "doc_id", "root", "n_shingles", fits.alias("fits")), "candidate-groups")
    bundles = 1 + (groups.agg(F.sum("n_shingles")).first()[0] or 0) // BUNDLE_TOKENS
    groups = groups.withColumn("bundle", F.pmod(F.xxhash64("root"), F.lit(bundles))).drop("n_shingles")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("root", sort=False):
            digests = group["digest"].to_numpy()
            found.extend((digests[i], digests[k]) for i, k in links_in_block(list(group["tokens"]), None, percent))
        return pd.DataFrame(found, columns=["a", "b"])

    links = _sets(docs, groups.where("fits"), size).groupBy("bundle").applyInPandas(compare, "a binary, b binary")
    large = groups.where("not fits")
    if large.isEmpty():
        return links

    full = stored(_sets(docs, large, size), "sets").select("digest", "tokens")
    a = full.select(F.col("digest").alias("a"), F.col("tokens").alias("tokens_a"))
    b = full.select(F.col("digest").alias("b"), F.col("tokens").alias("tokens_b"))
    compared = pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("both"), (F.size("tokens_a") + F.size("tokens_b")).alias("sum"))
    compared = compared.where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * percent).select("a", "b")
    blocks = _block_links(long.join(large.select("digest"), "digest", "left_semi"), full, percent)
    return links.unionByName(compared).unionByName(blocks)


def _block_links(long: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of long posting lists, which are cut into blocks that fit a task."""
    parts = F.greatest(F.ceil(2 * F.col("n_sets") / BLOCK_SETS), F.ceil(2 * F.col("n_tokens") / BLOCK_TOKENS)).cast("int")
    rows = long.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
    # Each block meets itself and every other one once.
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("token", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "own", "digest")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = frame["low"].iloc[0], frame["high"].iloc[0]
        frame = frame.sort_values("own", kind="stable")
        sets, first = list(frame["tokens"]), int((frame["own"] == low).sum())
        links = links_in_block(sets, None, percent) if low == high else links_in_block(sets[:first], sets[first:], percent)
        digests = frame["digest"].to_numpy()
        return pd.DataFrame({"a": [digests[i] for i, _ in links], "b": [digests[k] for _, k in links]})

    return rows.join(full, "digest").groupBy("token", "low", "high").applyInPandas(compare, "a binary, b binary")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    An id that several rows share goes only if all of its rows do."""
    found = near_duplicate_components(docs, shingle_words, percent)
    gone = found.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone")
    return without_ids(docs, stored(gone, "near-duplicates"))
