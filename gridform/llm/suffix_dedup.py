"""Long byte strings that occur more than once in a corpus, removed wherever they occur.

Every string of the minimum length holds an anchor: the least hashed 64-byte piece in it. Equal strings have
equal anchors, so only strings around anchors that occur twice can repeat. Their surroundings are brought
together by anchor, and a Burrows-Wheeler transform of each bundle tells which strings repeat. Where an anchor has
too many surroundings for a bundle, hashes of the strings themselves are counted.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored, text_chunks, text_or_empty
from gridform.llm.words import _powers, mixed
from gridform.session import equip_workers
from gridform.sources.tables import bounded_broadcast

ANCHOR = 64
#: Bytes that one transform covers, on average; below two million, ranks and places fit one 64-bit number.
BUNDLE = 1_500_000
#: Bytes of one anchor's surroundings from which on their strings are counted by hash instead.
CROWD = 1_000_000
#: Neighbouring strings that are first counted together, by the bytes that all of them hold.
STEP = 16
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    up, down = _powers(1 << max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=sums[1:])
    pieces = len(data) - ANCHOR + 1
    return mixed((sums[ANCHOR:] - sums[:pieces]) * down[:pieces])


def anchors_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of a text's strings of ``length`` bytes, with the first and last start of
    the strings that share one."""
    starts = len(data) - length + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    hashes = _piece_hashes(data)
    pieces = len(hashes)
    # The least hash in every window: of a block's rest and the next block's beginning.
    width = length - ANCHOR + 1
    place = np.uint64(max(1, pieces.bit_length()))
    keys = (hashes >> place << place) | np.arange(pieces, dtype=np.uint64)
    blocks = np.full(-(-pieces // width) * width, np.iinfo(np.uint64).max)
    blocks[:pieces] = keys
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(after[:starts], before[width - 1:width - 1 + starts])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    at = (least[first] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    return hashes[at].view(np.int64), first, np.append(first[1:], starts) - 1


def _sorted(keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """``keys`` (0 to ``most``) in order, and the place of each before; equal keys keep their order."""
    bits = len(keys).bit_length()
    if most.bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    both = np.sort(keys << bits | np.arange(len(keys)))  # many times as fast as sorting places by keys
    return both >> bits, both & ((1 << bits) - 1)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Marks every start in ``text`` (numbers below 511; 0 ends each part) whose next ``length`` symbols occur elsewhere, too.

    Suffixes are sorted by more than ``length`` symbols. Intervals of suffixes with a common beginning are then
    extended to the left, breadth first: in round k all borders between neighbours that share exactly k
    symbols come up. After ``length`` rounds the neighbours without a border share at least that many."""
    n = len(text)
    covered = 4
    padded = np.concatenate([text, np.zeros(covered, text.dtype)]).astype(np.int64)
    key, most = np.zeros(n, np.int64), 512 ** covered
    for k in range(covered):
        key = key * 512 + padded[k:n + k]
    while True:
        sorted_key, order = _sorted(key, most)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], sorted_key[1:] != sorted_key[:-1]]))
        if covered >= length:
            break
        key, most = rank * (n + 1) + np.concatenate([rank[covered:], np.zeros(min(covered, n), np.int64)]), (n + 1) ** 2
        covered *= 2
    before = text[order - 1].astype(np.int64)  # the transform
    _, by_symbol = _sorted(before, 512)
    moved = np.empty(n, np.int64)
    moved[by_symbol] = np.arange(n)

    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        if not len(low):
            break
        sizes = high - low
        which = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]
        group = which * 512 + before[at]
        group, turn = _sorted(group, 512 * len(low))
        at = at[turn]
        edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        next_low, next_high = moved[at[edge[:-1]]], moved[at[edge[1:] - 1]] + 1
        # Both borders of a new interval count: either may be the one not seen before.
        new = ~border[next_low] | ~border[next_high]
        new &= before[at[edge[:-1]]] > 0
        border[next_low] = border[next_high] = True
        low, high = next_low[new], next_high[new]
    found = np.zeros(n, bool)
    found[order] = ~border[:-1] | ~border[1:]
    return found


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def anchor_places(parts: list[bytes], anchors: np.ndarray, length: int) -> list[int]:
    """Where each part holds the anchor of its strings."""
    sizes = np.array([len(p) for p in parts])
    firsts = np.cumsum(sizes) - sizes
    hashes = _piece_hashes(np.frombuffer(b"".join(parts), np.uint8)).view(np.int64)
    hits = np.flatnonzero(hashes == np.repeat(anchors, sizes)[:len(hashes)])
    return (hits[np.searchsorted(hits, firsts + sizes - length)] - firsts).tolist()


def may_repeat(parts: list[bytes], anchors: np.ndarray, length: int, cuts: int = 8) -> np.ndarray:
    """Marks all parts that hold a string of another part with the same anchor, and few others.

    Such strings agree in all bytes around the anchor. Wherever the anchor lies in them, one of ``cuts`` shorter pieces
    around it, which overlap, lies inside as well, so some piece must occur twice."""
    around = length - ANCHOR
    edges = [around * k // cuts for k in range(cuts + 1)]
    pieces = []
    for part, anchor, at in zip(parts, anchors.tolist(), anchor_places(parts, anchors, length)):
        bounds = [(at - before, at + length - after) for before, after in zip(edges, edges[1:])]
        pieces.append([(anchor, k, part[a:b]) for k, (a, b) in enumerate(bounds) if a >= 0 and b <= len(part)])
    seen = Counter(chain.from_iterable(pieces))
    return np.array([any(seen[p] > 1 for p in own) for own in pieces], bool)


def repeated_in_parts(parts: list[bytes], counts: np.ndarray, length: int, anchors: np.ndarray) -> list[list[tuple[int, int]]]:
    """Per part, runs (first, end) of the starts whose ``length`` bytes occur elsewhere; a part with a count over 1 wholly."""
    chosen = may_repeat(parts, anchors, length)
    text = np.concatenate([np.zeros(1, np.int16), *[
        np.append(np.frombuffer(p, np.uint8).astype(np.int16) + 1, np.int16(0)) for p, may in zip(parts, chosen) if may]])
    found, at, out = repeated_starts(text, length), 1, []
    for part, count, may in zip(parts, counts, chosen):
        starts = len(part) - length + 1
        out.append([(0, starts)] if count > 1 else [(int(a), int(b)) for a, b in zip(*_runs(found[at:at + starts]))] if may else [])
        at += (len(part) + 1) * bool(may)
    return out


def shared_bytes(part: bytes, anchor: int, runs: list[tuple[int, int]], length: int, step: int) -> list[tuple[int, int, bytes]]:
    """``runs`` (first, end) of starts in ``part`` cut into runs of at most ``step``, each with a hash of the bytes that its strings share.

    The cuts lie at fixed distances from the anchor, so equal strings fall into runs with equal hashes."""
    last = len(part) - length
    hashes = _piece_hashes(np.frombuffer(part, np.uint8)).view(np.int64)
    at = last + int(np.argmax(hashes[last:] == anchor))
    out = []
    for first, end in runs:
        for k in range((at - end + 1) // step, (at - first) // step + 1):
            low, high = at - (k + 1) * step + 1, at - k * step
            shared = hashlib.blake2b(part[high:low + length], digest_size=16).digest()
            out.append((max(low, first), min(high + 1, end), shared))
    return out


def counted_strings(parts: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``mark`` and ``runs`` of the starts in ``parts`` whose strings occur in another part of the same anchor, too.

    Nothing is gathered by anchor, so one may have any number of parts."""
    found = None
    for step in (STEP, 1):
        def split(batches, step=step):
            for batch in batches:
                for first in range(0, batch.num_rows, 1000):
                    rows = []
                    for p in batch.slice(first, 1000).to_pylist():
                        runs = [(0, len(p["part"]) - length + 1)] if p["runs"] is None else [(r["a"], r["b"]) for r in p["runs"]]
                        rows += [(p["anchor"], p["mark"], *run) for run in shared_bytes(p["part"], p["anchor"], runs, length, step)]
                    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=["anchor", "mark", "a", "b", "shared"])

        runs = F.lit(None).cast("array<struct<a:long,b:long>>").alias("runs")
        chosen = parts.select("*", runs) if found is None else parts.join(found, ["anchor", "mark"])
        strings = stored(chosen.select("anchor", "mark", "part", "runs").mapInArrow(
            split, "anchor long, mark binary, a long, b long, shared binary"), "strings")
        twice = strings.groupBy("anchor", "shared").count().where("count > 1").select("anchor", "shared")
        found = strings.join(twice, ["anchor", "shared"], "left_semi").groupBy("anchor", "mark").agg(
            F.collect_list(F.struct("a", "b")).alias("runs"))
    return found


def text_digest() -> Column:
    """Tells texts apart where ids do not: rows may share an id or have none."""
    return F.unhex(F.sha2(text_or_empty().cast("binary"), 256))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``spans`` (``start``, ``end`` in bytes, apart and in
    order) and the text's ``digest``.

    The spans cover every byte of a ``length``-byte string that also starts elsewhere, in another row or the
    same one; matches never run across rows. A null text is empty. Repeated rows are copies of each other."""
    equip_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches):
        for batch in batches:
            rows = []
            for _, data, bounds in text_chunks(batch.column("text"), 2_000_000):
                for a, b in zip(bounds, bounds[1:]):
                    found = anchors_of(data[a:b], length)
                    rows.append((int(b - a), *found))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), *[pa.list_(pa.int64())] * 3)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["doc_id", "digest", "n_bytes", "anchors", "firsts", "lasts"])

    docs = docs.select("doc_id", "text", text_digest().alias("digest"))
    texts = docs.mapInArrow(
        find, f"doc_id {kind}, digest binary, n_bytes long, anchors array<long>, firsts array<long>, lasts array<long>")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "anchors")
    copies = stored(texts.groupBy("digest").agg(F.count("*").alias("n"), F.min("row").alias("kept_row")).where("n > 1"), "copies")
    once = texts.join(bounded_broadcast(copies, 1_000_000), "digest", "left").where("kept_row is null or kept_row = row")

    places = once.select("row", F.explode(F.arrays_zip("anchors", "firsts", "lasts")).alias("p"))
    places = places.select("row", F.col("p.anchors").alias("anchor"), F.col("p.firsts").alias("first"), F.col("p.lasts").alias("last"))
    # An anchor of very many places is one row per task here, and Spark splits its rows in the join after.
    lowest, highest = F.min(F.struct("row", "first", "last")), F.max(F.struct("row", "first", "last"))
    twice = places.groupBy("anchor").agg(lowest.alias("low"), highest.alias("high")).where("low <> high").select("anchor")
    twice = stored(places.join(twice, "anchor", "left_semi"), "repeated-anchors")
    wanted = twice.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("places"))
    wanted = wanted.join(once.select("row", F.col("doc_id").alias("_wanted"), F.col("digest").alias("_digest")), "row")

    def cut(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch.column("text")[i].as_py() or "").encode()
                rows = [(p["anchor"], p["first"], text[p["first"]:p["last"] + length]) for p in batch.column("places")[i].as_py()]
                anchor, first, part = zip(*rows)
                marks = [hashlib.blake2b(p, digest_size=16).digest() for p in part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array([batch.column("row")[i].as_py()] * len(rows), pa.int64()),
                     pa.array(first, pa.int64()), pa.array(marks, pa.binary()), pa.array(part, pa.binary())],
                    names=["anchor", "row", "first", "mark", "part"])

    chosen = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")) & (F.col("digest") == F.col("_digest")))
    parts = stored(chosen.select("text", "row", "places").mapInArrow(
        cut, "anchor long, row long, first long, mark binary, part binary"), "parts")
    # Equal surroundings are copies of each other; one of them stands for all.
    marks = parts.groupBy("anchor", "mark").agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("one"))
    alone = marks.groupBy("anchor").agg(F.count("*").alias("marks"), F.max("n").alias("most")).where("marks > 1")
    size = parts.agg(F.sum(F.octet_length("part"))).first()[0] or 0
    crowded = F.col("marks") * 2 * length > CROWD

    def surroundings(anchors: DataFrame) -> DataFrame:
        chosen = marks.join(anchors.select("anchor"), "anchor").select("anchor", "mark", "n", "one.*")
        return chosen.join(parts, ["anchor", "mark", "row", "first"]).select("anchor", "mark", "n", "part")

    bundled = surroundings(alone.where(~crowded)).withColumn("bundle", F.pmod(F.xxhash64("anchor"), F.lit(1 + size // BUNDLE)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        runs = repeated_in_parts(list(frame["part"]), frame["n"].to_numpy(), length, frame["anchor"].to_numpy())
        return pd.DataFrame({"anchor": frame["anchor"], "mark": frame["mark"], "runs": [[{"a": a, "b": b} for a, b in r] for r in runs]})

    runs_type = "array<struct<a:long,b:long>>"
    found = bundled.groupBy("bundle").applyInPandas(compare, f"anchor long, mark binary, runs {runs_type}")
    # Surroundings that occur twice repeat wholly.
    equal = marks.join(alone.where(~crowded).select("anchor"), "anchor", "left_anti").where("n > 1").select(
        "anchor", "mark", F.lit(None).cast(runs_type).alias("runs"))
    found = found.where(F.size("runs") > 0).unionByName(equal)
    crowds = stored(alone.where(crowded), "crowded-anchors")
    if not crowds.isEmpty():
        strings = counted_strings(stored(surroundings(crowds), "crowded-parts"), length)
        found = found.unionByName(strings.join(equal.select("anchor", "mark"), ["anchor", "mark"], "left_anti"))
    found = stored(found, "repeated")
    own = parts.select("anchor", "mark", "row", "first", (F.octet_length("part") - length + 1).cast("long").alias("starts"))
    runs = own.join(found, ["anchor", "mark"]).select("row", "first", F.explode(F.coalesce(
        "runs", F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("starts").alias("b"))))).alias("r"))
    spans = runs.groupBy("row").agg(F.collect_list(F.struct(
        (F.col("first") + F.col("r.a")).alias("start"), (F.col("first") + F.col("r.b") - 1 + length).alias("end"))).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    out = texts.select("row", "doc_id", "n_bytes", "digest").join(bounded_broadcast(copies.select("digest", "n"), 1_000_000), "digest", "left")
    out = out.join(spans, "row", "left")
    spans = F.when(F.col("n").isNotNull() & (F.col("n_bytes") >= length), whole).otherwise(F.col("spans"))
    return out.select("doc_id", "n_bytes", "digest", spans.alias("spans"))


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of every text once strings of ``length`` bytes that occur twice are gone.

    Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` and ``kept``, the bytes
    that stay, as cuts may fall inside a character."""
    spans = stored(repeated_spans(docs, length), "spans")
    some = spans.where("spans is not null").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "spans").dropDuplicates(["_id", "_digest"])
    kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
            data, kept, at, runs = (text or "").encode(), [], 0, 0
            for cut in sorted(cuts or [], key=lambda c: c["start"]):
                if cut["start"] > at or not runs:
                    kept.append(data[at:cut["start"]])
                    runs += 1
                at = max(at, cut["end"])
            kept = b"".join([*kept, data[at:]])
            out.append({"n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
        return pa.array(out, kind)

    joined = docs.select("doc_id", "text", text_digest().alias("digest")).join(
        some, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    done = joined.withColumn("_out", remove.asNondeterministic()("text", "spans"))
    return done.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "_out.n_removed", "_out.n_spans",
                       F.sha2(F.col("_out.kept"), 256).alias("kept_sha256"), "_out.kept")
