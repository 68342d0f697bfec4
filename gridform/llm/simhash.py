"""Near duplicates by SimHash: fingerprints that differ in a few bits meet at the points of a covering code.

The anchors are the codewords of a perfect code. It has one within three bits of every 23-bit string, and two
such blocks make 16 million anchors. Of two fingerprints two bits apart, some string lies one bit from both; both lie
within one bit more than the covering radius of that string's anchor. So every fingerprint goes to the anchors of all strings
within one bit of it, about ten, and is compared there. Larger corpora take single bits of the rest into the
anchor, too, each at the price of one more copy.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.components import connected
from gridform.llm.tables import stored
from gridform.session import equip_workers
from gridform.sources.tables import bounded_broadcast

SEED = 42
#: Bits of a block, and the generator polynomial of its code (x^11 + x^9 + x^7 + x^6 + x^5 + x + 1).
BLOCK, GENERATOR = 23, 0b101011100011
#: Bits that differ between linked fingerprints, at most.
THRESHOLD = 2
#: Fingerprints at one anchor from which on they meet at the strings next to them instead.
CROWD = 1000
#: Fingerprints that travel together.
BUNDLE = 500_000
#: Bytes of a text that are cut into words at once.
PIECE = 4_000_000
_BYTE_PLACES = 256 * np.arange(8)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: bytes, size: int):
    """XXH64 of every run of ``size`` words, repeats included, in arrays; a text of fewer words is one run.

    Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z."""
    words, at, any_yet = [], 0, False
    while at < len(text) or words:
        end = min(len(text), at + PIECE)
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words += text[at:end].lower().split()
        at = end
        last = at >= len(text)
        if len(words) < size and not last:
            continue
        if not words or any_yet and len(words) < size:
            return
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        run = min(size, len(words))
        hashed = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - run + 1].tolist(), ends[run - 1:].tolist())]
        yield np.array(hashed, np.uint64)
        any_yet = True
        if last:
            return
        words = words[len(words) - run + 1:]


def fingerprint(text: str | None, size: int = 3) -> int:
    """Bit k is set where it is set in over half of the text's shingle hashes; without words, zero."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes((text or "").encode(), size):
        for first in range(0, len(hashes), 1 << 16):
            each = hashes[first:first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACES
            ones += (np.bincount(each.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) for every row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint long")


def syndromes(blocks: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit strings, as polynomials over two elements, by the code's generator."""
    left = blocks.copy()
    for bit in range(BLOCK - 1, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << (bit - 11), 0)
    return left


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each syndrome the only pattern of at most three bits that has it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(BLOCK), n)], np.int64)
    out = np.zeros(1 << 11, np.int64)
    out[syndromes(patterns)] = patterns
    return out


def anchors_near(prints: np.ndarray, extra_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in ``prints`` and the anchors of all strings within one bit of each, without repeats."""
    mask = (1 << BLOCK) - 1
    rest = prints >> np.uint64(2 * BLOCK) & np.uint64((1 << extra_bits) - 1)
    blocks = [(prints >> np.uint64(k * BLOCK) & np.uint64(mask)).astype(np.int64) for k in (0, 1)]
    flips = np.concatenate([[0], 1 << np.arange(BLOCK)])
    nearest = []
    for block in blocks:
        near = block[:, None] ^ flips
        nearest.append(near ^ _errors()[syndromes(near)])
    low, high, rest = nearest[0], nearest[1], rest.astype(np.int64)[:, None]
    changed = rest ^ (1 << np.arange(extra_bits))
    keys = np.concatenate([(rest << 2 * BLOCK) | (high[:, :1] << BLOCK) | low, (rest << 2 * BLOCK) | (high[:, 1:] << BLOCK) | low[:, :1],
                           (changed << 2 * BLOCK) | (high[:, :1] << BLOCK) | low[:, :1]], axis=1)
    keys.sort(axis=1)
    new = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    return np.nonzero(new)[0], keys[new]


def close_pairs(anchors: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints at the same anchor that differ in few enough bits; ``anchors`` are sorted."""
    left, right = [], []
    at = np.arange(len(anchors))
    step = 0
    while len(at):
        step += 1
        at = at[at + step < len(anchors)]
        at = at[anchors[at] == anchors[at + step]]
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= THRESHOLD]
        left.append(close)
        right.append(close + step)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever fingerprints at most two bits apart connect; ``distinct`` has each ``fingerprint`` once."""
    count = distinct.count()
    extra = min(64 - 2 * BLOCK, max(0, (count >> 22).bit_length()))

    def send(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 5000):
                prints = batch.column(0).slice(first, 5000).to_numpy().view(np.uint64)
                row, anchor = anchors_near(prints, extra)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[row].view(np.int64))], names=["anchor", "fingerprint"])

    sent = stored(distinct.select("fingerprint").mapInArrow(send, "anchor long, fingerprint long"), "anchored")
    sizes = sent.groupBy("anchor").count().where("count > 1")
    crowds = stored(sizes.where(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
    shared = sent.join(sizes.where(F.col("count") <= CROWD).select("anchor"), "anchor", "left_semi")
    bundles = 1 + 10 * count // BUNDLE

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("anchor", kind="stable")
        prints = frame["fingerprint"].to_numpy()
        a, b = close_pairs(frame["anchor"].to_numpy(), prints.view(np.uint64))
        return pd.DataFrame({"a": prints[a], "b": prints[b]}).drop_duplicates()

    bundled = shared.withColumn("bundle", F.pmod(F.xxhash64("anchor"), F.lit(bundles)))
    links = bundled.groupBy("bundle").applyInPandas(compare, "a long, b long")

    # Here every string is an anchor: whatever meets at one is at most two bits apart, so nothing is compared.
    dense = sent.join(bounded_broadcast(crowds, 1_000_000), "anchor", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    near = dense.select("fingerprint", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("string"))
    stars = near.groupBy("string").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1").select("string", "a")
    return links.unionByName(near.join(stars, "string").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b")))


def similar_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their fingerprints differ in at most two bits; ``component_id`` is the smallest id that links
    reach. A text without words, null or empty, has the fingerprint zero and links like any other. Equal fingerprints are compared
    once, however many rows have them. A row without an id can link others, and has their component's id.
    Other columns are ignored."""
    equip_workers(docs.sparkSession)
    signed = stored(fingerprints(docs, size), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    # Components need their nodes in random order; this hash maps no two numbers to the same one.
    node = F.xxhash64
    roots = connected(fingerprint_links(distinct).select(node("a").alias("a"), node("b").alias("b")))
    linked = distinct.join(roots, node("fingerprint") == F.col("node"))
    least = linked.groupBy("root").agg(F.min("least_id").alias("component"))
    reached = stored(linked.join(least, "root").select("fingerprint", "component"), "components")
    own = distinct.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("component", "least_id").alias("component_id"))
    out = signed.join(bounded_broadcast(own, 1_000_000), "fingerprint")
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
