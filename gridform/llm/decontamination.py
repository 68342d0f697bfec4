"""Benchmark passages in documents, found by one Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.session import equip_workers

_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SCAN_TYPE = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


def normalised_words(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_KEPT).split()


def _joined(words: list[bytes]) -> str:
    """Words between single blanks, one character per byte, so that a window matches whole words only."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Holds every run of ``window`` words of the items; a shorter item is one run."""
    owners: dict[str, set[str]] = defaultdict(set)
    sizes: dict[str, int] = {}
    for item, text in items:
        words = normalised_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            run = _joined(words[i:i + size])
            owners[run].add(item)
            sizes[run] = size
    automaton = ahocorasick.Automaton()
    for run, names in owners.items():
        automaton.add_word(run, (sizes[run], tuple(names)))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    """Words hit by any run, as counts and as spans of characters of the original text."""
    words = normalised_words(text)
    found = {"n_words": len(words), "n_hit": 0, "spans": [], "items": []}
    if not words or not len(automaton):
        return found
    line = _joined(words)
    matches = list(automaton.iter(line))
    if not matches:
        return found
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(blanks, [end for end, _ in matches])  # word after the last one hit
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - [size for _, (size, _) in matches], 1)
    np.add.at(change, last, -1)
    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
    raw = text.encode("utf-8", "replace")
    inside = np.concatenate([[32], np.frombuffer(raw.translate(_KEPT), np.uint8), [32]]) != 32
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    found["n_hit"] = int(hit.sum())
    found["spans"] = [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in edges]
    found["items"] = sorted({name for _, (_, names) in matches for name in names})
    return found


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, column: str, window: int = 13, text_column: str = "text",
                   item_column: str = "item_id", max_benchmark_chars: int = 4_000_000) -> DataFrame:
    """Add ``column``: the words of each document inside any run of ``window`` words of a benchmark text.

    The struct holds ``n_words``, ``n_hit``, ``spans`` (characters of the original text) and ``items``, the
    sorted ids of the items found. Case, punctuation and white space do not matter. A null text has no
    words; an item without words matches nothing; an item without an id is reported as "".
    Rows and other columns stay as they are.

    The benchmark is held by every worker as one automaton, so its size is checked first: a
    larger one is an error, and can be scanned part by part with one call each."""
    equip_workers(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_benchmark_chars:
        raise ValueError(f"the benchmark has {size} characters; scan it in parts of {max_benchmark_chars}")
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    @F.arrow_udf(SCAN_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton_of(shared, window)
        return pa.array([scan_text(text or "", automaton) for text in texts.to_pylist()], _ARROW)

    return docs.withColumn(column, scan.asNondeterministic()(F.col(text_column)))


@lru_cache(maxsize=1)
def _automaton_of(shared, window: int) -> ahocorasick.Automaton:
    return build_automaton(shared.value, window)
