"""Documents packed into token sequences of fixed length, as few as possible."""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache, reduce
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored, text_chunks
from gridform.llm.words import Words, words_of
from gridform.session import equip_workers

PIECE_TYPE = "doc_id {id}, piece int, start long, length long, ids array<int>"
#: Token ids that one record batch holds, give or take a piece.
BATCH_IDS = 1_000_000
#: Words end at blanks and line ends.
_BREAKS = np.isin(np.arange(256), [32, 10])
#: Runs of ASCII letters (1) and signs (3), and single digits (2), never join in a token; a word with any other byte (0),
#: an apostrophe or a bracket that may open a special token stays whole.
_KINDS = np.array([0 if b < 33 or b > 126 or b in b"'<" else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)

_ODD = re.compile(r"[^!-~]|['<]")


def split_words(data: np.ndarray, words: Words) -> Words:
    """``words`` cut where the kind of character changes, as far as that is safe; their hashes are left out."""
    kinds = _KINDS[data]
    odd = np.concatenate([[0], np.cumsum(kinds == 0)])
    plain = odd[words.ends] == odd[words.starts]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[plain]] += 1
    inside[words.ends[plain]] -= 1
    cut = np.zeros(len(data), bool)
    cut[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
    cut &= np.cumsum(inside[:-1], dtype=np.int8) > 0
    cut[words.starts] = True
    starts = np.flatnonzero(cut)
    first = np.searchsorted(starts, words.starts)
    ends = np.append(starts[1:], len(data))
    ends[np.append(first[1:], len(starts)) - 1] = words.ends
    return Words(words.hashes[:0], starts, ends, np.append(first, len(starts))[words.bounds])


class WordEncoder:
    """Token ids of texts under a tokenizer that lower-cases and never joins characters across blanks, line ends and
    kinds of characters.

    Texts repeat their words, so ids are kept per word, at most ``kept`` words of them: in arrays sorted by the
    words' 64-bit hashes, which take some 25 bytes a word."""

    def __init__(self, path: str, kept: int = 1_500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.kept = kept
        self.forget()

    def forget(self) -> None:
        self.hashes, self.flat = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.firsts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add ids of new words, given in the order of their hashes."""
        merges, plain = self.tokenizer.model, [not _ODD.search(word) for word in words]
        # Plain pieces are tokens' own units, so the merges alone give their ids, some three times as fast.
        ids = [[token.id for token in merges.tokenize(word.lower())] if alone else [] for word, alone in zip(words, plain)]
        for some in batched([k for k, alone in enumerate(plain) if not alone], 1000):
            found = self.tokenizer.encode([words[k] for k in some], is_pretokenized=True, add_special_tokens=False)
            for k, token in zip(found.word_ids, found.ids):
                ids[some[k]].append(token)
        sizes = np.fromiter(map(len, ids), np.uint32, len(ids))
        new = np.fromiter(chain.from_iterable(ids), "<u4")
        firsts = (len(self.flat) + np.cumsum(sizes, dtype=np.int64) - sizes).astype(np.uint32)
        self.flat = np.concatenate([self.flat, new])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.firsts, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.firsts, firsts), (self.sizes, sizes)))

    def _ids(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        words = words_of(data, bounds, _BREAKS, cut=split_words)
        hashes, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = self._unknown(hashes)
        if len(self.hashes) + new.sum() > self.kept:
            self.forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            starts, ends = words.starts[example[new]].tolist(), words.ends[example[new]].tolist()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts, ends)])
        at = np.searchsorted(self.hashes, hashes)[which]
        sizes = self.sizes[at].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.firsts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        cuts = ends[words.bounds].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def ids(self, texts: pa.Array, limit: int = 500_000):
        """Each text's ids in order, as little-endian unsigned 32-bit numbers; a null is an empty text."""
        for _, data, bounds in text_chunks(texts, limit):
            if len(data) <= 2 * limit:
                yield from self._ids(data, bounds)
                continue
            raw, parts, first = data.tobytes(), [], 0
            while first < len(raw):  # a very long text, cut at blanks
                last = raw.find(b" ", first + limit)
                last = len(raw) if last < 0 else last
                parts += self._ids(data[first:last], np.array([0, last - first]))
                first = last
            yield b"".join(parts)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """One row per document with its ``ids``, closed by ``end_id``; one of more than ``capacity`` ids is cut."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def table(doc_ids: pa.Array, rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        row, piece, start, cuts = zip(*rows)
        lengths = np.array([len(cut) // 4 for cut in cuts], np.int64)
        ids = pa.array(np.frombuffer(b"".join(cuts), "<i4"))
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths),
             pa.ListArray.from_arrays(ends, ids)], names=["doc_id", "piece", "start", "length", "ids"])

    def pieces(batches):
        encoder = _encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows, held = [], 0
                for row, data in enumerate(encoder.ids(part.column("text"))):
                    data += end
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        rows.append((row, k, at // 4, data[at:at + 4 * capacity]))
                        held += len(rows[-1][-1]) // 4
                        if held >= BATCH_IDS:
                            yield table(part.column("doc_id"), rows)
                            rows, held = [], 0
                if rows:
                    yield table(part.column("doc_id"), rows)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_TYPE.format(id=kind))


def bin_share(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> float:
    """A share of sequences that no packing can go below, by dual-feasible functions.

    Such a function maps lengths so that whatever fits into one sequence still sums to at most
    one; the sum over all pieces is then a lower bound. Taken are the plain share of the capacity, the
    functions that count lengths near the capacity as full and short ones as nothing, and the
    functions that round to multiples of 1/k."""
    best = int((lengths * counts).sum()) / capacity
    for least in np.unique(np.minimum(lengths, capacity - lengths)):
        value = np.where(lengths > capacity - least, capacity, np.where(lengths < least, 0, lengths))
        best = max(best, int((value * counts).sum()) / capacity)
    for k in range(1, 21):
        scaled = lengths * (k + 1)
        value = np.where(scaled % capacity == 0, lengths * k, scaled // capacity * capacity)
        best = max(best, int((value * counts).sum()) / (k * capacity))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece: the longest first, each into the fullest
    sequence that still has room for it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r: there is a sequence with room r
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, place, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = place, capacity - room
        by_room[room - length].append(place)
        if room > length:
            open_rooms |= 1 << (room - length)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, per_partition: int = 50_000, max_rounds: int = 20) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces are dealt to partitions of about ``per_partition`` and packed there best fit decreasing.
    A lower bound certifies each partition's count; what the count is above the bound's unrounded share
    is its gap. While the total is above the bound over all pieces, partitions with gaps exchange
    the pieces of their unfilled sequences: these are dealt anew and packed again, until
    that saves no more. Ties are broken by ids; a table without rows stays empty."""
    columns = pieces.columns
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def packed(rows: DataFrame, parts: int, turn: int) -> DataFrame:
        def one(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["doc_id", "piece"])
            lengths = frame["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            room = capacity - np.bincount(bins, lengths).astype(np.int64)
            gap = len(room) - bin_share(*np.unique(lengths, return_counts=True), capacity)
            number = ((turn << 20) + int(key[0])) << 32
            return frame[columns].assign(sequence_id=bins + number, offset=offsets, room=room[bins], gap=gap)

        dealt = rows.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts)).alias("_part"))
        return stored(dealt.groupBy("_part").applyInPandas(
            one, f"{kinds}, sequence_id long, offset long, room long, gap double"), "packed")

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    lengths = pieces.groupBy("length").count().toPandas()  # at most one row per length
    rows = int(lengths["count"].sum())
    bound = math.ceil(bin_share(lengths["length"].to_numpy(), lengths["count"].to_numpy(), capacity)) if rows else 0
    parts = max(1, round(rows / per_partition))
    latest, settled = packed(pieces, parts, 0), []
    total = sequences(latest)
    for turn in range(1, max_rounds):
        if total <= bound:
            break
        unfilled = (F.col("room") > 0) & (F.col("gap") > 0)
        pool = latest.where(unfilled)
        parts = max(1, math.ceil(pool.count() / per_partition))
        again = packed(pool, parts, turn)
        saved = sequences(pool) - sequences(again)
        if saved <= 0:
            break
        settled.append(latest.where(~unfilled))
        latest, total = again, total - saved
    return reduce(DataFrame.unionByName, settled, latest).drop("room", "gap")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise and pack ``docs`` (``doc_id``, ``text``; other columns are ignored).

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, its token ``ids``, ``sequence_id`` and ``offset``. The ids
    of a sequence's pieces, in the order of their offsets, are the training sequence. A null or empty text is the
    end id alone. Repeated rows are packed each."""
    equip_workers(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    pieces = stored(pieces.withColumn("_piece_row", F.monotonically_increasing_id()), "pieces")
    # Only keys and lengths go through the rounds of packing; the ids are moved once, at the end.
    places = pack(pieces.select("doc_id", "piece", "length", "_piece_row"), capacity)
    return pieces.join(places.select("_piece_row", "sequence_id", "offset"), "_piece_row").drop("_piece_row")
