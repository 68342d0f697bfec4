"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z. All words of a
run of texts are found and hashed by array operations on its bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word, in text order
    starts: np.ndarray  # byte offsets of the words
    ends: np.ndarray
    bounds: np.ndarray  # words of text i: bounds[i] up to bounds[i + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(_LOWER.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(_INVERSE)


def words_of(data: np.ndarray, bounds: np.ndarray, space: np.ndarray = _SPACE, values: np.ndarray = _VALUES,
             cut: Callable[[np.ndarray, Words], Words] | None = None) -> Words:
    """The words of texts that lie one after another in ``data``, cut at ``bounds``.

    ``space`` marks the bytes between words, ``values`` gives each byte's number for the hashes. ``cut`` may cut
    words further before they are hashed."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    words = Words(starts.astype(np.uint64), starts, ends, np.searchsorted(starts, bounds))
    starts, ends, bounds = (cut(data, words) if cut and len(starts) else words)[1:]
    up, down = _powers(1 << max(19, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, bounds)


def shingles_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words of one text; a shorter text
    counts as one shingle, one without words has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(mixed(out + np.uint64(size)))
