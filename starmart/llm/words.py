"""Word and shingle hashes straight from Arrow string buffers.

Python strings are never built: a word's 64-bit hash is the difference of two
running polynomial sums over the text's bytes, so a batch costs a few numpy
passes whatever its number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def polynomial(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice values[start:end], equal for equal slices anywhere."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(_BASE, n), dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])


@dataclass
class Words:
    """Words of some texts: hash, byte range, and first word of each text (one more at the end)."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.texts)


def text_chunks(
    column: pa.Array, target: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows [first, last) with their joined bytes and text bounds, about ``target`` bytes at a time."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1)
        yield first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> Words:
    """Words are runs of bytes other than space, tab and line breaks; A-Z can count as a-z."""
    n = len(data)
    solid = _SOLID[data]
    opens = np.zeros(n + 1, bool)
    opens[bounds] = True
    gap = np.ones(n + 1, bool)
    gap[1:] = ~solid
    starts = np.flatnonzero(solid & (gap[:n] | opens[:n]))
    gap[:n] = ~solid
    gap[n] = True
    ends = np.flatnonzero(solid & (gap[1:] | opens[1:])) + 1
    hashes = polynomial((_BYTES[_LOWER] if fold_case else _BYTES)[data], starts, ends)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. count-1 for each count, joined."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and each text's number of them.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    have = words.counts
    counts = np.where(have > 0, np.maximum(have - size + 1, 1), 0)
    starts = np.repeat(words.texts[:-1], counts) + ragged(counts)
    ends = starts + np.repeat(np.minimum(have, size), counts)
    return polynomial(words.hashes, starts, ends), counts
