"""Hashes of words and word windows for whole batches of texts at once.

Texts stay in Arrow's buffers. Window hashes are differences of running sums of
``value * BASE ** position`` modulo 2**64, so the cost does not depend on the
window's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x + np.uint64(seed * BASE % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """One hash for each range ``values[start:end]``; equal ranges have equal hashes."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, n), out=sums[1:])
    inverse = powers(pow(BASE, -1, 2**64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts], seed)


def smallest_within(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each i, the first position of the smallest of ``hashes[i:i + width]``.

    The lowest bits make room for the position, so hashes compare by the others.
    """
    low = np.uint64((1 << max(1, len(hashes)).bit_length()) - 1)
    best, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while span < width:
        step = min(span, width - span)
        best, span = np.minimum(best[:-step], best[step:]), span + step
    return (best & low).astype(np.int64)


@dataclass
class Words:
    """The words of several texts: byte ranges in ``data`` and, for text i, words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(BYTE_VALUES[self.data], self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Positions at which ``size`` words of one text begin."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(left >= size)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, strings or binary, and the offsets between them; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"") if pa.types.is_binary(texts.type) else texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return (data[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space, with A-Z in lower case if asked."""
    data, offsets = buffers(texts)
    data = ASCII_LOWER[data] if lower else data
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.diff(buffers(batch.column(text))[1])
            piece = np.cumsum(sizes) // most
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)
