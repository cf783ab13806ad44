"""Hashes of words and word windows for whole batches of texts, as array operations.

Words are the longest runs of bytes other than space, tab and line ends. Equal
words, and equal runs of words, have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the factor and of its inverse, at least ``size`` of each."""
    if len(_powers[0]) < size:
        size = 1 << size.bit_length()
        for i, base in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def byte_run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end; equal runs have equal hashes."""
    sums = _sums(_BYTE_VALUES[data])
    runs = (sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts]
    return mixed(runs + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; shorter by ``size - 1`` than ``words``."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    sums = _sums(words)
    runs = sums[size:] - sums[:-size]
    return mixed(runs * _power_tables(len(sums))[1][:len(runs)] + np.uint64(size))


@dataclass
class WordBatch:
    """Words of some texts in a row: text ``i`` holds words ``bounds[i]:bounds[i + 1]``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all windows of ``size`` words inside one text, and their hashes."""
        hashes = window_hashes(self.hashes, size)
        fits = np.arange(len(hashes)) + size <= self.text_ends()[:len(hashes)]
        places = np.flatnonzero(fits)
        return places, hashes[places]

    def text_of(self) -> np.ndarray:
        """The text, counted in this batch, of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def text_ends(self) -> np.ndarray:
        """For every word, where the words of its text end."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))


def word_batches(texts: pa.Array, lower: bool = False,
                 chunk_bytes: int = CHUNK_BYTES) -> Iterator[WordBatch]:
    """Hash the words of a string array without nulls, some texts at a time.

    ``lower`` treats A to Z as a to z. A text longer than ``chunk_bytes`` is a
    batch of its own, so memory follows the longest text.
    """
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        ends = offsets[first:last + 1] - offsets[first]
        chunk = data[offsets[first]:offsets[last]]
        if lower:
            chunk = _LOWER[chunk]
        inside = np.concatenate(([False], _WORD_BYTE[chunk], [False]))
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        # A word also ends where its text ends.
        joints = ends[1:-1]
        joints = joints[inside[joints] & inside[joints + 1]]
        begins[joints] = stops[joints] = True
        begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)
        yield WordBatch(first, np.searchsorted(begins, ends), byte_run_hashes(chunk, begins, stops))
        first = last
