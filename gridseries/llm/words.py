"""Hashes of words and of runs of words, computed for whole Arrow columns at once.

A hash is a polynomial in an odd base over 64-bit values, taken as a difference of running
sums and then mixed.  So the hash of any run costs the same, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about so many bytes.  A longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# What each byte stands for in a hash, with and without folding A-Z.
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to n."""
    size = 1 << max(n, SLICE_BYTES).bit_length()
    if size in _powers:
        return _powers[size]
    table = tuple(np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, x, np.uint64))), dtype=np.uint64)
                  for x in (_BASE, _BASE_INVERSE))
    if size <= 4 * SLICE_BYTES:  # tables for very long texts are not kept
        _powers[size] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run ``values[start:end]``; equal runs have equal hashes."""
    power, inverse = _power_table(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of a text column."""

    first_row: int  # of the slice in its column
    data: np.ndarray  # the texts' bytes
    text_bounds: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # words before each text, and their number at the end

    def __len__(self) -> int:
        """Texts in the slice."""
        return len(self.offsets) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and len(data) else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of pieces of the column of about ``SLICE_BYTES``."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(column: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Words (runs without ASCII white space) of a text column, slice by slice."""
    for row, data, offsets in slices(column):
        inner = ~_BLANK[data]
        # A word starts where no other byte of a word, of the same text, comes before.
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], inner[:-1])) if len(data) else inner
        starts = np.flatnonzero(inner & (~before | edge[:-1]))
        after = np.concatenate((inner[1:], [False])) if len(data) else inner
        ends = np.flatnonzero(inner & (~after | edge[1:])) + 1
        hashes = run_hashes((_FOLDED if fold_case else _BYTES)[data], starts, ends)
        yield Words(row, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and how many come before each text.

    A text with fewer words, but at least one, has one run: the whole text.
    """
    counts = np.diff(words.offsets)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(windows)))
    texts = np.repeat(np.arange(len(words)), windows)
    starts = np.arange(offsets[-1]) - offsets[texts] + words.offsets[texts]
    ends = np.minimum(starts + size, words.offsets[texts + 1])
    return run_hashes(words.hashes, starts, ends), offsets
