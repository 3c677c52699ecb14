"""Vectorised word splitting and hashing over whole Arrow text columns.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
so splitting UTF-8 bytes and splitting characters give the same words.  All
functions work on the concatenated bytes of many texts at once; nothing here
loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
PART_BYTES = 1 << 20

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95


@dataclass
class Words:
    """Word hashes of many texts; text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def places(self) -> np.ndarray:
        """For each word, its position in its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.first[:-1], self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def parts(column: pa.Array | pa.ChunkedArray, size: int = PART_BYTES) -> Iterator[slice]:
    """Cut a string column into row ranges of about ``size`` bytes of text."""
    _, offsets = text_bytes(column)
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield slice(low, high)
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    if count:
        powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(BYTE_BASE, 1)
_INVERSE = _powers(pow(BYTE_BASE, -1, 1 << 64), 1)


def _segment_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSE
    if len(_POWERS) < count:
        _POWERS = _powers(BYTE_BASE, count)
        _INVERSE = _powers(pow(BYTE_BASE, -1, 1 << 64), count)
    return _POWERS, _INVERSE


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never span two texts."""
    inside = IN_WORD[raw]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(raw)]
    before[borders] = False
    starts = np.flatnonzero(inside & ~before)
    after = before
    after[:-1] = inside[1:]
    if len(raw):
        after[-1] = False
    after[borders[borders > 0] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def hash_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Hash every word of every text of a string column.

    ``lower`` folds A-Z to a-z first.  Work is done over about a megabyte at a
    time, cut between words, so memory does not follow the longest text.
    """
    raw, offsets = text_bytes(column)
    starts, ends = word_bounds(raw, offsets)
    first = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        part = raw[low:ends[upto - 1]]
        if lower:
            part = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
        powers, inverse = _segment_powers(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        begin, end = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = (sums[end] - sums[begin]) * inverse[begin]
        done = upto
    return Words(mix(hashes), first)


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The values ``by`` places further on, and zeros past the end."""
    moved = np.zeros_like(values)
    if by < len(values):
        moved[:len(values) - by] = values[by:]
    return moved


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, over all positions.

    Positions whose window reaches past the end of their text hold values that
    the caller masks with ``whole_windows``.  Runs are doubled, so the cost
    grows with the logarithm of the width.
    """
    total = np.zeros_like(hashes)
    run, span, done = hashes, 1, 0
    while True:
        if width & span:
            total += _ahead(run, done) * np.uint64(pow(WORD_BASE, done, 1 << 64))
            done += span
        if done == width:
            return mix(total)
        run = run + _ahead(run, span) * np.uint64(pow(WORD_BASE, span, 1 << 64))
        span *= 2


def whole_windows(words: Words, width: int) -> np.ndarray:
    """Mask of the positions whose window of ``width`` words lies in one text."""
    return np.arange(len(words.hashes)) + width <= np.repeat(words.first[1:], words.counts)
