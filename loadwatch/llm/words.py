"""Words of whole texts as numpy arrays, for use inside Arrow tasks.

Text is handled as UTF-8 bytes.  A word is a longest run of bytes other than
ASCII white space; A-Z count as lower case.  Each word also has a 64-bit key,
so tables of words can be counted, joined and looked up as numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
"""Text handled at once; a longer single text is still taken whole."""

LETTERS = 7
"""Letters that :func:`letters` packs into one number."""

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of a number modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    keys = keys ^ (keys >> np.uint64(31))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def span_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of the sequence ``values[start:end]`` of each span; equal
    sequences have equal keys wherever they stand."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _POWERS.upto(len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _INVERSES.upto(len(values) + 1)[starts])


@dataclass
class Words:
    """Words of several texts in order.  ``start`` and ``end`` are byte
    positions in ``data`` (lower-cased) and ``raw``; ``doc`` is the row of the
    text, whose bytes begin at ``offsets[doc]``."""

    raw: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray

    def keys(self) -> np.ndarray:
        return span_keys(self.data, self.start, self.end)

    def bare_keys(self) -> np.ndarray:
        """Keys of the words without ASCII punctuation at their ends."""
        known = _LETTER[self.data]
        letters = np.append(np.flatnonzero(known), len(self.data))
        before = np.concatenate([[0], np.cumsum(known)])
        low, high = before[self.start], before[self.end]
        some = high > low
        start = np.where(some, letters[low], self.start)
        return span_keys(self.data, start, np.where(some, letters[high - 1] + 1, start))

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.doc, minlength=len(self.offsets) - 1)


def split(texts: pa.Array) -> Words:
    """The words of a string column; null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(texts.buffers()[2], np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
    offsets = offsets - low
    inside = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(raw, _LOWER[raw], offsets, start, end, doc)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts stay below ``limit`` bytes, one row at least."""
    sizes = batch.column(column).cast(pa.large_string()).fill_null("")
    if len(sizes) == 0:
        return
    ends = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, sizes.offset * 8)
    row = 0
    while row < len(sizes):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter of each word, with one closing blank: the last seven
    letters up to it (packed in a number, the letter itself lowest), how many
    letters of the word it can see, itself and the opening blank included,
    and the word."""
    size = end - start + 1
    word = np.repeat(np.arange(len(start), dtype=np.int32), size)
    place = np.arange(len(word), dtype=np.int32) - (np.cumsum(size) - size).astype(np.int32)[word]
    at = start.astype(np.int32)[word] + place
    closing = place == (size - 1).astype(np.int32)[word]
    letter = np.where(closing, 32, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else 32).astype(np.uint64)
    packed = letter.copy()
    for back in range(1, LETTERS):
        before = np.full(len(letter), 32, np.uint64)
        before[back:] = letter[:-back]
        before[place == back - 1] = 32
        packed |= np.where(place >= back - 1, before, np.uint64(0)) << np.uint64(8 * back)
    return packed, np.minimum(place + 2, LETTERS).astype(np.int8), word
