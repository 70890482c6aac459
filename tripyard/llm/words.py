"""Words and word sequences of whole Arrow batches as numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Words are never turned into
Python objects: their 64-bit hashes are computed from the UTF-8 bytes of
the batch, and sequences of words are hashed from the word hashes. Equal
words and sequences have equal hashes in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text handled at a time; bounds memory and keeps the arrays in cache.
SLICE_BYTES = 1 << 20
HASH_BLOCK = 1 << 18

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[SEPARATORS] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_UP = _powers(_BASE, HASH_BLOCK)
_DOWN = _powers(_BASE_INVERSE, HASH_BLOCK)


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` covers bytes ``starts[i]`` to
    ``ends[i]`` of ``data``; text ``r`` owns words ``first[r]`` to
    ``first[r + 1]`` and bytes ``offsets[r]`` to ``offsets[r + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def sequence_starts(self, length: int) -> np.ndarray:
        """Whether ``length`` consecutive words of one text start at each word."""
        left = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))
        return left >= length


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and each text's offsets; null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers for
    later tasks, and each would go on holding the most it ever used."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one longer text. Memory that
    they took is released after the last, unless all of them fit in one."""
    _, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(end, len(texts))
        row = end
    if offsets[-1] > size:
        release_memory()


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes that begins at ``starts`` and runs to the
    next start; bytes whose entry in ``values`` is 0 at its end count for nothing."""
    out = np.zeros(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(starts, begin + HASH_BLOCK, side="right")) - 1)
        stop = len(data) if upto >= len(starts) else starts[upto]
        own, size = starts[done:upto] - begin, stop - begin
        up, down = (_UP, _DOWN) if size <= HASH_BLOCK else (_powers(_BASE, size), _powers(_BASE_INVERSE, size))
        terms = values[data[begin:stop]]
        terms *= up[:size]
        out[done:upto] = np.add.reduceat(terms, own) * down[own]
        done = upto
    return mix(out)


def words_of(texts: pa.Array, lower: bool = False, separators: np.ndarray = SEPARATORS) -> Words:
    """All words of ``texts``; ``lower`` hashes A-Z as a-z. ``separators``
    flags the bytes between words."""
    data, offsets = text_buffer(texts)
    gap = separators[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    before = np.ones(len(data), dtype=bool)
    before[1:] = gap[:-1]
    before[edges] = True
    after = np.ones(len(data), dtype=bool)
    after[:-1] = gap[1:]
    after[edges[1:] - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    if separators is not SEPARATORS:
        values = np.where(separators, np.uint64(0), values)
    hashes = span_hashes(data, starts, values)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words starting at each word; the
    last ``length`` - 1 places, where none fits, are 0."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    n = len(hashes) - length + 1
    if n <= 0:
        return out
    if length <= 8:
        total = np.zeros(n, dtype=np.uint64)
        for i in range(length):
            total = total * _BASE + hashes[i : i + n]
    else:
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes)), out=sums[1:])
        total = (sums[length:] - sums[:n]) * _powers(_BASE_INVERSE, n)
    out[:n] = mix(total)
    return out


def list_column(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """A list array whose row ``r`` holds the next ``sizes[r]`` values."""
    bounds = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, kind))
