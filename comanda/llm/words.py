"""Words, lines and their hashes over the bytes of a whole Arrow text column.

A word is a run of bytes other than space and tab..carriage return. Those separators are ASCII, so
scanning UTF-8 bytes finds the same words as scanning characters. Hashes are 64-bit, equal for equal
byte sequences on every machine, and never depend on where in the column the bytes stand."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comanda.llm.kept import let_go

SEPARATOR = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NEW_LINE = 10
SLICE_BYTES = 4 << 20
STRETCH = 1 << 18
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base``, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span, from prefix sums; starts must ascend.

    ``values`` are bytes or 64-bit hashes. Spans are taken a stretch of values at a time, so that memory
    does not grow with the text."""
    out = np.zeros(len(start), np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(values) + STRETCH, STRETCH)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        low = int(start[a])
        some = values[low:int(end[a:b].max())]
        some = _BYTE[some] if some.dtype == np.uint8 else some
        total = np.zeros(len(some) + 1, np.uint64)
        np.cumsum(some * _power(_BASE, len(some)), out=total[1:])
        first, last = start[a:b] - low, end[a:b] - low
        out[a:b] = mix((total[last] - total[first]) * _power(_INVERSE, len(some) + 1)[first]
                       + (last - first).astype(np.uint64))
    return out


@dataclass
class Text:
    """The bytes of some rows' texts; row i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Text:
        """Null counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string())
        if column.null_count:
            column = pc.fill_null(column, "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """The sum of one number per byte over each row."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def lower_ascii(self) -> Text:
        """A-Z as a-z; all else unchanged."""
        upper = (self.data >= 65) & (self.data <= 90)
        return Text(self.data + (upper * np.uint8(32)).astype(np.uint8), self.offsets)

    def words(self, separator: np.ndarray = SEPARATOR) -> Words:
        """Runs of bytes that ``separator`` does not mark."""
        inside = ~separator[self.data]
        filled = self.offsets[:-1] < self.offsets[1:]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        start = np.flatnonzero(inside & ~before)
        return Words(self, start, np.flatnonzero(inside & ~after) + 1,
                     np.searchsorted(start, self.offsets))


@dataclass
class Words:
    """Word j is text.data[start[j]:end[j]]; row i has words first[i]..first[i + 1] - 1."""

    text: Text
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.text)), self.counts())

    def hashes(self) -> np.ndarray:
        return span_hashes(self.text.data, self.start, self.end)

    def joined(self) -> Words:
        """The same words with exactly one space after each."""
        inside = ~SEPARATOR[self.text.data]
        size = self.end - self.start
        end = np.cumsum(size + 1)
        data = np.full(int(end[-1]) if len(end) else 0, 32, np.uint8)
        spot = np.ones(len(data), bool)
        spot[end - 1] = False
        data[spot] = self.text.data[inside]
        offsets = np.concatenate([[0], end])[self.first]
        return Words(Text(data, offsets), end - 1 - size, end - 1, self.first)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """The first word of every window of ``width`` consecutive words of one row."""
    n = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return np.flatnonzero(left >= width)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    return among(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))


def among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each key is one of the ``ordered`` values."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Whether each of n words lies in a window that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, starts + width, 1)
    return np.cumsum(steps[:-1]) > 0


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``most`` bytes of text, to bound memory."""
    let_go()
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
