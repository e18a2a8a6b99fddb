"""Periodic runs: stretches of a text in which one passage follows itself at least three times.

Block convolution: at every dyadic scale the text is cut into blocks, and an exact integer transform of
squared differences shows at which distances a block occurs again in the words that follow it. A run holds
a whole block of its scale and the repetition one period later, so these distances are all the periods
there can be; each is then extended to the whole stretch that keeps it."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.words import Text, Words, by_size, mix
from comanda.session import prepare

#: Words in a run at least, and times that its period fits in it at least.
SHORTEST, TIMES = 24, 3
#: The smallest block. Runs with shorter periods hold one too, as they have SHORTEST words.
BLOCK = 8
#: Arithmetic is modulo this prime, 15 * 2^27 + 1, in which ROOT generates all non-zero numbers.
PRIME, ROOT = 2013265921, 31
#: Numbers transformed at once, to bound memory.
AT_ONCE = 1 << 20
SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; its length is a power of two."""
    m, size = rows.shape
    prime = np.uint64(PRIME)
    rows, n, step = rows.reshape(m, size, 1), size, 1
    while n > 1:
        root = pow(ROOT, (PRIME - 1) // n, PRIME)
        factors = _powers(pow(root, -1, PRIME) if inverse else root, n // 2)[:, None]
        a, b = rows[:, :n // 2], rows[:, n // 2:]
        rows = np.stack([(a + b) % prime, (a + (prime - b)) * factors % prime], axis=2)
        n, step = n // 2, 2 * step
        rows = rows.reshape(m, n, step)
    rows = rows.reshape(m, size)
    return rows * np.uint64(pow(size, -1, PRIME)) % prime if inverse else rows


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo the prime, doubling the part that is known."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out[:n]


def recurrences(keys: np.ndarray, at: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(i, d): the block of words from at[i] stands again d words later, for low <= d < high.

    Words become numbers so small that a sum of squared differences stays below the prime: it is zero
    exactly where no number differs."""
    size = 1 << (high - low + block - 2).bit_length()
    codes = keys % np.uint64(min(isqrt((PRIME - 1) // block), 1 << 15) + 1)
    offsets = np.arange(high - low + block - 1)
    found = []
    for first in range(0, len(at), max(1, AT_ONCE // size)):
        start = at[first:first + max(1, AT_ONCE // size), None]
        own = codes[start + np.arange(block)]
        ahead = codes[np.minimum(start + low + offsets, len(codes) - 1)]
        x, y = np.zeros((len(start), size), np.uint64), np.zeros((len(start), size), np.uint64)
        x[:, -np.arange(block) % size] = own
        y[:, :len(offsets)] = ahead
        product = transform(transform(x) * transform(y) % np.uint64(PRIME), inverse=True)[:, :high - low]
        squares = np.zeros((len(start), len(offsets) + 1), np.uint64)
        np.cumsum(ahead * ahead, axis=1, out=squares[:, 1:])
        total = (own * own).sum(axis=1)[:, None] + squares[:, block:] - squares[:, :high - low]
        i, d = np.nonzero(total % np.uint64(PRIME) == 2 * product % np.uint64(PRIME))
        found.append((i + first, d + low))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _next_same(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How far ahead each word next occurs in its row; the number of all words if never."""
    own = keys ^ mix(row.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    ahead = np.full(len(keys), len(keys))
    same = own[order[1:]] == own[order[:-1]]
    ahead[order[:-1][same]] = np.diff(order)[same]
    return ahead


def find_runs(first: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """All runs as rows of (text, start, end, period), in this order; text r has words first[r]..first[r + 1] - 1.

    Of the periods that fit a stretch the smallest counts."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    found: dict[tuple[int, int], int] = {}
    ahead = _next_same(keys, row)
    block = BLOCK
    while block == BLOCK or TIMES * block <= counts.max(initial=0):
        low, high = (1 if block == BLOCK else block), 2 * block
        # A block can only recur within reach if every word of it does.
        spread = ahead[:len(ahead) // block * block].reshape(-1, block).max(axis=1)
        at = np.flatnonzero(spread < high) * block
        room = first[row[at] + 1] - at - block
        # Where a run with a shorter period covers block and repetition, no other period can begin.
        covered = np.zeros(len(keys) + 1, np.int64)
        for a, b in found:
            covered[a] = max(covered[a], b)
        covered = np.maximum.accumulate(covered)[at] - at - block
        some = (room >= low) & (covered < high - 1)
        at, room, covered = at[some], room[some], covered[some]
        i, distance = recurrences(keys, at, block, low, high)
        new = (distance <= room[i]) & (distance > covered[i])
        for r, d in np.unique(np.stack([row[at[i[new]]], distance[new]], axis=1), axis=0).tolist():
            _extend(keys[first[r]:first[r + 1]], d, int(first[r]), found)
        block *= 2
    runs = np.array([(0, a, b, d) for (a, b), d in sorted(found.items())], np.int64).reshape(-1, 4)
    runs[:, 0] = row[runs[:, 1]] if len(runs) else 0
    return runs


def _extend(keys: np.ndarray, period: int, before: int, found: dict[tuple[int, int], int]) -> None:
    """Add the stretches of one text that keep ``period`` for long enough, as far as they go."""
    ends = np.flatnonzero(np.concatenate([[True], keys[:-period] != keys[period:], [True]]))
    length = np.diff(ends) - 1 + period
    for k in np.flatnonzero(length >= max(SHORTEST, TIMES * period)).tolist():
        a = before + int(ends[k])
        key = (a, a + int(length[k]))
        found[key] = min(found.get(key, period), period)


def _without(words: Words, gone: np.ndarray) -> list[bytes]:
    """Each row's words but those marked, joined by one space."""
    data = words.text.data
    if gone.any():
        size = words.end - words.start
        inside = np.repeat(gone, size)
        at = np.repeat(words.start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
        data = data.copy()
        data[at[inside]] = 32
    text = Text(data, words.text.offsets).words().joined().text
    joined, bounds = text.data.tobytes(), text.offsets.tolist()
    return [joined[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        words = Text.of(batch.column("text")).words()
        runs = find_runs(words.first, words.hashes())
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 1] + runs[:, 3], 1)
        np.subtract.at(change, runs[:, 2], 1)
        begin = words.first[runs[:, 0]]
        listed = pa.StructArray.from_arrays(
            [pa.array(runs[:, 1] - begin), pa.array(runs[:, 2] - runs[:, 1]), pa.array(runs[:, 3])], ["start", "length", "period"])
        bounds = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
             pa.array(_without(words, np.cumsum(change[:-1]) > 0), pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its periodic runs and the text that keeps only the first period of each.

    A run is a stretch of at least SHORTEST words in which words one period apart are equal, TIMES periods
    long or more, that no neighbouring word continues; ``start`` counts words from 0. Runs may overlap: a
    word goes if any run holds it after its first period. Kept words are joined by one space. ``docs`` needs
    doc_id and text; other columns are ignored. Null and blank texts have no runs and an empty text.
    Repeated rows stay repeated, and a null id stays null."""
    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).mapInArrow(_collapse, SCHEMA)
