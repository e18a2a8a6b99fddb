"""Repeated-passage removal: drop words of passages that an earlier document already has.

Super-k-mer partitioning: consecutive windows of a text that share their lowest-hashed short word run
(the minimiser) travel together as one packed string to that minimiser's bucket, so every occurrence of
a window meets there. Each block of documents sends a string once, however many of its documents hold
it, and gets back which document has each window first. Windows whose minimiser is common in the corpus
travel alone and are dealt by their whole word sequence, so that no phrase fills a bucket."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.words import Text, Words, among, by_size, covered, mix, span_hashes, window_starts
from comanda.session import prepare

WINDOW = 13
#: Words in a minimiser.
MINIMISER = 3
#: A minimiser is common from this part of an average bucket's strings on.
COMMON = 4
LAST = np.iinfo(np.int64).max
NONE = np.zeros(0, np.uint64)
PARCEL = "bucket int, block int, parcel binary"
SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


@dataclass
class Runs:
    """Runs of consecutive windows with one minimiser: run r is n[r] windows from word start[r].

    A window whose minimiser is among the ``common`` ones is a run of its own, dealt by its key."""

    start: np.ndarray
    n: np.ndarray
    deal: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, words: Words, hashes: np.ndarray, window: int, common: np.ndarray) -> Runs:
        starts = window_starts(words.first, window)
        if not len(starts):
            return cls(starts, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        short = span_hashes(hashes, np.arange(len(words) - MINIMISER + 1),
                            np.arange(MINIMISER, len(words) + 1))
        lowest = short[starts]
        for k in range(1, window - MINIMISER + 1):
            lowest = np.minimum(lowest, short[starts + k])
        alone = among(lowest, common)
        new = np.ones(len(starts), bool)
        new[1:] = (lowest[1:] != lowest[:-1]) | (starts[1:] != starts[:-1] + 1) | alone[1:]
        # a minimiser that recurs at once would let a run grow without bound
        at = np.flatnonzero(new)
        place = np.arange(len(starts)) - np.repeat(at, np.diff([*at, len(starts)]))
        at = np.flatnonzero(place % (window - MINIMISER + 1) == 0)
        n = np.diff([*at, len(starts)])
        start = starts[at]
        key = span_hashes(hashes, start, start + n + window - 1)
        return cls(start, n, np.where(alone[at], key, lowest[at]), key)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays one after the other, each with its type and length, compressed."""
    head = np.array([x for a in arrays for x in (ord(a.dtype.char), len(a))], np.int64)
    return zstandard.compress(b"".join([bytes([len(arrays)]), head.tobytes(), *(a.tobytes() for a in arrays)]), 3)


def unpack(parcel: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(parcel)
    head, at, out = np.frombuffer(data, np.int64, 2 * data[0], 1), 1 + 16 * data[0], []
    for kind, n in head.reshape(-1, 2).tolist():
        out.append(np.frombuffer(data, chr(kind), n, at))
        at += out[-1].nbytes
    return out


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """data[start:end] of each span, one after the other."""
    size = end - start
    shift = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    return data[np.arange(int(size.sum())) + shift] if len(size) else data[:0]


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a null id ranks after all others."""
    return table.column("doc_id").fill_null(LAST).to_numpy()


def _tally(window: int, buckets: int):
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            words = Text.of(batch.column("text")).words()
            runs = Runs.of(words, words.hashes(), window, NONE)
            _, once = np.unique(runs.key, return_index=True)
            found, n = np.unique(runs.deal[once], return_counts=True)
            often = n * 2 * COMMON * buckets >= len(once)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *found[often].view(np.int64).tolist()], pa.int64()), pa.array([len(once), *n[often].tolist()], pa.int64())],
                ["minimiser", "n"])

    return tally


def common_minimisers(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """The minimisers of over 1 / (COMMON * buckets) of all different strings, counted over all texts.

    Each slice of texts leaves out the minimisers below half that share of its own strings. What is left
    out of one minimiser's count is then under half of what makes it common, so half is asked of the sums:
    none is missed, and at most 2 * COMMON * buckets are returned."""
    most = 2 * COMMON * buckets
    counts = (docs.select("text").mapInArrow(_tally(window, buckets), "minimiser long, n long")
              .groupBy("minimiser").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(most + 1).collect())
    total = sum(r.n for r in counts if r.minimiser is None)
    common = [r.minimiser for r in counts if r.minimiser is not None and r.n * most >= total]
    return np.sort(np.array(common, np.int64).view(np.uint64))


def _send(window: int, buckets: int, common: np.ndarray):
    def send(table: pa.Table) -> pa.Table:
        words = Text.of(table.column("text")).words().joined()
        runs = Runs.of(words, words.hashes(), window, common)
        doc = _ids(table)[np.searchsorted(words.first, runs.start, side="right") - 1]
        bucket = (runs.deal % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((doc, runs.key, bucket))
        key, doc, bucket = runs.key[order], doc[order], bucket[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = key[1:] != key[:-1]
        at = np.flatnonzero(fresh)
        low, high = doc[at], doc[np.concatenate([at[1:], [len(doc)]]) - 1] if len(at) else doc
        order, bucket = order[at], bucket[at]
        start, end = words.start[runs.start[order]], words.end[runs.start[order] + runs.n[order] + window - 2] + 1
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
        parcels = [pack((end[a:b] - start[a:b]).astype(np.int32), low[a:b], high[a:b],
                        gather(words.text.data, start[a:b], end[a:b])) for a, b in zip(cuts, cuts[1:])]
        block = table.column("block")[0].as_py()
        return pa.table({"bucket": pa.array(bucket[cuts[:-1]], pa.int32()),
                         "block": pa.array([block] * len(parcels), pa.int32()), "parcel": pa.array(parcels, pa.binary())})

    return send


def _first_documents(hashes: np.ndarray, other: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The lowest document id of each window; windows are equal if both their hashes are."""
    first = low.copy()
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes)
        at = at[np.lexsort((low[at], other[at], hashes[at]))]
        new = np.ones(len(at), bool)
        new[1:] = (hashes[at[1:]] != hashes[at[:-1]]) | (other[at[1:]] != other[at[:-1]])
        begin = np.flatnonzero(new)
        first[at] = np.repeat(low[at[begin]], np.diff([*begin, len(at)]))
    return first


def _count(window: int):
    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parcels = [unpack(x.as_py()) for x in table.column("parcel")]
        block = np.repeat(table.column("block").to_numpy(), [len(p[0]) for p in parcels])
        size, low, high, data = (np.concatenate(x) for x in zip(*parcels))
        words = Text(data, np.concatenate([[0], np.cumsum(size, dtype=np.int64)])).words()
        hashes = words.hashes()
        starts = window_starts(words.first, window)
        n = words.counts() - window + 1
        run = np.repeat(np.arange(len(n)), n)
        first = _first_documents(span_hashes(hashes, starts, starts + window),
                                 span_hashes(mix(hashes), starts, starts + window), low[run])
        told = np.zeros(len(n), bool)
        told[run[first < high[run]]] = True
        told = np.flatnonzero(told)
        key = span_hashes(hashes, words.first[told], words.first[told + 1])
        begin = np.cumsum(n) - n
        cuts = np.flatnonzero(np.diff(block[told], prepend=-1, append=-1))
        parts = [(told[a:b], key[a:b]) for a, b in zip(cuts, cuts[1:])]
        answers = [pack(k, n[own].astype(np.int32), gather(first, begin[own], begin[own] + n[own]))
                   for own, k in parts]
        return pa.table({"block": pa.array([block[own[0]] for own, _ in parts], pa.int32()),
                         "parcel": pa.array(answers, pa.binary())})

    return count


def _remove(window: int, common: np.ndarray):
    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Text.of(table.column("text")).words()
        ids, counts = _ids(table), words.counts()
        gone = np.zeros(len(words), bool)
        if answers.num_rows:
            told, n, first = (np.concatenate(x) for x in zip(*(unpack(p.as_py()) for p in answers.column("parcel"))))
            begin = np.cumsum(n) - n
            order = np.argsort(told)
            runs = Runs.of(words, words.hashes(), window, common)
            at = order[np.minimum(np.searchsorted(told, runs.key, sorter=order), len(told) - 1)]
            hit = told[at] == runs.key
            at, start, size = at[hit], runs.start[hit], runs.n[hit]
            row = np.searchsorted(words.first, start, side="right") - 1
            earlier = gather(first, begin[at], begin[at] + size) < np.repeat(ids[row], size)
            windows = gather(np.arange(len(words)), start, start + size)
            gone = covered(windows[earlier], window, len(words))
        kept = Words(words.text, words.start[~gone], words.end[~gone],
                     np.concatenate([[0], np.cumsum(~gone)])[words.first])
        spaced = _only(kept)
        data, offsets = spaced.text.data.tobytes(), spaced.text.offsets
        texts = [data[a:max(a, b - 1)] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return pa.table({
            "doc_id": table.column("doc_id"), "n_words": pa.array(counts),
            "n_removed": pa.array(counts - kept.counts()),
            "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts])})

    return remove


def _only(words: Words) -> Words:
    """A text of just these words, one space after each."""
    end = np.cumsum(words.end - words.start + 1)
    data = gather(np.append(words.text.data, np.uint8(32)), words.start, words.end + 1) if len(words) else words.text.data[:0]
    data = data.copy()
    data[end - 1] = 32
    return Words(Text(data, np.concatenate([[0], end])[words.first]), words.start, words.end, words.first)


def send_strings(docs: DataFrame, window: int, blocks: int, common: np.ndarray) -> DataFrame:
    """Each block's different strings, packed for the bucket where equal windows meet: bucket, block, parcel."""
    return docs.groupBy("block").applyInArrow(_send(window, blocks, common), PARCEL)


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id, text and the block that each document is dealt to."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int").alias("block"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, blocks: int | None = None) -> DataFrame:
    """Every document without the words of windows whose word sequence an earlier document has.

    ``docs`` needs doc_id and text; other columns are ignored. Windows are judged on the input, so a
    passage stays whole in the document with the lowest id. Null and empty texts have no words; texts
    shorter than a window stay whole; rows sharing an id never remove each other's words; rows without
    an id rank after all others. ``blocks`` is the number of document blocks and of buckets, twice the
    shuffle partitions by default, so that one of each fits in a task's memory."""
    spark = prepare(docs.sparkSession)
    blocks = blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = in_blocks(docs, blocks)
    common = common_minimisers(docs, window, blocks)
    answers = send_strings(docs, window, blocks, common).groupBy("bucket").applyInArrow(_count(window), "block int, parcel binary")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(window, common), SCHEMA)
