"""Packing documents into as few fixed-length sequences as possible by bin completion.

Only the number of pieces of each length matters for a packing, and there are no more lengths than a
sequence has tokens, so the search runs on that small table. A best-fit packing is the first incumbent.
Branch and bound then completes sequences around the longest piece left: it enumerates the fillings that no
other dominates, least waste first, repeats one as often as the counts allow, and turns back once the waste
rules out a better packing than the incumbent. Spark deals the pieces out to the planned places."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.numbering import numbered
from comanda.llm.tokens import cache_for
from comanda.session import materialize, prepare

SEQUENCE = 2048
#: Fillings looked at before the best packing found is taken, should none have been proven the best.
LOOKS = 10_000
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def cut(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, end: int = 0) -> DataFrame:
    """Each document's tokens and the id ``end``, cut into pieces only where they exceed a sequence."""
    last = end.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = cache_for(vocabulary)
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(words.ids(text.as_py() or "") + last)
                for k, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    out.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def fillings(counts: list[int], room: int) -> Iterator[list[int]]:
    """All ways to fill ``room`` from counts[length] pieces of each length, least waste first, long pieces first.

    Bit t of a length's mark says whether pieces shorter than it can total t, so no branch is tried in vain."""
    fits, reach, shorter = (1 << room + 1) - 1, 1, []
    for n in range(1, room + 1):
        left = min(counts[n], room // n)
        if left:
            shorter.append((n, left, reach))
        step = 1
        while left:
            step = min(step, left)
            reach |= reach << n * step & fits
            left -= step
            step *= 2

    def exactly(total: int, lengths: int) -> Iterator[list[int]]:
        if not total:
            yield []
            return
        for k in range(lengths - 1, -1, -1):
            n, most, below = shorter[k]
            for times in range(min(most, total // n), 0, -1):
                if below >> total - times * n & 1:
                    for rest in exactly(total - times * n, k):
                        yield [n] * times + rest
            if not below >> total & 1:
                return

    for total in range(room, -1, -1):
        if reach >> total & 1:
            yield from exactly(total, len(shorter))


def best_filling(counts: list[int], room: int) -> list[int]:
    """Lengths that fill ``room`` with the least waste, from counts[length] pieces of each length."""
    return next(fillings(counts, room))


def dominated(filling: list[int], counts: list[int], room: int) -> bool:
    """Whether some chosen pieces could give way to one longer or equally long piece that was left out.

    What they would free elsewhere is worth no less, so such a filling need not be tried."""
    waste, chosen = room - sum(filling), Counter(filling)
    for n in range(1, room + 1):
        if counts[n] > chosen[n]:
            sums = 1
            for x in filling:
                if x < n:
                    sums |= sums << x
            if (sums & ~1) >> max(n - waste, 1) & (1 << n - max(n - waste, 1) + 1) - 1:
                return True
    return False


def best_fit(counts: list[int], sequence: int) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing as (times, filling): each piece, from long to short, goes where it leaves the least room."""
    open_: dict[int, list[tuple[int, list[int]]]] = {}
    for n in range(sequence, 0, -1):
        left = counts[n]
        while left:
            room = min((r for r in open_ if r >= n), default=sequence)
            times, filling = open_[room].pop() if room in open_ else (left, [])
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // n, left)  # the sequence just added to has the least room, so it takes all that fit
            full = min(times, left // each)
            open_.setdefault(room - each * n, []).append((full, filling + [n] * each))
            left -= full * each
            if filling and times > full:
                open_.setdefault(room, []).append((times - full, filling))
    return [group for groups in open_.values() for group in groups]


def complete(counts: list[int], sequence: int, looks: int = LOOKS) -> list[tuple[int, list[int]]]:
    """The packing with the fewest sequences found within ``looks`` fillings, as (times, filling)."""
    left, best = list(counts), best_fit(counts, sequence)
    size, fewest = sum(n * k for n, k in enumerate(counts)), sum(times for times, _ in best)
    bound = max(-(-size // sequence), sum(counts[sequence // 2 + 1:]))
    path: list[tuple[int, list[int]]] = []
    tried, waste = [0], 0  # for each step of the path and the next one, the choices already made there

    def choices(longest: int) -> Iterator[tuple[int, list[int]]]:
        left[longest] -= 1
        rest = left.copy()
        left[longest] += 1
        for more in fillings(rest, sequence - longest):
            filling = [longest, *more]
            times = min(left[n] // k for n, k in Counter(filling).items())
            while times:  # fewer repeats are tried later, down to one, so that no packing is out of reach
                yield times, filling
                times //= 2

    while tried and fewest > bound and looks:
        looks -= 1
        longest = next((n for n in range(sequence, 0, -1) if left[n]), 0)
        times, filling = next(islice(choices(longest), tried[-1], None), (0, [])) if longest else (0, [])
        lost = sequence - sum(filling)
        spare = (fewest - 1) * sequence - size - waste
        if not times or lost > spare:  # all other fillings here waste as much or more
            tried.pop()
            if path:
                times, filling = path.pop()
                waste -= times * (sequence - sum(filling))
                for n in filling:
                    left[n] += times
            continue
        tried[-1] += 1
        if times * lost > spare or dominated(filling[1:], _without(left, longest), sequence - longest):
            continue
        path.append((times, filling))
        tried.append(0)
        waste += times * lost
        for n in filling:
            left[n] -= times
        if not any(left):
            best, fewest = path.copy(), sum(times for times, _ in path)
    return best


def _without(counts: list[int], length: int) -> list[int]:
    return [k - (n == length) for n, k in enumerate(counts)]


def plan(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first, last, each, sequence, offset).

    The first..last-th pieces of a length go to the sequences from ``sequence`` on, ``each`` side by side from ``offset``."""
    used, places, at = Counter(), [], 0
    for times, filling in complete([counts.get(n, 0) for n in range(sequence + 1)], sequence):
        offset = 0
        for n, each in Counter(filling).items():
            places.append((n, used[n], used[n] + times * each - 1, each, at, offset))
            used[n] += times * each
            offset += n * each
        at += times
    return places


def pack(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its place: PIECES, sequence_id and offset.

    ``docs`` needs doc_id and text; ``vocabulary`` is the content of a tokenizer file. Null and empty texts
    are one end token. Repeated rows are packed one by one; other columns are ignored."""
    spark = prepare(docs.sparkSession)
    pieces = materialize(cut(docs, vocabulary, sequence), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(plan(counts, sequence) or [(0, 0, 0, 1, 0, 0)],
                                   "size int, first long, last long, each long, at long, offset long")
    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "rank")
    # Broadcast: its size depends on the lengths up to ``sequence``, however many documents there are.
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & F.col("rank").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    F.expr("at + (rank - first) div each").alias("sequence_id"),
                    F.expr("offset + (rank - first) % each * length").alias("offset")))
