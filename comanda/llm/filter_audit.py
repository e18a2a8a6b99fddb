"""Audit of how text filters interact: what each removes in every order they can be applied in.

Whether a text fails a filter does not depend on the order, so the audit counts documents by the set of
filters they fail and derives every order from those counts. Finding repeated texts is the one
filter that looks across documents: counting Bloom sketches of all texts are merged first, and only texts
that may occur twice are shuffled to find the lowest id of each."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from comanda.session import materialize, prepare

SPACES = r"[\x20\x09-\x0D]+"
#: Cells of the sketch for each text, and cells at most. Beyond them more texts take the exact way.
CELLS_PER_TEXT, MOST_CELLS = 16, 1 << 27
SLICE = 1 << 20
PROBES = 2
#: The filter that looks for repeated texts; all others judge a text alone.
REPEATED = "E"


def text_rules() -> dict[str, Column]:
    """When a text fails each filter: under 100 words, few distinct words, many capitals, a symbol."""
    text = F.col("text")
    words = F.array_remove(F.split(text, SPACES), "")
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}


def _cells(digest: pa.Array, cells: int) -> np.ndarray:
    """PROBES cells of every 32-byte digest, taken from its own bits."""
    data = np.frombuffer(b"".join(digest.to_pylist()), "<u8").reshape(-1, 4)
    return (data[:, :PROBES] % np.uint64(cells)).astype(np.int64)


def _sketch(cells: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of this task's texts for each cell, 2 standing for more, one row a slice."""
        counts = np.zeros(cells, np.uint8)
        for batch in batches:
            for probe in _cells(batch.column("digest"), cells).T:
                at, n = np.unique(probe, return_counts=True)
                counts[at] = np.minimum(counts[at] + n, 2)
        for first in range(0, cells, SLICE):
            some = counts[first:first + SLICE]
            if some.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first // SLICE]), pa.array([zstandard.compress(some.tobytes(), 1)], pa.binary())],
                    ["slice", "counts"])

    return sketch


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each slice, whose rows come together; a bit says that a cell has two or more."""
    def bits(at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([np.packbits(counts >= 2).tobytes()], pa.binary())],
                                          ["slice", "bits"])

    at, total = -1, np.zeros(0, np.uint8)
    for batch in batches:
        for slice_, part in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(zstandard.decompress(part.as_py()), np.uint8)
            if slice_ != at:
                if at >= 0:
                    yield bits(at, total)
                at, total = slice_, counts
            else:
                total = np.minimum(total + counts, 2)
    if at >= 0:
        yield bits(at, total)


def maybe_repeated(facts: DataFrame) -> DataFrame:
    """The rows with the flag ``maybe``: false only if no other row has the same ``digest``."""
    rows = facts.count()
    cells = min(MOST_CELLS, 1 << max(10, (CELLS_PER_TEXT * rows).bit_length()))
    parts = facts.select("digest").mapInArrow(_sketch(cells), "slice long, counts binary")
    # At most MOST_CELLS / 8 bytes in all, however many texts there are.
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice long, bits binary").collect()
    full = np.zeros(-(-cells // 8), np.uint8)
    for slice_, bits in merged:
        full[slice_ * SLICE // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _cells(batch.column("digest"), cells)
            twice = (full[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            yield batch.append_column("maybe", pa.array(twice.all(axis=1)))

    return facts.mapInArrow(flag, StructType([*facts.schema, StructField("maybe", BooleanType())]))


def failure_counts(docs: DataFrame, labels: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Documents by language and by the filters they fail, as letters: part, failed, n, good, toxic."""
    one = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good"),
                         (F.col("toxic") == 1).alias("toxic")).where("doc_id is not null").groupBy("doc_id")
           .agg(F.max("good").alias("good"), F.max("toxic").alias("toxic")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    facts = materialize(texts.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in rules.items()]).alias("failed")), "text-facts")
    cell = ["part", "failed", "good", "toxic"]
    flagged = materialize(maybe_repeated(facts).join(one, "doc_id", "left").fillna(False, ["good", "toxic"]), "flagged-texts")
    alone = flagged.where("not maybe").groupBy(*cell).agg(F.count("*").alias("n"))
    # Copies are counted before they meet, so a text that many documents share costs few rows.
    copies = (flagged.where("maybe").groupBy("digest", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), *cell)
              .agg(F.count("*").alias("n")).groupBy("digest", *cell)
              .agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first")))
    original = F.col("first.id") == F.min("first.id").over(Window.partitionBy("digest"))
    first = F.when(original, F.col("first.n")).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("failed"), F.col("first").alias("n")),
                             F.struct(F.concat("failed", F.lit(REPEATED)).alias("failed"), (F.col("n") - F.col("first")).alias("n"))))
    shared = copies.withColumn("first", first).select("part", "good", "toxic", split)
    return (alone.unionByName(shared).where("n > 0").groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """What each filter removes in every order of all filters, by language.

    Returns part, filter_order, step and the counts after that step: kept, removed (by this filter),
    redundant (failing it, but removed earlier), unique_fails (failing no other), good_lost, toxic_lost and
    shapley (removed by this filter, summed over all orders).

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns are ignored.
    ``rules`` gives a condition on ``text`` for each single-letter filter; the filter E, identical to the text of a
    lower doc_id, is always there. A null text is empty, a null language is the part ''. Rows without an id
    rank last, repeated rows count one by one and are no copies of each other, and of several labels of a
    document any 1 counts. Without documents there are no parts and no rows."""
    prepare(docs.sparkSession)
    rules = text_rules() if rules is None else rules
    letters = [*rules, REPEATED]
    counts = materialize(failure_counts(docs, labels, rules), "failure-counts")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("substring(filter_order, 1, step - 1)")))
    fails = F.col("failed").contains(F.col("letter"))
    there = F.expr("translate(before, failed, '') = before")

    def total(column: str | Column, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column) if isinstance(column, str) else column).otherwise(0)).cast("long")

    # In equally many orders each of the failed filters comes first.
    share = F.col("n") * F.lit(factorial(len(letters))) / F.greatest(F.length("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", there & ~fails).alias("kept"), total("n", there & fails).alias("removed"),
        total("n", ~there & fails).alias("redundant"), total("n", F.col("failed") == F.col("letter")).alias("unique_fails"),
        total("good", there & fails).alias("good_lost"), total("toxic", there & fails).alias("toxic_lost"),
        total(share.cast("long"), fails).alias("shapley"))
