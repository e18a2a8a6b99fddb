"""Language identification by rank order: a text's most frequent letter runs against each language's."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.kept import let_go
from comanda.session import materialize, prepare

#: Most frequent letter runs that make a profile, and the longest run.
PROFILE, LONGEST = 300, 3
#: Texts a language is learned from: about so many, dealt evenly over this many hash cells.
TEXTS_PER_LANGUAGE, CELLS = 384, 48
UNKNOWN = "und"
_ORDER = 21


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([i if not 0xD800 <= i < 0xE000 and chr(i).isalpha() else 0 for i in range(0x110000)], np.uint64)


def ranked_runs(text: str) -> np.ndarray:
    """Runs of up to LONGEST letters, most frequent first; a word's edge counts as a letter. Ties by code."""
    found = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    edge = found == 0
    keep = np.ones(len(found), bool)
    keep[1:] = ~(edge[1:] & edge[:-1])
    found = found[keep]
    if not found.any():
        return found[:0]
    parts = [found[found > 0]]
    run = found
    for n in range(1, LONGEST):
        run = run[:-1] << np.uint64(_ORDER) | found[n:]
        parts.append(run)
    runs = np.sort(np.concatenate(parts))
    at = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    count = np.diff(at, append=len(runs))
    if len(at) > PROFILE:  # only runs as frequent as the last of the profile need ordering
        often = count >= np.partition(count, -PROFILE)[-PROFILE]
        at, count = at[often], count[often]
    return runs[at[np.argsort(-count, kind="stable")]][:PROFILE]


class Profiles:
    """The ranked letter runs of each language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.names, self.runs, self.ranks = [], [], []
        for name in sorted(texts):
            runs = ranked_runs("\n".join(texts[name]))
            if len(runs):
                order = np.argsort(runs)
                self.names.append(name)
                self.runs.append(runs[order])
                self.ranks.append(order)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 less its distance as a share of the greatest possible."""
        runs = ranked_runs(text or "")
        if not len(runs) or not self.names:
            return UNKNOWN, 0.0
        place, far = np.arange(len(runs)), []
        for known, ranks in zip(self.runs, self.ranks):
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            far.append(np.where(known[at] == runs, np.abs(ranks[at] - place), PROFILE).sum())
        best = int(np.argmin(far))
        return self.names[best], 1 - float(far[best]) / (PROFILE * len(runs))


def learn_profiles(docs: DataFrame, train: Column | None = None) -> Profiles:
    """Profiles from a bounded, fixed sample of the documents with text and lang that ``train`` admits."""
    known = docs.where("text is not null and lang is not null and doc_id is not null")
    known = known.where(train) if train is not None else known
    ids = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell"))
    each = Window.partitionBy("lang", "cell").orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id")
    chosen = ids.withColumn("at", F.row_number().over(each)).where(F.col("at") <= TEXTS_PER_LANGUAGE // CELLS)
    # Written first, so that Spark sees how few they are and leaves the texts where they lie.
    chosen = materialize(chosen.select("doc_id", "lang").distinct(), "profile-ids")
    rows = known.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"]).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows):
        texts.setdefault(row.lang, []).append(row.text)
    return Profiles(texts)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score of every whole text; ``und`` and 0 if null or without a letter.

    Only doc_id and text are read. Repeated rows get the same answer each."""
    prepare(docs.sparkSession)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            found = [profiles.guess(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        guess, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents, all columns, whose own text has a language, whatever their id."""
    prepare(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            yield batch.filter(pa.array([profiles.guess(x.as_py())[0] != UNKNOWN for x in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
