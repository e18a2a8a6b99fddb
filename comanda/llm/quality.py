"""Quality rules: fixed text rules, then a calibrated classifier over hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm import linear
from comanda.llm.words import (NEW_LINE, SEPARATOR, Text, by_size, covered, mix, repeated, span_hashes,
                               window_starts)
from comanda.session import prepare

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
KEEP_AT = 0.5
#: Good and bad documents the classifier is fitted on, at most so many of each, chosen by hash of the id.
MAX_LABELLED = 2000
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, score double")


def duplicate_lines(text: Text) -> np.ndarray:
    """Per row, lines with a word that equal an earlier line of the row."""
    filled = text.offsets[:-1] < text.offsets[1:]
    breaks = np.flatnonzero(text.data == NEW_LINE)
    start = np.union1d(text.offsets[:-1][filled], breaks[breaks < len(text.data) - 1] + 1)
    start = start[text.data[start] != NEW_LINE]  # else an empty line
    end = np.union1d(breaks, text.offsets[1:])
    stop = end[np.searchsorted(end, start, side="right")]
    total = np.zeros(len(text.data) + 1, np.int64)
    np.cumsum(~SEPARATOR[text.data], out=total[1:])
    lined = total[stop] > total[start]
    start, stop = start[lined], stop[lined]
    row = np.searchsorted(text.offsets, start, side="right") - 1
    keys = span_hashes(text.data, start, stop) ^ mix(row.astype(np.uint64))
    _, earliest = np.unique(keys, return_index=True)
    again = np.ones(len(keys), np.int64)
    again[earliest] = 0
    return np.bincount(row, again, len(text)).astype(np.int64)


def measures(text: Text) -> dict[str, np.ndarray]:
    """The counts that the fixed rules read, per row."""
    words = text.words()
    inside = ~SEPARATOR[text.data]
    starts = window_starts(words.first, REPEAT_WINDOW)
    rows = words.rows()
    keys = span_hashes(words.hashes(), starts, starts + REPEAT_WINDOW) ^ mix(rows[starts].astype(np.uint64))
    again = covered(starts[repeated(keys)], REPEAT_WINDOW, len(words))
    return {
        "n_words": words.counts(),
        "word_chars": text.per_row(inside & ((text.data & 0xC0) != 0x80)),
        "n_symbols": text.per_row(SYMBOL[text.data]),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": np.bincount(rows, again, len(text)).astype(np.int64),
    }


def features(text: Text) -> linear.Features:
    """Hashed words and runs of three bytes, each weighted by its share of the row."""
    words = text.words()
    rows = np.repeat(np.arange(len(text)), np.diff(text.offsets))
    code = text.data.astype(np.uint64)
    grams = np.zeros(len(code), np.uint64)
    grams[2:] = code[2:] | code[1:-1] << np.uint64(8) | code[:-2] << np.uint64(16)
    return linear.Features(len(text), [(words.rows(), words.hashes()), (rows, mix(grams))])


def rate(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
         keep_at: float = KEEP_AT) -> DataFrame:
    """Measure every document, apply the fixed rules, then the classifier's verdict.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad); other columns are
    ignored. A null or empty text has no words and fails the rules. Without labels of both kinds the
    classifier keeps every document. Repeated rows are each rated alike; a null id stays null."""
    prepare(docs.sparkSession)
    fitted = linear.fit(linear.labelled(docs, labels, "quality", max_labelled), features)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            text = Text.of(batch.column("text"))
            found = measures(text)
            n = found["n_words"]
            failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
            chance = fitted.score(features(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, found.values()), pa.array(failed),
                 pa.array(~failed & (chance >= keep_at)), pa.array(chance)],
                ["doc_id", *found, "base_failed", "kept", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(score, SCHEMA)
