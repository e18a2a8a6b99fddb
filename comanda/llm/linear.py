"""Logistic regression over hashed features, fitted on a bounded labelled sample and calibrated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.words import Text, by_size

BITS = 18
STEPS = 60


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int, train: F.Column | None = None) -> pa.Table:
    """Whole texts with their label, at most ``limit`` of each label value, chosen by hash of the id.

    One label counts per id (the lowest non-null); ``train`` restricts the ids that may be learned from."""
    kinds = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)"))
    kinds = kinds.where(train) if train is not None else kinds
    kinds = kinds.groupBy("doc_id").agg(F.min("label").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (kinds.where("label = 1").orderBy(*order).limit(limit)
              .unionByName(kinds.where("label = 0").orderBy(*order).limit(limit)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    return texts.join(chosen, "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass
class Features:
    """Hashed features of some rows: parts of (row, hash) pairs, each part summing to 1 in a row."""

    n: int
    parts: list[tuple[np.ndarray, np.ndarray]]

    def columns(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per part: row, slot in the weight table, and the row's share of one feature."""
        out = []
        for k, (row, key) in enumerate(self.parts):
            size = np.maximum(np.bincount(row, minlength=self.n), 1)
            slot = (key >> np.uint64(64 - BITS)).astype(np.int64) + (k << BITS)
            out.append((row, slot, 1 / size))
        return out


@dataclass
class Model:
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: Features) -> np.ndarray:
        total = np.zeros(found.n)
        for row, slot, share in found.columns():
            total += np.bincount(row, self.weights[slot], found.n) * share
        return total

    def score(self, found: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30)))


def calibrate(margin: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset that turn margins into chances of label 1 (Newton steps with a light prior)."""
    spread = float(np.std(margin)) or 1.0
    x = np.stack([margin / spread, np.ones(len(margin))])
    w = np.ones(len(margin)) if weight is None else weight
    at = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (w * (label - p)) - 0.05 * at
        at = at + np.linalg.solve((x * (w * p * (1 - p))) @ x.T + 0.05 * np.eye(2), slope)
        at = np.clip(at, -50, 50)
    return float(at[0] / spread), float(at[1])


def fit(rows: pa.Table, features: Callable[[Text], Features]) -> Model:
    """Adam steps on nine tenths of the rows; the last tenth calibrates. Constant 1 without both labels."""
    label = rows.column("label").to_numpy().astype(float)
    if len(set(label)) < 2:
        return Model(np.zeros(2 << BITS, np.float32), 0.0, 30.0 if not len(label) or label[0] else -30.0)
    counts, before = [], 0
    for batch in by_size(iter(rows.combine_chunks().to_batches())):
        found = features(Text.of(batch.column("text")))
        for row, slot, share in found.columns():  # one entry for each row and slot
            key, times = np.unique(row * (2 << BITS) + slot, return_counts=True)
            row, slot = key // (2 << BITS), key % (2 << BITS)
            counts.append((row + before, slot, times * share[row]))
        before += found.n
    row, slot, value = (np.concatenate(x) for x in zip(*counts))
    held = np.arange(len(label)) % 10 == 9
    held = held if len(set(label[held])) == 2 and len(set(label[~held])) == 2 else np.zeros(len(label), bool)
    balance = np.where(label == 1, 0.5 / max(label[~held].sum(), 1), 0.5 / max((1 - label[~held]).sum(), 1)) * ~held
    norm = np.sqrt(np.bincount(slot, value * value * balance[row], 2 << BITS))
    scale = 1 / np.maximum(norm, 0.003)  # rarely used slots count less
    value = value * scale[slot]
    weights, mean, square = np.zeros(2 << BITS), np.zeros(2 << BITS), np.zeros(2 << BITS)
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * weights[slot], len(label)), -30, 30)))
        slope = np.bincount(slot, value * ((p - label) * balance)[row], 2 << BITS) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    model = Model((weights * scale).astype(np.float32), 1.0, 0.0)
    check = held if held.any() else ~held
    margin = np.bincount(row, value * weights[slot], len(label))
    model.slope, model.offset = calibrate(margin[check], label[check])
    return model
