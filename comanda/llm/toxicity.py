"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Labels say only which documents are toxic, so tokens are labelled first: the fewest word features that
together explain the toxic documents, and that other documents lack, mark the toxic tokens. The chain runs
over each sentence with two states; a document's score is that of its most toxic token, calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.linear import calibrate, labelled
from comanda.llm.words import Text, Words, by_size, span_hashes
from comanda.session import prepare

#: Toxic and other labelled documents learned from, at most so many of each, chosen by hash of the id.
MAX_LABELLED = 2500
#: A token's features: its first bytes, so many of them if it goes on after them, and the whole token.
PREFIXES = (3, 4, 5, 6, 7, 8, 99)
BITS = 20
#: Toxic documents that a feature must newly explain, and its share of toxic ones among all that have it.
LEAST_EXPLAINED, PURE = 5, 0.95
STEPS = 80
_ASCII_OTHER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_STOPS = np.isin(np.arange(256), list(b".!?\n"))
SCHEMA = "doc_id long, score double, spans array<struct<start:int,end:int>>"


@dataclass
class Tokens:
    """Letter runs of a text, their hashed features, and sentence bounds."""

    words: Words
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, text: Text) -> Tokens:
        text = text.lower_ascii()
        words = text.words(_ASCII_OTHER)
        size = words.end - words.start
        slots = [(span_hashes(text.data, words.start, words.start + np.minimum(size, k))
                  * np.where(size > k, np.uint64(2 * k + 1), np.uint64(1)) >> np.uint64(64 - BITS)).astype(np.int32)
                 for k in PREFIXES]
        stops = np.concatenate([[0], np.cumsum(_STOPS[text.data])])
        fresh = np.zeros(len(words) + 1, bool)
        fresh[words.first] = True
        fresh[1:-1] |= stops[words.start[1:]] > stops[words.start[:-1]]
        return cls(words, np.stack(slots, 1) if len(words) else np.zeros((0, len(PREFIXES)), np.int32),
                   np.flatnonzero(fresh) if len(words) else np.zeros(1, np.int64))


@dataclass
class Chain:
    """Weights of token features, and potentials of entering, leaving and staying in a toxic span."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(1) + self.weights[-1]

    def passes(self, emission: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of the toxic state from the tokens up to each one, and from those after it."""
        enter, leave, stay = np.exp(self.moves)
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        start, size = bounds[:-1][order], size[order]
        active = np.searchsorted(-size, -np.arange(1, size[0] + 1 if len(size) else 1), side="right")
        ahead, back = np.array(emission, np.float64), np.zeros(len(emission))
        for t, n in enumerate(active[1:].tolist(), 1):
            at = start[:n] + t
            odds = np.exp(np.clip(ahead[at - 1], -40, 40))
            ahead[at] += np.log((enter + stay * odds) / (1 + leave * odds))
        for t in range(len(active) - 1, 0, -1):
            at = start[:active[t]] + t
            odds = np.exp(np.clip(emission[at] + back[at], -40, 40))
            back[at - 1] = np.log((leave + stay * odds) / (1 + enter * odds))
        return ahead, back

    def margins(self, tokens: Tokens) -> np.ndarray:
        """Log-odds that each token is toxic."""
        ahead, back = self.passes(self.emissions(tokens.features), tokens.bounds)
        return ahead + back


def highest(margin: np.ndarray, words: Words) -> np.ndarray:
    """The greatest token margin of each row; rows without tokens get the floor."""
    out = np.full(len(words.text), -20.0)
    np.maximum.at(out, words.rows(), margin)
    return out


def explaining_features(document: np.ndarray, slot: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Greedy cover: features that explain the most toxic documents not yet explained, and few others."""
    bad = toxic[document]
    n_bad, n_other = (np.bincount(slot[x], minlength=1 << BITS) for x in (bad, ~bad))
    good_enough = (n_bad >= PURE * (n_bad + n_other)) & (n_bad >= LEAST_EXPLAINED)
    keep = bad & good_enough[slot]
    document, slot, found = document[keep], slot[keep], []
    while len(slot):
        gain = np.bincount(slot)
        if gain.max() < LEAST_EXPLAINED:
            break
        found.append(int(np.argmax(gain)))
        rest = ~np.isin(document, document[slot == found[-1]])
        document, slot = document[rest], slot[rest]
    return np.array(found, np.int64)


def fit_chain(features: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> Chain:
    """Maximum likelihood by Adam over the sentences; the gradient is observed less expected counts."""
    chain = Chain(np.zeros((1 << BITS) + 1), np.array([-2.0, 0.0, 0.0]))
    used, slot = np.unique(features, return_inverse=True)
    slot = slot.reshape(features.shape)
    at = np.zeros(len(used) + 4)  # weights, bias, moves
    at[-4], at[-3] = -3.0, -2.0
    mean, square = np.zeros(len(at)), np.zeros(len(at))
    inner = np.ones(len(label), bool)
    inner[bounds[:-1]] = False
    now = np.flatnonzero(inner)
    seen = np.array([((label[now - 1] == i) & (label[now] == j)).sum() for i, j in ((0, 1), (1, 0), (1, 1))])
    for step in range(1, STEPS + 1):
        chain.moves = at[-3:]
        emission = at[slot].sum(1) + at[-4]
        ahead, back = chain.passes(emission, bounds)
        chance = 1 / (1 + np.exp(-np.clip(ahead + back, -40, 40)))
        before = np.exp(np.clip(ahead[now - 1], -40, 40))
        after = np.exp(np.clip(emission[now] + back[now], -40, 40))
        enter, leave, stay = np.exp(at[-3:])
        pairs = np.stack([enter * after, leave * before, stay * before * after])
        expected = (pairs / (1 + pairs.sum(0))).sum(1)
        off = chance - label
        slope = np.concatenate([sum(np.bincount(slot[:, k], off, len(used)) for k in range(slot.shape[1])),
                                [off.sum()], expected - seen]) + 0.02 * at
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        at = at - 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    chain.weights[used], chain.weights[-1], chain.moves = at[:-4], at[-4], at[-3:]
    return chain


def learn(docs: DataFrame, labels: DataFrame, train: Column | None = None, max_labelled: int = MAX_LABELLED) -> Chain:
    """Fit on a bounded sample of labelled whole texts; ``train`` restricts the ids. A fifth of it calibrates."""
    rows = labelled(docs, labels, "toxic", max_labelled, train)
    toxic = rows.column("label").to_numpy() == 1
    if not toxic.any():
        return Chain(np.zeros((1 << BITS) + 1), np.zeros(3), 0.0, -30.0)
    learned = np.arange(len(toxic)) % 5 != 4
    parts, documents, before = [], [], 0
    for batch in by_size(iter(rows.combine_chunks().to_batches())):
        tokens = Tokens.of(Text.of(batch.column("text")))
        parts.append(tokens)
        documents.append(tokens.words.rows() + before)
        before += batch.num_rows
    document, features = np.concatenate(documents), np.concatenate([t.features for t in parts])
    shift = np.cumsum([0, *(len(t.features) for t in parts)])
    bounds = np.concatenate([*(t.bounds[:-1] + s for t, s in zip(parts, shift)), shift[-1:]])
    known = learned[document]
    pairs = np.unique(np.concatenate([document[known] << BITS | features[known, k] for k in range(len(PREFIXES))]))
    marks = np.zeros(1 << BITS, bool)
    marks[explaining_features(pairs >> BITS, pairs & ((1 << BITS) - 1), toxic)] = True
    label = marks[features].any(1) & toxic[document]
    # Sentences with a toxic token, and every eighth of the others.
    size = np.diff(bounds)
    hit = np.add.reduceat(label, bounds[:-1]) > 0
    take = known[bounds[:-1]] & (hit | (np.arange(len(size)) % 8 == 0))
    chosen = np.repeat(take, size)
    chain = fit_chain(features[chosen], np.concatenate([[0], np.cumsum(size[take])]), label[chosen].astype(float))
    margin = np.concatenate([highest(chain.margins(t), t.words) for t in parts])
    rest = ~learned if len(set(toxic[~learned])) == 2 else learned
    chain.slope, chain.offset = calibrate(margin[rest], toxic[rest].astype(float))
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, score from 0 to 1, and the toxic spans as character offsets, for every whole text.

    Only doc_id and text are read. Null and empty texts have no spans and the lowest score; repeated rows
    are scored alike."""
    prepare(docs.sparkSession)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            text = Text.of(batch.column("text"))
            tokens = Tokens.of(text)
            margin = chain.margins(tokens)
            chance = 1 / (1 + np.exp(-np.clip(chain.slope * highest(margin, tokens.words) + chain.offset, -30, 30)))
            hit = np.flatnonzero(margin > 0)
            points = np.concatenate([[0], np.cumsum((text.data & 0xC0) != 0x80)])
            row = tokens.words.rows()[hit]
            base = points[text.offsets[row]]
            spans = pa.StructArray.from_arrays(
                [pa.array((points[x[hit]] - base).astype(np.int32)) for x in (tokens.words.start, tokens.words.end)], ["start", "end"])
            offsets = np.searchsorted(row, np.arange(len(text) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chance), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, SCHEMA)
