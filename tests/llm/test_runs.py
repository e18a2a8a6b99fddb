"""Periodic runs against a plain search at every period."""

import os
import random
import re
import sys

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import WORD, documents

from comanda.llm import periodic_runs


def runs_of(words):
    """(start, length, period) of every run, by comparing the text with itself at each distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def made_up_texts():
    """Texts over few words, so that short passages recur by chance, some with a passage repeated on purpose."""
    dice = random.Random(3)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, " ".join(["a b c d e f g h"] * 3), "x " + "Ä ß " * 300 + "y " + "Ä ß " * 200]
    for _ in range(400):
        kinds = dice.choice([2, 3, 5, 50])
        words = [f"w{dice.randrange(kinds)}" for _ in range(dice.randint(0, 250))]
        for _ in range(dice.randint(0, 4)):
            period, start = dice.randint(1, 50), dice.randrange(len(words) + 1)
            passage = dice.choices(["a", "b", "c"], k=period)
            for i in range(start, min(len(words), start + dice.randint(period, 6 * period + 30))):
                words[i] = passage[(i - start) % period]
        texts.append(" ".join(words))
    return texts


def test_runs_match_plain_search(spark):
    rows = list(enumerate(made_up_texts())) + [(5, "a " * 24), (None, "b\tb " * 20)]
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(i, [tuple(r) for r in runs], text) for i, runs, text in periodic_runs.collapse_runs(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(runs) for _, runs, _ in want) > 100


def test_run_that_many_scales_see_is_found_once():
    """A Fibonacci word has runs inside runs; one word over and over has every period."""
    a, b = [0], [0, 1]
    while len(b) < 1500:
        a, b = b, b + a
    for words in (b, [7] * 3000, [1, 2] * 400 + [3] + [1, 2] * 500):
        keys = np.array(words, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found = periodic_runs.find_runs(np.array([0, len(words)]), keys)
        assert [(s, e - s, q) for _, s, e, q in found.tolist()] == runs_of(words)


@pytest.mark.parametrize("size", [2, 32, 256])
def test_transform_is_exact(size):
    rows = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, size)).astype(np.uint64)
    assert (periodic_runs.transform(periodic_runs.transform(rows), inverse=True) == rows).all()


def test_no_documents(spark):
    assert periodic_runs.collapse_runs(documents(spark, [])).collect() == []


def test_word_pattern():
    assert re.fullmatch(WORD, "a\x1fb\xa0c")  # neither is white space here
