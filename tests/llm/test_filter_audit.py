"""The filter audit against a document-by-document simulation of every order."""

import os
import random
import re
import sys
from collections import defaultdict
from itertools import permutations

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import WORD

from comanda.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, part string, n long"
LABELS = "doc_id long, quality int, toxic int, text string"


def made_up_rows():
    dice = random.Random(4)
    vocabulary = [a + b for a in "ba ke li mo nu".split() for b in "ra nd st lo wi on".split()]
    rows = [(0, None, "en"), (1, "", None), (2, "", ""), (3, "ONE TWO", "en"), (4, "a # b", "es")]
    for i in range(5, 120):
        words = dice.choices(vocabulary * 5 + [f"w{k}" for k in range(400)], k=dice.choice([5, 90, 110, 150]))
        words = [w.upper() if dice.random() < 0.1 * (i % 3) else w for w in words] + ["$"] * (i % 4 == 0)
        rows.append((i, " ".join(words), dice.choice(["en", "es", None])))
    rows += [(200 + i, rows[9][1], "en") for i in range(30)]  # one text in many documents
    rows += [(300 + i, rows[10 + i % 3][1], "es") for i in range(9)]
    return rows + [rows[9], rows[9], rows[20], (None, rows[20][1], "en"), (None, "only here", "en"), (None, "only here", "en")]


def simulate(rows, labels):
    """Every document through all filters in each of the 120 orders."""
    known = defaultdict(lambda: (False, False))
    for i, quality, toxic in labels:
        known[i] = (known[i][0] or quality == 1, known[i][1] or toxic == 1)
    last = 1 << 63
    lowest = {}
    for i, text, _ in rows:
        lowest[text or ""] = min(lowest.get(text or "", last), last if i is None else i)
    counts, removed = defaultdict(lambda: [0] * 6), defaultdict(int)
    for i, text, lang in rows:
        text, part = text or "", lang or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": (last if i is None else i) > lowest[text]}
        good, toxic = known[i] if i is not None else (False, False)
        for order in permutations("ABCDE"):
            there = True
            for step, letter in enumerate(order, 1):
                at = counts[part, "".join(order), step]
                if fails[letter]:
                    at[1] += there
                    at[2] += not there
                    at[4] += there and good
                    at[5] += there and toxic
                    removed[part, letter] += there
                    there = False
                at[0] += there
                at[3] += fails[letter] and sum(fails.values()) == 1
    return sorted((*k, *v, removed[k[0], k[1][k[2] - 1]]) for k, v in counts.items())


def test_counts_match_a_simulation_of_every_order(spark):
    rows = made_up_rows()
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 150, 2)] + [(3, None, 1), (5, 0, None), (5, 1, 0), (None, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS),
                                     spark.createDataFrame([(*r, "x") for r in labels], LABELS))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                           "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == simulate(rows, labels)


def test_sketch_too_small_for_the_texts_changes_nothing(spark, monkeypatch):
    """With nearly every cell full, all texts take the exact way."""
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 64)
    rows = made_up_rows()
    got = filter_audit.audit_filters(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS),
                                     spark.createDataFrame([], LABELS))
    assert sorted(map(tuple, got.collect())) == simulate(rows, [])


def test_only_texts_without_a_copy_are_cleared(spark):
    from pyspark.sql import functions as F

    facts = spark.range(3000).select(F.col("id").alias("doc_id"), F.unhex(F.sha2(
        F.when(F.col("id") < 2900, F.col("id")).otherwise(7).cast("string"), 256)).alias("digest"))
    got = filter_audit.maybe_repeated(facts).groupBy("digest").agg(F.count("*").alias("n"), F.min("maybe").alias("maybe"))
    assert got.where("n > 1 and not maybe").count() == 0
    assert got.where("n = 1 and maybe").count() < 300


def test_no_documents(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).count() == 0
