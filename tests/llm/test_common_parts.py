"""Corpora in which many documents share a template or a phrase: right results, and no task with most of the work."""

import os
import random
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import documents

from comanda.llm import components, near_duplicates, repeated_passages
from comanda.llm.components import connected_components
from comanda.llm.words import Text, span_hashes
from comanda.session import materialize


def from_template(n):
    """(doc_id, text): 60 % of each text is the same; every 100th text has a near copy in the next one."""
    dice = random.Random(3)
    shared = [f"t{i}" for i in range(90)]
    own = [[f"w{dice.randrange(10 ** 6)}" for _ in range(30)] for _ in range(n)]
    for i in range(100, n, 100):
        own[i + 1] = [*own[i][:-1], "edited"]
    return [(i, " ".join(shared + own[i])) for i in range(n)]


def test_unlike_documents_of_one_template_are_not_compared(spark):
    docs = documents(spark, from_template(2000)).select("doc_id", "text")
    star = docs.select(F.lit(0).cast("long").alias("centre"), F.col("doc_id").alias("id"))
    found = near_duplicates.families(star, docs, 2, 80).groupBy("family").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    assert sorted(r.ids for r in found.collect()) == [[i, i + 1] for i in range(100, 2000, 100)]


def test_near_copies_among_documents_of_one_template_are_found(spark):
    got = near_duplicates.group_near_duplicates(documents(spark, from_template(600)), 2).where("not kept").collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(i + 1, i) for i in range(100, 600, 100)]


def with_phrase(n):
    """(doc_id, text): a third of the texts hold one phrase; every tenth of these repeats an earlier one's surroundings.

    Of many phrases it is the one with the lowest hash, so that it is the minimiser of all windows that hold it."""
    phrases = [f"see note {k}" for k in range(5000)]
    found = Text.of(pa.array(phrases)).words()
    at = np.arange(0, len(found), 3)
    phrase = phrases[int(np.argmin(span_hashes(found.hashes(), at, at + 3)))].split()
    dice = random.Random(4)
    rows = []
    for i in range(n):
        own = [f"w{dice.randrange(10 ** 6)}" for _ in range(40)]
        if i % 3 == 0:
            own[20:23] = phrase
        if i % 30 == 15:
            own[12:32] = rows[i - 15][1].split()[12:32]
        rows.append((i, " ".join(own)))
    return rows


def test_common_phrase_fills_no_bucket(spark):
    docs = repeated_passages.in_blocks(documents(spark, with_phrase(3000)), 48)
    common = repeated_passages.common_minimisers(docs, 13, 48)

    def largest(common):
        """The largest bucket's size as a multiple of the average."""
        sent = repeated_passages.send_strings(docs, 13, 48, common).groupBy("bucket").agg(F.sum(F.length("parcel")).alias("n"))
        sizes = [r.n for r in sent.collect()]
        return max(sizes) * 48 / sum(sizes)

    assert len(common) == 1
    assert largest(repeated_passages.NONE) > 3 and largest(common) < 2


def test_passages_around_a_common_phrase_are_removed(spark):
    got = repeated_passages.remove_repeats(documents(spark, with_phrase(600)), blocks=8).where("n_removed > 0").collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(i, 20) for i in range(15, 600, 30)]


def test_components_of_any_shape_take_their_lowest_id(spark):
    """A long path, a star, a ring in random order, two separate pairs, repeats, loops and missing ends."""
    ring = [(i * 37) % 101 + 1000 for i in range(101)]
    links = [*((i, i + 1) for i in range(1, 200)), *((500, i) for i in range(501, 600)), *zip(ring, ring[1:] + ring[:1]),
             (801, 800), (803, 802), (803, 802), (900, 900), (None, 3), (7, None)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {**dict.fromkeys(range(1, 201), 1), **dict.fromkeys(range(500, 600), 500), **dict.fromkeys(ring, 1000),
            800: 800, 801: 800, 802: 802, 803: 802}
    assert sorted(map(tuple, got)) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_stars_around_their_lowest_id_merge_in_one_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    got = connected_components(spark.createDataFrame([(i % 3, i) for i in range(3, 300)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, i % 3) for i in range(300)]
    assert written.count("merges") == 1
