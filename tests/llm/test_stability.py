"""Results that must not depend on how rows are partitioned, and copies that must stay together."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
from rows import documents

from comanda.llm import licenses, mixing, sharding


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def equal_sizes():
    """Documents of few different sizes, so that it is open which of them a mix repeats."""
    return [(i, " ".join([f"w{i}"] * (3 + i % 4))) for i in range(400)]


def test_mix_and_shards_do_not_depend_on_partitions(spark, partitions):
    found = []
    for n in (3, 7):
        partitions(n)
        docs = documents(spark, equal_sizes()).repartition(n)
        found.append((sorted(map(tuple, mixing.mix_sources(docs, (3, 1, 2), 1.5).select("doc_id", "taken").collect())),
                      sorted(map(tuple, sharding.assign_shards(docs, 5).collect()))))
    assert found[0] == found[1]


def test_copies_share_a_shard(spark):
    dice = random.Random(8)
    texts = [" ".join(dice.choices("abcdefgh", k=dice.randint(1, 200))) for _ in range(600)]
    rows = [(i, texts[i % 600 if i < 900 else i % 7]) for i in range(1100)]
    got = sharding.assign_shards(documents(spark, rows), 6).collect()
    of = {r.doc_id: r.shard for r in got}
    assert all(of[i] == of[i % 600] for i in range(600, 900)) and all(of[i] == of[i % 7] for i in range(900, 1100))
    sizes = [sum(r.size for r in got if r.shard == k) for k in range(6)]
    assert max(sizes) - min(sizes) < 0.15 * sum(sizes) / 6


def test_text_too_common_for_one_shard_is_split(spark):
    got = sharding.assign_shards(documents(spark, [(i, "same text" if i % 2 else f"text {i}") for i in range(2000)]), 5).collect()
    sizes = [sum(r.size for r in got if r.shard == k) for k in range(5)]
    assert max(sizes) - min(sizes) < 0.15 * sum(sizes) / 5


def test_license_of_an_organisation_with_a_long_name(spark):
    text = next(text for name, text in licenses.whole_texts() if name == "BSD-3-Clause")
    named = text.replace("the copyright holder nor the names", "the " + "very " * 60 + "long named institute nor the names")
    assert named != text
    got = licenses.scan_licenses(documents(spark, [(1, named)]), licenses.known_digests(spark)).where("scope = 'text'").collect()
    assert [r.license_id for r in got] == ["BSD-3-Clause"]
