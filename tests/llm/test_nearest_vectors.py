"""The exact vector search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from comanda.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score long, shard string"


def made_up_vectors():
    """Clusters, one vector that many rows share, vectors of other lengths, and rows that take no part."""
    dice = np.random.default_rng(6)
    centres = dice.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.2 * dice.normal(size=8)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[20][1]) for i in range(150)]
    rows += [(2000 + i, [float(i), 1.0]) for i in range(12)] + [(2100, [5.0]), (2110, [])]
    odd = [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [3e38] * 8]
    return rows + [(3000 + 10 * i, v) for i, v in enumerate(odd)] + [(None, rows[0][1]), rows[30], rows[30]]


def brute_force(rows, k):
    known = [(i, np.floor(1024 * np.array(v, np.float32).astype(float))) for i, v in rows
             if i is not None and v is not None and None not in v and np.isfinite(v).all() and max(v, default=0) < 1e38]
    out = []
    for at, (i, v) in enumerate(known):
        if i % 10 == 0:
            scores = sorted((-int(v @ w), j) for other, (j, w) in enumerate(known) if other != at and len(v) == len(w))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [4, 256])
def test_search_matches_all_products(spark, monkeypatch, leaf):
    rows = made_up_vectors()
    monkeypatch.setattr(nearest_vectors, "LEAF", leaf)
    vectors = spark.createDataFrame([(i, v, 0, 1, "x") for i, v in rows], SCHEMA)
    got = nearest_vectors.top_products(vectors, F.col("vec_id") % 10 == 0, 10)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10)


def test_balls_without_better_vectors_are_left_out():
    """In well separated clusters a query compares few vectors."""
    dice = np.random.default_rng(2)
    vectors = np.round(np.repeat(dice.normal(size=(40, 4)) * 1000, 500, axis=0) + dice.normal(size=(20000, 4)))
    ids = np.arange(20000)
    search = nearest_vectors.Search(nearest_vectors.BallTree(ids, ids, vectors), 5, ids[:50], vectors[:50],
                                    np.full(50, nearest_vectors.NOTHING), np.full(50, nearest_vectors.LAST))
    compared = []
    compare = search._compare
    search._compare = lambda ask, a, b: (compared.append(len(ask) * (b - a)), compare(ask, a, b))
    search.run()
    assert sum(compared) < 50 * 20000 / 5
    want = np.sort(vectors[:50] @ vectors.T - 1e18 * (ids[:50, None] == ids), axis=1)[:, ::-1][:, :5]
    assert (search.best_score == want).all()


@pytest.mark.parametrize("size", [1.0, 3e4, 9e5])
def test_long_vectors_stay_exact(size):
    """Products near 2^20, 2^50 and 2^60: each needs another number type."""
    dice = np.random.default_rng(3)
    vectors = np.floor(1024 * size * dice.normal(size=(300, 3)) / 3)
    ids = np.arange(300)
    search = nearest_vectors.Search(nearest_vectors.BallTree(ids, ids, vectors), 3, ids, vectors,
                                    np.full(300, nearest_vectors.NOTHING), np.full(300, nearest_vectors.LAST))
    search.run()
    whole = [[int(x) for x in v] for v in vectors]
    for i in range(0, 300, 30):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], w)), j) for j, w in enumerate(whole) if j != i)[:3]
        assert [(-s, j) for s, j in scores] == list(zip(search.best_score[i].tolist(), search.best_id[i].tolist()))


def test_no_vectors(spark):
    assert nearest_vectors.top_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
