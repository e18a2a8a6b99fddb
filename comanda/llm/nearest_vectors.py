"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt over shards and every shard builds one ball tree. A query walks down the tree with the
higher upper bound first and leaves out balls that cannot hold anything better than its k-th best so far.
It asks its own shard first; the k-th score found there goes with it to all other shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.session import materialize, prepare

#: Components in a shard at most, so that a tree fits in a task's memory; vectors in a leaf at most.
SHARD_VALUES, LEAF = 1 << 22, 256
NOTHING, LAST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Longer scaled vectors could have products beyond 64 bits.
LONGEST = 2.0**31
FOUND = "asker long, query_id long, vec_id long, score long"


class BallTree:
    """Vectors of one length as nested balls; a node is (first, end, children), leaves have no children."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.nodes: list[tuple[int, int, tuple[int, ...]]] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._grow(vectors, 0, len(vectors))
        self.rows, self.ids, self.vectors = rows[self.order], ids[self.order], vectors[self.order]
        self.lowest = np.array([self.ids[a:b].min() for a, b, _ in self.nodes])
        self.length = float(np.sqrt((vectors**2).sum(axis=1).max()))

    def _grow(self, vectors: np.ndarray, a: int, b: int) -> int:
        some = vectors[self.order[a:b]]
        centre = some.mean(axis=0)
        away = ((some - centre) ** 2).sum(axis=1)
        at = len(self.nodes)
        self.nodes.append((a, b, ()))
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(away.max())))
        if b - a > LEAF:  # halve along the line between two vectors that are far apart
            far = some[away.argmax()]
            other = some[((some - far) ** 2).sum(axis=1).argmax()]
            self.order[a:b] = self.order[a:b][np.argsort(some @ (other - far), kind="stable")]
            middle = (a + b) // 2
            self.nodes[at] = (a, b, (self._grow(vectors, a, middle), self._grow(vectors, middle, b)))
        return at


class Search:
    """The best k of a tree for some queries, given what each already has to beat."""

    def __init__(self, tree: BallTree, k: int, rows: np.ndarray, vectors: np.ndarray, score: np.ndarray, id_: np.ndarray):
        self.tree, self.k, self.rows, self.vectors = tree, k, rows, vectors
        self.score, self.id = score.copy(), id_.copy()  # to beat: a higher score, or the same with a lower id
        self.best_score = np.full((len(rows), k), NOTHING)
        self.best_id = np.full((len(rows), k), LAST)
        length = np.sqrt((vectors**2).sum(axis=1))
        centres, radii = np.array(tree.centres), np.array(tree.radii)
        reach = length[:, None] * (np.sqrt((centres**2).sum(axis=1)) + radii)
        # Scores are whole numbers, so the bound is the one below; the margin covers rounding.
        self.bound = np.floor(vectors @ centres.T + length[:, None] * radii + 1e-12 * reach + 1e-6)
        product = tree.length * float(length.max(initial=0))
        # Every partial sum is a whole number below the product of the lengths, so these types are exact.
        kind = np.float32 if product < 2**24 else np.float64 if product < 2**53 else np.int64
        self.mine, self.theirs = vectors.astype(kind), tree.vectors.astype(kind)

    def run(self) -> None:
        self._visit(0, np.arange(len(self.rows)))

    def _visit(self, node: int, ask: np.ndarray) -> None:
        bound, score = self.bound[ask, node], self.score[ask]
        ask = ask[(bound > score) | ((bound == score) & (self.tree.lowest[node] < self.id[ask]))]
        a, b, children = self.tree.nodes[node]
        if not len(ask):
            return
        if not children:
            self._compare(ask, a, b)
            return
        left, right = children
        first = self.bound[ask, left] >= self.bound[ask, right]
        for some, way in ((ask[first], (left, right)), (ask[~first], (right, left))):
            for child in way:
                self._visit(child, some)

    def _compare(self, ask: np.ndarray, a: int, b: int) -> None:
        score = (self.mine[ask] @ self.theirs[a:b].T).astype(np.int64)
        least = self.score[ask][:, None]
        i, j = np.nonzero((score > least) | ((score == least) & (self.tree.ids[a:b] < self.id[ask][:, None])))
        other = self.tree.rows[a:b][j] != self.rows[ask][i]
        i, j = i[other], j[other]
        if not len(i):
            return
        some = np.unique(i)
        query = np.concatenate([ask[i], np.repeat(ask[some], self.k)])
        score = np.concatenate([score[i, j], self.best_score[ask[some]].ravel()])
        id_ = np.concatenate([self.tree.ids[a:b][j], self.best_id[ask[some]].ravel()])
        order = np.lexsort((id_, ~score, query))
        query, score, id_ = query[order], score[order], id_[order]
        begin = np.flatnonzero(np.diff(query, prepend=-1))
        top = begin[:, None] + np.arange(self.k)
        at = query[begin]
        self.best_score[at], self.best_id[at] = score[top], id_[top]
        worst, last = self.best_score[at, -1], self.best_id[at, -1]
        better = (worst > self.score[at]) | ((worst == self.score[at]) & (last < self.id[at]))
        self.score[at[better]], self.id[at[better]] = worst[better], last[better]


def _vectors(column: pa.Array, scale: float) -> np.ndarray:
    """Equally long lists as rows of whole numbers, each component times ``scale`` and rounded down."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    length = batch.column("n").to_numpy()
    for n in np.unique(length).tolist():
        yield n, batch.filter(pa.array(length == n))


def _search(k: int, scale: float):
    def trees(parts: list[pa.RecordBatch]) -> dict[int, BallTree]:
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for part in parts:
            for n, some in _by_length(part):
                found.setdefault(n, []).append((some.column("row").to_numpy(), some.column("vec_id").to_numpy(),
                                                _vectors(some.column("vector"), scale)))
        return {n: BallTree(*map(np.concatenate, zip(*some))) for n, some in found.items()}

    def answers(known: dict[int, BallTree], asking: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for n, some in _by_length(asking):
            if n not in known:
                continue
            rows, ids = some.column("row").to_numpy(), some.column("vec_id").to_numpy()
            search = Search(known[n], k, rows, _vectors(some.column("vector"), scale),
                            some.column("score").to_numpy(), some.column("at_id").to_numpy())
            search.run()
            i, j = np.nonzero(search.best_score > NOTHING)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (rows[i], ids[i], search.best_id[i, j], search.best_score[i, j])],
                ["asker", "query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, and in it candidates before queries."""
        shard, parts, known = None, [], {}
        for batch in batches:
            at = batch.column("shard").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(at, prepend=-1, append=-1)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                some = batch.slice(a, b - a)
                if at[a] // 2 != shard:
                    shard, parts, known = at[a] // 2, [], {}
                if at[a] % 2 == 0:
                    parts.append(some)
                    continue
                if parts:
                    known, parts = trees(parts), []
                yield from answers(known, some)

    return search


def top_products(vectors: DataFrame, asks: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """For each row where ``asks`` holds, the k other rows with the highest inner products: query_id, rank,
    vec_id, score.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Components count as
    floor(scale * x), so scores are whole numbers. Ties go to the lower vec_id. Vectors that are null or
    hold a null or non-finite component, rows without an id, and vectors of 2^31 or more in scaled length
    take no part. Only vectors with equally many components are compared. Repeated rows each count."""
    spark = prepare(vectors.sparkSession)
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.lit(scale) * x.cast("double"), F.lit(2.0)))
    # A null component makes the sum null, a non-finite one makes it infinite or NaN: all fail the test.
    table = materialize(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                       F.coalesce(asks, F.lit(False)).alias("asks"))
        .where(F.col("vec_id").isNotNull() & (squares < LONGEST**2) & ~F.isnan(squares))
        .select(F.monotonically_increasing_id().alias("row"), "*", F.size("vector").cast("long").alias("n")), "vectors")
    values = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-values // SHARD_VALUES))
    table = table.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    columns = ["shard", "asks", "row", "vec_id", "n", "vector", "score", "at_id"]
    candidates = table.withColumn("asks", F.lit(False)).withColumn("score", F.lit(None).cast("long")).withColumn(
        "at_id", F.lit(None).cast("long")).select(columns)

    def ask(queries: DataFrame) -> DataFrame:
        return (candidates.union(queries.select(columns)).repartition(shards, "shard")
                .sortWithinPartitions("shard", "asks").mapInArrow(_search(k, scale), FOUND))

    queries = table.where("asks")
    first = materialize(ask(queries.withColumn("score", F.lit(int(NOTHING))).withColumn("at_id", F.lit(int(LAST)))),
                        "own-shard")
    place = F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id"))
    to_beat = first.withColumn("rank", place).where(F.col("rank") == k).select(
        F.col("asker").alias("row"), "score", F.col("vec_id").alias("at_id"))
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home")))
    elsewhere = (queries.withColumnRenamed("shard", "home").join(to_beat, "row", "left")
                 .withColumn("score", F.coalesce("score", F.lit(int(NOTHING))))
                 .withColumn("at_id", F.coalesce("at_id", F.lit(int(LAST))))
                 .withColumn("shard", others))
    return first.union(ask(elsewhere)).withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
