"""Near-duplicate groups: documents whose sets of word shingles are nearly the same.

One-permutation hashing with optimal densification gives each distinct set a signature; sets that share
a band of it meet in a bucket. A bucket first proposes a star, its lowest document against each other
one, and every proposal is confirmed on the full sets. Stars that the confirmed links leave in more
than one piece are then compared across the pieces, so that no link is lost. Only documents that share
one of their rarest shingles can be alike, so a star of unlike documents costs no comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.components import connected_components
from comanda.llm.kept import let_go
from comanda.llm.words import Text, by_size, mix, span_hashes, window_starts
from comanda.session import materialize, prepare

SHINGLE = 5
PERCENT = 80
#: Signature bins, and bins in a band. Sets at similarity 0.8 share one of the 42 bands but for 3 in a million.
BINS, BAND = 256, 6
BANDS = BINS // BAND
#: Documents, or else shingles, that travel as one row when pieces are compared, and piles on a side of one task's share.
PILE, PILE_SHINGLES, SHARE = 64, 1 << 17, 8
#: Bytes of text whose shingles are made at once; their hashes and sorts take many times as much.
SLICE = 1 << 20
EMPTY = np.uint64(0)
_TRY = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def shingle_sets(text: Text, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row bounds and the sorted distinct shingle hashes of each row."""
    words = text.lower_ascii().words()
    hashes = words.hashes()
    start = window_starts(words.first, width)
    end = start + width
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < width))  # the whole sequence is the one shingle
    start, end = np.append(start, words.first[short]), np.append(end, words.first[short + 1])
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    found = np.maximum(span_hashes(hashes, start, end), np.uint64(1))
    bounds = np.searchsorted(start, words.first)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.concatenate([[0], np.cumsum(fresh)])[bounds], found[fresh]


def signatures(bounds: np.ndarray, found: np.ndarray) -> np.ndarray:
    """One row of BINS values for each non-empty set; the lowest hash of each bin, empty bins filled from others."""
    n = np.diff(bounds)
    row = np.repeat(np.arange(len(n)), n)
    bin_ = (found >> np.uint64(56)).astype(np.int64)
    fresh = np.ones(len(found), bool)
    fresh[1:] = (bin_[1:] != bin_[:-1]) | (row[1:] != row[:-1])
    out = np.full((len(n), BINS), EMPTY)
    out[row[fresh], bin_[fresh]] = found[fresh]
    own = out != EMPTY
    r, b = np.nonzero(~own & (n > 0)[:, None])
    for k in range(BINS):  # an empty bin asks the others in an order of its own, the same for all sets
        if not len(r):
            break
        from_ = _TRY[b, k]
        hit = own[r, from_]
        out[r[hit], b[hit]] = out[r[hit], from_[hit]]
        r, b = r[~hit], b[~hit]
    return out


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=SLICE):
            bounds, found = shingle_sets(Text.of(batch.column("text")), width)
            sums = [np.concatenate([[EMPTY], np.cumsum(x, dtype=np.uint64)]) for x in (found, mix(found + np.uint64(9)))]
            flat = signatures(bounds, found)[:, :BANDS * BAND].ravel()
            start = np.arange(0, len(flat), BAND)
            bands = mix(span_hashes(flat, start, start + BAND) + (start // BAND % BANDS).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), *(_longs(s[bounds[1:]] - s[bounds[:-1]]) for s in sums),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bounds)) * BANDS, pa.int32()), _longs(bands))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return sign


def _shingle_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=SLICE):
            bounds, found = shingle_sets(Text.of(batch.column("text")), width)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), _longs(found)], ["id", "shingle"])

    return rows


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, most=SLICE):
            bounds, found = shingle_sets(Text.of(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["id", "shingles"])

    return sets


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("of_a"), batch.column("of_b"))):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return confirm


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    # A merge join at every size: the ids grow with the corpus, so they are never broadcast.
    return docs.join(ids.toDF("doc_id").distinct().hint("merge"), "doc_id", "left_semi")


def _shingles_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    return materialize(_only(docs, ids).mapInArrow(_sets(width), "id long, shingles binary"), "sets")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity; sets are made only for documents in a pair."""
    sets = _shingles_of(docs, pairs.select("a").union(pairs.select("b")), width)
    return materialize(
        pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        .mapInArrow(_confirm(percent), "a long, b long"), "links")


def _compare(percent: int):
    def unpack(pile: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sets = (pile.values.field(k) for k in ("id", "shingles"))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in sets]
        n = np.array([len(x) for x in sets])
        return ids.to_numpy(), np.concatenate(sets), n

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for asks, members in zip(batch.column("asks"), batch.column("members")):
                (a, x, n), (b, y, m) = unpack(asks), unpack(members)
                known = np.intersect1d(x, y)
                shared = np.zeros((len(a), len(b)), np.float32)
                for at in range(0, len(known), 4096):  # sets as rows of 0 and 1 over some shingles at a time
                    some = known[at:at + 4096]
                    shared += _incidence(x, n, some) @ _incidence(y, m, some).T
                i, j = np.nonzero(100 * shared >= percent * (n[:, None] + m[None, :] - shared))
                yield pa.RecordBatch.from_arrays([pa.array(a[i]), pa.array(b[j])], ["a", "b"])

    return compare


def _incidence(flat: np.ndarray, n: np.ndarray, some: np.ndarray) -> np.ndarray:
    out = np.zeros((len(n), len(some)), np.float32)
    at = np.minimum(np.searchsorted(some, flat), len(some) - 1)
    hit = some[at] == flat
    out[np.repeat(np.arange(len(n)), n)[hit], at[hit]] = 1
    return out


def _piles(rows: DataFrame, sets: DataFrame, own: str, other: str, name: str) -> DataFrame:
    """The sets of (family, id) rows in ``own`` piles, each a row, once for each share of the ``other`` side."""
    return (rows.join(sets, "id").groupBy("family", other, F.pmod(F.xxhash64("id"), own).alias("pile"))
            .agg(F.collect_list(F.struct("id", "shingles")).alias(name))
            .select("family", name, F.floor(F.col("pile") / SHARE).alias(own),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(other) - 1) / SHARE))).alias(other)))


def _split(members: DataFrame, group: str) -> DataFrame:
    """Groups of (``group``, id, piece, n) rows in more than one piece, but for settled pairs, with their
    largest piece and the piles that hold the documents outside it and all documents."""
    def piles(rows: str, shingles: str) -> Column:
        return F.ceil(F.greatest(F.expr(rows) / PILE, F.expr(shingles) / PILE_SHINGLES))

    return (members.groupBy(group, "piece").agg(F.count("*").alias("rows"), F.sum("n").alias("n"))
            .groupBy(group).agg(F.max(F.struct("rows", "piece", "n")).alias("main"), F.sum("rows").alias("rows"), F.sum("n").alias("n"))
            .where("rows > main.rows").select(
                group, "rows", F.col("main.piece").alias("main"), piles("rows - main.rows", "n - main.n").alias("ask"),
                piles("rows", "n").alias("member")))


def families(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The (centre, id, ...) rows that may have a link within their star, with the ``family`` they may have it in.

    Two sets that have ``percent`` in common, both sorted from the star's rarest to its most common
    shingle, share one in what is left of each without that percentage, and one more. Documents that share
    such a shingle are of one family; a document that shares none is left out."""
    members = members.withColumn("node", F.xxhash64("centre", "id"))
    shingles = materialize(_only(docs, members.select("id")).mapInArrow(_shingle_rows(width), "id long, shingle long"), "shingles")
    spread = members.select("centre", "node", "id").join(shingles, "id")
    often = spread.groupBy("centre", "shingle").agg(F.count("*").alias("often"))
    need = F.ceil(F.size("all") * F.lit(percent) / 100).cast("int")
    rare = materialize(
        spread.join(often, ["centre", "shingle"]).groupBy("centre", "node")
        .agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("all"))
        .select("centre", "node", F.explode(F.slice("all", F.lit(1), F.size("all") - need + 1)).alias("rare"))
        .where("rare.often > 1").select("centre", "node", "rare.shingle"), "rare-shingles")
    first = rare.groupBy("centre", "shingle").agg(F.min("node").alias("first"))
    links = rare.join(first, ["centre", "shingle"]).where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return members.join(connected_components(links).toDF("node", "family"), "node").drop("node")


def _within_stars(star: DataFrame, pieces: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links inside stars whose documents the links to the centre left in more than one piece.

    In each family of such a star, documents outside the largest piece are compared with all others, pile
    against pile, so that a large family costs few rows; its comparisons are dealt over tasks in squares
    of SHARE by SHARE piles. A star of two is settled already."""
    ends = star.select(F.col("a").alias("centre"), F.col("b").alias("id"), "n")
    members = materialize(
        ends.union(star.select("a", "a", "a_n").distinct()).join(pieces, "id", "left")
        .select("centre", "id", "n", F.coalesce("component", "id").alias("piece")), "stars")
    members = materialize(members.join(_split(members, "centre").where("rows > 2").select("centre"), "centre"), "split-stars")
    members = materialize(families(members, docs, width, percent).select("family", "id", "n", "piece"), "families")
    members = materialize(members.join(_split(members, "family"), "family"), "split-families")
    sets = _shingles_of(docs, members.select("id"), width)
    asks = _piles(members.where("piece <> main"), sets, "ask", "member", "asks")
    return materialize(
        asks.join(_piles(members, sets, "member", "ask", "members"), ["family", "ask", "member"])
        .select("asks", "members").mapInArrow(_compare(percent), "a long, b long").where("a <> b"), "links")


def _between_pieces(links: DataFrame, pieces: DataFrame) -> DataFrame:
    """The links with each end replaced by the piece it is in; an end in none is a piece of its own."""
    return (links.join(pieces.toDF("a", "of_a"), "a", "left").join(pieces.toDF("b", "of_b"), "b", "left")
            .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))


def group_near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every document with its group: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``width``-word shingles (A-Z lower-cased) have at least
    ``percent`` in common; a text with fewer words is one shingle. component_id is the lowest doc_id that
    links reach, and that document is kept. Null and blank texts have no shingles and no links. A row
    without an id is in no group and is kept. Extra columns are ignored; repeated rows stay repeated."""
    prepare(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(docs.mapInArrow(
        _sign(width), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    sets = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                       .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-sets")
    bands = sets.select("id", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    centres = materialize(bands.groupBy("band").agg(F.min(F.struct("id", "n")).alias("centre"), F.count("*").alias("size"))
                          .where("size > 1").select("band", "centre.*"), "centres")
    star = materialize(bands.alias("y").join(centres.alias("x"), "band").where("x.id < y.id").select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("a_n"), "y.n",
        (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")).alias("alike")).distinct(), "star")
    links = confirmed(star.where("alike").select("a", "b"), docs, width, percent)
    pieces = connected_components(links)
    more = _within_stars(star, pieces, docs, width, percent)
    joined = connected_components(_between_pieces(more, pieces))
    groups = (sets.select(*same, "id").join(pieces, "id", "left").withColumn("piece", F.coalesce("component", "id"))
              .join(joined.toDF("piece", "joined"), "piece", "left").select(*same, F.coalesce("joined", "piece").alias("component_id")))
    return signed.join(groups, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns, with only the lowest doc_id of each near-duplicate group.

    Rows without an id, or whose id others have too, are told apart by their text and rank after all others."""
    shared = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                         .select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    own = F.shiftright(F.xxhash64("doc_id", "text"), 2).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text").join(shared, "doc_id", "left").select(
        "row", "text", F.when(F.col("doc_id").isNull() | F.col("shared"), own).otherwise(F.col("doc_id").cast("long")).alias("doc_id"))
    gone = group_near_duplicates(rows, width, percent).where("not kept").select("doc_id").distinct()
    return rows.join(gone, "doc_id", "left_anti").select("row.*")
