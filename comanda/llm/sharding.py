"""Sharding into parts of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their id, so copies stand together and land in one
shard. The bytes below candidate boundaries are counted exactly over all partitions; each round looks
only into the key ranges that a boundary falls into, until every boundary is close enough."""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.numbering import numbered
from comanda.session import materialize

#: Bits of a key that stand for the id, below those for the text.
ID_BITS = 24
#: Each round looks at ranges of keys that differ above these bits; one round sees whole texts.
ROUNDS = (63, 54, 45, 36, 27, ID_BITS, 15, 6, 0)
#: How far a boundary may lie from its place, as a share of one shard's bytes; and how far to spare copies.
TOLERANCE, FOR_COPIES = 0.001, 0.05


def sort_key() -> Column:
    """39 bits of the text's hash, so that copies are neighbours, above 24 bits of the id's."""
    text = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), ID_BITS + 1)
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def boundaries(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin, so that each has nearly the same sum of ``size``.

    Copies are separated only where keeping them together would move a boundary by over FOR_COPIES."""
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    open_ = {k: (0, 0) for k in range(1, shards)}  # the range of keys (prefix) and the bytes before it
    found: dict[int, int] = {}
    for above, left in pairwise(ROUNDS):
        if not open_:
            break
        parent = F.shiftright("key", above)
        inside = keyed.where(parent.isin(sorted({p for p, _ in open_.values()})))
        counted = dict(inside.groupBy(F.shiftright("key", left)).agg(F.sum("size")).collect())
        for k, (prefix, before) in list(open_.items()):
            goal = k * total / shards
            cells = range(prefix << (above - left), (prefix + 1) << (above - left))
            ends = list(accumulate((counted.get(c, 0) for c in cells), initial=before))
            at = next((i for i in range(len(cells)) if ends[i + 1] >= goal), len(cells) - 1)
            near = min((at, at + 1), key=lambda i: abs(ends[i] - goal))
            open_[k] = (cells[at], ends[at])
            allowed = max(tolerance, FOR_COPIES) if left == ID_BITS else tolerance
            if abs(ends[near] - goal) <= allowed * total / shards or left == 0:
                found[k] = (cells[0] + near) << left
                del open_[k]
    return [found[k] for k in range(1, shards)]


def assign_shards(docs: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Every row with its shard and its place there: doc_id, size, text_crc32, shard, slot.

    ``docs`` needs doc_id and text; other columns are ignored. A row's size is its text's UTF-8 bytes plus
    8 for the id; null counts as empty. Copies share a shard unless there are too many for one.
    Slots count from 0 in every shard. Repeated rows are placed one by one."""
    text = F.coalesce("text", F.lit(""))
    keyed = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), sort_key().alias("key")), "shard-keys")
    begins = F.array(*[F.lit(b).cast("long") for b in boundaries(keyed, shards, tolerance)]).cast("array<long>")
    placed = keyed.withColumn("shard", F.size(F.filter(begins, lambda b: b <= F.col("key"))))
    return numbered(placed, ["shard"], ["key", "doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
