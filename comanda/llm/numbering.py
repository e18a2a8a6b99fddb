"""Gapless row numbers in groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is numbered in. The numbers depend on it, so it is the same for every cluster.
CELLS = 256


def numbered(rows: DataFrame, group: list[str], key: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, without bringing a group into one task.

    Rows of a group are dealt by hash of ``key`` over CELLS cells and numbered in each; the counts of the
    cells before it are added. So the same rows get the same numbers, however they are partitioned. ``rows`` is read twice, so it
    should be a written table. Rows with equal keys are numbered in any order. Null group values match."""
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*key), F.lit(CELLS)))
    by = [f"_group{i}" for i in range(len(group))]
    counts = dealt.groupBy(*[F.col(g).alias(b) for g, b in zip(group, by)], F.col("_cell").alias("_at")).count()
    before = counts.select(*by, "_at", F.sum("count").over(
        Window.partitionBy(*by).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    same = F.col("_cell") == F.col("_at")
    for g, b in zip(group, by):
        same = same & F.col(g).eqNullSafe(F.col(b))
    placed = dealt.withColumn(name, F.row_number().over(Window.partitionBy(*group, "_cell").orderBy(*key)))
    return placed.join(before, same).withColumn(
        name, F.col(name) - 1 + F.coalesce("_before", F.lit(0))).drop("_cell", "_at", "_before", *by)
