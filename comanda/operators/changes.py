"""What merges of landed files change in a final table: change capture, retraction, late changes.

A merge is known by its winners: for each key the values of the last file that holds it (see
:func:`comanda.operators.files.last_file_wins`). Comparing winners with the table costs one join on
the key and never needs the merged table itself. A null or NaN equals its like."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.money import exact_sum, exact_sum_parts


def _equal(left: str, right: str, values: list[str]) -> Column:
    return reduce(and_, [F.col(left + v).eqNullSafe(F.col(right + v)) for v in values])


def _prefixed(df: DataFrame, keys: list[str], values: list[str], prefix: str) -> DataFrame:
    """Keys, values under a prefixed name, and a flag of that name that is true where a row matches."""
    return df.select(*keys, *[F.col(v).alias(prefix + v) for v in values], F.lit(True).alias(prefix))


def merge_changes(target: DataFrame, winners: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Rows that merging ``winners`` into ``target`` updates or inserts: keys, ``change``, the old
    values, the new ones, and every further column of ``winners``.

    A key held twice in the target gives a row for each of its rows that changes."""
    old = _prefixed(target, keys, values, "old_")
    joined = winners.join(old, keys, "left")
    change = F.when(F.col("old_").isNull(), "insert").when(~_equal("old_", "", values), "update")
    others = [c for c in winners.columns if c not in [*keys, *values]]
    return joined.withColumn("change", change).where("change is not null").select(
        *keys, "change", *["old_" + v for v in values], *values, *others)


def merged_with_and_without(base: DataFrame, accepted: DataFrame, taken_back: Column, keys: list[str],
                            values: list[str]) -> DataFrame:
    """Every row of the table that merging all ``accepted`` rows into ``base`` gives: its values then, as ``bad_``
    columns, those it has without the files ``taken_back``, and whether it is ``gone`` without them.

    One aggregation finds the last file for each key both ways, so the rows are shuffled once."""
    latest = F.struct("received_at", "source_file", *values)
    won = accepted.repartition(*keys[:2]).groupBy(*keys).agg(
        F.max(latest).alias("every"), F.max(F.when(~F.coalesce(taken_back, F.lit(False)), latest)).alias("remaining"))
    rows = base.select(*keys, *values, F.lit(True).alias("own")).join(won, keys, "full")

    def merged(winner: str, v: str) -> Column:
        return F.when(F.col(winner).isNotNull(), F.col(f"{winner}.{v}")).otherwise(F.col(v))

    return rows.select(*keys, *[merged("every", v).alias("bad_" + v) for v in values],
                       *[merged("remaining", v).alias(v) for v in values],
                       (F.col("own").isNull() & F.col("remaining").isNull()).alias("gone"))


def retracted_rows(both: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The rows of :func:`merged_with_and_without` that differ: ``restored`` to a remaining file's values or to
    their own, or ``removed``."""
    return (both.where(F.col("gone") | ~_equal("bad_", "", values))
            .select(*keys, F.when(F.col("gone"), "removed").otherwise("restored").alias("change"), *["bad_" + v for v in values], *values))


def month_close_changes(base: DataFrame, accepted: DataFrame, days: int) -> DataFrame:
    """Per store and month of sale: the amount when the month's books closed, ``days`` full days after
    its end, and now, with the rows that came or changed since.

    ``accepted`` holds the cleaned rows of merged files. Both tables are known from one aggregation: the last
    file for each key, and the last one before the close of the key's month."""
    month = F.trunc("fecha", "month").cast("date")
    closes = F.date_add(F.add_months(month, 1), days).cast("timestamp")
    keys = ["fecha", "tienda", "producto"]
    latest = F.struct("received_at", "source_file", F.col("total").alias("total"))
    won = accepted.groupBy(*keys).agg(
        F.max(latest).alias("now"), F.max(F.when(F.col("received_at") < closes, latest)).alias("then"))
    rows = base.select(*keys, "total", F.lit(True).alias("own")).join(won, keys, "full")
    now = F.when(F.col("now").isNotNull(), F.col("now.total")).otherwise(F.col("total"))
    then = F.when(F.col("then").isNotNull(), F.col("then.total")).otherwise(F.col("total"))
    rows = rows.select("tienda", month.alias("month"), now.alias("now"), then.alias("then"),
                       (F.col("own").isNull() & F.col("then").isNull()).alias("new"))
    return (
        rows.groupBy("tienda", "month")
        .agg(*exact_sum_parts("then", "at_close"), *exact_sum_parts("now", "latest"),
             F.count_if("new").alias("new_rows"), F.count_if(~F.col("new") & ~F.col("then").eqNullSafe(F.col("now"))).alias("changed_rows"))
        .select("tienda", "month", exact_sum("at_close").alias("at_close"), exact_sum("latest").alias("latest"),
                "new_rows", "changed_rows")
    )
