"""Exact quantiles per group, from counts of equal values.

Equal values are counted before they are shuffled, and a group's distinct values are then sorted, not
held in memory, so a day or a product with very many rows costs no more than a sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Each distinct value of a group with its ``n`` rows, ``up_to`` rows with at most it, and ``all`` rows."""
    counts = rows.groupBy(*group, value).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    return counts.withColumn("up_to", F.sum("n").over(whole.orderBy(value))).withColumn("all", F.sum("n").over(whole))


def reaching(value: str, percent: int) -> Column:
    """Aggregate over :func:`value_counts`: the smallest value that ``percent`` of the rows don't exceed."""
    return F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col(value)))


def median(value: str) -> Column:
    """Aggregate over :func:`value_counts`: the middle value, or the mean of the two middle ones."""
    upper = F.min(F.when(2 * F.col("up_to") > F.col("all"), F.col(value)))
    return (reaching(value, 50) + upper) / 2
