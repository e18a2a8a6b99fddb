"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.session import materialize


def _merged(links: DataFrame, turn: int | None) -> DataFrame:
    """(id, into): each end of a link merges into the first of itself and its neighbours, by id or in this turn's
    random order."""
    def place(id_: str) -> Column:
        return F.col(id_) if turn is None else F.xxhash64(F.lit(turn), id_)

    both = links.select("a", "b").union(links.select("b", "a"))
    return (both.groupBy("a").agg(F.min_by("b", place("b")).alias("b"))
            .select(F.col("a").alias("id"), F.when(place("b") < place("a"), F.col("b")).otherwise(F.col("a")).alias("into")))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its lowest id.

    Every round merges ids with a neighbour and keeps only the links between what is left, so that the
    graph shrinks by a constant factor a round, whatever its shape. Merging into the lowest id settles stars
    around their lowest id at once, but a chain only link by link; from the first round that leaves over half
    of the links, the order is random. Each round is written, so a lost executor costs one round. A null end
    links nothing."""
    def between(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    links = materialize(links.where("a is not null and b is not null and a <> b").select(*between("a", "b")).distinct(), "links")
    merges = [materialize(_merged(links, None), "merges")]
    left, by_id = links.count(), True
    while True:
        into = merges[-1]
        links = materialize(
            links.join(into.toDF("a", "to_a"), "a").join(into.toDF("b", "to_b"), "b").where("to_a <> to_b")
            .select(*between("to_a", "to_b")).distinct(), "links")
        before, left = left, links.count()
        if not left:
            break
        by_id = by_id and 2 * left <= before
        merges.append(materialize(_merged(links, None if by_id else len(merges)), "merges"))
    labels = reduce(lambda known, more: known.join(more.toDF("into", "next"), "into", "left")
                    .select("id", F.coalesce("next", "into").alias("into")), merges)
    lowest = labels.groupBy("into").agg(F.min("id").alias("component"))
    return materialize(labels.join(lowest, "into").select("id", "component"), "labels")
