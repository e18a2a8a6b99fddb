"""Exact duplicates: equal texts apart from white space, found by length, then opening, then whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.session import materialize

#: Characters of a text that the second comparison hashes.
OPENING = 256


def without_spaces(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; null as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\v\f":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def group_duplicates(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Every row with the document that stands for its text: doc_id, keep_id, group_size, kept.

    ``docs`` needs doc_id and text. Of equal texts the row with the most characters stays, then the lowest
    doc_id; null and blank texts are all equal. Of repeated rows with the winning id all are kept; rows
    without an id rank last. ``carry`` names further columns to compute from the input rows and return.

    The first pass keeps two numbers per row, length and hash of the opening. Only texts that share both
    with another are read whole and hashed; all others are known to be unique."""
    carry = carry or {}
    bare = without_spaces(F.col("text"))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("points"),
        *[c.alias(n) for n, c in carry.items()], bare.alias("bare")).select(
        "*", F.octet_length("bare").alias("length"), F.xxhash64(F.substring("bare", 1, OPENING)).alias("opening"))
    sizes = materialize(keyed.drop("bare"), "text-sizes")
    lengths = sizes.groupBy("length").count().where("count > 1").select("length")
    suspects = materialize(sizes.join(lengths, "length", "left_semi").groupBy("length", "opening").count()
                           .where("count > 1").select("length", "opening"), "suspects")
    on = ["length", "opening"]
    whole = materialize(keyed.join(suspects, on, "left_semi").withColumn("digest", F.sha2("bare", 256)).drop("bare"),
                        "whole-digests")
    order = F.struct(F.col("points"), F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("back"))
    groups = materialize(whole.groupBy("digest").agg(F.max(order).alias("best"), F.count("*").alias("group_size"))
                         .select("digest", (-F.col("best.back")).alias("keep_id"), "group_size"), "groups")
    names = ["doc_id", "keep_id", "group_size", "points", *carry]
    found = whole.join(groups, "digest").select(*names)
    alone = sizes.join(suspects, on, "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "points", *carry)
    return found.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document, with all columns, for each text, white space aside.

    Rows are told apart by id and text: another text with the id of a copy stays, and of repeated rows, or
    copies that all lack an id, one with the most characters stays."""
    digest = F.sha2(without_spaces(F.col("text")), 256)
    groups = group_duplicates(docs, {"digest": digest})
    gone = groups.where("not kept").select("doc_id", "digest").distinct()
    again = materialize(groups.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
                        .select("doc_id", "digest"), "repeated-rows")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))

    def among(other: DataFrame, how: str, rows: DataFrame = rows) -> DataFrame:
        return rows.join(other, rows["doc_id"].eqNullSafe(other["doc_id"]) & (rows["digest"] == other["digest"]), how)

    left = among(gone, "left_anti")
    longest = among(again, "left_semi").groupBy("doc_id", "digest").agg(
        F.max_by("row", F.struct(F.length("row.text"), F.xxhash64("row.text"))).alias("row"))
    return among(again, "left_anti", left).select("row.*").union(longest.select("row.*"))
