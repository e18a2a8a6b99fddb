"""Runnable jobs of (spark, folder) over the folder's documents and labels tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm import (exact_duplicates, filter_audit, language, licenses, mixing, near_duplicates, nearest_vectors,
                         packing, periodic_runs, quality, repeated_passages, sharding, toxicity)

#: Mixing weights of the sources in name order, and the mix's words as a share of all words.
MIX_WEIGHTS, MIX_TOTAL = (3, 1, 2), 1.5
SHARDS = 24
TOXIC_AT = 0.3
#: Every so many-th vector asks for its neighbours, by id, and how many it gets.
ASKING, NEIGHBOURS = 100, 10


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def vocabulary() -> str:
    """The tokenizer file that the packing job counts tokens with, from the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def held_out() -> Column:
    """A fixed quarter of the ids, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document so that sources reach their target words."""
    return mixing.mix_sources(documents(spark, folder), MIX_WEIGHTS, MIX_TOTAL)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and the toxic spans of every document, learned from the labelled ones."""
    docs = documents(spark, folder)
    chain = toxicity.learn(docs, labels(spark, folder), ~held_out())
    return toxicity.score(docs, chain).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "spans")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents are, or state, a known licence."""
    return licenses.scan_licenses(documents(spark, folder), licenses.known_digests(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by word pairs."""
    return near_duplicates.group_near_duplicates(documents(spark, folder), width=2)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return repeated_passages.remove_repeats(documents(spark, folder)).drop("kept_text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality.rate(documents(spark, folder), labels(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those whose language is known."""
    docs = documents(spark, folder)
    return language.identify(docs, language.learn_profiles(docs, ~held_out())).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of every text, white space aside, and which of them stays."""
    digest = F.sha2(exact_duplicates.without_spaces(F.col("text")), 256)
    return exact_duplicates.group_duplicates(documents(spark, folder), {"text_sha256": digest})


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; shards hold nearly equal bytes."""
    return sharding.assign_shards(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of fixed length."""
    return packing.pack(documents(spark, folder), vocabulary())


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs in short: how many, the one that repeats its period most often, and
    digests of all runs and of the text with every run cut to its first period."""
    # Longer for its period first; whole numbers keep the comparison exact.
    def more_often(x: Column, y: Column) -> Column:
        left, right = x["length"] * y["period"], y["length"] * x["period"]
        return (F.when(left != right, F.when(left > right, -1).otherwise(1))
                .when(x["start"] != y["start"], F.when(x["start"] < y["start"], -1).otherwise(1))
                .otherwise(F.when(x["period"] < y["period"], -1).when(x["period"] > y["period"], 1).otherwise(0)))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    best = F.get(F.array_sort("runs", more_often), F.lit(0))
    return periodic_runs.collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, by language, and what good text that costs."""
    return filter_audit.audit_filters(documents(spark, folder), labels(spark, folder))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours, by inner product over all vectors, of every hundredth one."""
    return nearest_vectors.top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % ASKING == 0, NEIGHBOURS)
