"""Mixing sources to target weights by entropy balancing.

Each document gets the rate nearest to one copy, in relative entropy, with which its source supplies the
wanted number of words. The dual of that problem has one multiplier per source, and a document's rate is
tilted exponentially by its size; Newton steps over the whole corpus find the multipliers. Rates then
become whole copies, carrying the rounding error on from larger to smaller documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.numbering import numbered
from comanda.session import materialize, prepare

MAX_COPIES = 2
STEPS = 40
#: Newton steps end when every source is this close to its target, as a share of it.
CLOSE = 1e-4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, weights: Sequence[float], total: float, most: float = MAX_COPIES) -> DataFrame:
    """Targets for (source, source_size) rows: ``total`` times all sizes, by weight.

    Weights repeat over the sources in code-point order, null last. No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight until none is above."""
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (
        (F.row_number().over(everything) - 1) % len(weights) + 1).cast("int")))
    # Sources fill up in the order of size by weight: find the level at which the sum is reached.
    full = F.lit(most) * F.col("source_size")
    filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(total) * F.sum("source_size").over(whole) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
             ) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level).withColumn("full", full)
    # Levels rise up to the first source that its level does not fill, and fall after it.
    cut = F.max(F.when(F.col("full") > F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    return levelled.withColumn("cut", cut).select(
        "source", "source_size", F.least("full", F.coalesce(F.col("cut") * F.col("weight"), F.col("full"))).alias("target"))


def _rate(x: Column, tilt: Column) -> Column:
    """Copies between 0 and MAX_COPIES; an untilted document has half of that."""
    return MAX_COPIES / (1 + F.exp(-F.greatest(F.least(tilt * x, F.lit(60.0)), F.lit(-60.0))))


def solve_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, target, mean, tilt): Newton steps on the dual, held inside a bracket that halves if a step leaves it."""
    state = materialize(
        cells.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .where("source_size > 0").select(
            "source", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
            (F.col("target") >= MAX_COPIES * F.col("source_size") * (1 - 1e-9)).alias("done")), "tilts")
    state = state.withColumn("tilt", F.when(F.col("done"), 1e9).otherwise(F.col("tilt")))
    for _ in range(STEPS):
        x = F.col("size") / F.col("mean")
        rate = _rate(x, F.col("tilt"))
        words = F.col("size") * F.col("n")
        both = state.join(cells.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        keys = ["source", "target", "mean", "tilt", "low", "high", "done"]
        found = both.groupBy(*keys).agg(F.sum(words * rate).alias("taken"),
                                        F.sum(words * x * rate * (1 - rate / MAX_COPIES)).alias("slope"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - (F.col("taken") - F.col("target")) / F.greatest("slope", F.lit(1e-9))
        close = F.col("done") | (F.abs(F.col("taken") - F.col("target")) <= CLOSE * F.col("target"))
        state = materialize(found.select(
            "source", "target", "mean",
            F.when(close, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), close.alias("done")), "tilts")
        if state.where("not done").isEmpty():
            break
    return state.select("source", "target", "mean", "tilt")


def _whole_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies for each size of one source, largest first, so that the words taken follow the rates' sum.

    There is a row for each distinct size; n of them take at least n * n / 2 words, so they stay few."""
    cells = cells.sort_values("size", ascending=False, kind="stable")
    size, n, wanted = (cells[c].to_numpy() for c in ("size", "n", "wanted"))
    out, owed = np.zeros(len(cells), np.int64), 0.0
    for i in range(len(cells)):
        owed += wanted[i] * size[i]
        out[i] = min(max(round(owed / size[i]), 0), MAX_COPIES * n[i])
        owed -= out[i] * size[i]
    return cells.assign(each=out // n, more=out % n)[["source", "size", "each", "more"]]


def mix_sources(docs: DataFrame, weights: Sequence[float], total: float) -> DataFrame:
    """Every document with the copies that the mix takes: doc_id, size, source_size, target, taken, copies.

    ``docs`` needs doc_id, text and source. ``total`` is the mix's words as a share of all words. A null
    source is a source of its own, last in order. Null and blank texts have no words and one copy. The
    same rows give the same mix; repeated rows are taken one by one."""
    prepare(docs.sparkSession)
    sized = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size")), "document-sizes")
    sources = materialize(share_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total),
                          "targets")
    cells = materialize(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    tilts = solve_tilts(cells, sources)
    wanted = cells.join(tilts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "size", "n", (F.col("n") * _rate(F.col("size") / F.col("mean"), F.col("tilt"))).alias("wanted"))
    copies = materialize(wanted.groupBy("source").applyInPandas(
        _whole_copies, "source string, size long, each long, more long"), "copies")
    ranked = numbered(sized, ["source", "size"], ["doc_id"], "place")
    named = sources.withColumnRenamed("source", "_source")
    one = copies.select(F.col("source").alias("_from"), F.col("size").alias("_size"), "each", "more")
    return (ranked.join(one, F.col("source").eqNullSafe(F.col("_from")) & (F.col("size") == F.col("_size")), "left")
            .join(named, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.coalesce(F.col("each") + (F.col("place") < F.col("more")).cast("long"), F.lit(1)))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def take_mix(docs: DataFrame, weights: Sequence[float], total: float) -> DataFrame:
    """The documents, all columns, each as many times as the mix takes it.

    A doc_id that several rows share takes the most copies any of them has; rows without an id stay once."""
    copies = (mix_sources(docs, weights, total).where("doc_id is not null and copies <> 1")
              .groupBy("doc_id").agg(F.max("copies").alias("_copies")))
    times = F.coalesce(F.col("_copies"), F.lit(1)).cast("int")
    return (docs.join(copies, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select(docs.columns))
