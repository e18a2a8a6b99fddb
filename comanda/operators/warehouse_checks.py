"""Checks of the final tables and dimensions, and of names that mean the same."""

from __future__ import annotations

import unicodedata
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.quality import KEY_COLUMNS


def _counted(table: str, totals: DataFrame, rules: list[str]) -> DataFrame:
    """One row for each rule from a single row of totals; a table without rows fails none."""
    failed = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).cast("bigint").alias("failed")) for r in rules]))
    return totals.select(F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"), failed.alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "checked", "r.failed")


def check_final_table(name: str, table: DataFrame, measures: list[str], signed: str,
                      store_names: DataFrame, product_names: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows of a final table that break each rule: repeated_key, missing_value, negative_value, unknown_store,
    unknown_product, unknown_date. The last three frames hold what the dimensions know, in one column each.

    Rows are counted per key first; the dimensions are looked up once for each key."""
    types = dict(table.dtypes)
    missing = reduce(or_, [F.col(m).isNull() | (F.isnan(m) if types[m] in ("double", "float") else F.lit(False)) for m in measures])
    keys = table.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("n"), F.count_if(missing).alias("missing"),
                                           F.count_if(F.col(signed) < 0).alias("negative"))
    known = {"fecha": dates, "tienda": store_names, "producto": product_names}
    for column, held in known.items():
        keys = keys.join(held.toDF(column).distinct().withColumn(f"known_{column}", F.lit(True)), column, "left")

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")))

    totals = keys.agg(
        F.sum("n").alias("checked"), rows(F.col("n") > 1).alias("repeated_key"), F.sum("missing").alias("missing_value"),
        F.sum("negative").alias("negative_value"), rows(F.col("known_tienda").isNull()).alias("unknown_store"),
        rows(F.col("known_producto").isNull()).alias("unknown_product"), rows(F.col("known_fecha").isNull()).alias("unknown_date"))
    return _counted(name, totals, [c for c in totals.columns if c != "checked"])


def check_names(name: str, dimension: DataFrame, column: str) -> DataFrame:
    """Rows of a dimension whose name another row has too."""
    names = dimension.groupBy(column).agg(F.count("*").alias("n"))
    return _counted(name, names.agg(F.sum("n").alias("checked"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_name")),
                    ["repeated_name"])


def canonical_name(name: Column) -> Column:
    """The name composed (NFC), in lower case, with single spaces and none at the ends.

    Spark has no Unicode composition; a dimension's names are few and pass through Python in batches."""
    @F.pandas_udf("string")
    def canonical(names: pd.Series) -> pd.Series:
        return names.map(lambda n: " ".join(unicodedata.normalize("NFC", n).lower().split()), na_action="ignore")

    return canonical(name)


def match_names(dimension: str, table: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Every row of a dimension with the lowest id among the names that are canonically the same."""
    rows = table.select(F.lit(dimension).alias("dimension"), F.col(id_column).alias("id"), F.col(name_column).alias("name"))
    same = Window.partitionBy("__same")
    return rows.withColumn("__same", canonical_name(F.col("name"))).withColumn("master_id", F.min("id").over(same)).drop("__same")
