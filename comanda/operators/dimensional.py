"""Star-schema maintenance: dimension members, surrogate keys, calendar and fact rebuilds.

Dimension ids are stable: new members are numbered after the highest id held, in name order,
and existing rows never change. Fact ids are dense 1..N in (date, store, product) order and are
renumbered on each rebuild. Dense numbering never routes a whole table through one partition:
rows are range-partitioned on the order, numbered inside each partition, and shifted by the
row counts of the partitions before them (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.calendar import date_attributes, day_range, shift_years
from comanda.session import materialize

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

DIM_STORE_COLUMNS = ["store_id", "store_name"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name"]
DIM_DATE_COLUMNS = ["date_id", "year", "month", "day", "day_of_week", "quarter", "month_name",
                    "is_weekend"]
FACT_SALES_COLUMNS = ["sale_id", "store_id", "product_id", "date_id", "total_amount", "quantity"]
FACT_INVENTORY_COLUMNS = ["inventory_id", "store_id", "product_id", "date_id", "stock"]


def dense_ids(df: DataFrame, order: list[str | Column], id_col: str, start: Column | int = 0
              ) -> DataFrame:
    """Add ``id_col`` numbering rows start+1, start+2, … in ``order`` (ascending, nulls first).

    Rows equal in the order may take either id. The positioned rows are written once to the shared
    folder, so the partition counts and the per-row positions come from the same rows.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("__pos", F.monotonically_increasing_id()),
        "dense-ids",
    )
    part = F.shiftright(F.col("__pos"), _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(F.broadcast(offsets), part == F.col("__part"))
    local = F.col("__pos").bitwiseAND(F.lit(_LOCAL_MASK))
    return numbered.withColumn(
        id_col, (start_col + F.col("__off") + local + 1).cast("bigint")
    ).drop("__pos", "__part", "__off")


def distinct_members(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, compared exactly; null is one value."""
    return df.select(column).distinct()


def union_distinct(frames: list[DataFrame], column: str) -> DataFrame:
    """Distinct non-null values of ``column`` across several frames."""
    parts = [f.select(column) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(column).isNotNull()).distinct()


def max_key_offset(dim: DataFrame, id_col: str, name: str = "max_id") -> DataFrame:
    """One row: the highest id held, or 0 when the dimension is empty."""
    return dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias(name))


def new_members(candidates: DataFrame, column: str, dim: DataFrame, dim_name: str) -> DataFrame:
    """Distinct non-null candidate values equal to no name the dimension holds."""
    held = dim.select(F.col(dim_name).alias(column))
    values = candidates.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(held, column, "left_anti")


def assign_surrogate_keys(
    members: DataFrame, column: str, dim: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Number new members after the dimension's highest id, in code-point name order.

    Returns rows shaped like the dimension: (id_col, name_col)."""
    offset = max_key_offset(dim, id_col, "m").first()["m"]
    numbered = dense_ids(members, [column], id_col, int(offset))
    return numbered.select(F.col(id_col), F.col(column).alias(name_col))


def extend_dimension(
    dim: DataFrame, candidates: DataFrame, column: str, id_col: str, name_col: str
) -> DataFrame:
    """The dimension after appending the candidates it lacks; existing rows unchanged."""
    fresh = new_members(candidates, column, dim, name_col)
    added = assign_surrogate_keys(fresh, column, dim, id_col, name_col)
    return dim.select(id_col, name_col).unionByName(added)


def dim_store(dim: DataFrame, sales_final: DataFrame) -> DataFrame:
    """Stores seen in sales appended to the store dimension (stores only in stock counts are not)."""
    return extend_dimension(dim, sales_final, "tienda", "store_id", "store_name")


def dim_product(dim: DataFrame, sales_final: DataFrame, inventory_final: DataFrame) -> DataFrame:
    """Products seen in sales or stock counts appended to the product dimension."""
    seen = union_distinct([sales_final, inventory_final], "producto")
    return extend_dimension(dim, seen, "producto", "product_id", "product_name")


def calendar_range(spark, as_of: str) -> DataFrame:
    """Every day from five years before ``as_of`` to one year after it, both included."""
    anchor = F.to_date(F.lit(as_of))
    return spark.range(1).select(
        day_range(shift_years(anchor, -5), shift_years(anchor, 1)).alias("date_id")
    )


def dim_date(dim: DataFrame, as_of: str) -> DataFrame:
    """The calendar after appending each missing day of the range around ``as_of``."""
    spark = dim.sparkSession
    missing = calendar_range(spark, as_of).join(
        dim.select("date_id"), "date_id", "left_anti"
    )
    added = missing.select("date_id", *date_attributes("date_id"))
    return dim.select(*DIM_DATE_COLUMNS).unionByName(added)


def lookup_ids(df: DataFrame, dim: DataFrame, name: str, dim_name: str, id_col: str) -> DataFrame:
    """Attach the id whose dimension name equals ``name`` exactly; a miss gives null, and a
    name held under several ids repeats the row per id. Dimensions are small, so Spark's
    size-checked broadcast (or AQE at run time) keeps this join map-side."""
    ids = dim.select(F.col(dim_name).alias(name), F.col(id_col))
    return df.join(ids, name, "left")


def _with_ids(rows: DataFrame, dim_store_df: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    rows = lookup_ids(rows, dim_store_df, "tienda", "store_name", "store_id")
    return lookup_ids(rows, dim_product_df, "producto", "product_name", "product_id")


def _as_sales_facts(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "sale_id", "store_id", "product_id", F.col("fecha").alias("date_id"),
        F.col("total").alias("total_amount"), F.col("cantidad").alias("quantity"),
    )


def fact_sales(sales_final: DataFrame, dim_store_df: DataFrame, dim_product_df: DataFrame
               ) -> DataFrame:
    """The sales fact: one row per final row (per id when a name has several), ids dense."""
    rows = _with_ids(sales_final, dim_store_df, dim_product_df)
    return _as_sales_facts(dense_ids(rows, ["fecha", "tienda", "producto"], "sale_id"))


def latest_facts(sales_final: DataFrame, dim_store_df: DataFrame, dim_product_df: DataFrame, k: int
                 ) -> DataFrame:
    """The last k rows of :func:`fact_sales`, numbered down from the row count: only these k are sorted."""
    rows = _with_ids(sales_final, dim_store_df, dim_product_df)
    order = ["fecha", "tienda", "producto"]
    last = rows.orderBy(*[F.desc(c) for c in order]).limit(k)
    back = F.row_number().over(Window.orderBy(*[F.desc(c) for c in order])) - 1
    return _as_sales_facts(last.withColumn("sale_id", F.lit(rows.count()).cast("bigint") - back))


def fact_inventory(inventory_final: DataFrame, dim_store_df: DataFrame,
                   dim_product_df: DataFrame) -> DataFrame:
    """The inventory fact: stores the dimension lacks (depots) keep a null store id."""
    rows = _with_ids(inventory_final, dim_store_df, dim_product_df)
    numbered = dense_ids(rows, ["fecha", "tienda", "producto"], "inventory_id")
    return numbered.select(
        "inventory_id", "store_id", "product_id", F.col("fecha").alias("date_id"), "stock"
    )


# The same results as DuckDB SQL, for the dimension queries, used by tests. Name order is byte order,
# which for UTF-8 text is code-point order.
DISTINCT_MEMBERS_SQL = "SELECT DISTINCT tienda FROM pos_sales_raw"
MAX_KEY_OFFSET_SQL = (
    "SELECT CAST(coalesce(max(store_id), 0) AS BIGINT) AS max_id FROM store_registry"
)
UNION_DISTINCT_SQL = (
    "SELECT producto FROM sales_ledger WHERE producto IS NOT NULL UNION "
    "SELECT producto FROM stock_ledger WHERE producto IS NOT NULL"
)
ASSIGN_SURROGATE_KEYS_SQL = (
    "WITH m AS (SELECT DISTINCT producto FROM pos_sales_raw WHERE producto IS NOT NULL AND "
    "producto NOT IN (SELECT product_name FROM product_registry)) SELECT CAST(row_number() OVER "
    "(ORDER BY producto) + (SELECT coalesce(max(product_id), 0) FROM product_registry) AS BIGINT)"
    " AS product_id, producto AS product_name FROM m"
)
DIM_STORE_SQL = (
    "WITH m AS (SELECT DISTINCT tienda FROM sales_ledger WHERE tienda IS NOT NULL AND tienda NOT "
    "IN (SELECT store_name FROM store_registry)) SELECT store_id, store_name FROM store_registry "
    "UNION ALL SELECT CAST(row_number() OVER (ORDER BY tienda) + (SELECT coalesce(max(store_id), "
    "0) FROM store_registry) AS BIGINT), tienda FROM m"
)
DIM_PRODUCT_SQL = (
    "WITH u AS (SELECT producto FROM sales_ledger UNION SELECT producto FROM stock_ledger), "
    "m AS (SELECT producto FROM u WHERE producto IS NOT NULL AND producto NOT IN (SELECT "
    "product_name FROM product_registry)) SELECT product_id, product_name FROM product_registry "
    "UNION ALL SELECT CAST(row_number() OVER (ORDER BY producto) + (SELECT coalesce("
    "max(product_id), 0) FROM product_registry) AS BIGINT), producto FROM m"
)
DIM_DATE_SQL = (
    "WITH r AS (SELECT CAST(d AS DATE) AS date_id FROM generate_series(DATE '2026-06-01' - "
    "INTERVAL 5 YEAR, DATE '2026-06-01' + INTERVAL 1 YEAR, INTERVAL 1 DAY) AS t(d)) "
    "SELECT * FROM calendar_days UNION ALL SELECT date_id, CAST(year(date_id) AS BIGINT), "
    "CAST(month(date_id) AS BIGINT), CAST(day(date_id) AS BIGINT), CAST(dayofweek(date_id) + 1 "
    "AS BIGINT), CAST(quarter(date_id) AS BIGINT), monthname(date_id), dayofweek(date_id) IN "
    "(0, 6) FROM r WHERE date_id NOT IN (SELECT date_id FROM calendar_days)"
)
ANTI_JOIN_NEW_MEMBERS_SQL = (
    "SELECT DISTINCT tienda FROM sales_ledger WHERE tienda IS NOT NULL AND tienda NOT IN "
    "(SELECT store_name FROM store_registry)"
)
DATE_PARTS_SQL = (
    "SELECT fecha, CAST(year(fecha) AS BIGINT) AS year, CAST(month(fecha) AS BIGINT) AS month, "
    "CAST(day(fecha) AS BIGINT) AS day, CAST(dayofweek(fecha) + 1 AS BIGINT) AS day_of_week, "
    "CAST(quarter(fecha) AS BIGINT) AS quarter, monthname(fecha) AS month_name, "
    "dayofweek(fecha) IN (0, 6) AS is_weekend FROM (SELECT DISTINCT fecha FROM sales_ledger)"
)
