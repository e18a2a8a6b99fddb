"""The six warehouse reports, plus the newest-rows and top-k reads over them.

Reports take row-level inputs shaped like the final tables (``fecha, tienda, producto,
cantidad, total``) or the delivery table, so the same code serves the star-schema views and a
direct read of the final tables. Each report is one partial/final aggregation; money sums are
exact and quotients are rounded to cents with halves away from zero.

Ticket averages divide by the number of fact rows (one per day, store and product), not by
receipts; the product price is an unweighted mean of per-row unit prices, as the reports have
always defined them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.money import exact_sum, exact_sum_parts, round_cents
from comanda.operators.quantiles import reaching, value_counts

SALES_DAILY_COLUMNS = ["fecha", "tienda", "venta_total", "cantidad_vendida", "transacciones",
                       "ticket_promedio"]
DELIVERY_SUMMARY_COLUMNS = ["fecha", "estado", "pedidos", "monto_total", "monto_promedio"]
CONSOLIDATED_COLUMNS = ["fecha", "tienda", "venta_total", "cantidad_vendida", "transacciones",
                        "ticket_promedio", "delivery_pedidos", "delivery_monto"]


def _ticket(total: str, rows: str) -> Column:
    return round_cents(F.col(total) / F.col(rows))


def sales_daily(sales: DataFrame, sort: bool = True) -> DataFrame:
    """Per date and store name: amount, units, fact rows and amount per fact row."""
    out = (
        sales.groupBy("fecha", "tienda")
        .agg(
            *exact_sum_parts("total", "venta_total"),
            F.sum("cantidad").cast("bigint").alias("cantidad_vendida"),
            F.count(F.lit(1)).alias("transacciones"),
        )
        .withColumn("venta_total", exact_sum("venta_total"))
        .withColumn("ticket_promedio", _ticket("venta_total", "transacciones"))
        .select(*SALES_DAILY_COLUMNS)
    )
    return out.orderBy(F.desc("fecha"), F.desc("venta_total")) if sort else out


def top_products(sales: DataFrame) -> DataFrame:
    """Per product: units, revenue and the mean of per-row unit prices (rows with a zero or
    null quantity are left out of the mean), by units descending."""
    unit_price = F.try_divide(F.col("total"), F.col("cantidad").cast("double"))
    return (
        sales.groupBy("producto")
        .agg(
            F.sum("cantidad").cast("bigint").alias("total_vendido"),
            *exact_sum_parts("total", "ingreso_total"),
            F.avg(F.when(F.col("cantidad") != 0, unit_price)).alias("__price"),
        )
        .select(
            "producto",
            "total_vendido",
            exact_sum("ingreso_total").alias("ingreso_total"),
            round_cents("__price").alias("precio_promedio"),
        )
        .orderBy(F.desc("total_vendido"))
    )


def average_ticket(sales: DataFrame) -> DataFrame:
    """Per store: amount per fact row over all days, amount and fact rows."""
    return (
        sales.groupBy("tienda")
        .agg(*exact_sum_parts("total", "venta_total"), F.count(F.lit(1)).alias("transacciones"))
        .withColumn("venta_total", exact_sum("venta_total"))
        .select(
            "tienda",
            _ticket("venta_total", "transacciones").alias("ticket_promedio"),
            "venta_total",
            "transacciones",
        )
        .orderBy(F.desc("ticket_promedio"))
    )


def delivery_summary(delivery: DataFrame, sort: bool = True) -> DataFrame:
    """Per UTC event date and status as sent: orders, total and mean amount."""
    out = (
        delivery.groupBy(F.to_date("fecha_evento").alias("fecha"), F.col("estado"))
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            *exact_sum_parts("monto", "monto_total"),
            F.count("monto").alias("__n"),
        )
        .withColumn("monto_total", exact_sum("monto_total"))
        .withColumn("monto_promedio", round_cents(F.col("monto_total") / F.col("__n")))
        .select(*DELIVERY_SUMMARY_COLUMNS)
    )
    return out.orderBy(F.desc("fecha"), F.asc("estado")) if sort else out


def delivery_times(delivery: DataFrame) -> DataFrame:
    """Per day of delivery: orders, and the mean and 90th percentile of minutes from the first
    PREPARANDO to the first ENTREGADO message by event time, statuses in any case.

    Orders without both, or delivered before they started, are left out."""
    def first(status: str) -> Column:
        return F.min(F.when(F.lower("estado") == status, F.col("fecha_evento")))

    orders = (delivery.where("pedido_id is not null").groupBy("pedido_id")
              .agg(first("preparando").alias("start"), first("entregado").alias("end")).where("end >= start")
              .select(F.to_date("end").alias("fecha"), (F.unix_micros("end") - F.unix_micros("start")).alias("micros")))
    minute = F.lit(60e6)
    return value_counts(orders, ["fecha"], "micros").groupBy("fecha").agg(
        F.sum("n").alias("pedidos"),
        (F.sum(F.col("micros").cast("decimal(20,0)") * F.col("n")).cast("double") / F.sum("n") / minute).alias("minutos_promedio"),
        (reaching("micros", 90) / minute).alias("minutos_p90"))


def latest_stock(rows: DataFrame, group: list[str], newest: list[str], keep: list[str]
                 ) -> DataFrame:
    """Per group, the row that is greatest in ``newest`` (a null group value is one group)."""
    best = F.max(F.struct(*newest, *keep)).alias("__w")
    return rows.groupBy(*group).agg(best).select(
        *group, *[F.col(f"__w.{c}").alias(c) for c in [*newest, *keep]]
    )


def inventory_current(fact_inventory: DataFrame, dim_store: DataFrame, dim_product: DataFrame
                      ) -> DataFrame:
    """Latest stock row per (store id, product id) with names attached. Date ties go to the
    highest fact id, that is the greatest (store, product) name pair of that day."""
    latest = latest_stock(
        fact_inventory, ["store_id", "product_id"], ["date_id", "inventory_id"], ["stock"]
    )
    named = latest.join(dim_store, "store_id", "left").join(dim_product, "product_id", "left")
    return named.select(
        F.col("store_name").alias("tienda"),
        F.col("product_name").alias("producto"),
        "stock",
        F.col("date_id").alias("fecha"),
    )


def inventory_current_from_final(inventory_final_ids: DataFrame) -> DataFrame:
    """:func:`inventory_current` computed straight from the final table with ids attached
    (``fecha, tienda, producto, stock, store_id, product_id``), skipping fact numbering: the
    fact id order is (fecha, tienda, producto), so the tie-break is the same."""
    latest = latest_stock(
        inventory_final_ids, ["store_id", "product_id"], ["fecha", "tienda", "producto"], ["stock"]
    )
    return latest.select(
        F.when(F.col("store_id").isNotNull(), F.col("tienda")).alias("tienda"),
        F.when(F.col("product_id").isNotNull(), F.col("producto")).alias("producto"),
        "stock",
        "fecha",
    )


def consolidated_report(daily: DataFrame, summary: DataFrame) -> DataFrame:
    """Daily sales per store full-outer-joined with daily delivery per status on the date
    alone. Every (store, status) pair of a day gives a row, so sums over it overcount."""
    d = summary.select(
        "fecha", F.col("pedidos").alias("delivery_pedidos"),
        F.col("monto_total").alias("delivery_monto"),
    )
    s = daily.select(*SALES_DAILY_COLUMNS)
    return s.join(d, "fecha", "full").select(*CONSOLIDATED_COLUMNS).orderBy(F.desc("fecha"))


def newest(df: DataFrame, column: str, k: int = 20) -> DataFrame:
    """The first k rows by ``column`` descending, nulls last."""
    return df.orderBy(F.col(column).desc_nulls_last()).limit(k)


def top_k(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k largest rows by a numeric column; NaN ranks below every number, nulls last."""
    c = F.col(column)
    rank = F.when(c.isNull(), 2).when(F.isnan(c), 1).otherwise(0)
    return df.orderBy(rank.asc(), c.desc()).limit(k)


def by_stock(current: DataFrame) -> DataFrame:
    """Current stock rows, lowest stock first (nulls first)."""
    return current.orderBy(F.col("stock").asc_nulls_first())


def star_sales(fact_sales: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales facts with names attached, shaped like the final table for the reports."""
    return (
        fact_sales.join(dim_store, "store_id", "left")
        .join(dim_product, "product_id", "left")
        .select(
            F.col("date_id").alias("fecha"),
            F.col("store_name").alias("tienda"),
            F.col("product_name").alias("producto"),
            F.col("quantity").alias("cantidad"),
            F.col("total_amount").alias("total"),
        )
    )


# The same results as DuckDB SQL, for the reports over the sales final table, used by tests. Money is
# summed exactly as decimals and quotients rounded half away from zero, as above.
_ROUND = "(sign({x}) * floor(abs({x}) * 100 + 0.5) / 100)"
SALES_DAILY_SQL = (
    "WITH g AS (SELECT fecha, tienda, CAST(SUM(CAST(total AS DECIMAL(38,9))) AS DOUBLE) AS "
    "venta_total, CAST(SUM(cantidad) AS BIGINT) AS cantidad_vendida, count(*) AS transacciones "
    "FROM sales_ledger GROUP BY fecha, tienda) SELECT fecha, tienda, venta_total, "
    "cantidad_vendida, transacciones, " + _ROUND.format(x="(venta_total / transacciones)")
    + " AS ticket_promedio FROM g ORDER BY fecha DESC, venta_total DESC"
)
TOP_PRODUCTS_SQL = (
    "SELECT producto, CAST(SUM(cantidad) AS BIGINT) AS total_vendido, "
    "CAST(SUM(CAST(total AS DECIMAL(38,9))) AS DOUBLE) AS ingreso_total, "
    + _ROUND.format(x="AVG(CASE WHEN cantidad <> 0 THEN total / cantidad END)")
    + " AS precio_promedio FROM sales_ledger GROUP BY producto ORDER BY total_vendido DESC"
)
AVERAGE_TICKET_SQL = (
    "WITH g AS (SELECT tienda, CAST(SUM(CAST(total AS DECIMAL(38,9))) AS DOUBLE) AS venta_total,"
    " count(*) AS transacciones FROM sales_ledger GROUP BY tienda) SELECT tienda, "
    + _ROUND.format(x="(venta_total / transacciones)")
    + " AS ticket_promedio, venta_total, transacciones FROM g ORDER BY ticket_promedio DESC"
)


def _consolidated_sql() -> str:
    from comanda.operators.events import DELIVERY_SUMMARY_SQL, _PARSED_SQL

    summary = DELIVERY_SUMMARY_SQL[len(_PARSED_SQL):]
    daily = SALES_DAILY_SQL.replace(" ORDER BY fecha DESC, venta_total DESC", "")
    return (
        _PARSED_SQL + f", sd AS ({daily}), ds AS ({summary}) "
        "SELECT coalesce(sd.fecha, ds.fecha) AS fecha, sd.tienda, sd.venta_total, "
        "sd.cantidad_vendida, sd.transacciones, sd.ticket_promedio, ds.pedidos AS "
        "delivery_pedidos, ds.monto_total AS delivery_monto FROM sd FULL OUTER JOIN ds "
        "ON sd.fecha = ds.fecha"
    )


CONSOLIDATED_REPORT_SQL = _consolidated_sql()
SCAN_TABLE_SQL = "SELECT fecha, tienda, producto, cantidad, total FROM sales_ledger"
