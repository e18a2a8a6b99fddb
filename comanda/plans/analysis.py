"""Runnable jobs of ``(spark, folder)`` that watch the warehouse: what loads and merges did, what they changed
later, how stock and deliveries fare, and whether tables and names are sound.

They read the folder's tables as :mod:`comanda.plans.jobs` does and never modify them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import changes, events, reports, stock
from comanda.operators import dimensional as dims
from comanda.operators import forecast as forecasts
from comanda.operators import quality as q
from comanda.operators import warehouse_checks as checks
from comanda.operators.files import clean_files, file_verdicts, last_file_wins, load_audit, sales_by_arrival, typed_lines
from comanda.plans import loads
from comanda.plans.refresh import extend_dimensions, rebuild_facts
from comanda.plans.report_views import create_report_views
from comanda.plans.warehouse import Warehouse
from comanda.session import materialize, prepare, short_scans
from comanda.sources.tables import read_table

#: Days after a month's end at which its books close.
CLOSE_DAYS = 2
#: The month in which the sales files to take back were received.
TAKEN_BACK = "2025-03"
#: Calendar anchor of the dimensions, as in the other jobs.
AS_OF = "2026-06-01"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


# ----------------------------------------------------------------------------- landed files

def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed sales and stock-count file and its lines, kept in ``file_loads``."""
    wh = Warehouse.fresh(prepare(spark), "file-audit")
    feeds = {"sales": "pos_sales_raw", "inventory": "stock_counts_raw"}
    audits = [load_audit(typed_lines(_t(spark, folder, table), feed), feed) for feed, table in feeds.items()]
    wh.append("file_loads", audits[0].unionByName(audits[1]))
    return wh.table("file_loads")


def sales_by_hour_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows and amount per store and landing hour, to watch late and re-sent files."""
    return sales_by_arrival(typed_lines(_t(spark, folder, "pos_sales_raw"), "sales"))


def unusual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded sales lines whose unit price is far from the product's usual one, kept for review."""
    typed = typed_lines(_t(spark, folder, "pos_sales_raw"), "sales")
    wh = Warehouse.fresh(prepare(spark), "unusual-sales")
    with short_scans(spark):
        wh.append("unusual_sales", q.unusual_prices(clean_files(typed, "sales", file_verdicts(typed))))
    return wh.table("unusual_sales")


# ----------------------------------------------------------------------------- what merges change

def sales_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the sales merge updates or inserts, with old and new values and the file responsible."""
    winners = last_file_wins(loads.mergeable_rows(_t(spark, folder, "pos_sales_raw"), "sales"), "sales")
    return changes.merge_changes(_t(spark, folder, "sales_ledger"), winners, q.KEY_COLUMNS, ["cantidad", "total"])


def retract_sales_files(spark: SparkSession, folder: str, month: str = TAKEN_BACK) -> DataFrame:
    """Rebuild the sales final table without the files received in ``month``; returns the changed rows."""
    wh = Warehouse.fresh(prepare(spark), "retract-sales")
    received = F.date_format("received_at", "yyyy-MM") == month
    return loads.retract_files(wh, _t(spark, folder, "pos_sales_raw"), "sales", received, _t(spark, folder, "sales_ledger"))


def month_close_changes(spark: SparkSession, folder: str, days: int = CLOSE_DAYS) -> DataFrame:
    """Each store's monthly sales when the month's books closed and now."""
    rows = loads.mergeable_rows(_t(spark, folder, "pos_sales_raw"), "sales")
    return changes.month_close_changes(_t(spark, folder, "sales_ledger"), rows, days)


def missing_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's runs of days without sales in the merged final table."""
    merged = loads.mergeable_rows(_t(spark, folder, "pos_sales_raw"), "sales")
    # A merge deletes nothing, so the table has the days of the ledger and of every merged row.
    return stock.missing_days(_t(spark, folder, "sales_ledger").select("tienda", "fecha").union(merged.select("tienda", "fecha")))


# ----------------------------------------------------------------------------- stock and deliveries

def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each store's current stock of each product lasts at its recent sales."""
    return stock.stock_cover(_t(spark, folder, "stock_ledger"), _t(spark, folder, "sales_ledger"))


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """What each store received or lost between successive stock counts."""
    return stock.stock_movements(_t(spark, folder, "stock_ledger"), _t(spark, folder, "sales_ledger"))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the latest four weeks, learned from the time before, beside what was sold.

    Also learns from all rows, saves that model in the warehouse and writes its forecast for the four weeks to come."""
    sales = _t(spark, folder, "sales_ledger")
    first, last = sales.agg(F.min("fecha"), F.max("fecha")).first()
    units = materialize(forecasts.period_units(sales, F.lit(last).cast("date")), "period-units")
    oldest = (last - first).days // forecasts.PERIOD if last else 0
    wh = Warehouse.fresh(prepare(spark), "forecast")
    future = forecasts.learn(units, 0, oldest)
    if future:
        future.write().save(f"{wh.root}/demand_model")
    coming = forecasts.forecast(units, 0, oldest, future)
    wh.append("demand_forecast", coming.select("*", F.date_add(F.lit(last).cast("date"), 1).alias("first_day")))
    tested = forecasts.forecast(units, 1, oldest, forecasts.learn(units, 1, oldest))
    sold = units.where("period = 0").select(*forecasts.PAIR, F.col("units").cast("bigint").alias("sold"))
    return tested.join(sold, forecasts.PAIR, "left").select(
        *forecasts.PAIR, "forecast", F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"))


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders a day, with the mean and 90th percentile of minutes from preparation to delivery."""
    return reports.delivery_times(events.plain_stored(events.parse_payloads(_t(spark, folder, "delivery_payloads"))))


# ----------------------------------------------------------------------------- tables, names, views

def warehouse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the final tables and dimensions that break each quality rule."""
    store, product = _t(spark, folder, "store_registry"), _t(spark, folder, "product_registry")
    known = [store.select("store_name"), product.select("product_name"), _t(spark, folder, "calendar_days").select("date_id")]
    return (checks.check_final_table("sales_final", _t(spark, folder, "sales_ledger"), ["cantidad", "total"], "total", *known)
            .union(checks.check_final_table("inventory_final", _t(spark, folder, "stock_ledger"), ["stock"], "stock", *known))
            .union(checks.check_names("dim_store", store, "store_name"))
            .union(checks.check_names("dim_product", product, "product_name")))


def match_dimension_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every store and product with one master id across the spellings of its name."""
    sales = _t(spark, folder, "sales_ledger")
    store = dims.dim_store(_t(spark, folder, "store_registry"), sales)
    product = dims.dim_product(_t(spark, folder, "product_registry"), sales, _t(spark, folder, "stock_ledger"))
    return checks.match_names("store", store, "store_id", "store_name").union(
        checks.match_names("product", product, "product_id", "product_name"))


def create_views(spark: SparkSession, folder: str) -> DataFrame:
    """Define the six report views over a filled warehouse; returns how many rows a new session reads from each."""
    wh = Warehouse.fresh(prepare(spark), "report-views")
    wh.replace("sales_final", _t(spark, folder, "sales_ledger"))
    wh.replace("inventory_final", _t(spark, folder, "stock_ledger"))
    wh.replace("dim_store", _t(spark, folder, "store_registry"))
    wh.replace("dim_product", _t(spark, folder, "product_registry"))
    extend_dimensions(wh, AS_OF)
    rebuild_facts(wh)
    wh.replace("delivery_realtime", events.dedup_stored(events.parse_payloads(_t(spark, folder, "delivery_payloads"))))
    later = prepare(spark.newSession())
    counts = [f"SELECT '{view}' AS view_name, count(*) AS rows FROM {wh.name(view)}" for view in create_report_views(wh)]
    return later.sql(" UNION ALL ".join(counts))
