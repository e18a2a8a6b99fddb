"""Runnable jobs over a folder of landed feed tables (``<folder>/<table>.parquet``).

Each job takes ``(spark, folder)`` and returns a DataFrame. Jobs that write create a fresh
warehouse in the shared folder, start it from the given tables, run, and return the written
table read back. The folder's tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.cells import iso_date_or_fail, null_tokens
from comanda.operators import dimensional as dims
from comanda.operators import events as ev
from comanda.operators import quality as q
from comanda.operators import reports
from comanda.operators.files import clean_files, refused_files
from comanda.plans import loads
from comanda.plans.refresh import refresh_warehouse as run_refresh
from comanda.plans.warehouse import Warehouse
from comanda.session import materialize, prepare, short_scans
from comanda.sources.tables import read_table, scan_table as scan_named
from comanda.streaming.jobs import run_delivery_stream

# Calendar anchor for the date dimension: a fixed business date, never the clock.
AS_OF = "2026-06-01"

# Ingest time stamped on published messages by the publishing job.
PUBLISH_NOW = "2026-06-01 12:00:00"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


# ----------------------------------------------------------------------------- raw sales lines

def check_numeric_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with a positive whole quantity and a non-negative amount."""
    return q.check_numeric_ranges(_t(spark, folder, "pos_sales_raw"))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines whose five required fields are present and not blank."""
    return q.require_fields(_t(spark, folder, "pos_sales_raw"))


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines passing every strict rule, unchanged."""
    return q.validate_records(_t(spark, folder, "pos_sales_raw"))


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines per first failed strict rule (or accepted)."""
    return q.rejection_counts(_t(spark, folder, "pos_sales_raw"))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw sales lines by their five CSV values, compared as raw text."""
    return q.drop_duplicate_rows(_t(spark, folder, "pos_sales_raw"), q.SALES_COLUMNS)


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales lines with a value in every column."""
    return q.drop_null_rows(_t(spark, folder, "pos_sales_raw"))


def preview_limit(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Any k raw sales lines, for a quick look."""
    return _t(spark, folder, "pos_sales_raw").limit(k)


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct store names of the raw sales lines, raw text compared exactly."""
    return dims.distinct_members(_t(spark, folder, "pos_sales_raw"), "tienda")


def refused_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sales files whose load aborts (bad_date) or whose merge is refused
    (repeated_key), with the file's line count."""
    typed, verdicts = loads.parse_lines(_t(spark, folder, "pos_sales_raw"), "sales")
    with short_scans(spark):
        refused = materialize(refused_files(clean_files(typed, "sales", verdicts)), "refused-files")
    return loads.refused_report(verdicts, refused)


# ----------------------------------------------------------------------------- stock-count lines

def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock-count line's date parsed; non-ISO date text fails the job."""
    raw = _t(spark, folder, "stock_counts_raw")
    return raw.select("source_file", "line_no", "received_at",
                      iso_date_or_fail(null_tokens("fecha"), "fecha").alias("fecha"))


def normalize_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-count lines as one normalised table: typed counts, distinct rows, parsed dates."""
    raw = _t(spark, folder, "stock_counts_raw").select(*q.STOCK_COLUMNS)
    return q.normalize_table(raw, integers=["stock"])


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stock-count lines cleaned leniently as one table."""
    raw = _t(spark, folder, "stock_counts_raw").select(*q.STOCK_COLUMNS)
    return q.clean_table(raw, "inventory")


# ----------------------------------------------------------------------------- loads and merges

def load_sales_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient load of every landed sales file into staging; returns the kept rows per file."""
    wh = Warehouse.fresh(prepare(spark), "load-sales")
    return loads.load_staging(wh, _t(spark, folder, "pos_sales_raw"), "sales").rows


def load_inventory_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient load of every landed stock-count file into staging; returns the kept rows."""
    wh = Warehouse.fresh(prepare(spark), "load-stock")
    return loads.load_staging(wh, _t(spark, folder, "stock_counts_raw"), "inventory").rows


def load_sales_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load of every landed sales file, appended to staging; returns appended rows."""
    wh = Warehouse.fresh(prepare(spark), "strict-sales")
    return loads.load_sales_strict(wh, _t(spark, folder, "pos_sales_raw")).rows


def _warehouse_from(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A fresh warehouse whose dimensions start from the folder's tables (the final tables
    start from the ledgers at their first merge)."""
    wh = Warehouse.fresh(prepare(spark), label)
    wh.replace("dim_store", _t(spark, folder, "store_registry"))
    wh.replace("dim_product", _t(spark, folder, "product_registry"))
    wh.replace("dim_date", _t(spark, folder, "calendar_days"))
    return wh


def upsert_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed sales file merged in arrival order into the sales final table."""
    wh = Warehouse.fresh(prepare(spark), "upsert-sales")
    loads.merge_feed(wh, _t(spark, folder, "pos_sales_raw"), "sales",
                     base=_t(spark, folder, "sales_ledger"))
    return wh.table("sales_final")


def upsert_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed stock-count file merged in arrival order into the inventory final table."""
    wh = Warehouse.fresh(prepare(spark), "upsert-stock")
    loads.merge_feed(wh, _t(spark, folder, "stock_counts_raw"), "inventory",
                     base=_t(spark, folder, "stock_ledger"))
    return wh.table("inventory_final")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily refresh from the folder's state; returns each table's row count."""
    wh = _warehouse_from(spark, folder, "refresh")
    run_refresh(wh, _t(spark, folder, "pos_sales_raw"), _t(spark, folder, "stock_counts_raw"),
                AS_OF, finals={"sales": _t(spark, folder, "sales_ledger"),
                               "inventory": _t(spark, folder, "stock_ledger")})
    return wh.row_counts()


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The sales final table read by name from the warehouse catalog."""
    wh = Warehouse.fresh(prepare(spark), "scan")
    wh.replace("sales_final", _t(spark, folder, "sales_ledger"))
    return scan_named(spark, wh.name("sales_final")).select(*q.SALES_COLUMNS)


# ----------------------------------------------------------------------------- dimensions, facts

def max_key_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Highest store id held, or 0 for an empty dimension."""
    return dims.max_key_offset(_t(spark, folder, "store_registry"), "store_id")


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null product names of the sales and stock final tables."""
    return dims.union_distinct(
        [_t(spark, folder, "sales_ledger"), _t(spark, folder, "stock_ledger")], "producto"
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product names the product dimension lacks, numbered after its highest id."""
    dim = _t(spark, folder, "product_registry")
    fresh = dims.new_members(_t(spark, folder, "pos_sales_raw"), "producto", dim, "product_name")
    return dims.assign_surrogate_keys(fresh, "producto", dim, "product_id", "product_name")


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    store = dims.dim_store(_t(spark, folder, "store_registry"), _t(spark, folder, "sales_ledger"))
    product = dims.dim_product(_t(spark, folder, "product_registry"),
                               _t(spark, folder, "sales_ledger"), _t(spark, folder, "stock_ledger"))
    return store, product


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store dimension after appending stores seen in sales."""
    wh = Warehouse.fresh(prepare(spark), "dim-store")
    wh.replace("dim_store", _t(spark, folder, "store_registry"))
    current = wh.table("dim_store")
    added = dims.assign_surrogate_keys(
        dims.new_members(_t(spark, folder, "sales_ledger"), "tienda", current, "store_name"),
        "tienda", current, "store_id", "store_name")
    wh.append("dim_store", added)
    return wh.table("dim_store")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after appending products seen in sales or stock counts."""
    wh = Warehouse.fresh(prepare(spark), "dim-product")
    wh.replace("dim_product", _t(spark, folder, "product_registry"))
    current = wh.table("dim_product")
    seen = dims.union_distinct(
        [_t(spark, folder, "sales_ledger"), _t(spark, folder, "stock_ledger")], "producto")
    added = dims.assign_surrogate_keys(
        dims.new_members(seen, "producto", current, "product_name"),
        "producto", current, "product_id", "product_name")
    wh.append("dim_product", added)
    return wh.table("dim_product")


def dim_date(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The calendar after appending the missing days from five years before to one after."""
    from comanda.functions.calendar import date_attributes

    wh = Warehouse.fresh(prepare(spark), "dim-date")
    wh.replace("dim_date", _t(spark, folder, "calendar_days"))
    days = dims.calendar_range(spark, as_of).join(
        wh.table("dim_date").select("date_id"), "date_id", "left_anti")
    wh.append("dim_date", days.select("date_id", *date_attributes("date_id")))
    return wh.table("dim_date")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact rebuilt from the sales final table and the extended dimensions."""
    wh = Warehouse.fresh(prepare(spark), "fact-sales")
    store, product = _dims(spark, folder)
    wh.replace("fact_sales", dims.fact_sales(_t(spark, folder, "sales_ledger"), store, product))
    return wh.table("fact_sales")


def fact_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory fact rebuilt from the inventory final table and the extended dimensions."""
    wh = Warehouse.fresh(prepare(spark), "fact-stock")
    store, product = _dims(spark, folder)
    wh.replace("fact_inventory",
               dims.fact_inventory(_t(spark, folder, "stock_ledger"), store, product))
    return wh.table("fact_inventory")


def latest_fact_sales(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k sales facts with the highest row ids."""
    store, product = _dims(spark, folder)
    return dims.latest_facts(_t(spark, folder, "sales_ledger"), store, product, k)


# ----------------------------------------------------------------------------- reports

def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per store from the sales final table."""
    return reports.sales_daily(_t(spark, folder, "sales_ledger"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products by units sold, with revenue and mean unit price."""
    return reports.top_products(_t(spark, folder, "sales_ledger"))


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Average ticket per store over all days."""
    return reports.average_ticket(_t(spark, folder, "sales_ledger"))


def filter_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Sales final rows whose amount is a number at least 0."""
    return q.filter_non_negative(_t(spark, folder, "sales_ledger"), "sales")


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest sales final rows by amount."""
    return reports.top_k(_t(spark, folder, "sales_ledger"), "total", k)


def latest_sales_daily(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k newest rows of the daily sales report."""
    return reports.newest(reports.sales_daily(_t(spark, folder, "sales_ledger"), sort=False),
                          "fecha", k)


def _stored_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.dedup_stored(_parsed(spark, folder))


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery orders per day and status, over the rows the deduplicating stream stores."""
    return reports.delivery_summary(_stored_events(spark, folder))


def latest_delivery_summary(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k newest rows of the delivery summary."""
    return reports.newest(reports.delivery_summary(_stored_events(spark, folder), sort=False),
                          "fecha", k)


def consolidated_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per store joined with daily delivery per status on the date."""
    daily = reports.sales_daily(_t(spark, folder, "sales_ledger"), sort=False)
    summary = reports.delivery_summary(_stored_events(spark, folder), sort=False)
    return reports.consolidated_report(daily, summary)


def latest_consolidated(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k newest rows of the consolidated report."""
    daily = reports.sales_daily(_t(spark, folder, "sales_ledger"), sort=False)
    summary = reports.delivery_summary(_stored_events(spark, folder), sort=False)
    joined = reports.consolidated_report(daily, summary)
    return reports.newest(joined, "fecha", k)


def latest_delivery_events(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most recently stamped stored delivery rows."""
    return reports.newest(_stored_events(spark, folder), "created_at", k)


def inventory_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stock row per store id and product id, with names attached."""
    store, product = _dims(spark, folder)
    stock = dims.lookup_ids(_t(spark, folder, "stock_ledger"), store, "tienda", "store_name",
                            "store_id")
    stock = dims.lookup_ids(stock, product, "producto", "product_name", "product_id")
    return reports.inventory_current_from_final(stock)


def inventory_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock per store and product, lowest stock first."""
    return reports.by_stock(inventory_current(spark, folder))


# ----------------------------------------------------------------------------- delivery events

def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery messages with their typed fields."""
    return ev.parse_payloads(_t(spark, folder, "delivery_payloads"))


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery message with its object flag and typed fields."""
    return _parsed(spark, folder).select(
        "message_id", "publish_time", "is_object", "pedido_id", "estado", "fecha_evento",
        "monto", "created_at")


def key_events(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery messages with a usable typed order id."""
    return ev.key_events(_parsed(spark, folder)).select("message_id", "publish_time", "pedido_id")


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first message per typed order id in arrival order."""
    keyed = ev.key_events(_parsed(spark, folder))
    return ev.first_per_key(keyed).select("pedido_id", "message_id", "publish_time")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Validation verdict per JSON-object delivery message."""
    return ev.validate_events(_parsed(spark, folder))


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the local stream refuses, with reason and payload, written to the quarantine."""
    wh = Warehouse.fresh(prepare(spark), "event-rejects")
    wh.append("delivery_rejects", ev.event_rejects(_parsed(spark, folder)))
    return wh.table("delivery_rejects")


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts per outcome of the deduplicating stream, summed over the counts that it
    publishes for each micro-batch."""
    wh = Warehouse.fresh(prepare(spark), "audit-events")
    run_delivery_stream(wh, f"{folder}/delivery_payloads.parquet", f"{wh.root}-stream")
    return wh.table("delivery_audit").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["read", *ev.OUTCOMES]])


def event_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Intake status per delivery message: 200, 400 with the missing field, or 500."""
    return ev.event_intake(_t(spark, folder, "delivery_payloads"))


def publish_events(spark: SparkSession, folder: str, now: str = PUBLISH_NOW) -> DataFrame:
    """Accepted payloads re-serialised with the ingest stamp set to ``now`` (UTC)."""
    return ev.publish_events(_parsed(spark, folder), F.to_timestamp(F.lit(now)))


# ----------------------------------------------------------------------------- building blocks

def anti_join_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Store names seen in the sales final table that the store dimension lacks."""
    return dims.new_members(_t(spark, folder, "sales_ledger"), "tienda",
                            _t(spark, folder, "store_registry"), "store_name")


def lookup_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales final rows with the store and product ids of the extended dimensions attached;
    a name without an id gives null."""
    store, product = _dims(spark, folder)
    rows = dims.lookup_ids(_t(spark, folder, "sales_ledger"), store, "tienda", "store_name",
                           "store_id")
    rows = dims.lookup_ids(rows, product, "producto", "product_name", "product_id")
    return rows.select(*q.SALES_COLUMNS, "store_id", "product_id")


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sales final rows numbered 1..N in (fecha, tienda, producto) order."""
    numbered = dims.dense_ids(_t(spark, folder, "sales_ledger"), ["fecha", "tienda", "producto"],
                              "row_id")
    return numbered.select("row_id", *q.SALES_COLUMNS)


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every distinct sale date."""
    from comanda.functions.calendar import date_attributes

    days = _t(spark, folder, "sales_ledger").select("fecha").distinct()
    return days.select("fecha", *date_attributes("fecha"))


def conform_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the local stream accepts, coerced to the five delivery columns."""
    return ev.plain_stored(_parsed(spark, folder))


def stamp_ingest_time(spark: SparkSession, folder: str, now: str = PUBLISH_NOW) -> DataFrame:
    """Accepted messages as typed events, their ingest time set to ``now``, replacing any
    value the sender gave."""
    return ev.accepted(_parsed(spark, folder)).select(
        "message_id", "pedido_id", "estado", "fecha_evento", "monto",
        F.to_timestamp(F.lit(now)).alias("created_at"))
