"""The warehouse's ten tables and how they are written.

Tables live in one database under a root folder the caller gives (on a cluster, a folder in
the shared storage). Final tables are partitioned by ``fecha`` so a merge rewrites only the
days it touches, with dynamic partition overwrite; every other write is an append or a whole
replace. Parquet tables cannot be overwritten by a plan that reads them, so a merge
checkpoints its new partitions first, which also cuts the lineage a retry would replay.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comanda.operators.upsert import upsert
from comanda.session import joins_as_dealt, materialize, prepare, shared_dir, short_scans

# Declared schemas of the warehouse tables, in column order, with their partition columns.
TABLES: dict[str, tuple[str, list[str]]] = {
    "sales_staging": (
        "fecha date, tienda string, producto string, cantidad bigint, total double", []),
    "sales_final": (
        "fecha date, tienda string, producto string, cantidad bigint, total double", ["fecha"]),
    "inventory_staging": ("fecha date, tienda string, producto string, stock bigint", []),
    "inventory_final": ("fecha date, tienda string, producto string, stock bigint", ["fecha"]),
    "delivery_realtime": (
        "pedido_id bigint, estado string, fecha_evento timestamp, monto double, "
        "created_at timestamp", []),
    "dim_store": ("store_id bigint, store_name string", []),
    "dim_product": ("product_id bigint, product_name string", []),
    "dim_date": (
        "date_id date, year bigint, month bigint, day bigint, day_of_week bigint, "
        "quarter bigint, month_name string, is_weekend boolean", []),
    "fact_sales": (
        "sale_id bigint, store_id bigint, product_id bigint, date_id date, "
        "total_amount double, quantity bigint", []),
    "fact_inventory": (
        "inventory_id bigint, store_id bigint, product_id bigint, date_id date, stock bigint",
        []),
}


# Operational tables kept beside the warehouse: files that a load aborted or a merge refused, what became of
# each file's lines, columns that exports lacked, sales lines to review, demand forecasts, current order states, the delivery
# quarantine, per-batch stream counts and the streamed delivery summary.
OPS_TABLES: dict[str, tuple[str, list[str]]] = {
    "file_rejects": ("feed string, source_file string, received_at timestamp, reason string, "
                     "rows bigint", []),
    "file_loads": ("feed string, source_file string, received_at timestamp, lines bigint, "
                   "repeated bigint, incomplete bigint, negative bigint, kept bigint, outcome string", []),
    "missing_columns": ("file string, missing string", []),
    "unusual_sales": ("source_file string, received_at timestamp, fecha date, tienda string, producto string, "
                      "cantidad bigint, total double, price double, usual_price double", []),
    "demand_forecast": ("tienda string, producto string, forecast double, first_day date", []),
    "order_status": ("pedido_id bigint, estado string, fecha_evento timestamp, monto double, "
                     "created_at timestamp, publish_time timestamp, message_id bigint, id_block bigint", ["id_block"]),
    "order_progress": ("pedido_id bigint, started_at timestamp, ended_at timestamp, "
                       "last struct<publish_time:timestamp,message_id:bigint,estado:string>, id_block bigint", ["id_block"]),
    "watched_until": ("batch_id bigint, until timestamp", []),
    "overdue_orders": ("pedido_id bigint, started_at timestamp, due_at timestamp, estado string", []),
    "delivery_rejects": ("message_id bigint, publish_time timestamp, payload string, "
                         "reason string", []),
    "delivery_audit": ("batch_id bigint, read bigint, bad_json bigint, no_key bigint, "
                       "bad_key bigint, duplicate bigint, invalid bigint, stored bigint", []),
    "delivery_summary": ("fecha date, estado string, pedidos bigint, monto_total double, "
                         "monto_promedio double", []),
}


def columns_of(ddl: str) -> list[str]:
    return StructType.fromDDL(ddl).names


class Warehouse:
    """The warehouse database rooted at ``root``; every write goes through this class."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.database = database or f"sales_analytics_{uuid.uuid4().hex[:10]}"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared folder."""
        root = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        wh = cls(spark, root)
        wh.create_tables()
        return wh

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_tables(self, tables: dict[str, tuple[str, list[str]]] | None = None) -> None:
        """Create the database and any missing table; existing tables are left as they are."""
        tables = tables or {**TABLES, **OPS_TABLES}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'"
        )
        for table, (ddl, parts) in tables.items():
            partition = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet{partition}"
            )

    def table(self, table: str) -> DataFrame:
        """The table read back, columns in declared order. Its file listing is refreshed
        first, since stream batches write from another session."""
        self.spark.catalog.refreshTable(self.name(table))
        df = self.spark.table(self.name(table))
        known = {**TABLES, **OPS_TABLES}
        declared = columns_of(known[table][0]) if table in known else df.columns
        return df.select(*[c for c in declared if c in df.columns],
                         *[c for c in df.columns if c not in declared])

    def location(self, table: str) -> str:
        """The folder holding a table's files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def _physical(self, table: str, df: DataFrame) -> DataFrame:
        """Rows in the table's physical column order. For a partitioned table the rows are
        rebalanced on the partition column, so each partition gets few, well-sized files:
        adaptive execution splits a large day and packs small ones."""
        order = self.spark.table(self.name(table)).columns
        parts = {**TABLES, **OPS_TABLES}.get(table, ("", []))[1]
        out = df.select(*order)
        return out.hint("rebalance", *parts) if parts else out

    @contextmanager
    def _overwrite_mode(self, mode: str):
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key, "static")
        self.spark.conf.set(key, mode)
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows (append mode)."""
        self._physical(table, df).write.insertInto(self.name(table), overwrite=False)

    def _staged(self, table: str, df: DataFrame, staging: str) -> str:
        """The folder of the first finished attempt to write ``df`` under ``staging``.

        Each attempt has a folder of its own. Only if none has finished, the rows are written."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path
        finished = list(path(staging).getFileSystem(conf).globStatus(path(f"{staging}/*/_SUCCESS")) or [])
        if finished:
            return finished[0].getPath().getParent().toString()
        attempt = f"{staging}/{uuid.uuid4().hex[:12]}"
        self._physical(table, df).write.parquet(attempt)
        return attempt

    def append_once(self, table: str, df: DataFrame, staging: str) -> None:
        """Append rows so that repeating the call with the same staging folder adds none twice.

        The files of the first finished attempt are moved into the table one by one. A repeat after a
        failure finds that attempt and moves what is left."""
        attempt = self._staged(table, df, staging)
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path
        files = path(staging).getFileSystem(conf)
        target = self.location(table)
        for part in files.globStatus(path(f"{attempt}/part-*")):
            name = part.getPath().getName()
            if not files.rename(part.getPath(), path(f"{target}/{name}")):
                raise OSError(f"cannot move {name} from {attempt} to {target}")
        self.spark.catalog.refreshTable(self.name(table))

    def overwrite_partitions_once(self, table: str, df: DataFrame, staging: str) -> None:
        """:meth:`overwrite_partitions` with rows that may come from the table itself: they are staged
        first, and a repeat of the call writes the same rows again, even if the table is half written."""
        self.overwrite_partitions(table, self.spark.read.parquet(self._staged(table, df, staging)))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace every row, keeping the table definition (replace mode). ``df`` must not read
        the same table; see :meth:`merge` for that."""
        with self._overwrite_mode("static"):
            self._physical(table, df).write.insertInto(self.name(table), overwrite=True)

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the partitions that ``df`` holds rows for."""
        with self._overwrite_mode("dynamic"):
            self._physical(table, df).write.insertInto(self.name(table), overwrite=True)

    def merge(self, table: str, source: DataFrame, keys: list[str], values: list[str],
              base: DataFrame | None = None) -> None:
        """Upsert ``source`` (one row per key) into a final table, rewriting touched days only.

        The target is read only for the source's dates (partition pruning), merged by one full
        outer join, written to the shared folder, and written back per partition. With
        ``base``, the table is instead replaced by ``base`` merged with ``source``: one write
        that starts a warehouse from an existing final table and applies a load to it."""
        if base is not None:
            with joins_as_dealt(self.spark), short_scans(self.spark):
                self.replace(table, upsert(base, source, keys, values))
            return
        part = TABLES[table][1][0]
        source = materialize(source, "merge-source")
        touched = source.select(part).distinct()
        target = self.table(table).join(touched, part, "left_semi")
        merged = materialize(upsert(target, source, keys, values), "merge-result")
        self.overwrite_partitions(table, merged)

    def truncate(self, table: str) -> None:
        """Empty a table, keeping its definition."""
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def add_missing_columns(self, table: str, columns: list[tuple[str, str]]) -> list[str]:
        """Add the columns the table lacks; old rows read null in them. Returns those added."""
        have = {c.lower() for c in self.spark.table(self.name(table)).columns}
        missing = [(n, t) for n, t in columns if n.lower() not in have]
        if missing:
            spec = ", ".join(f"{n} {t}" for n, t in missing)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({spec})")
        return [n for n, _ in missing]

    def row_counts(self) -> DataFrame:
        """One row per table: its row count and number of columns."""
        frames = [
            self.spark.table(self.name(t)).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count",
                F.lit(len(self.spark.table(self.name(t)).columns)).alias("column_count"),
            )
            for t in TABLES
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
