"""Streaming jobs over landing folders: delivery messages and sales CSV drops.

Each job runs until the data available at start is processed (``availableNow``), which is
how a scheduled run drains a backlog; the same queries run continuously with another trigger.
"""

from __future__ import annotations

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.money import exact_sum, exact_sum_parts, round_cents
from comanda.operators.reports import DELIVERY_SUMMARY_COLUMNS
from comanda.plans.loads import merge_feed
from comanda.plans.warehouse import Warehouse
from comanda.sources.csv_files import SALES_CSV_TYPES, bind_by_header, csv_cells
from comanda.streaming.delivery import BatchWriter, payload_stream, start_delivery_stream


# The dedup state holds every order id ever seen; RocksDB keeps it on local disk instead of
# the executors' heap, which a long-running production stream needs. A provider the session
# already names is left alone. It must be chosen before a checkpoint's first run.
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
IN_MEMORY_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def use_disk_backed_state(spark: SparkSession) -> None:
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current in (None, "", IN_MEMORY_PROVIDER):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def run_delivery_stream(wh: Warehouse, landing: str, work: str, dedup: bool = True,
                        files_per_batch: int | None = None, disk_state: bool = False) -> None:
    """Drain the message landing folder into the delivery table (production stream when
    ``dedup``), quarantining rejects and appending per-batch counts; resumes from ``work``.
    ``disk_state`` keeps the seen-id state in RocksDB (see :func:`use_disk_backed_state`)."""
    if disk_state:
        use_disk_backed_state(wh.spark)
    writer = BatchWriter(
        lambda df, staging: wh.append_once("delivery_realtime", df, staging),
        lambda df, staging: wh.append_once("delivery_rejects", df, staging),
        lambda df, staging: wh.append_once("delivery_audit", df, staging),
        work,
        dedup=dedup,
    )
    messages = payload_stream(wh.spark, landing, files_per_batch)
    query = start_delivery_stream(messages, writer, f"{work}/checkpoint", dedup=dedup)
    query.awaitTermination()


def summary_from_delivery(delivery: DataFrame) -> DataFrame:
    """Delivery summary as a streaming aggregation (its group state is checkpointed)."""
    grouped = delivery.groupBy(F.to_date("fecha_evento").alias("fecha"), F.col("estado")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        *exact_sum_parts("monto", "monto_total"),
        F.count("monto").alias("__n"),
    )
    return grouped.withColumn("monto_total", exact_sum("monto_total")).withColumn(
        "monto_promedio", round_cents(F.col("monto_total") / F.col("__n"))
    ).select(*DELIVERY_SUMMARY_COLUMNS)


def run_delivery_summary_stream(wh: Warehouse, work: str, files_per_batch: int | None = None
                                ) -> None:
    """Keep ``delivery_summary`` current from the delivery table's new files. Late events
    update their own day's group: there is no watermark and no cut-off."""
    spark = wh.spark
    reader = spark.readStream.schema(wh.table("delivery_realtime").schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stored = reader.parquet(wh.location("delivery_realtime"))

    def replace_summary(batch: DataFrame, batch_id: int) -> None:
        wh.replace("delivery_summary", batch)

    query = (
        summary_from_delivery(stored).writeStream.outputMode("complete")
        .foreachBatch(replace_summary)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landed_sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None
                        ) -> DataFrame:
    """Sales CSV drops (see :func:`landed_file_columns`) as a stream of text cells; binding by header
    happens per micro-batch."""
    return csv_cells(spark, landing, stream=True,
                     files_per_batch=files_per_batch)


def landed_file_columns(path: F.Column, landing: str) -> list[F.Column]:
    """``source_file`` and ``received_at`` of a drop at ``<landing>/<source_file>@<stamp>`` or
    ``<landing>/<stamp>/<source_file>``, where the stamp is ``yyyyMMddTHHmmss.SSSSSS``."""
    stamp, root = r"([0-9]{8}T[0-9]{6}\.[0-9]{6})", re.escape(urlsplit(landing).path.rstrip("/"))
    last, first = rf"(?s)^[^/]*(?://[^/]*)?{root}/(.+)@{stamp}$", rf"(?s)/{stamp}/(.+)$"
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    at_end = path.rlike(last)
    name = F.when(at_end, F.regexp_extract(path, last, 1)).otherwise(F.regexp_extract(path, first, 2))
    received = F.when(at_end, F.regexp_extract(path, last, 2)).otherwise(F.regexp_extract(path, first, 1))
    return [name.alias("source_file"), F.to_timestamp(received, "yyyyMMdd'T'HHmmss.SSSSSS").alias("received_at")]


def run_sales_file_stream(wh: Warehouse, landing: str, work: str,
                          files_per_batch: int | None = None) -> None:
    """Merge sales CSV drops into ``sales_final`` as they land, a micro-batch of files at a
    time, in arrival order. A retried batch re-applies the same files, which changes nothing."""
    cells = landed_sales_stream(wh.spark, landing, files_per_batch)
    raw_types = {n: "raw" for n in SALES_CSV_TYPES}

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        lines = bind_by_header(batch, raw_types, path_column="__path")
        raw = lines.select(*landed_file_columns(F.col("__path"), landing), *SALES_CSV_TYPES)
        merge_feed(wh, raw, "sales")

    query = (
        cells.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
