"""Reading the landed feed tables and warehouse tables kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``; Catalyst prunes its columns and
    pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name."""
    return spark.table(name)
