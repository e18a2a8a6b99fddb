"""Session settings the warehouse relies on, and the shared folder it writes to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Timestamps are UTC wall time and report dates are cut in UTC.
UTC_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Runtime re-planning: coalesce small shuffles, turn joins with a small measured side into
# broadcast joins, and split skewed partitions (a flagship store holds a large share of rows).
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Landed lines take some five bytes each in Parquet and thirty when shuffled, but well over a hundred in a
# task's sorts and hash tables. Small parts keep a task's memory flat while the feeds grow. A shuffle starts with
# many parts, which are put together up to the advisory size: with few, each would grow with the feed.
PART_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Long texts pass to Python in small batches: both sides hold a whole one, the JVM outside its heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas operators in streams and
    stand-in writers), once per Spark application, by adding it as a zipped Python file."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="comanda-code-")
    archive = os.path.join(staging, "comanda.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job here assumes and ship the package to Python workers; safe
    to call many times."""
    for key, value in {**UTC_SETTINGS, **ADAPTIVE_SETTINGS, **PART_SETTINGS}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def joins_as_dealt(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins planned inside leave a side where it is if it was dealt by some of the join's keys, and deal
    the other alike. Merges use it: their winners are dealt by day and store, the table's key has more."""
    return _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def small_files_together(spark: SparkSession) -> AbstractContextManager[None]:
    """Tasks started inside read up to a thousand small files each. Spark counts a file as 4 MB at least, so that
    a task would get four, and write a file of its own for them."""
    return _setting(spark, "spark.sql.files.openCostInBytes", "16k")


def short_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Tasks started inside read 4 MB of a table each. A task that deals out rows keeps them all in memory until it
    has read its share, and landed lines take some thirty times their size in Parquet there."""
    return _setting(spark, "spark.sql.files.maxPartitionBytes", "4m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a private folder, as tests do.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="comanda-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of replaying the plan)
    and, unlike an eager RDD checkpoint, computes the plan only once."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
