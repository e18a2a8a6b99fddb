"""What keeps loads and merges small as the feeds grow: part sizes, narrow records, few shuffles and batches."""

import datetime as dt
import os
import re
import tempfile

import pytest
from comanda.plans import analysis, jobs
from comanda.plans.warehouse import Warehouse
from comanda.session import prepare
from comanda.streaming.jobs import run_sales_file_stream

HEADER = "fecha,tienda,producto,cantidad,total\n"


@pytest.fixture()
def landing():
    """Made-up sales drops, the last one a correction, with their arrival in their names."""
    folder = tempfile.mkdtemp(prefix="drops+ a-")
    drops = [("ventas/01/a+b c.csv@20250102T080000.000001", "2025-01-01,A,x,1,10\n"),
             ("ventas/01/c.csv@20250103T080000.000000", "2025-01-01,B,x,2,20\n"),
             ("20250104T080000.000000/ventas/01/d.csv", "2025-01-01,A,x,3,30\n")]
    for i, (name, text) in enumerate(drops):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(HEADER + text)
        os.utime(path, (1e9 + i, 1e9 + i))
    return folder


def test_a_tasks_share_of_rows_is_bounded(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


@pytest.fixture()
def sales_folder(spark):
    """One made-up landed line and an empty ledger."""
    folder = tempfile.mkdtemp(prefix="sales-")
    spark.sql("SELECT 'a.csv' AS source_file, 1L AS line_no, timestamp'2025-01-02' AS received_at, '2025-01-01' AS fecha, 'A' AS tienda, "
              "'x' AS producto, '1' AS cantidad, '10' AS total").write.parquet(f"{folder}/pos_sales_raw.parquet")
    spark.sql("SELECT date'2025-01-01' AS fecha, 'A' AS tienda, 'x' AS producto, 1L AS cantidad, 10D AS total LIMIT 0"
              ).write.parquet(f"{folder}/sales_ledger.parquet")
    return folder


def scans_during(spark, monkeypatch, owner, name):
    """The bytes a scanning task may read at each call of a function that writes rows, by the call's text argument."""
    seen, write = {}, getattr(owner, name)

    def noted(*args, **options):
        seen[next(a for a in args if isinstance(a, str))] = spark.conf.get("spark.sql.files.maxPartitionBytes")
        return write(*args, **options)

    monkeypatch.setattr(owner, name, noted)
    return seen


def test_prices_are_compared_in_short_scans(spark, monkeypatch, sales_folder):
    seen = scans_during(spark, monkeypatch, Warehouse, "append")
    analysis.unusual_sales(spark, sales_folder)
    assert seen == {"unusual_sales": "4m"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


@pytest.mark.parametrize("job, owner, stage", [
    
    (jobs.refused_sales_files, jobs, "refused-files")])
def test_landed_lines_are_dealt_in_short_scans(spark, monkeypatch, sales_folder, job, owner, stage):
    seen = scans_during(spark, monkeypatch, owner, "materialize")
    job(spark, sales_folder)
    assert seen[stage] == "4m"


@pytest.mark.parametrize("job, owner, name, written", [
    (jobs.upsert_sales, Warehouse, "replace", "sales_final")])
def test_ledgers_are_merged_in_short_scans(spark, monkeypatch, sales_folder, job, owner, name, written):
    seen = scans_during(spark, monkeypatch, owner, name)
    job(spark, sales_folder)
    assert seen[written] == "4m"


def test_a_backlog_of_small_drops_is_one_batch(spark, landing):
    wh, work = Warehouse.fresh(spark, "drops-test"), tempfile.mkdtemp(prefix="drops-work-")
    run_sales_file_stream(wh, landing, work)
    assert sorted(map(tuple, wh.table("sales_final").select("tienda", "cantidad", "total").collect())) == [("A", 3, 30.0), ("B", 2, 20.0)]
    assert [f for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit()] == ["0"]
