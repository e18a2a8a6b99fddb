"""Keyed upsert, per-file merges, dense ids, dimensions and the calendar."""

import datetime as dt
import random

from pyspark.sql import functions as F

from comanda.operators import dimensional as dims
from comanda.operators.upsert import upsert

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
FINAL = "fecha date, tienda string, producto string, cantidad bigint, total double"


def test_upsert_overwrites_inserts_and_keeps(spark):
    target = spark.createDataFrame(
        [(D1, "A", "x", 1, 10.0), (D1, "A", "x", 9, 90.0), (D1, "B", "y", 2, 20.0),
         (D1, None, "z", 3, 30.0)], FINAL)
    source = spark.createDataFrame([(D1, "A", "x", 5, 50.0), (D2, "C", "w", 7, 70.0)], FINAL)
    got = sorted(map(tuple, upsert(target, source).collect()), key=str)
    assert got == sorted([(D1, "A", "x", 5, 50.0), (D1, "A", "x", 5, 50.0),
                          (D1, "B", "y", 2, 20.0), (D1, None, "z", 3, 30.0),
                          (D2, "C", "w", 7, 70.0)], key=str)


RAW = ("source_file string, line_no bigint, received_at timestamp, fecha string, tienda string,"
       " producto string, cantidad string, total string")


def _file(name, minute, rows):
    at = dt.datetime(2025, 1, 3, 0, minute)
    return [(name, i + 2, at, *r) for i, r in enumerate(rows)]


def test_dense_ids_match_row_numbers_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [(dt.date(2025, 1, 1 + rnd.randrange(3)), "hot" if rnd.random() < 0.4 else
             f"s{rnd.randrange(50)}", f"p{rnd.randrange(20)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "fecha date, tienda string, producto string, v bigint")
    got = dims.dense_ids(df.repartition(7), ["fecha", "tienda", "producto"], "rid", 10).collect()
    ids = sorted(r.rid for r in got)
    assert ids == list(range(11, 3011))
    ordered = sorted(got, key=lambda r: r.rid)
    keys = [(r.fecha, r.tienda, r.producto) for r in ordered]
    assert keys == sorted(keys)


def test_dimension_ids_are_stable(spark):
    empty = spark.createDataFrame([], "store_id bigint, store_name string")
    first = dims.dim_store(empty, spark.createDataFrame([("M",), ("Z",), (None,), ("M",)], "tienda string"))
    assert sorted(map(tuple, first.collect())) == [(1, "M"), (2, "Z")]
    second = dims.dim_store(first, spark.createDataFrame([("A",), ("Z",)], "tienda string"))
    assert sorted(map(tuple, second.collect())) == [(1, "M"), (2, "Z"), (3, "A")]
    again = dims.dim_store(second, spark.createDataFrame([("A",), ("Z",)], "tienda string"))
    assert again.count() == 3


def test_calendar_range_and_rerun(spark):
    empty = spark.createDataFrame([], ", ".join(
        ["date_id date", "year bigint", "month bigint", "day bigint", "day_of_week bigint",
         "quarter bigint", "month_name string", "is_weekend boolean"]))
    cal = dims.dim_date(empty, "2026-06-01")
    assert cal.count() == 2192
    assert dims.dim_date(cal, "2026-06-01").count() == 2192
    row = cal.where(F.col("date_id") == dt.date(2026, 6, 7)).collect()[0]
    assert (row.day_of_week, row.month_name, row.is_weekend, row.quarter) == (1, "June", True, 2)
    leap = dims.calendar_range(spark, "2028-02-29").agg(F.min("date_id"), F.max("date_id")).collect()[0]
    assert tuple(leap) == (dt.date(2023, 2, 28), dt.date(2029, 2, 28))


def test_stores_only_in_stock_collapse(spark):
    from comanda.operators.reports import inventory_current

    store = spark.createDataFrame([(1, "S")], "store_id bigint, store_name string")
    product = spark.createDataFrame([(1, "x")], "product_id bigint, product_name string")
    stock = spark.createDataFrame(
        [(D1, "Depot 1", "x", 5), (D2, "Depot 2", "x", 7), (D1, "S", "x", 3)],
        "fecha date, tienda string, producto string, stock bigint")
    fact = dims.fact_inventory(stock, store, product)
    got = sorted(map(tuple, inventory_current(fact, store, product).collect()), key=str)
    assert got == sorted([("S", "x", 3, D1), (None, "x", 7, D2)], key=str)
