"""Change capture, late changes, stock, deliveries and checks, each with results worked out by hand."""

import datetime as dt

import pytest

from comanda.operators import changes, reports, stock, warehouse_checks
from comanda.operators.quality import KEY_COLUMNS, unusual_prices

FINAL = "fecha date, tienda string, producto string, cantidad bigint, total double"
STOCK = "fecha date, tienda string, producto string, stock bigint"
RAW = ("source_file string, line_no bigint, received_at timestamp, fecha string, tienda string,"
       " producto string, cantidad string, total string")


def day(text):
    return dt.date.fromisoformat(text)


def at(text):
    return dt.datetime.fromisoformat(text)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame([
        (day("2025-01-30"), "A", "x", 1, 10.0), (day("2025-01-30"), "A", "x", 2, 20.0), (day("2025-01-30"), "B", "x", None, 5.0),
        (day("2025-01-30"), "C", "x", 7, 70.0)], FINAL)


@pytest.fixture(scope="module")
def files(spark):
    """Made-up drops: f1 in time, f2 after the books closed, f3 refused for a repeated key."""
    drops = {
        ("f1", "2025-01-31 08:00:00"): [("2025-01-30", "A", "x", "2", "20"), ("2025-01-30", "D", "x", "3", "30")],
        ("f2", "2025-02-04 08:00:00"): [("2025-01-30", "A", "x", "4", "40"), ("2025-01-30", "B", "x", "5", "5"),
                                        ("2025-01-30", "E", "x", "1", "9")],
        ("f3", "2025-02-05 08:00:00"): [("2025-01-30", "C", "x", "1", "1"), ("2025-01-30", "C", "x", "2", "2")],
    }
    return spark.createDataFrame([(name, i, at(when), *r) for (name, when), rows in drops.items() for i, r in enumerate(rows)], RAW)


def test_unusual_prices_lie_outside_the_factor_around_the_median(spark):
    d = day("2025-01-01")
    prices = [10.0, 12.0, 2.0, 56.0, 55.0]  # median 12: limits 2.4 and 60
    rows = [(d, "A", "x", 1, p) for p in prices] + [(d, "A", "x", 2, 122.0), (d, "A", "x", 0, 1e6), (d, "A", "y", 1, 3.0), (d, "B", "y", 1, 9.0)]
    got = unusual_prices(spark.createDataFrame(rows, FINAL))
    # With 61 the prices of x are 2, 10, 12, 55, 56, 61: the median is 33.5, so 6.7 is the lower limit.
    assert bag(got) == [(d, "A", "x", 1, 2.0, 2.0, 33.5)]


def test_stock_cover_counts_the_days_up_to_the_count(spark):
    stocks = [("2025-03-30", "A", "x", 14), ("2025-03-30", "A", "x", 20), ("2025-03-01", "A", "x", 99), ("2025-03-30", "A", "y", None),
              ("2025-03-30", "depot", "x", 5)]
    sales = [("2025-03-30", 4), ("2025-03-03", 3), ("2025-03-02", 100), ("2025-03-31", 100), ("2025-03-29", None)]
    got = stock.stock_cover(spark.createDataFrame([(day(d), *r) for d, *r in stocks], STOCK),
                            spark.createDataFrame([(day(d), "A", "x", n, 1.0) for d, n in sales], FINAL))
    assert bag(got) == [("A", "x", day("2025-03-30"), 14, 7, 56.0), ("A", "y", day("2025-03-30"), None, 0, None),
                        ("depot", "x", day("2025-03-30"), 5, 0, None)]


def test_stock_movements_explain_each_count(spark):
    stocks = [("2025-03-01", 10), ("2025-03-05", None), ("2025-03-08", 12), ("2025-03-08", 15), ("2025-03-09", 3)]
    sales = [("2025-03-01", 50), ("2025-03-02", 4), ("2025-03-05", 1), ("2025-03-08", 2), ("2025-03-10", 9)]
    got = stock.stock_movements(spark.createDataFrame([(day(d), "A", "x", n) for d, n in stocks], STOCK),
                                spark.createDataFrame([(day(d), "A", "x", n, 1.0) for d, n in sales], FINAL))
    assert bag(got) == [("A", "x", day("2025-03-08"), day("2025-03-01"), 10, 7, 12, 9),
                        ("A", "x", day("2025-03-09"), day("2025-03-08"), 12, 0, 3, -9)]


def test_missing_days_run_to_the_latest_date_of_any_store(spark):
    rows = [("A", "2025-01-01"), ("A", "2025-01-04"), ("A", "2025-01-04"), ("B", "2025-01-03"), ("B", "2025-01-06"), ("C", "2025-01-06")]
    got = stock.missing_days(spark.createDataFrame([(t, day(d)) for t, d in rows], "tienda string, fecha date"))
    assert bag(got) == [("A", day("2025-01-02"), day("2025-01-03"), 2, False), ("A", day("2025-01-05"), day("2025-01-06"), 2, True),
                        ("B", day("2025-01-04"), day("2025-01-05"), 2, False)]


def test_delivery_times(spark):
    start = at("2025-01-01 23:00:00")
    rows = []
    for i in range(1, 12):  # order i takes i minutes, the last one comes after midnight
        rows += [(i, "PREPARANDO", start, 1.0, None), (i, "preparando", start + dt.timedelta(hours=5), 1.0, None),
                 (i, "Entregado", start + dt.timedelta(minutes=i if i < 11 else 90), 1.0, None)]
    rows += [(20, "ENTREGADO", start, 1.0, None), (21, "PREPARANDO", start, 1.0, None), (22, "EN_CAMINO", start, 1.0, None),
             (23, "PREPARANDO", start, 1.0, None), (23, "ENTREGADO", start - dt.timedelta(minutes=1), 1.0, None), (None, "ENTREGADO", start, 1.0, None)]
    got = reports.delivery_times(spark.createDataFrame(
        rows, "pedido_id bigint, estado string, fecha_evento timestamp, monto double, created_at timestamp"))
    assert bag(got) == [(day("2025-01-01"), 10, 5.5, 9.0), (day("2025-01-02"), 1, 90.0, 90.0)]


def test_quality_rules_count_all_rows_of_a_repeated_key(spark):
    d = day("2025-01-01")
    sales = spark.createDataFrame([(d, "A", "x", 1, 1.0), (d, "A", "x", None, float("nan")), (d, "a", "x", 1, -1.0),
                                   (day("2025-01-02"), "A", "z", 1, 0.0)], FINAL)
    known = [spark.createDataFrame([("A",), ("A",)], "n string"), spark.createDataFrame([("x",)], "n string"),
             spark.createDataFrame([(d,)], "n date")]
    got = warehouse_checks.check_final_table("sales_final", sales, ["cantidad", "total"], "total", *known)
    assert {r.rule: (r.checked, r.failed) for r in got.collect()} == {
        "repeated_key": (4, 2), "missing_value": (4, 1), "negative_value": (4, 1), "unknown_store": (4, 1),
        "unknown_product": (4, 1), "unknown_date": (4, 1)}
    empty = warehouse_checks.check_final_table("sales_final", sales.limit(0), ["cantidad", "total"], "total", *known)
    assert [(r.checked, r.failed) for r in empty.collect()] == [(0, 0)] * 6
    names = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "id bigint, name string")
    assert bag(warehouse_checks.check_names("dim_store", names, "name")) == [("dim_store", "repeated_name", 3, 2)]


def test_spellings_share_the_lowest_id(spark):
    names = ["Café Lima", "CAFÉ  LIMA ", "Cafe Lima", "\t", "　", " café lima"]
    table = spark.createDataFrame([(10 - i, n) for i, n in enumerate(names)], "store_id bigint, store_name string")
    got = {r.id: r.master_id for r in warehouse_checks.match_names("store", table, "store_id", "store_name").collect()}
    assert got == {10: 5, 9: 5, 8: 8, 7: 6, 6: 6, 5: 5}
