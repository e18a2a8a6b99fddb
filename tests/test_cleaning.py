"""Cell typing, the lenient cleaner and the strict validator on small hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from comanda.functions.cells import int_cell, is_blank, number_cell, present
from comanda.operators import quality as q

RAW = "fecha string, tienda string, producto string, cantidad string, total string"


def test_cell_typing(spark):
    cells = ["7", " 7", "7.0", "2.5", "-1", "dos", "NaN", "", " ", "\t", " ", "1e3", "7d",
             "0x1p3", "inf", None, "99999999999999999999", "NA", "<NA>"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select(
        "c", int_cell("c").alias("i"), number_cell("c").alias("n"),
        is_blank("c").alias("blank"), present("c").alias("present")).collect()
    got = {r.c: (r.i, r.n, r.blank, r.present) for r in rows}
    assert got["7"][:2] == (7, 7.0)
    assert got[" 7"][:2] == (7, 7.0)
    assert got["7.0"][:2] == (7, 7.0)
    assert got["2.5"][:2] == (None, 2.5)
    assert got["-1"][:2] == (-1, -1.0)
    assert got["1e3"][:2] == (1000, 1000.0)
    for junk in ["dos", "NaN", "", "7d", "0x1p3", "inf", "NA", "<NA>"]:
        assert got[junk][:2] == (None, None), junk
    assert got["99999999999999999999"][0] is None
    assert got["\t"][2] and got[" "][2] and got[" "][2]
    assert not got["\t"][3] and not got["NA"][3] and not got["7"][2]


def test_lowercase_columns_keeps_values(spark):
    df = spark.createDataFrame([("Café  con leche", "Surco ")], "Producto string, TIENDA string")
    out = q.lowercase_columns(df)
    assert out.columns == ["producto", "tienda"]
    assert out.collect()[0] == ("Café  con leche", "Surco ")


def test_normalize_table(spark):
    rows = [("2025-01-01", "A", "x", "40"), ("2025-01-01", "A", "x", "40.0"),
            ("2025-01-02", "A", "x", " 5"), (None, "NA", "y", "1")]
    df = spark.createDataFrame(rows, "Fecha string, Tienda string, Producto string, Stock string")
    out = q.normalize_table(df)
    assert out.columns == ["fecha", "tienda", "producto", "stock"]
    assert dict(out.dtypes)["fecha"] == "date"
    got = out.collect()
    assert len(got) == 3
    undated = [r for r in got if r.fecha is None]
    assert len(undated) == 1 and undated[0].tienda is None and undated[0].stock == 1
    assert q.normalize_table(spark.createDataFrame([], "fecha string, stock string")).count() == 0


def test_normalize_table_fails_on_bad_date(spark):
    df = spark.createDataFrame([("soon", "A", "x", "1")],
                               "fecha string, tienda string, producto string, stock string")
    with pytest.raises(Exception):
        q.normalize_table(df).collect()


def test_clean_table(spark):
    rows = [("2025-01-01", "A", "x", "3"), (None, "A", "x", "3"), ("2025-01-01", "B", "x", "-10"),
            ("2025-01-01", "\t", "x", "0"), ("2025-01-01", "C", "x", "30")]
    df = spark.createDataFrame(rows, "fecha string, tienda string, producto string, stock string")
    got = {(r.tienda, r.stock) for r in q.clean_table(df, "inventory").collect()}
    assert got == {("A", 3), ("\t", 0), ("C", 30)}


def test_filter_non_negative(spark):
    df = spark.createDataFrame([(1, -100.0), (2, 50.0), (3, float("nan")), (4, None), (5, 0.0)],
                               "id int, total double")
    assert {r.id for r in q.filter_non_negative(df, "sales").collect()} == {2, 5}


STRICT_CASES = [
    ("complete", ("2025-01-01", "Surco", "Pizza", "2", "40"), True),
    ("zero total", ("2025-01-01", "Surco", "Pizza", "2", "0"), True),
    ("negative total", ("2025-01-01", "Surco", "Pizza", "2", "-100"), False),
    ("negative quantity", ("2025-01-01", "Surco", "Pizza", "-1", "40"), False),
    ("zero quantity", ("2025-01-01", "Surco", "Pizza", "0", "40"), False),
    ("null store", ("2025-01-01", None, "Pizza", "2", "40"), False),
    ("empty product", ("2025-01-01", "Surco", "", "2", "40"), False),
    ("tab store", ("2025-01-01", "\t", "Pizza", "2", "40"), False),
    ("quantity in words", ("2025-01-01", "Surco", "Pizza", "dos", "40"), False),
    ("fractional quantity", ("2025-01-01", "Surco", "Pizza", "2.5", "40"), False),
    ("NaN total", ("2025-01-01", "Surco", "Pizza", "2", "NaN"), False),
    ("padded quantity", ("2025-01-01", "Surco", "Pizza", " 7", "40"), True),
]


@pytest.mark.parametrize("label,row,accepted", STRICT_CASES, ids=[c[0] for c in STRICT_CASES])
def test_strict_validator(spark, label, row, accepted):
    df = spark.createDataFrame([row], RAW)
    assert q.validate_records(df).count() == (1 if accepted else 0)


def test_strict_validator_extra_and_absent_columns(spark):
    extra = spark.createDataFrame([("2025-01-01", "Surco", "Pizza", "2", "40", "10%", None)],
                                  RAW + ", descuento string, nota string")
    assert q.validate_records(extra).count() == 1
    no_store = spark.createDataFrame([("2025-01-01", "Pizza", "2", "40")],
                                     "fecha string, producto string, cantidad string, total string")
    assert q.validate_records(no_store).count() == 0


def test_rejection_counts_cover_every_row(spark):
    df = spark.createDataFrame([c[1] for c in STRICT_CASES], RAW)
    counts = {r.rule: r.rows for r in q.rejection_counts(df).collect()}
    assert sum(counts.values()) == len(STRICT_CASES)
    assert counts["accepted"] == 3
    assert counts["missing_tienda"] == 2 and counts["bad_cantidad"] == 2


def test_lenient_and_strict_disagree(spark):
    df = spark.createDataFrame([("2025-01-01", "Surco", "Pizza", "0", "40")], RAW)
    assert q.clean_table(df, "sales").count() == 1
    assert q.validate_records(df).count() == 0


def test_money_rounding_is_half_away_from_zero(spark):
    from comanda.functions.money import round_cents

    vals = [1.005, 2.675, -1.005, 0.125, 10.0, float("nan")]
    out = spark.createDataFrame([(v,) for v in vals], "x double").select(
        round_cents("x").alias("r")).collect()
    got = [r.r for r in out]
    assert got[3] == 0.13 and got[4] == 10.0 and math.isnan(got[5])
    assert abs(got[0] - 1.0) < 0.011 and got[2] == -got[0]
