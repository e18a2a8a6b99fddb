"""Demand forecasts against a naive forecast, and on made-up sales whose future is known."""

import datetime as dt

from pyspark.sql import functions as F

from comanda.operators import forecast
from comanda.plans import analysis

FINAL = "fecha date, tienda string, producto string, cantidad bigint, total double"


def test_forecast_beats_repeating_the_last_four_weeks(spark, sf001):
    got = analysis.demand_forecast(spark, sf001)
    sales = spark.read.parquet(f"{sf001}/sales_ledger.parquet")
    last = sales.agg(F.max("fecha")).first()[0]
    age = F.datediff(F.lit(last), "fecha")
    naive = sales.where((age >= 28) & (age < 56)).groupBy("tienda", "producto").agg(F.sum("cantidad").alias("naive"))
    rows = got.join(naive, ["tienda", "producto"], "left").fillna(0, ["naive"]).collect()
    assert len(rows) == sales.where(age >= 28).select("tienda", "producto").distinct().count()
    assert all(r.forecast >= 0 for r in rows)

    def error(column):
        return (sum((r[column] - r.sold) ** 2 for r in rows) / len(rows)) ** 0.5

    assert error("forecast") <= 0.9 * error("naive")


def test_forecast_ignores_the_period_it_foretells(spark):
    start = dt.date(2025, 1, 1)
    rows = [(start + dt.timedelta(days=i), "A", p, n, 1.0) for i in range(28 * 6) for p, n in (("x", 2), ("y", 5))]
    found = []
    for factor in (1, 100):
        changed = spark.createDataFrame([(d, s, p, n * (factor if d >= start + dt.timedelta(days=28 * 5) else 1), t)
                                         for d, s, p, n, t in rows], FINAL)
        units = forecast.period_units(changed, F.lit(start + dt.timedelta(days=28 * 6 - 1)))
        model = forecast.learn(units, 1, 5)
        found.append({r.producto: round(r.forecast, 6) for r in forecast.forecast(units, 1, 5, model).collect()})
    assert found[0] == found[1] and abs(found[0]["x"] - 56) < 1 and abs(found[0]["y"] - 140) < 1


def test_without_a_past_the_mean_stands_in(spark):
    units = forecast.period_units(spark.createDataFrame([(dt.date(2025, 1, 1), "A", "x", None, 1.0), (dt.date(2025, 1, 2), "A", "x", 4, 1.0)], FINAL),
                                  F.lit(dt.date(2025, 1, 2)))
    assert forecast.learn(units, 0, 0) is None
    assert [tuple(r) for r in forecast.forecast(units, 0, 0, None).collect()] == [("A", "x", 4.0)]
