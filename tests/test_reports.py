"""The reports on a small sample, checked against plain-Python arithmetic."""

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from comanda.operators import reports

D1, D2, D3 = dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)
FINAL = "fecha date, tienda string, producto string, cantidad bigint, total double"

SAMPLE = [
    (D1, "Norte", "Pizza", 2, 64.0), (D1, "Norte", "Tacos", 3, 90.0), (D1, "Sur", "Pizza", 1, 35.0),
    (D1, "Sur", "Hot Dog", 5, 47.5), (D1, "Centro", "Pizza", 4, 120.0), (D2, "Norte", "Pizza", 1, 33.5),
    (D2, "Sur", "Tacos", 2, 60.0), (D2, "Centro", "Hot Dog", 6, 60.0), (D2, "Centro", "Pizza", 2, 70.0),
    (D3, "Norte", "Hot Dog", 1, 10.25), (D3, "Sur", "Pizza", 3, 100.0), (D3, "Sur", "Tacos", 0, 5.0),
    (D3, "Centro", "Tacos", 1, None), (D3, "Norte ", "Pizza", 2, 66.66),
]


def cents(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_sales_daily_and_average_ticket(spark):
    sales = spark.createDataFrame(SAMPLE, FINAL)
    groups = defaultdict(list)
    for r in SAMPLE:
        groups[(r[0], r[1])].append(r)
    daily = {(r.fecha, r.tienda): r for r in reports.sales_daily(sales).collect()}
    assert set(daily) == set(groups)
    for key, rows in groups.items():
        amounts = [r[4] for r in rows if r[4] is not None]
        assert daily[key].transacciones == len(rows)
        assert daily[key].cantidad_vendida == sum(r[3] for r in rows)
        if not amounts:
            assert daily[key].venta_total is None and daily[key].ticket_promedio is None
            continue
        assert math.isclose(daily[key].venta_total, sum(amounts))
        assert daily[key].ticket_promedio == cents(sum(amounts) / len(rows))
    ordered = reports.sales_daily(sales).collect()
    assert [r.fecha for r in ordered] == sorted([r.fecha for r in ordered], reverse=True)
    tickets = {r.tienda: r for r in reports.average_ticket(sales).collect()}
    assert set(tickets) == {"Norte", "Sur", "Centro", "Norte "}
    sur = [r for r in SAMPLE if r[1] == "Sur"]
    assert tickets["Sur"].ticket_promedio == cents(sum(r[4] for r in sur) / len(sur))


def test_top_products_mean_of_unit_prices(spark):
    sales = spark.createDataFrame(SAMPLE, FINAL)
    got = {r.producto: r for r in reports.top_products(sales).collect()}
    tacos = [r for r in SAMPLE if r[2] == "Tacos" and r[3] and r[4] is not None]
    assert got["Tacos"].precio_promedio == cents(sum(r[4] / r[3] for r in tacos) / len(tacos))
    assert got["Tacos"].total_vendido == 6
    pair = spark.createDataFrame([(D1, "A", "x", 2, 10.0), (D1, "A", "x", 0, 5.0)], FINAL)
    assert reports.top_products(pair).collect()[0].precio_promedio == 5.0


def test_delivery_summary_and_consolidated_fan_out(spark):
    delivery = spark.createDataFrame(
        [(1, "ENTREGADO", dt.datetime(2026, 5, 1, 23, 59), 60.0, None),
         (2, "ENTREGADO", dt.datetime(2026, 5, 1, 1, 0), 66.0, None),
         (3, "CANCELADO", dt.datetime(2026, 5, 1, 2, 0), 10.0, None),
         (4, "preparando", dt.datetime(2026, 5, 1, 3, 0), 5.0, None),
         (5, "EN_CAMINO", dt.datetime(2026, 5, 1, 4, 0), None, None),
         (6, None, dt.datetime(2026, 5, 4, 4, 0), 7.0, None),
         (7, "ENTREGADO", None, 1.0, None)],
        "pedido_id bigint, estado string, fecha_evento timestamp, monto double, "
        "created_at timestamp")
    summary = {(r.fecha, r.estado): r for r in reports.delivery_summary(delivery).collect()}
    assert summary[(D1, "ENTREGADO")].pedidos == 2
    assert summary[(D1, "ENTREGADO")].monto_total == 126.0
    assert summary[(D1, "ENTREGADO")].monto_promedio == 63.0
    assert summary[(D1, "EN_CAMINO")].monto_promedio is None
    assert (None, "ENTREGADO") in summary and (dt.date(2026, 5, 4), None) in summary
    daily = reports.sales_daily(spark.createDataFrame(SAMPLE, FINAL), sort=False)
    joined = reports.consolidated_report(daily, reports.delivery_summary(delivery, sort=False))
    rows = joined.collect()
    may1 = [r for r in rows if r.fecha == D1]
    assert len(may1) == 3 * 4
    may4 = [r for r in rows if r.fecha == dt.date(2026, 5, 4)]
    assert len(may4) == 1 and may4[0].tienda is None and may4[0].delivery_pedidos == 1
    undated = [r for r in rows if r.fecha is None]
    assert len(undated) == 1 and undated[0].venta_total is None
    assert len([r for r in rows if r.fecha == D2]) == 3


def test_top_k_ranks_nan_below_numbers_and_nulls_last(spark):
    df = spark.createDataFrame([(1, 5.0), (2, float("nan")), (3, None), (4, 7.0), (5, -1.0)],
                               "id int, total double")
    assert [r.id for r in reports.top_k(df, "total", 5).collect()] == [4, 1, 5, 2, 3]
    assert [r.id for r in reports.top_k(df, "total", 2).collect()] == [4, 1]
