"""The six reports as lasting views over the star schema and the delivery table.

A view must be stated as SQL to outlive its session. The statements follow the reports of
:mod:`comanda.operators.reports`: exact money sums, cents rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from comanda.plans.warehouse import Warehouse


def _total(amount: str) -> str:
    return (f"CASE WHEN bool_or(isnan({amount}) OR abs({amount}) >= 1e20) THEN sum({amount}) "
            f"ELSE CAST(sum(TRY_CAST({amount} AS DECIMAL(38,9))) AS DOUBLE) END")


def _cents(x: str) -> str:
    return f"CASE WHEN abs({x}) < 1e15 THEN sign({x}) * floor(abs({x}) * 100 + 0.5) / 100 ELSE {x} END"


SALES = """(SELECT date_id AS fecha, store_name AS tienda, product_name AS producto,
    quantity AS cantidad, total_amount AS total
  FROM {fact_sales} LEFT JOIN {dim_store} USING (store_id) LEFT JOIN {dim_product} USING (product_id))"""

VIEWS = {
    "vw_sales_daily": f"""
SELECT *, {_cents("(venta_total / transacciones)")} AS ticket_promedio
FROM (SELECT fecha, tienda, {_total("total")} AS venta_total, sum(cantidad) AS cantidad_vendida,
        count(*) AS transacciones
      FROM {SALES} GROUP BY fecha, tienda)
ORDER BY fecha DESC, venta_total DESC""",
    "vw_top_products": f"""
SELECT producto, total_vendido, ingreso_total, {_cents("price")} AS precio_promedio
FROM (SELECT producto, sum(cantidad) AS total_vendido, {_total("total")} AS ingreso_total,
        avg(CASE WHEN cantidad <> 0 THEN total / cantidad END) AS price
      FROM {SALES} GROUP BY producto)
ORDER BY total_vendido DESC""",
    "vw_ticket_promedio": f"""
SELECT tienda, {_cents("(venta_total / transacciones)")} AS ticket_promedio, venta_total, transacciones
FROM (SELECT tienda, {_total("total")} AS venta_total, count(*) AS transacciones
      FROM {SALES} GROUP BY tienda)
ORDER BY ticket_promedio DESC""",
    "vw_delivery_summary": f"""
SELECT fecha, estado, pedidos, monto_total, {_cents("(monto_total / amounts)")} AS monto_promedio
FROM (SELECT to_date(fecha_evento) AS fecha, estado, count(*) AS pedidos, {_total("monto")} AS monto_total,
        nullif(count(monto), 0) AS amounts
      FROM {{delivery_realtime}} GROUP BY to_date(fecha_evento), estado)
ORDER BY fecha DESC, estado""",
    "vw_inventory_current": """
SELECT store_name AS tienda, product_name AS producto, latest.stock, latest.date_id AS fecha
FROM (SELECT store_id, product_id, max(struct(date_id, inventory_id, stock)) AS latest
      FROM {fact_inventory} GROUP BY store_id, product_id)
LEFT JOIN {dim_store} USING (store_id) LEFT JOIN {dim_product} USING (product_id)""",
    "vw_consolidado": """
SELECT fecha, tienda, venta_total, cantidad_vendida, transacciones, ticket_promedio,
  pedidos AS delivery_pedidos, monto_total AS delivery_monto
FROM {vw_sales_daily} FULL JOIN {vw_delivery_summary} USING (fecha)
ORDER BY fecha DESC""",
}


class _Names(dict):
    """Table names of a warehouse, qualified as they are asked for."""

    def __init__(self, wh: Warehouse):
        super().__init__()
        self.wh = wh

    def __missing__(self, table: str) -> str:
        return self.wh.name(table)


def create_report_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Create or replace the six views in the warehouse's database; returns them read back.

    They show the tables as they are when queried, from any session on the same catalog."""
    for name, statement in VIEWS.items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(name)} AS {statement.format_map(_Names(wh))}")
    return {name: wh.spark.table(wh.name(name)) for name in VIEWS}
