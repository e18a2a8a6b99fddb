"""The results of the watching jobs as DuckDB SQL over the same tables, used by tests."""

from comanda.functions.cells import sql_int, sql_null_tokens, sql_number
from comanda.operators.events import PLAIN_STORED_SQL
from comanda.operators.files import LOAD_INVENTORY_STAGING_SQL, LOAD_SALES_STAGING_SQL

_ACCEPTED = f"""
WITH clean AS ({LOAD_SALES_STAGING_SQL}),
rep AS (SELECT source_file, received_at FROM clean GROUP BY source_file, received_at, fecha, tienda, producto HAVING count(*) > 1),
acc AS (SELECT * FROM clean ANTI JOIN rep USING (source_file, received_at))"""


def _winners(name: str, condition: str = "true") -> str:
    return f""",
{name} AS (SELECT * FROM acc WHERE {condition}
  QUALIFY row_number() OVER (PARTITION BY fecha, tienda, producto ORDER BY received_at DESC, source_file DESC) = 1)"""


SALES_MERGE_CHANGES_SQL = _ACCEPTED + _winners("win") + """
SELECT w.fecha, w.tienda, w.producto, CASE WHEN l.fecha IS NULL THEN 'insert' ELSE 'update' END AS change,
  l.cantidad AS old_cantidad, l.total AS old_total, w.cantidad, w.total, w.source_file, w.received_at
FROM win w LEFT JOIN sales_ledger l USING (fecha, tienda, producto)
WHERE l.fecha IS NULL OR l.cantidad IS DISTINCT FROM w.cantidad OR l.total IS DISTINCT FROM w.total"""

RETRACT_SALES_FILES_SQL = _ACCEPTED + _winners("win") + _winners("kept", "strftime(received_at, '%Y-%m') <> '2025-03'") + """,
both_states AS (
  SELECT w.*, k.fecha IS NOT NULL AS held, k.cantidad AS k_cantidad, k.total AS k_total,
    l.fecha IS NOT NULL AS own, l.cantidad AS l_cantidad, l.total AS l_total
  FROM win w LEFT JOIN kept k USING (fecha, tienda, producto) LEFT JOIN sales_ledger l USING (fecha, tienda, producto)),
after_state AS (
  SELECT *, CASE WHEN held THEN k_cantidad ELSE l_cantidad END AS new_cantidad, CASE WHEN held THEN k_total ELSE l_total END AS new_total
  FROM both_states)
SELECT fecha, tienda, producto, CASE WHEN held OR own THEN 'restored' ELSE 'removed' END AS change,
  cantidad AS bad_cantidad, total AS bad_total, new_cantidad AS cantidad, new_total AS total
FROM after_state
WHERE NOT (held OR own) OR cantidad IS DISTINCT FROM new_cantidad OR total IS DISTINCT FROM new_total"""

MONTH_CLOSE_CHANGES_SQL = _ACCEPTED + _winners("now_") + _winners(
    "then_", "received_at < date_trunc('month', fecha) + INTERVAL 1 MONTH + INTERVAL 2 DAY") + """,
keys AS (SELECT fecha, tienda, producto, total, true AS own FROM sales_ledger UNION ALL
  SELECT fecha, tienda, producto, NULL, false FROM now_ ANTI JOIN sales_ledger USING (fecha, tienda, producto)),
states AS (
  SELECT k.tienda, CAST(date_trunc('month', k.fecha) AS DATE) AS month, NOT own AND t.fecha IS NULL AS new_,
    CASE WHEN n.fecha IS NULL THEN k.total ELSE n.total END AS latest, CASE WHEN t.fecha IS NULL THEN k.total ELSE t.total END AS at_close
  FROM keys k LEFT JOIN now_ n USING (fecha, tienda, producto) LEFT JOIN then_ t USING (fecha, tienda, producto))
SELECT tienda, month, CAST(sum(CAST(at_close AS DECIMAL(38,9))) AS DOUBLE) AS at_close,
  CAST(sum(CAST(latest AS DECIMAL(38,9))) AS DOUBLE) AS latest, count(*) FILTER (WHERE new_) AS new_rows,
  count(*) FILTER (WHERE NOT new_ AND at_close IS DISTINCT FROM latest) AS changed_rows
FROM states GROUP BY tienda, month"""

MISSING_SALES_DAYS_SQL = _ACCEPTED + """,
days AS (SELECT DISTINCT tienda, fecha FROM (SELECT tienda, fecha FROM sales_ledger UNION ALL SELECT tienda, fecha FROM acc)),
last AS (SELECT max(fecha) AS day FROM days),
gaps AS (SELECT tienda, fecha, coalesce(lead(fecha) OVER (PARTITION BY tienda ORDER BY fecha), last.day + 1) AS next, last.day FROM days, last)
SELECT tienda, fecha + 1 AS first_day, next - 1 AS last_day, CAST(next - fecha - 1 AS BIGINT) AS days, next - 1 = day AS ongoing
FROM gaps WHERE next - fecha > 1"""

STOCK_COVER_SQL = """
WITH latest AS (SELECT * FROM (SELECT tienda, producto, fecha, min(stock) AS stock FROM stock_ledger GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY tienda, producto ORDER BY fecha DESC) = 1),
sold AS (SELECT l.tienda, l.producto, CAST(sum(s.cantidad) AS BIGINT) AS sold FROM latest l JOIN sales_ledger s
  ON s.tienda = l.tienda AND s.producto = l.producto AND s.fecha BETWEEN l.fecha - 27 AND l.fecha GROUP BY ALL)
SELECT tienda, producto, fecha, stock, coalesce(sold, 0) AS sold, CASE WHEN sold > 0 THEN stock * 28.0 / sold END::DOUBLE AS days_left
FROM latest LEFT JOIN sold USING (tienda, producto)"""

STOCK_MOVEMENTS_SQL = """
WITH counts AS (SELECT tienda, producto, fecha, min(stock) AS stock FROM stock_ledger GROUP BY ALL HAVING min(stock) IS NOT NULL),
steps AS (SELECT *, lag(fecha) OVER w AS since, lag(stock) OVER w AS opening FROM counts WINDOW w AS (PARTITION BY tienda, producto ORDER BY fecha)),
moved AS (SELECT c.tienda, c.producto, c.fecha, c.since, c.opening, c.stock AS closing, CAST(coalesce(sum(s.cantidad), 0) AS BIGINT) AS sold
  FROM steps c LEFT JOIN sales_ledger s ON s.tienda = c.tienda AND s.producto = c.producto AND s.fecha > c.since AND s.fecha <= c.fecha
  WHERE c.since IS NOT NULL GROUP BY ALL)
SELECT tienda, producto, fecha, since, opening, sold, closing, closing - opening + sold AS received FROM moved"""

SALES_BY_HOUR_OF_ARRIVAL_SQL = f"""
WITH typed AS (SELECT source_file, received_at, {sql_null_tokens("tienda")} AS tienda, {sql_number("total")} AS total,
    CASE WHEN regexp_matches(fecha, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(fecha AS DATE) END AS fecha,
    min(received_at) OVER (PARTITION BY source_file) AS first
  FROM pos_sales_raw)
SELECT tienda, date_trunc('hour', received_at) AS landed_hour, count(*) AS rows, CAST(sum(CAST(total AS DECIMAL(38,9))) AS DOUBLE) AS amount,
  count(*) FILTER (WHERE received_at > first) AS resent_rows, min(fecha) AS oldest_fecha
FROM typed GROUP BY ALL"""

UNUSUAL_SALES_SQL = f"""
WITH priced AS (SELECT *, total / cantidad AS price FROM ({LOAD_SALES_STAGING_SQL}) WHERE cantidad > 0),
usual AS (SELECT producto, median(price) AS usual_price FROM priced GROUP BY producto)
SELECT source_file, received_at, fecha, tienda, producto, cantidad, total, price, usual_price
FROM priced JOIN usual USING (producto) WHERE price > 5 * usual_price OR price < usual_price / 5"""


def _audit(feed: str, table: str, measures: dict[str, str], cleaned: str) -> str:
    last = list(measures)[-1]
    values = ["ftext", "tienda", "producto", *measures]
    typed = ", ".join(f"{sql_int(m) if kind == 'int' else sql_number(m)} AS {m}" for m, kind in measures.items())
    complete = " AND ".join(f"{v} IS NOT NULL" for v in values)
    return f"""
SELECT '{feed}' AS feed, source_file, received_at, lines, CASE WHEN bad THEN 0 ELSE lines - many END AS repeated,
  CASE WHEN bad THEN 0 ELSE incomplete END AS incomplete, CASE WHEN bad THEN 0 ELSE negative END AS negative,
  CASE WHEN bad THEN 0 ELSE many - incomplete - negative END AS kept,
  CASE WHEN bad THEN 'bad_date' WHEN rep.source_file IS NOT NULL THEN 'repeated_key' ELSE 'merged' END AS outcome
FROM (SELECT source_file, received_at, CAST(sum(n) AS BIGINT) AS lines, count(*) AS many, count(*) FILTER (WHERE NOT ({complete})) AS incomplete,
        count(*) FILTER (WHERE ({complete}) AND {last} < 0) AS negative, bool_or(coalesce(ftext IS NOT NULL
          AND (NOT regexp_matches(ftext, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') OR TRY_CAST(ftext AS DATE) IS NULL), false)) AS bad
      FROM (SELECT source_file, received_at, {", ".join(values)}, count(*) AS n
            FROM (SELECT source_file, received_at, {sql_null_tokens("fecha")} AS ftext, {sql_null_tokens("tienda")} AS tienda,
                    {sql_null_tokens("producto")} AS producto, {typed} FROM {table}) GROUP BY ALL) GROUP BY ALL) files
LEFT JOIN (SELECT DISTINCT source_file, received_at FROM ({cleaned}) GROUP BY source_file, received_at, fecha, tienda, producto
           HAVING count(*) > 1) rep USING (source_file, received_at)"""


FILE_LOAD_AUDIT_SQL = (_audit("sales", "pos_sales_raw", {"cantidad": "int", "total": "number"}, LOAD_SALES_STAGING_SQL)
                       + " UNION ALL " + _audit("inventory", "stock_counts_raw", {"stock": "int"}, LOAD_INVENTORY_STAGING_SQL))


def _final_checks(name: str, table: str, missing: str, signed: str) -> str:
    key = "(fecha, tienda, producto)"
    rules = {
        "repeated_key": f"{key} IN (SELECT {key} FROM {table} GROUP BY fecha, tienda, producto HAVING count(*) > 1)",
        "missing_value": missing, "negative_value": f"{signed} < 0",
        "unknown_store": "tienda NOT IN (SELECT store_name FROM store_registry)",
        "unknown_product": "producto NOT IN (SELECT product_name FROM product_registry)",
        "unknown_date": "fecha NOT IN (SELECT date_id FROM calendar_days)"}
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, '{rule}' AS rule, count(*) AS checked, count(*) FILTER (WHERE {when}) AS failed FROM {table}"
                              for rule, when in rules.items())


def _name_checks(name: str, table: str, column: str) -> str:
    return (f"SELECT '{name}', 'repeated_name', count(*), count(*) FILTER (WHERE {column} IN "
            f"(SELECT {column} FROM {table} GROUP BY 1 HAVING count(*) > 1)) FROM {table}")


WAREHOUSE_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _final_checks("sales_final", "sales_ledger", "cantidad IS NULL OR total IS NULL OR isnan(total)", "total"),
    _final_checks("inventory_final", "stock_ledger", "stock IS NULL", "stock"),
    _name_checks("dim_store", "store_registry", "store_name"), _name_checks("dim_product", "product_registry", "product_name")])

DELIVERY_TIMES_SQL = f"""
WITH orders AS (
  SELECT min(fecha_evento) FILTER (WHERE lower(estado) = 'preparando') AS start, min(fecha_evento) FILTER (WHERE lower(estado) = 'entregado') AS end_
  FROM ({PLAIN_STORED_SQL}) WHERE pedido_id IS NOT NULL GROUP BY pedido_id),
times AS (SELECT CAST(end_ AS DATE) AS fecha, (epoch_us(end_) - epoch_us(start)) / 60e6 AS minutes FROM orders WHERE end_ >= start)
SELECT fecha, count(*) AS pedidos, avg(minutes) AS minutos_promedio, quantile_disc(minutes, 0.9) AS minutos_p90 FROM times GROUP BY fecha"""

DELIVERY_STATUS_LATEST_SQL = PLAIN_STORED_SQL.replace(
    "SELECT pedido_id, estado, fecha_evento, monto, created_at FROM s WHERE", """SELECT pedido_id, estado, fecha_evento, monto, created_at
FROM s WHERE pedido_id IS NOT NULL AND estado IS NOT NULL AND""") + """
QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY fecha_evento DESC NULLS LAST, publish_time DESC, message_id DESC) = 1"""

OVERDUE_ORDERS_SQL = PLAIN_STORED_SQL.replace(
    "SELECT pedido_id, estado, fecha_evento, monto, created_at FROM s WHERE", """, good AS (SELECT pedido_id, estado, publish_time, message_id
FROM s WHERE pedido_id IS NOT NULL AND estado IS NOT NULL AND""") + """),
starts AS (SELECT pedido_id, min(publish_time) AS started_at, min(publish_time) + INTERVAL 60 MINUTE AS due_at FROM good
  WHERE lower(estado) = 'preparando' GROUP BY pedido_id)
SELECT pedido_id, started_at, due_at, max_by(estado, (publish_time, message_id)) AS estado
FROM starts JOIN good USING (pedido_id)
WHERE publish_time <= due_at AND due_at <= (SELECT max(publish_time) FROM delivery_payloads)
GROUP BY ALL HAVING count(*) FILTER (WHERE lower(estado) IN ('entregado', 'cancelado')) = 0"""
