"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["pos_sales_raw", "stock_counts_raw", "delivery_payloads", "sales_ledger",
          "stock_ledger", "store_registry", "product_registry", "calendar_days"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def same_bag(spark_rows, duck_rows, cents_tolerance: bool = True) -> list[str]:
    """Differences between two bags of rows; floats may differ by 1e-6 relative, or by one
    cent where rounding met a tie."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, (float, int)):
                tol = max(1e-6 * max(abs(va), abs(vb)), 0.0100001 if cents_tolerance else 1e-9)
                if abs(va - float(vb)) > tol:
                    problems.append(f"{ra} vs {rb}")
                    break
            elif va != vb and not (isinstance(vb, float) and isinstance(va, int) and va == vb):
                problems.append(f"{ra} vs {rb}")
                break
        if len(problems) > 5:
            break
    return problems
