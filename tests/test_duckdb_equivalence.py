"""Each query with DuckDB SQL stating its result returns the same bag of rows as DuckDB."""

import pytest
from comanda.plans import analysis, analysis_sql
from tests.compare import duck, same_bag


WATCHING = [
    "file_load_audit",
    "sales_by_hour_of_arrival",
    "unusual_sales",
    "sales_merge_changes",
    "retract_sales_files",
    "month_close_changes",
    "missing_sales_days",
    "stock_cover",
    "stock_movements",
    "delivery_times",
    "warehouse_quality_report",
]


@pytest.mark.parametrize("name", WATCHING)
def test_watching_jobs_equal_duckdb(spark, data_root, name):
    folder = f"{data_root}/odd"
    got = getattr(analysis, name)(spark, folder)
    want = duck(folder).sql(getattr(analysis_sql, f"{name.upper()}_SQL"))
    assert got.columns == want.columns
    assert same_bag(got.collect(), want.fetchall()) == []
