"""Physical plans of the read-only jobs: no all-pairs joins and no row-at-a-time Python."""

import pytest

from comanda.plans import jobs

READ_ONLY = [
    "check_numeric_ranges", "require_fields", "validate_records", "rejection_counts",
    "drop_duplicate_rows", "drop_null_rows", "distinct_members", "parse_dates",
    "normalize_table", "clean_table", "max_key_offset", "union_distinct", "sales_daily",
    "top_products", "average_ticket", "filter_non_negative", "top_k", "latest_sales_daily",
    "delivery_summary", "latest_delivery_summary", "consolidated_report", "latest_consolidated",
    "latest_delivery_events", "inventory_current", "inventory_by_stock", "parse_events",
    "key_events", "stream_dedup", "validate_events", "event_rejects", "audit_events",
    "event_intake", "publish_events", "anti_join_new_members", "lookup_surrogate_keys",
    "date_parts", "conform_events",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_all_pairs_join_or_row_udf(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_report_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.average_ticket(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<tienda:string,total:double>" in text or (
        "struct<tienda:string,total:double>" in text)


def test_filters_reach_the_scan(spark, data_root):
    df = jobs.filter_non_negative(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(total), GreaterThanOrEqual(total,0.0)" in text
