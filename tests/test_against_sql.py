"""Every query that can be expressed in SQL must match the DuckDB result row for row."""

import pytest
from tillbook import duckdb_sql
from tillbook.query_index import all_queries

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in duckdb_sql.names()]
SIZE_SENSITIVE_QUERIES = [
    "dim_employee",
    "dim_product",
    "fact_sales",
    "fact_payroll",
    "balance_breaks",
    "ledger_audit_sample",
    "double_card_charges",
    "unusual_card_charges",
    "peer_benchmark",
    "ownership_rollup",
]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("monthly_financial_overview", "month_key"),
        ("quarterly_performance", "calendar_year quarter"),
        ("yoy_comparison", "calendar_year"),
        ("cash_runway", "month_key"),
        ("expense_breakdown", "month_key"),
        ("business_kpi_summary", "month_key"),
        ("credit_card_vendor_spend", "month_key -total_spend"),
        ("payroll_analysis", "month_key -total_paid"),
        ("sales_product_performance", "month_key -total_revenue"),
        ("shortage_detection", "-shortage_severity month_key"),
    ],
)
def test_reports_are_sorted_within_each_business(spark, messy_folder, name, order):
    def get_sort_key(row, column):
        value = row[column.lstrip("-")]
        return (
            (value is None, -(value or 0))
            if column.startswith("-")
            else (value is not None, value)
        )

    rows = QUERIES[name](spark, messy_folder).collect()
    sort_keys = [
        [get_sort_key(row, column) for column in ["business_id", *order.split()]]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
