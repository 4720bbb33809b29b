"""SQL definitions of the ten reports.

Persistent views must be defined in SQL, so each report is written once as a Spark SQL template with a placeholder per
fact table. `report` binds the placeholders to DataFrames, and `publish_views` binds them to the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.functions.dates import daypart_sql
from tillbook.functions.money import (
    mean_sql,
    percent_sql,
    ratio_sql,
    signed_percent_sql,
    total_sql,
)
from tillbook.functions.text import sql_string
from tillbook.rules import CARD_ACCOUNT, DEBIT, DEFAULT_RULES, INTERNAL_TRANSFER, Rules
from tillbook.storage.table import Table, TableNotFoundError
from tillbook.storage.warehouse import GOLD, Warehouse

# Maps each SQL template placeholder to its gold fact table.
FACTS = {
    "summary": "fact_monthly_summary",
    "transactions": "fact_transactions",
    "sales": "fact_sales",
    "payroll": "fact_payroll",
}

_RUNWAY = ratio_sql("month_end_balance", "avg_3m_expenses")
_PERIOD_TOTALS = f"""
    {total_sql("cash_revenue")} AS total_revenue,
    {total_sql("total_expenses")} AS total_expenses,
    {total_sql("net_cash_flow")} AS total_net_cash_flow"""


def _growth_pct_sql(value_column: str, period_column: str) -> str:
    """Build SQL for the percentage change from the previous row of the same business, ordered by period."""
    previous = (
        f"lag({value_column}) OVER (PARTITION BY business_id ORDER BY {period_column})"
    )
    return signed_percent_sql(f"{value_column} - {previous}", previous)


def _monthly_financial_overview(rules: Rules) -> str:
    return f"""
        SELECT business_id, month_key, calendar_year, quarter, cash_revenue AS revenue, total_expenses, net_cash_flow,
               month_end_balance AS closing_balance,
               {_growth_pct_sql("cash_revenue", "month_key")} AS revenue_mom_change_pct,
               {_growth_pct_sql("total_expenses", "month_key")} AS expenses_mom_change_pct
        FROM {{summary}}
        ORDER BY business_id, month_key"""


def _quarterly_performance(rules: Rules) -> str:
    return f"""
        WITH quarters AS (
            SELECT business_id, calendar_year, quarter, 'Q' || quarter || ' ' || calendar_year AS quarter_label,
                   {_PERIOD_TOTALS}, {mean_sql("cash_revenue")} AS avg_monthly_revenue
            FROM {{summary}}
            GROUP BY business_id, calendar_year, quarter
        )
        SELECT *, rank() OVER (PARTITION BY business_id ORDER BY total_revenue DESC) AS revenue_rank
        FROM quarters
        ORDER BY business_id, calendar_year, quarter"""


def _yoy_comparison(rules: Rules) -> str:
    avg_payroll_pct = mean_sql(
        "CAST(payroll_pct_of_revenue AS decimal(22,1))", "decimal(22,1)"
    )
    return f"""
        WITH years AS (
            SELECT business_id, calendar_year, {_PERIOD_TOTALS},
                   CAST({avg_payroll_pct} AS double) AS avg_payroll_pct_of_revenue
            FROM {{summary}}
            GROUP BY business_id, calendar_year
        )
        SELECT *, {_growth_pct_sql("total_revenue", "calendar_year")} AS revenue_growth_pct_vs_prior_year
        FROM years
        ORDER BY business_id, calendar_year"""


def _cash_runway(rules: Rules) -> str:
    return f"""
        SELECT business_id, month_key, month_end_balance AS closing_balance, avg_3m_expenses,
               {_RUNWAY} AS runway_months
        FROM {{summary}}
        ORDER BY business_id, month_key"""


def _expense_breakdown(rules: Rules) -> str:
    expense_columns = {
        "payroll": "total_payroll",
        "cogs": "cogs_expense",
        "credit_card": "total_cc_spend",
        "operating": "operating_expense",
    }
    pct_exprs = [
        f"{signed_percent_sql(col, 'total_expenses')} AS {name}_pct"
        for name, col in expense_columns.items()
    ]
    return f"""
        SELECT business_id, month_key, cogs_expense AS cogs, operating_expense, total_payroll AS payroll,
               total_cc_spend AS credit_card_spend, total_expenses, {", ".join(pct_exprs)}
        FROM {{summary}}
        ORDER BY business_id, month_key"""


def _credit_card_vendor_spend(rules: Rules) -> str:
    return f"""
        SELECT business_id, date_format(date, 'yyyy-MM') AS month_key, description AS vendor, category_name,
               {total_sql("amount")} AS total_spend, count(*) AS num_transactions
        FROM {{transactions}}
        WHERE account_key = {CARD_ACCOUNT.key} AND type = '{DEBIT}' AND category_name <> '{INTERNAL_TRANSFER}'
        GROUP BY ALL
        ORDER BY business_id, month_key, total_spend DESC"""


def _payroll_analysis(rules: Rules) -> str:
    return f"""
        SELECT business_id, month_key, employee_name, role, type AS pay_type, total_paid, cash_revenue,
               {percent_sql("total_paid", "cash_revenue", otherwise="0")} AS pct_of_monthly_revenue, shortage_flag
        FROM {{payroll}} LEFT JOIN {{summary}} USING (business_id, month_key)
        ORDER BY business_id, month_key, total_paid DESC"""


def _sales_product_performance(rules: Rules) -> str:
    return f"""
        SELECT business_id, month_key, product_category, product_type, {total_sql("revenue")} AS total_revenue,
               sum(transaction_qty) AS total_units_sold, count(transaction_id) AS num_transactions,
               {mean_sql("unit_price")} AS avg_unit_price, hour, {daypart_sql("hour", rules.dayparts)} AS time_of_day
        FROM {{sales}}
        GROUP BY business_id, month_key, product_category, product_type, hour
        ORDER BY business_id, month_key, total_revenue DESC"""


def _shortage_detection(rules: Rules) -> str:
    when_clauses = [
        f"WHEN '{flag}' THEN {sql_string(text)}"
        for flag, text in rules.shortage.explanations.items()
    ]
    return f"""
        SELECT business_id, month_key, shortage_flag, shortage_severity, cash_revenue AS monthly_income,
               total_expenses AS monthly_expenses, net_cash_flow, month_end_balance AS closing_balance,
               avg_3m_revenue AS avg_3m_income, avg_3m_expenses,
               {percent_sql("cash_revenue - avg_3m_revenue", "avg_3m_revenue")} AS income_vs_avg_pct,
               {percent_sql("total_expenses - avg_3m_expenses", "avg_3m_expenses")} AS expense_vs_avg_pct,
               needs_ai_suggestion, CASE shortage_flag {" ".join(when_clauses)} END AS flag_explanation
        FROM {{summary}}
        ORDER BY business_id, shortage_severity DESC, month_key"""


def _business_kpi_summary(rules: Rules) -> str:
    return f"""
        WITH takings AS (
            SELECT business_id, month_key, {total_sql("revenue")} AS pos_gross_revenue
            FROM {{sales}}
            GROUP BY business_id, month_key
        )
        SELECT business_id, month_key, quarter, cash_revenue AS revenue, total_expenses AS expenses, net_cash_flow,
               month_end_balance AS closing_balance, payroll_pct_of_revenue, {_RUNWAY} AS cash_runway_months,
               pos_gross_revenue, shortage_flag, needs_ai_suggestion
        FROM {{summary}} LEFT JOIN takings USING (business_id, month_key)
        ORDER BY business_id, month_key"""


REPORTS: dict[str, Callable[[Rules], str]] = {
    "monthly_financial_overview": _monthly_financial_overview,
    "quarterly_performance": _quarterly_performance,
    "yoy_comparison": _yoy_comparison,
    "cash_runway": _cash_runway,
    "expense_breakdown": _expense_breakdown,
    "credit_card_vendor_spend": _credit_card_vendor_spend,
    "payroll_analysis": _payroll_analysis,
    "sales_product_performance": _sales_product_performance,
    "shortage_detection": _shortage_detection,
    "business_kpi_summary": _business_kpi_summary,
}


def report(name: str, rules: Rules = DEFAULT_RULES, **facts: DataFrame) -> DataFrame:
    """Run a report on fact DataFrames, keyed by the placeholder names in `FACTS`."""
    spark = next(iter(facts.values())).sparkSession
    return spark.sql(REPORTS[name](rules), **facts)


def view_name(warehouse: Warehouse, report_name: str) -> str:
    return f"{warehouse.databases[GOLD]}.vw_{report_name}"


def publish_views(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
    """Create or replace every report's view. Views are not materialized, so they reflect the current fact tables."""
    tables = {placeholder: warehouse.gold(name) for placeholder, name in FACTS.items()}
    missing = [table.full_name for table in tables.values() if not table.exists()]
    if missing:
        raise TableNotFoundError(
            f"the views need these facts to be stored first: {', '.join(missing)}"
        )
    rules = warehouse.rules.resolve(rules, while_changing=True)
    for name in REPORTS:
        publish_view(warehouse, name, rules, **tables)


def publish_view(warehouse: Warehouse, name: str, rules: Rules, **facts: Table) -> None:
    """Create or replace one report's view over stored fact tables, keyed by the placeholder names in `FACTS`."""
    query = REPORTS[name](rules).format(
        **{placeholder: table.full_name for placeholder, table in facts.items()}
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name(warehouse, name)} AS {query}"
    )
