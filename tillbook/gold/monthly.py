"""Monthly summary of cash flow, rolling baselines and shortage risk per business.

Each feed is aggregated by month before any join or window, so even the largest business has only one row per month
downstream. A business's undated rows are grouped under a null month key, which sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    first,
    lit,
    max_by,
    quarter,
    row_number,
    struct,
    when,
    year,
)

from tillbook.functions.dates import month_index, month_key, month_start
from tillbook.functions.money import MONEY_TYPE, percent, total, total_sql
from tillbook.functions.text import lookup_value
from tillbook.gold.facts import categorize_vendors
from tillbook.operators.dedup import posting_order
from tillbook.rules import (
    COGS,
    CONTRACTOR_PAY,
    CRITICAL,
    DEBIT,
    DEFAULT_RULES,
    EMPLOYEE_PAY,
    EXPENSE_SPIKE,
    HEALTHY,
    INCOME_DROP,
    MARKETING,
    OPERATING_EXPENSE,
    SALES_REVENUE,
    SEVERITIES,
    STARTUP_PERIOD,
    SUPPLIES,
    UTILITIES,
    WARNING,
    Rules,
)

MONTH_KEYS = ["business_id", "month_key"]
EXPENSE_COLUMNS = (
    "cogs_expense",
    "operating_expense",
    "total_payroll",
    "total_cc_spend",
)
BASELINES = {
    "avg_3m_revenue": "cash_revenue",
    "avg_3m_expenses": "total_expenses",
    "avg_3m_balance": "month_end_balance",
}
# Columns that the summary adds to the cash flow. Their values depend on other months.
ASSESSMENT_COLUMNS = (
    *BASELINES,
    "month_number",
    "shortage_flag",
    "shortage_severity",
    "needs_ai_suggestion",
)
ALERT_COLUMNS = (
    *MONTH_KEYS,
    "shortage_flag",
    "shortage_severity",
    "cash_revenue",
    "total_expenses",
    "net_cash_flow",
    "month_end_balance",
)


def _pivot_amounts(column: str, pivot_values: dict[str, str]) -> list[Column]:
    """For each alias and value in `pivot_values`, sum `amount` over the rows where `column` equals the value."""
    return [
        expr(total_sql(f"if({column} = '{value}', amount, NULL)")).alias(name)
        for name, value in pivot_values.items()
    ]


def monthly_checking(
    main_transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly revenue, direct costs and closing balance from the cleaned main account.

    The closing balance comes from the last transaction posted on the month's latest date, as ordered by
    `rules.sequence_column`.
    """
    pivot_values = {
        "cash_revenue": SALES_REVENUE,
        "cogs_expense": COGS,
        "operating_expense": OPERATING_EXPENSE,
    }
    sort_key = struct("date", posting_order(main_transactions, rules.sequence_column))
    return main_transactions.groupBy(
        "business_id", month_key("date").alias("month_key")
    ).agg(
        *_pivot_amounts("category", pivot_values),
        max_by("balance", sort_key).cast(MONEY_TYPE).alias("month_end_balance"),
    )


def monthly_card_spend(
    card_transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum cleaned card charges by month, with marketing, utilities and supplies subtotals. Refunds are not deducted."""
    pivot_values = {
        "marketing_spend": MARKETING,
        "utilities_spend": UTILITIES,
        "supplies_spend": SUPPLIES,
    }
    charges = categorize_vendors(card_transactions.filter(col("type") == DEBIT), rules)
    return charges.groupBy("business_id", month_key("date").alias("month_key")).agg(
        total("amount").alias("total_cc_spend"),
        *_pivot_amounts("category", pivot_values),
    )


def monthly_payroll(payroll: DataFrame) -> DataFrame:
    """Sum cleaned payroll by month, with employee and contractor subtotals."""
    pivot_values = {
        "employee_payroll": EMPLOYEE_PAY,
        "contractor_payroll": CONTRACTOR_PAY,
    }
    return payroll.groupBy("business_id", month_key("pay_date").alias("month_key")).agg(
        total("amount").alias("total_payroll"), *_pivot_amounts("type", pivot_values)
    )


def monthly_cash_flow(
    main_transactions: DataFrame,
    card_transactions: DataFrame,
    payroll: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute expenses and net cash flow from the three cleaned feeds, for months with main account transactions."""
    joined = (
        monthly_checking(main_transactions, rules)
        .join(monthly_card_spend(card_transactions, rules), MONTH_KEYS, "left")
        .join(monthly_payroll(payroll), MONTH_KEYS, "left")
        .fillna(0)
    )
    expenses = expr(" + ".join(EXPENSE_COLUMNS))
    totals = {
        "total_expenses": expenses.cast(MONEY_TYPE),
        "net_cash_flow": (col("cash_revenue") - expenses).cast(MONEY_TYPE),
    }
    return _add_share_and_period(joined.withColumns(totals))


def _add_share_and_period(cash_flow: DataFrame) -> DataFrame:
    return cash_flow.withColumns(
        {
            "payroll_pct_of_revenue": percent(
                col("total_payroll"), col("cash_revenue")
            ),
            "quarter": quarter(month_start()),
            "calendar_year": year(month_start()),
        }
    )


def month_window(by: Sequence[str] = ("business_id",)) -> WindowSpec:
    """Return a window partitioned on the `by` columns and ordered by month, nulls first."""
    return Window.partitionBy(*by).orderBy("month_key")


def dated_months(summary: DataFrame) -> DataFrame:
    """Drop rows with a null month key and add `month_index` to distinguish consecutive months from gaps."""
    return summary.filter(col("month_key").isNotNull()).withColumn(
        "month_index", month_index()
    )


def lead_by_months(column: Column | str, offset: int) -> Column:
    """Return the business's value `offset` calendar months ahead, or null if that month is missing.

    Requires the `month_index` column added by `dated_months`.
    """
    return first(column).over(
        Window.partitionBy("business_id")
        .orderBy("month_index")
        .rangeBetween(offset, offset)
    )


def baseline(column: str, rules: Rules, by: Sequence[str] = ("business_id",)) -> Column:
    """Return the rolling mean of the preceding `baseline_months` rows, rounded to cents.

    The window frame is row-based, so it spans missing months. The result is null for the first row.
    """
    return (
        avg(column)
        .over(month_window(by).rowsBetween(-rules.shortage.baseline_months, -1))
        .cast(MONEY_TYPE)
    )


def rolling_baselines(
    cash_flow: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = ("business_id",),
) -> DataFrame:
    """Add rolling revenue, expense and balance baselines, and number the months within each `by` partition."""
    baselines = {
        name: baseline(column, rules, by) for name, column in BASELINES.items()
    }
    return cash_flow.withColumns(
        {**baselines, "month_number": row_number().over(month_window(by))}
    )


def classify_shortage(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add shortage flags to monthly rows that already have baseline columns.

    The first matching condition sets the flag, so a low balance takes precedence over an expense spike or income drop.
    """
    thresholds = rules.shortage
    conditions = {
        CRITICAL: "net_cash_flow < 0",
        STARTUP_PERIOD: f"month_number <= {thresholds.startup_months:d}",
        WARNING: f"month_end_balance < {thresholds.cash_buffer:f} * avg_3m_expenses",
        EXPENSE_SPIKE: f"total_expenses > {thresholds.expense_spike:f} * avg_3m_expenses",
        INCOME_DROP: f"cash_revenue < {thresholds.income_drop:f} * avg_3m_revenue",
    }
    flag = coalesce(
        *[when(expr(condition), name) for name, condition in conditions.items()],
        lit(HEALTHY),
    )
    severity = lookup_value(col("shortage_flag"), SEVERITIES, 0)
    flagged = df.withColumn("shortage_flag", flag)
    return flagged.withColumns(
        {"shortage_severity": severity, "needs_ai_suggestion": severity > 0}
    )


def monthly_summary(
    cash_flow: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = ("business_id",),
) -> DataFrame:
    """Add rolling baselines and shortage flags to the monthly cash flow."""
    return classify_shortage(rolling_baselines(cash_flow, rules, by), rules)


def shortage_alerts(summary: DataFrame) -> DataFrame:
    """Select the alert columns for months flagged with `needs_ai_suggestion`."""
    return summary.filter("needs_ai_suggestion").select(*ALERT_COLUMNS)


def consolidated_summary(
    cash_flow: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the summary across all businesses. The window uses a single partition, but with only one row per month."""
    money_columns = [
        name for name, data_type in cash_flow.dtypes if data_type == MONEY_TYPE
    ]
    consolidated = cash_flow.groupBy("month_key").agg(
        *[total(name).alias(name) for name in money_columns]
    )
    return monthly_summary(_add_share_and_period(consolidated), rules, by=())
