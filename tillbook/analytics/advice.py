"""Generate plain-language advice for flagged months.

The text is built from each month's metrics using fixed templates, so it is deterministic, quotes only numbers derived
from the source data, and is no more expensive to compute than a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_number,
    isnull,
    lit,
    row_number,
    when,
)

from tillbook.analytics.shortages import with_ranked_causes
from tillbook.functions.dates import month_index, month_start
from tillbook.functions.money import MONEY_TYPE, ratio_sql
from tillbook.functions.text import lookup_value
from tillbook.gold.monthly import MONTH_KEYS, month_window
from tillbook.rules import CRITICAL, DEFAULT_RULES, EXPENSE_SPIKE, INCOME_DROP, Rules

# User-facing labels for the summary metrics, and the recommendation for an adverse change in each.
_DRIVER_LABELS = {
    "cash_revenue": "revenue",
    "cogs_expense": "the cost of goods",
    "operating_expense": "operating costs",
    "total_payroll": "payroll",
    "total_cc_spend": "card spending",
}
_RECOMMENDATIONS = {
    "cash_revenue": "Check that all till takings reached the bank, then see which days and products sold less.",
    "cogs_expense": "Use up stock before you reorder, and compare your suppliers' latest prices with earlier invoices.",
    "operating_expense": "Go through rent, repairs and services: spread one-off bills, and renegotiate lasting ones.",
    "total_payroll": "Match shifts to your busy hours, and look for overtime, bonuses or a payment made twice.",
    "total_cc_spend": "Look through the card statement for double charges and subscriptions that you no longer use.",
}
_SUSTAINED_LOSS_RECOMMENDATION = (
    "Review your prices and your largest costs, and put off any spending that can wait."
)
_LOW_BUFFER_RECOMMENDATION = (
    "Hold back owner's draws and large purchases until the buffer is rebuilt."
)
_MISSING_DATE_RECOMMENDATION = "Correct the dates of these lines first: they belong to other months and distort the averages."


def shortage_advice(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the finding, main cause, cash runway and recommended action for each flagged month."""
    top_cause = F.filter("causes", _cause_matches_flag)[0]
    buffer_shortfall = col("avg_3m_expenses") * rules.shortage.cash_buffer - col(
        "month_end_balance"
    )
    derived_columns = {
        "cause": when(top_cause.cash_impact < 0, top_cause),
        "runway_months": expr(ratio_sql("month_end_balance", "avg_3m_expenses")),
        "buffer_shortfall": when(buffer_shortfall > 0, buffer_shortfall).cast(
            MONEY_TYPE
        ),
        "episode": month_index() - row_number().over(month_window()),
    }
    streak_length = row_number().over(
        Window.partitionBy("business_id", "episode").orderBy("month_key")
    )
    flagged_months = (
        with_ranked_causes(summary, rules)
        .filter("needs_ai_suggestion")
        .withColumns(derived_columns)
    )

    dated_advice = concat_ws(
        " ",
        _describe_finding(),
        _describe_streak(),
        _describe_cause(),
        _describe_cash_balance(),
        _describe_buffer_shortfall(rules),
        _select_recommendation(),
    )
    undated_advice = when(
        isnull("month_key"),
        concat_ws(" ", _describe_finding(), lit(_MISSING_DATE_RECOMMENDATION)),
    )
    return flagged_months.withColumn("months_in_a_row", streak_length).select(
        *MONTH_KEYS,
        "shortage_flag",
        "shortage_severity",
        "months_in_a_row",
        col("cause.driver").alias("main_cause"),
        col("cause.cash_impact").alias("cash_impact"),
        "runway_months",
        "buffer_shortfall",
        undated_advice.otherwise(dated_advice).alias("advice"),
    )


def _cause_matches_flag(cause: Column) -> Column:
    """Match income drops to the revenue driver, expense spikes to expense drivers, and other flags to any driver."""
    is_revenue = cause.driver == "cash_revenue"
    flag = col("shortage_flag")
    return (
        when(flag == INCOME_DROP, is_revenue)
        .when(flag == EXPENSE_SPIKE, ~is_revenue)
        .otherwise(True)
    )


def _build_sentence(*parts: Column | str) -> Column:
    """Concatenate literals and columns. If any part is null, the result is null and is omitted from the advice."""
    return concat(*[lit(part) for part in parts])


def _format_amount(amount: Column | str) -> Column:
    return format_number(amount, 2)


def _format_comparison(current_column: str, baseline_column: str) -> Column:
    return _build_sentence(
        _format_amount(current_column),
        " against ",
        _format_amount(baseline_column),
        " on average.",
    )


def _describe_finding() -> Column:
    flag = col("shortage_flag")
    period = coalesce(
        _build_sentence("In ", date_format(month_start(), "MMMM yyyy")),
        lit("On lines without a date"),
    )
    loss_text = _build_sentence(
        " you spent ", _format_amount(-col("net_cash_flow")), " more than you took in."
    )
    spike_text = _build_sentence(
        " expenses rose to ", _format_comparison("total_expenses", "avg_3m_expenses")
    )
    drop_text = _build_sentence(
        " revenue fell to ", _format_comparison("cash_revenue", "avg_3m_revenue")
    )
    finding = (
        when(flag == CRITICAL, loss_text)
        .when(flag == EXPENSE_SPIKE, spike_text)
        .when(flag == INCOME_DROP, drop_text)
    )
    return _build_sentence(
        period,
        finding.otherwise(" you covered your costs, but your cash buffer is thin."),
    )


def _describe_streak() -> Column:
    streak_length = col("months_in_a_row")
    return when(
        streak_length > 1,
        _build_sentence("That makes ", streak_length, " flagged months in a row."),
    )


def _describe_cause() -> Column:
    flag = col("shortage_flag")
    change_text = when(flag == EXPENSE_SPIKE, "largest rise").when(
        flag != INCOME_DROP, "biggest change for the worse"
    )
    driver_label = lookup_value(col("cause.driver"), _DRIVER_LABELS)
    return _build_sentence(
        "The ",
        change_text,
        " was in ",
        driver_label,
        ": ",
        _format_comparison("cause.amount", "cause.baseline"),
    )


def _describe_cash_balance() -> Column:
    balance = col("month_end_balance")
    overdraft_text = _build_sentence(
        "The account is overdrawn by ",
        _format_amount(-balance),
        ", so talk to your bank now.",
    )
    runway_text = _build_sentence(
        ", enough for ", format_number("runway_months", 1), " months of usual expenses"
    )
    balance_text = _build_sentence(
        "The account holds ",
        _format_amount(balance),
        coalesce(runway_text, lit("")),
        ".",
    )
    return when(balance < 0, overdraft_text).otherwise(balance_text)


def _describe_buffer_shortfall(rules: Rules) -> Column:
    target_text = (
        f" more would give you a safe buffer of {rules.shortage.cash_buffer} months."
    )
    return _build_sentence("Having ", _format_amount("buffer_shortfall"), target_text)


def _select_recommendation() -> Column:
    fallback = when(
        col("shortage_flag") == CRITICAL, _SUSTAINED_LOSS_RECOMMENDATION
    ).otherwise(_LOW_BUFFER_RECOMMENDATION)
    return coalesce(lookup_value(col("cause.driver"), _RECOMMENDATIONS), fallback)
