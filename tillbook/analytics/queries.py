"""Entry points that run the analytics queries on a folder of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    advice,
    cash,
    groups,
    sales,
    shortages,
    sketches,
    staff,
    vendors,
)
from tillbook.books import open_books
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.feeds import CARD, MAIN, PAYROLL, SECONDARY
from tillbook.storage.scratch import stage
from tillbook.storage.warehouse import Warehouse


def daily_cash_position(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily balances and net cash per business, including days without postings."""
    books = open_books(spark, folder, rules)
    return cash.daily_cash_position(books.transactions(), books.rules)


def overdraft_spells(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return periods of consecutive days on which a main account was overdrawn."""
    return cash.overdraft_spells(daily_cash_position(spark, folder, rules))


def payroll_cover(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each pay date's wages with the previous day's closing bank balances."""
    books = open_books(spark, folder, rules)
    return cash.payroll_cover(
        books.cleaned(PAYROLL), books.transactions(MAIN, SECONDARY)
    )


def balance_bridge(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each month's opening and closing bank balances, including flows excluded from net cash flow."""
    return cash.balance_bridge(open_books(spark, folder, rules).transactions(MAIN))


def category_statement(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each business's annual inflows and outflows by category, with subtotals."""
    books = open_books(spark, folder, rules)
    return cash.category_statement(books.transactions(), books.rules)


def shortage_episodes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return periods of consecutive flagged months with their duration, severity and recovery status."""
    return shortages.shortage_episodes(
        open_books(spark, folder, rules).monthly_summary()
    )


def shortage_drivers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each flagged month's revenue and expenses by adverse cash impact relative to their baselines."""
    books = open_books(spark, folder, rules)
    return shortages.shortage_drivers(books.monthly_summary(), books.rules)


def shortage_flag_backtest(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return flag transition frequencies across all businesses at one-, two- and three-month horizons."""
    return shortages.flag_backtest(open_books(spark, folder, rules).monthly_summary())


def revenue_stress_test(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    cuts: Sequence[int] = (10, 25, 50),
) -> DataFrame:
    """Recompute monthly cash metrics and flags with revenue reduced by each percentage in `cuts`."""
    books = open_books(spark, folder, rules)
    return shortages.revenue_stress_test(books.monthly_summary(), books.rules, cuts)


def shortage_advice(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Generate a paragraph of advice to the business owner for each flagged month."""
    books = open_books(spark, folder, rules)
    return advice.shortage_advice(books.monthly_summary(), books.rules)


def peer_benchmark(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each business's monthly cash margin with peers of the same shop format."""
    books = open_books(spark, folder, rules)
    return groups.peer_benchmark(books.cash_flow(), books.register())


def ownership_rollup(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate revenue, expenses and loss-making months over each business and all its subsidiaries."""
    books = open_books(spark, folder, rules)
    return groups.ownership_rollup(books.monthly_summary(), books.register())


def staff_turnover(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return headcount, hires, rehires and departures per business and month to explain payroll changes."""
    return staff.staff_turnover(open_books(spark, folder, rules).monthly_pay())


def top_products(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, count: int = 5
) -> DataFrame:
    """Return the top `count` products by revenue per business and quarter."""
    return sales.top_products(open_books(spark, folder, rules).sale_lines(), count)


def price_volume_bridge(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    base_year: int = 2022,
    later_year: int = 2023,
) -> DataFrame:
    """Decompose each business's change in POS revenue into price, volume and product range effects."""
    return sales.price_volume_bridge(
        open_books(spark, folder, rules).sale_lines(), base_year, later_year
    )


def weekday_daypart_sales(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each business's average revenue by weekday and daypart."""
    books = open_books(spark, folder, rules)
    return sales.weekday_daypart_sales(books.sale_lines(), books.rules)


def approx_sale_quantiles(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amounts per month and product category."""
    return sketches.sale_quantiles(open_books(spark, folder, rules).sale_lines())


def approx_active_counts(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write monthly sketches to `monthly_activity` and use them to estimate active business and product counts."""
    activity = sketches.monthly_activity(open_books(spark, folder, rules).sale_lines())
    return sketches.active_counts(
        (warehouse or Warehouse.scratch(spark))
        .gold("monthly_activity")
        .overwrite(activity)
    )


def vendor_name_clusters(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each card vendor name variant to its canonical name and category."""
    books = open_books(spark, folder, rules)
    return vendors.cluster_vendor_names(books.cleaned(CARD), books.rules)


def net_vendor_spend(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each business's annual card spend per canonical vendor, net of refunds."""
    books = open_books(spark, folder, rules)
    card_transactions = stage(
        books.cleaned(CARD).select("business_id", "date", "vendor", "type", "amount")
    )
    return vendors.net_vendor_spend(
        card_transactions, vendors.cluster_vendor_names(card_transactions, books.rules)
    )
