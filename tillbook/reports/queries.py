"""Entry points that run the ten reports on an input data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import open_books
from tillbook.reports.views import report
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.feeds import CARD


def monthly_financial_overview(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly revenue, expenses, net cash flow and balance, with month-over-month changes."""
    books = open_books(spark, folder, rules)
    return report(
        "monthly_financial_overview", books.rules, summary=books.monthly_summary()
    )


def quarterly_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return quarterly totals, ranked by revenue within each business."""
    books = open_books(spark, folder, rules)
    return report("quarterly_performance", books.rules, summary=books.monthly_summary())


def yoy_comparison(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return annual totals with year-over-year revenue growth."""
    books = open_books(spark, folder, rules)
    return report("yoy_comparison", books.rules, summary=books.monthly_summary())


def cash_runway(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return how many months of average expenses each closing balance would cover."""
    books = open_books(spark, folder, rules)
    return report("cash_runway", books.rules, summary=books.monthly_summary())


def expense_breakdown(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return COGS, operating, payroll and credit card expenses as amounts and percentages of the monthly total."""
    books = open_books(spark, folder, rules)
    return report("expense_breakdown", books.rules, summary=books.monthly_summary())


def credit_card_vendor_spend(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return credit card spend by month and vendor, highest spend first within each month."""
    books = open_books(spark, folder, rules)
    return report(
        "credit_card_vendor_spend", books.rules, transactions=books.transactions(CARD)
    )


def payroll_analysis(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each employee's monthly pay as a percentage of revenue, with the month's shortage flag."""
    books = open_books(spark, folder, rules)
    return report(
        "payroll_analysis",
        books.rules,
        payroll=books.monthly_pay(),
        summary=books.monthly_summary(),
    )


def sales_product_performance(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return POS revenue, units sold and average unit price by month, product type and hour."""
    books = open_books(spark, folder, rules)
    return report("sales_product_performance", books.rules, sales=books.sale_lines())


def shortage_detection(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each business's monthly shortage flags with explanations, most severe first."""
    books = open_books(spark, folder, rules)
    return report("shortage_detection", books.rules, summary=books.monthly_summary())


def business_kpi_summary(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return headline monthly KPIs for the business owner, including both bank and POS revenue."""
    books = open_books(spark, folder, rules)
    return report(
        "business_kpi_summary",
        books.rules,
        summary=books.monthly_summary(),
        sales=books.sale_lines(),
    )
