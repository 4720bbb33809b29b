"""Entry points that run cleaning and data quality checks on an input data folder.

The `clean_` queries write their silver table to `warehouse` (a scratch warehouse by default) and return its contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import open_books
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.silver import cleaning
from tillbook.sources.feeds import CARD, FEEDS, MAIN, PAYROLL, SALES, SECONDARY, Feed
from tillbook.storage.scratch import stage
from tillbook.storage.warehouse import Warehouse


def _store_cleaned(
    spark: SparkSession, folder: str, feed: Feed, rules: Rules, target: Warehouse | None
) -> DataFrame:
    books = open_books(spark, folder, rules)
    cleaned_df = cleaning.clean(books.raw(feed), feed, books.rules, stage)
    return (
        Warehouse.named_or_scratch(spark, target, books.rules)
        .silver(feed.name)
        .overwrite(cleaned_df)
    )


def clean_checking_main(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean the main checking account: parse dates, deduplicate transactions and add signed amounts."""
    return _store_cleaned(spark, folder, MAIN, rules, warehouse)


def clean_checking_secondary(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean the secondary (payroll) account: parse dates, deduplicate transactions and add signed amounts."""
    return _store_cleaned(spark, folder, SECONDARY, rules, warehouse)


def clean_credit_card(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean the credit card feed: parse dates, deduplicate transactions and sign charges as negative."""
    return _store_cleaned(spark, folder, CARD, rules, warehouse)


def clean_sales(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean POS sales: normalize dates and times, deduplicate transactions and compute revenue."""
    return _store_cleaned(spark, folder, SALES, rules, warehouse)


def clean_payroll(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Clean payroll: parse dates and deduplicate payments, by default on employee and pay date."""
    return _store_cleaned(spark, folder, PAYROLL, rules, warehouse)


def normalize_dates(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all raw main account rows, including duplicates, with parsed dates and date parts."""
    books = open_books(spark, folder, rules)
    return cleaning.add_date_parts(
        cleaning.parse_dates(books.raw(MAIN), MAIN, books.rules), MAIN
    )


def sign_amounts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all raw main account rows, including duplicates, with debits negated in `signed_amount`."""
    return cleaning.sign_amounts(open_books(spark, folder, rules).raw(MAIN))
