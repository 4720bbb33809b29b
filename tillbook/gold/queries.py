"""Queries that build the star schema and its intermediate datasets from a folder of bookkeeping data.

The `dim_` and `fact_` queries write to `warehouse` (a scratch warehouse by default) and return the stored table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import Books, open_books
from tillbook.gold import dimensions, facts, monthly
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.feeds import ACCOUNTS, CARD, MAIN, PAYROLL, SALES
from tillbook.storage.table import Table
from tillbook.storage.warehouse import Warehouse


def _get_gold_table(books: Books, warehouse: Warehouse | None, name: str) -> Table:
    return Warehouse.named_or_scratch(books.spark, warehouse, books.rules).gold(name)


def dim_employee(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the employee dimension, covering every name and role of each payee, with contiguous surrogate keys."""
    books = open_books(spark, folder, rules)
    payroll_df = books.cleaned(PAYROLL)
    return _get_gold_table(books, warehouse, "dim_employee").overwrite(
        dimensions.dim_employee(payroll_df)
    )


def dim_product(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the product dimension, covering every name variant, with standard prices and contiguous surrogate keys."""
    books = open_books(spark, folder, rules)
    sales_df = books.cleaned(SALES)
    return _get_gold_table(books, warehouse, "dim_product").overwrite(
        dimensions.dim_product(sales_df)
    )


def fact_transactions(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the transactions fact table from all three accounts, keyed by date, account and category."""
    books = open_books(spark, folder, rules)
    df = books.transactions()
    return _get_gold_table(books, warehouse, "fact_transactions").overwrite(
        df, replace_schema=True, rebalance=False
    )


def fact_sales(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the sales fact table from all point-of-sale records, keyed by date and product."""
    books = open_books(spark, folder, rules)
    df = books.fact_sales()
    table = _get_gold_table(books, warehouse, "fact_sales")
    return table.overwrite(
        table.arranged(df, df.count()), replace_schema=True, rebalance=False
    )


def fact_payroll(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the payroll fact table, with total pay and payment count per person and month."""
    books = open_books(spark, folder, rules)
    df = books.fact_payroll()
    return _get_gold_table(books, warehouse, "fact_payroll").overwrite(
        df, replace_schema=True
    )


def fact_monthly_summary(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the summary fact table, with cash flow, baselines and shortage flags per business and month."""
    books = open_books(spark, folder, rules)
    df = books.monthly_summary()
    return _get_gold_table(books, warehouse, "fact_monthly_summary").overwrite(
        df, replace_schema=True
    )


def table_preview(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES, rows: int = 5
) -> DataFrame:
    """Write the sales fact table to a scratch warehouse and return a preview of its rows."""
    warehouse = Warehouse.scratch(spark)
    fact_sales(spark, folder, rules, warehouse)
    return warehouse.gold("fact_sales").preview(rows).select(*facts.FACT_SALES_COLUMNS)


def categorize_vendors(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign a spending category to each card transaction using the vendor rules."""
    books = open_books(spark, folder, rules)
    categorized_df = facts.categorize_vendors(books.cleaned(CARD), books.rules)
    return categorized_df.select(
        "transaction_id", "business_id", "date", "vendor", "type", "amount", "category"
    )


def unify_ledgers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the cleaned transactions of both bank accounts and the card under a common schema."""
    books = open_books(spark, folder, rules)
    return facts.unify_ledgers(books.cleaned_feeds(ACCOUNTS), books.rules)


def monthly_checking(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the main account's revenue, direct costs and closing balance per business and month."""
    books = open_books(spark, folder, rules)
    return monthly.monthly_checking(books.cleaned(MAIN), books.rules)


def monthly_card_spend(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate card charges per business and month, with subtotals for marketing, utilities and supplies."""
    books = open_books(spark, folder, rules)
    return monthly.monthly_card_spend(books.cleaned(CARD), books.rules)


def monthly_payroll(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate pay per business and month, with subtotals for employees and contractors."""
    return monthly.monthly_payroll(open_books(spark, folder, rules).cleaned(PAYROLL))


def monthly_cash_flow(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Combine the monthly bank, card and payroll aggregates, adding total expenses and net cash flow."""
    return open_books(spark, folder, rules).cash_flow()


def rolling_baselines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return monthly revenue, expenses and balance with their rolling averages over the preceding months."""
    books = open_books(spark, folder, rules)
    baselines_df = monthly.rolling_baselines(books.cash_flow(), books.rules)
    return baselines_df.select(
        *monthly.MONTH_KEYS,
        *monthly.BASELINES.values(),
        *monthly.BASELINES,
        "month_number",
    )


def classify_shortage(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag monthly shortages using the given thresholds, which may differ from those used to build the warehouse."""
    build_rules = open_books(spark, folder).rules
    rules = build_rules if rules is DEFAULT_RULES else rules
    books = open_books(spark, folder, replace(rules, shortage=build_rules.shortage))
    summary_df = monthly.monthly_summary(books.cash_flow(), rules)
    return summary_df.select(
        *monthly.MONTH_KEYS, "shortage_flag", "shortage_severity", "needs_ai_suggestion"
    )


def consolidated_monthly_summary(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the monthly summary consolidated across all businesses."""
    books = open_books(spark, folder, rules)
    return monthly.consolidated_summary(books.cash_flow(), books.rules)
