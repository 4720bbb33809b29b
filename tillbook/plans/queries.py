"""Jobs that read a folder of accounting data and write warehouse tables.

The layer builds write to `warehouse`, or to a scratch warehouse if none is given. The other jobs, such as replaying
the data as two batches split at `cutoff` or testing table writes, need an empty warehouse and always use a scratch one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillbook.books import open_books
from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.functions.money import MONEY_TYPE, total_or_zero
from tillbook.gold.facts import FACT_SALES_COLUMNS
from tillbook.gold.history import HISTORY_COLUMNS
from tillbook.gold.monthly import MONTH_KEYS
from tillbook.operators.frames import create_literal_df
from tillbook.operators.joins import null_safe_join
from tillbook.plans import control_totals, incremental, maintenance
from tillbook.plans.refresh import Refresh
from tillbook.plans.star_updates import SUMMARY_FEEDS
from tillbook.reports import views
from tillbook.rules import DEBIT, DEFAULT_RULES, Rules
from tillbook.session import run_concurrently
from tillbook.sources.feeds import CARD, FEEDS, MAIN, PAYROLL, SALES
from tillbook.storage.scratch import stage
from tillbook.storage.table import SchemaChangeError
from tillbook.storage.warehouse import Warehouse

CUTOFF = datetime(2023, 7, 1)


def _split_at_cutoff(
    raw_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("received_at") < timestamp_ntz_literal(cutoff)
    return raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)


def silver_build(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the five silver tables, and return their control totals, including dropped and null-date row counts."""
    books = open_books(spark, folder, rules)
    warehouse = Warehouse.named_or_scratch(spark, warehouse, books.rules)
    Refresh(warehouse, books.rules).build_silver(books.raw)
    return control_totals.silver_totals(warehouse, books.raw)


def gold_build(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the silver tables and the star schema, and return the gold control totals."""
    books = open_books(spark, folder, rules)
    refresh = Refresh(
        Warehouse.named_or_scratch(spark, warehouse, books.rules), books.rules
    )
    refresh.build_silver(books.raw)
    refresh.build_gold()
    return control_totals.gold_totals(refresh.warehouse)


def publish_views(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the four fact tables, publish the ten report views, and return each view's row and business counts."""
    books = open_books(spark, folder, rules)
    warehouse = Warehouse.named_or_scratch(spark, warehouse, books.rules)
    fact_builders = {
        "fact_sales": books.fact_sales,
        "fact_payroll": books.fact_payroll,
        "fact_monthly_summary": books.monthly_summary,
        "fact_transactions": books.transactions,
    }

    def write_fact(name: str) -> None:
        warehouse.gold(name).overwrite(
            fact_builders[name](),
            replace_schema=True,
            rebalance=name != "fact_transactions",
        )

    run_concurrently(spark, write_fact, fact_builders)
    views.publish_views(warehouse, books.rules)
    return control_totals.view_totals(warehouse)


def incremental_fact_sales(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the sales fact after two incremental loads, with product keys assigned in load order."""
    books = open_books(spark, folder, rules)
    warehouse = Warehouse.scratch(spark)
    for batch_df in _split_at_cutoff(books.raw(SALES), cutoff):
        incremental.load_sales_fact(warehouse, batch_df, books.rules)
    return warehouse.gold("fact_sales_incremental").read().select(*FACT_SALES_COLUMNS)


def employee_history(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the SCD Type 2 history of each employee's name, role, pay type and account after two payroll loads."""
    books = open_books(spark, folder, rules)
    warehouse = Warehouse.scratch(spark)
    for batch_df in _split_at_cutoff(books.raw(PAYROLL), cutoff):
        incremental.load_employee_history(warehouse, batch_df, books.rules)
    return warehouse.gold("employee_history").read().select(*HISTORY_COLUMNS)


def apply_rule_change(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    added_formats: Sequence[str] = ("yyyy/MM/dd", "dd.MM.yyyy"),
    cash_buffer: float = 1.25,
    expense_spike: float = 1.3,
    income_drop: float = 0.9,
) -> DataFrame:
    """Build a warehouse, apply extra date formats and new thresholds, and return each month's old and new flag."""
    books = open_books(spark, folder, rules)
    warehouse = Warehouse.scratch(spark)
    view = views.view_name(warehouse, "shortage_detection")
    Refresh(warehouse, books.rules).run(books.raw)
    old_flags_df = stage(
        spark.table(view).select(*MONTH_KEYS, col("shortage_flag").alias("old_flag"))
    )

    overrides = {
        "cash_buffer": cash_buffer,
        "expense_spike": expense_spike,
        "income_drop": income_drop,
    }
    thresholds = replace(books.rules.shortage, **overrides)
    formats = (*books.rules.date_formats, *added_formats)
    maintenance.change_rules(
        warehouse, replace(books.rules, date_formats=formats, shortage=thresholds)
    )
    return null_safe_join(spark.table(view), old_flags_df, MONTH_KEYS, "left").select(
        *[
            *MONTH_KEYS,
            "old_flag",
            "shortage_flag",
            "shortage_severity",
            "monthly_income",
            "monthly_expenses",
        ],
        *[
            "net_cash_flow",
            "closing_balance",
            "needs_ai_suggestion",
            "flag_explanation",
        ],
    )


def purge_departed_businesses(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    inactive_since: datetime = datetime(2023, 12, 1),
) -> DataFrame:
    """Build a warehouse, erase businesses that stopped sending data, and count the rows removed from each table."""
    books = open_books(spark, folder, rules)
    warehouse = Warehouse.scratch(spark)
    Refresh(warehouse, books.rules).run(books.raw)
    initial_counts_df = stage(
        control_totals.table_row_counts(warehouse)
    ).withColumnRenamed("row_count", "rows_before")
    maintenance.erase_businesses(
        warehouse, maintenance.find_inactive_businesses(warehouse, inactive_since)
    )
    return initial_counts_df.join(
        control_totals.table_row_counts(warehouse), ["layer", "table_name"]
    ).selectExpr(
        *initial_counts_df.columns,
        "rows_before - row_count AS rows_removed",
        "row_count AS rows_after",
    )


def table_overwrite_schema(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that an overwrite replaces a table's rows, and replaces its schema only when explicitly requested."""
    books = open_books(spark, folder, rules)
    table = Warehouse.scratch(spark).bronze("overwrite_trial")
    raw_df = books.raw(CARD)
    cleaned_df = books.cleaned(CARD)
    writes = [
        (raw_df, False),
        (raw_df.filter(col("type") == DEBIT), False),
        (cleaned_df, False),
        (cleaned_df, True),
    ]

    results = []
    for attempt, (df, replace_schema) in enumerate(writes, start=1):
        try:
            stored_df, outcome = table.overwrite(df, replace_schema), "written"
        except SchemaChangeError:
            stored_df, outcome = table.read(), "refused"
        row_count, total_amount = stored_df.agg(
            count("*"), total_or_zero("amount")
        ).first()
        results.append(
            (attempt, outcome, row_count, len(stored_df.columns), total_amount)
        )
    schema = f"attempt int, outcome string, row_count bigint, column_count int, total_amount {MONEY_TYPE}"
    return create_literal_df(spark, results, schema)
