"""Incremental loads, from new raw rows only, for tables that keep their own history outside the star schema.

Loads are idempotent, and after any sequence of them a table matches a full rebuild from all rows received so far.
Only changed partitions are rewritten. Concurrent loads into the same table are not supported.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, year

from tillbook.gold import dimensions, facts, monthly
from tillbook.gold.history import employee_versions
from tillbook.operators.joins import null_safe_join
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.silver.cleaning import clean, dedup_order
from tillbook.sources.feeds import PAYROLL, SALES
from tillbook.storage import scratch
from tillbook.storage.changes import keep_first, replace_groups, upsert_first
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.warehouse import Warehouse


def load_sales_fact(
    warehouse: Warehouse, batch_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Upsert raw sales into `fact_sales_incremental`, whose product keys never change once assigned.

    The table is separate from `fact_sales`, whose keys are reassigned on every refresh. It also stores each sale's
    original transaction time, the only extra column needed to deduplicate late-arriving rows without the raw history.
    """
    sales_df = assign_product_keys(warehouse, batch_df, rules)
    order_by = [
        "date",
        "transaction_time",
        "transaction_qty",
        "unit_price",
        *dimensions.PRODUCT_COLUMNS,
        "business_id",
    ]
    upsert_first(
        warehouse.gold("fact_sales_incremental"),
        sales_df,
        SALES.key,
        order_by,
        batch_df.count(),
    )


def assign_product_keys(
    warehouse: Warehouse, raw_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert raw sales to `fact_sales_incremental` rows, registering any new products in `product_keys`."""
    rules = warehouse.rules.adopt(rules)
    keys_df = _extend_product_keys(warehouse, raw_df)
    return facts.fact_sales(
        clean(raw_df, SALES, rules, scratch.stage),
        keys_df,
        rules,
        keep=["transaction_time"],
    )


def _extend_product_keys(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    table = warehouse.gold("product_keys")
    new_ids_df = batch_df.select("product_id").dropna().distinct()
    max_key = 0
    if table.exists():
        new_ids_df = new_ids_df.join(table.read(), "product_id", "anti")
        max_key = table.read().agg(F.max("product_key")).first()[0] or 0
    new_keys_df = dimensions.surrogate_keys(
        new_ids_df, "product_id", "product_key", after=max_key
    )
    if not (table.exists() and new_keys_df.isEmpty()):
        table.append(new_keys_df)
    return table.read()


def find_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two monthly summaries on the values reported to owners: net cash flow, closing balance and flag."""
    reported_columns = {
        "net_cash_flow": "net_cash_flow",
        "balance": "month_end_balance",
        "flag": "shortage_flag",
    }
    metrics = struct(
        *[col(column).alias(name) for name, column in reported_columns.items()]
    )
    summary_dfs = [
        df.select(*monthly.MONTH_KEYS, metrics.alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") != col("new"), "restated")
        .otherwise("unchanged")
    )
    return null_safe_join(*summary_dfs, monthly.MONTH_KEYS, "full").select(
        *monthly.MONTH_KEYS,
        *[
            col(side)[name].alias(f"{side}_{name}")
            for name in reported_columns
            for side in ("old", "new")
        ],
        change_type.alias("change"),
    )


def load_employee_history(
    warehouse: Warehouse, batch_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge raw payments into the SCD Type 2 table `employee_history`.

    A late-arriving payment can split, extend or merge versions anywhere in an employee's history, so all versions are
    recomputed for employees with a changed payment. Those that differ from the stored ones are closed, opened or updated.

    Payments are stored in a dedicated table, `history_payments`. If another load shared it, whichever ran second
    would detect no changes.
    """
    daily_dedup_rules = replace(warehouse.rules.adopt(rules), payments_differ_by=())
    with temporary_stages(warehouse.spark) as stage:
        cleaned_df = clean(batch_df, PAYROLL, daily_dedup_rules)
        order_by = dedup_order(batch_df, PAYROLL)
        payroll_changes = keep_first(
            warehouse.silver("history_payments"),
            cleaned_df,
            PAYROLL.key,
            order_by,
            stage,
        )
        affected_ids_df = (
            payroll_changes.added.select("employee_id").dropna().distinct()
        )
        versions_df = employee_versions(
            payroll_changes.result().join(affected_ids_df, "employee_id", "semi")
        )
        replacement_df = versions_df.withColumn("valid_from_year", year("valid_from"))
        replace_groups(
            warehouse.gold("employee_history"),
            replacement_df,
            affected_ids_df,
            ["employee_id", "version"],
        )
        payroll_changes.apply()
