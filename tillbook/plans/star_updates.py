"""Incrementally propagate changes from the silver tables to the stored gold tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.dates import month_key
from tillbook.gold import dimensions, facts, monthly
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import null_safe_join
from tillbook.rules import Rules
from tillbook.session import run_concurrently
from tillbook.sources.feeds import ACCOUNTS, CARD, MAIN, PAYROLL, SALES, Feed
from tillbook.storage.changes import Changes, KeyFilter, replace_groups
from tillbook.storage.scratch import Stage
from tillbook.storage.table import Partition, Table
from tillbook.storage.warehouse import Warehouse

SUMMARY_FEEDS = (MAIN, CARD, PAYROLL)

PRICE_TOTALS = "product_price_totals"
"""Price totals per product and period, which let loads compute standard prices without a full scan of sales."""


def rebuild_price_totals(warehouse: Warehouse) -> None:
    """Rebuild the price totals table if it exists. Call this after anything other than a load changes silver sales."""
    totals_table = warehouse.gold(PRICE_TOTALS)
    if totals_table.exists():
        sales_df = warehouse.silver(SALES.name).read()
        totals_table.overwrite(
            dimensions.price_totals(sales_df, totals_table.partition_by),
            replace_schema=True,
        )


def update_sales_fact(
    fact_table: Table, changes: Changes, product_keys_df: DataFrame, rules: Rules
) -> None:
    """Apply silver sales changes to the fact table. Its unchanged rows must already match `product_keys_df`."""
    affected_keys_df = facts.sale_lines(changes.both_sides()).select(
        *SALES.key, "month_key", "date"
    )
    replace_groups(
        fact_table,
        facts.fact_sales(changes.added, product_keys_df, rules),
        affected_keys_df,
        SALES.key,
    )


class StarUpdate:
    """Updates existing gold tables. Each step diffs the desired state against the stored state, so it is idempotent."""

    def __init__(
        self,
        warehouse: Warehouse,
        changes: Mapping[Feed, Changes],
        rules: Rules,
        stage: Stage,
    ) -> None:
        self.warehouse = warehouse
        self.changes = changes
        self.rules = rules
        self.stage = stage

    def run(self) -> None:
        steps = {
            self._update_sales: ([SALES], ["fact_sales", "dim_product"]),
            self._update_payroll: ([PAYROLL], ["fact_payroll", "dim_employee"]),
            self._update_summary: (SUMMARY_FEEDS, ["fact_monthly_summary"]),
            self._update_transactions: (ACCOUNTS, ["fact_transactions"]),
        }

        def run_step(step: Callable[..., None]) -> None:
            feeds, table_names = steps[step]
            tables = list(map(self.warehouse.gold, table_names))
            if any(feed in self.changes for feed in feeds) and any(
                table.exists() for table in tables
            ):
                if feed_changes := {
                    feed: changes
                    for feed, changes in self.changes.items()
                    if feed in feeds and changes.touched
                }:
                    step(feed_changes, *tables)

        run_concurrently(self.warehouse.spark, run_step, steps)

    def _update_transactions(
        self, feed_changes: Mapping[Feed, Changes], fact_table: Table
    ) -> None:
        key_columns = ["account_key", "transaction_id"]
        cast_id = col("transaction_id").cast(
            fact_table.read().schema["transaction_id"].dataType
        )
        added_df, affected_df = (
            facts.fact_transactions(ledgers, self.rules).withColumn(
                "transaction_id", cast_id
            )
            for ledgers in (
                {feed: changes.added for feed, changes in feed_changes.items()},
                {feed: changes.both_sides() for feed, changes in feed_changes.items()},
            )
        )
        replace_groups(
            fact_table, added_df, affected_df.select(*key_columns, "date"), key_columns
        )

    def _update_sales(
        self,
        feed_changes: Mapping[Feed, Changes],
        fact_table: Table,
        product_dim: Table,
    ) -> None:
        changes = feed_changes[SALES]
        totals_table = self.warehouse.gold(PRICE_TOTALS)
        partitions = changes.touched if totals_table.exists() else None
        totals_table.replace_partitions(
            dimensions.price_totals(
                changes.result(partitions), totals_table.partition_by
            ),
            partitions or (),
        )

        attributes_df = self.stage(dimensions.standard_prices(totals_table.read()))
        keys_df = self._lasting_keys(
            attributes_df,
            product_dim if product_dim.exists() else fact_table,
            "product_id",
            "product_key",
        )
        product_dim.overwrite(
            dimensions.with_surrogate_keys(
                attributes_df, "product_id", "product_key", keys_df
            )
        )
        if fact_table.exists():
            update_sales_fact(fact_table, changes, keys_df, self.rules)

    def _update_payroll(
        self,
        feed_changes: Mapping[Feed, Changes],
        fact_table: Table,
        employee_dim: Table,
    ) -> None:
        changes = feed_changes[PAYROLL]
        attributes_df = dimensions.employee_attributes(changes.result())
        if employee_dim.exists():
            affected_ids_df = changes.both_sides().select("employee_id").distinct()
            unchanged_df = null_safe_join(
                employee_dim.read().drop("employee_key"),
                affected_ids_df,
                affected_ids_df.columns,
                "anti",
            )
            attributes_df = null_safe_join(
                attributes_df, affected_ids_df, affected_ids_df.columns, "semi"
            ).unionByName(unchanged_df)
        attributes_df = self.stage(attributes_df)
        keys_df = self._lasting_keys(
            attributes_df,
            employee_dim if employee_dim.exists() else fact_table,
            "employee_id",
            "employee_key",
        )
        employee_dim.overwrite(
            dimensions.with_surrogate_keys(
                attributes_df, "employee_id", "employee_key", keys_df
            )
        )
        if fact_table.exists():
            affected_keys_df = changes.both_sides().select(
                "employee_id", month_key("pay_date").alias("month_key")
            )
            payroll_df = facts.fact_payroll(
                changes.result(_affected_months([changes])), keys_df
            )
            replacement_df = self.stage(
                null_safe_join(
                    payroll_df, affected_keys_df, affected_keys_df.columns, "semi"
                )
            )
            replace_groups(
                fact_table,
                replacement_df,
                affected_keys_df,
                payroll_df.drop("total_paid", "num_payments").columns,
            )

    def _update_summary(
        self, feed_changes: Mapping[Feed, Changes], summary_table: Table
    ) -> None:
        """Re-aggregate only the affected months of the affected businesses.

        Changes affect later months' baselines and flags, so these are recomputed from those businesses' stored months.
        """
        businesses_df = self.stage(
            union_by_name(
                changes.both_sides().select("business_id")
                for changes in feed_changes.values()
            ).distinct()
        )
        business_filter = KeyFilter(businesses_df, "business_id", stage=self.stage)
        months = _affected_months(feed_changes.values())

        def read_affected_rows(feed: Feed) -> DataFrame:
            table = self.warehouse.silver(feed.name)
            df = self.changes[feed].result() if feed in self.changes else table.read()
            return business_filter(df.filter(table.in_partitions(months)))

        month_keys = {
            (None if year is None else f"{year:04d}-{month:02d}",)
            for year, month in months
        }
        unchanged_df = (
            summary_table.read()
            .filter(~summary_table.in_partitions(month_keys))
            .drop(*monthly.ASSESSMENT_COLUMNS)
        )
        cash_flow_df = monthly.monthly_cash_flow(
            *map(read_affected_rows, SUMMARY_FEEDS), self.rules
        ).unionByName(unchanged_df)
        summary_df = self.stage(
            monthly.monthly_summary(
                cash_flow_df.join(businesses_df, "business_id", "semi"), self.rules
            )
        )

        replacement_dfs = {
            summary_table: summary_df,
            self.warehouse.gold("shortage_alerts"): monthly.shortage_alerts(summary_df),
        }
        existing_tables = [table for table in replacement_dfs if table.exists()]
        replace_rows = partial(
            replace_groups, groups=businesses_df, keys=monthly.MONTH_KEYS
        )
        run_concurrently(
            summary_table.spark,
            lambda table: replace_rows(table, replacement_dfs[table]),
            existing_tables,
        )

    def _lasting_keys(
        self,
        attributes_df: DataFrame,
        key_table: Table,
        id_column: str,
        key_column: str,
    ) -> DataFrame:
        """Assign the next surrogate keys to new IDs, preserving existing keys so that stored facts remain valid."""
        existing_keys_df = key_table.read().select(id_column, key_column).distinct()
        new_ids_df = null_safe_join(
            attributes_df.select(id_column), existing_keys_df, [id_column], "anti"
        )
        max_key = existing_keys_df.agg(F.max(key_column)).first()[0] or 0
        return self.stage(
            existing_keys_df.unionByName(
                dimensions.surrogate_keys(
                    new_ids_df, id_column, key_column, after=max_key
                )
            )
        )


def _affected_months(change_sets: Collection[Changes]) -> set[Partition]:
    return {partition[:2] for changes in change_sets for partition in changes.touched}
