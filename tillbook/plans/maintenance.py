"""Maintenance jobs that reprocess a warehouse from its own tables: rule changes and business data erasure."""

from __future__ import annotations

import logging
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillbook.functions.dates import timestamp_ntz_literal
from tillbook.gold import dimensions
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import fits_broadcast, join_dimension, null_safe_join
from tillbook.plans.redating import DateFormatMigration
from tillbook.plans.refresh import Refresh
from tillbook.plans.star_updates import rebuild_price_totals
from tillbook.reports.views import publish_views
from tillbook.rules import Rules
from tillbook.session import run_concurrently
from tillbook.sources.feeds import FEEDS, PAYROLL, SALES
from tillbook.storage.layout import is_large
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.table import Table
from tillbook.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_CLEANING_RULES = {"date_formats", "payments_differ_by"}
_SUMMARY_AND_VIEW_RULES = {"shortage", "sequence_column", "dayparts"}


def change_rules(warehouse: Warehouse, rules: Rules) -> dict[str, int]:
    """Reprocess a refreshed warehouse under new rules, and return each silver table's count of null dates.

    Only affected layers are rebuilt, reading from bronze at the earliest, so loads and corrections are preserved.
    A threshold change rebuilds only the monthly summary. A date format change reprocesses only the records whose
    dates parse differently. An interrupted change is rerun in full.
    """
    previous_rules, is_committed = warehouse.rules.latest()
    changed_fields = {field.name for field in fields(Rules)}
    if previous_rules and is_committed:
        changed_fields = {
            name
            for name in changed_fields
            if getattr(previous_rules, name) != getattr(rules, name)
        }

    with warehouse.rules.changing_to(rules):
        if changed_fields - _SUMMARY_AND_VIEW_RULES == {"date_formats"}:
            refresh = DateFormatMigration(warehouse, rules, previous_rules.date_formats)
            refresh.patch_tables()
        else:
            refresh = Refresh(warehouse, rules)
        if changed_fields & _CLEANING_RULES:
            refresh.build_silver()
        if changed_fields <= _SUMMARY_AND_VIEW_RULES:
            refresh.build_summary()
        else:
            refresh.build_gold()
        publish_views(warehouse, rules)
    return refresh.report_unparsed_dates()


def find_inactive_businesses(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return the businesses with no rows received in any bronze table at or after `cutoff`."""
    received_df = union_by_name(
        warehouse.bronze(feed.name).read().select("business_id", "received_at")
        for feed in FEEDS
    )
    last_received_df = received_df.groupBy("business_id").agg(
        F.max("received_at").alias("last_heard")
    )
    return last_received_df.filter(
        col("last_heard") < timestamp_ntz_literal(cutoff)
    ).select("business_id")


def erase_businesses(warehouse: Warehouse, businesses_df: DataFrame) -> None:
    """Delete the given businesses' rows from every stored table, along with any orphaned employees and products.

    Affected partitions are rewritten and their previous versions are not retained. Surrogate keys and standard prices
    are unchanged. Bronze feeds are processed last, so `find_inactive_businesses` returns the same businesses on a retry.

    Data outside the tables is not erased: landed files, streaming state, and uncommitted rows left by a killed job.
    Directories containing uncommitted rows are logged.
    """
    spark = warehouse.spark
    tables = warehouse.attach()
    bronze_tables = [warehouse.bronze(feed.name) for feed in FEEDS]
    with temporary_stages(spark) as stage:
        erased_ids_df = stage(
            businesses_df.select("business_id", lit(True).alias("_erased")).distinct()
        )
        can_broadcast = fits_broadcast(erased_ids_df)

        def erase_from_table(table: Table) -> None:
            if "business_id" not in table.read().columns:
                return
            business_partitions_df = (
                table.read().select("business_id", *table.partition_by).distinct()
            )
            if partitions := table.partitions_of(
                business_partitions_df.join(erased_ids_df, "business_id")
            ):
                df = table.read().filter(table.in_partitions(partitions))
                flagged_df = join_dimension(
                    df, erased_ids_df, ["business_id"], known_to_fit=can_broadcast
                )
                # Stored rows stay grouped by partition unless the join has to shuffle them.
                skip_rebalance = can_broadcast and is_large(df.count())
                table.replace_partitions(
                    flagged_df.filter(isnull("_erased")).to(df.schema),
                    partitions,
                    not skip_rebalance,
                )

        run_concurrently(
            spark,
            erase_from_table,
            [table for table in tables if table not in bronze_tables],
        )
        referenced_dfs = {
            warehouse.gold("dim_employee"): dimensions.employee_attributes(
                warehouse.silver(PAYROLL.name).read()
            ),
            warehouse.gold("dim_product"): warehouse.silver(SALES.name)
            .read()
            .select(*dimensions.PRODUCT_COLUMNS),
        }
        run_concurrently(
            spark,
            lambda dim: _prune_dimension(dim, referenced_dfs[dim].distinct()),
            referenced_dfs,
        )
        rebuild_price_totals(warehouse)
        run_concurrently(spark, erase_from_table, bronze_tables)

    for folder in (folder for table in tables for folder in table.abandoned_writes()):
        logger.warning(
            "a job that was killed left rows in %s, which may be of erased businesses",
            folder,
        )


def _prune_dimension(dimension: Table, referenced_df: DataFrame) -> None:
    dimension.overwrite(
        null_safe_join(dimension.read(), referenced_df, referenced_df.columns, "semi")
    )
