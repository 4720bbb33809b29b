"""Migrate a warehouse to new date formats, without rewriting records whose parsed dates are unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.functions import col, lit

from tillbook.functions.dates import parses_differently
from tillbook.plans.refresh import Refresh
from tillbook.plans.star_updates import update_sales_fact
from tillbook.rules import Rules
from tillbook.session import run_concurrently
from tillbook.silver.cleaning import record_key
from tillbook.silver.corrections import clean_and_correct
from tillbook.sources.feeds import FEEDS, SALES, Feed
from tillbook.storage.changes import Changes, KeyFilter, differences
from tillbook.storage.layout import is_large
from tillbook.storage.scratch import Stage, temporary_stages
from tillbook.storage.warehouse import Warehouse

# Above this fraction of a large feed, diffing the old and new rows costs more than a full table rewrite.
_MAX_REDATED_FRACTION = 0.1


class DateFormatMigration(Refresh):
    """A refresh for tables built with `earlier_formats`, assuming other cleaning and calendar rules are unchanged.

    `patch_tables` updates tables that need only partial changes and marks them complete. Layer builds write the rest.
    """

    def __init__(
        self, warehouse: Warehouse, rules: Rules, earlier_formats: Sequence[str]
    ) -> None:
        super().__init__(warehouse, rules)
        self.earlier_formats = earlier_formats

    def patch_tables(self) -> None:
        """Patch the silver tables and the sales fact, where they are known to be in sync with their upstream layer."""

        def patch_feed(feed: Feed) -> None:
            if feed is SALES:
                self._patch_sales(stage)
            else:
                self._patch_cleaned(feed, stage)

        with temporary_stages(self.spark, compact=True) as stage:
            run_concurrently(self.spark, patch_feed, FEEDS)

    def _patch_cleaned(self, feed: Feed, stage: Stage) -> Changes | None:
        """Reprocess all rows of any ID with a changed date, since dates can determine which duplicate is kept."""
        bronze_table = self.warehouse.bronze(feed.name)
        silver_table = self.warehouse.silver(feed.name)
        if not silver_table.is_in_step_with(bronze_table):
            return None
        bronze_df = bronze_table.read()
        has_uploads = self._has_uploads(feed)
        date_str = col(feed.date_column).cast("string")
        affected_ids_df = stage(
            bronze_df.filter(
                parses_differently(
                    date_str, self.earlier_formats, self.rules.date_formats
                )
            ).select(feed.id_column)
        )
        if (
            is_large(row_count := affected_ids_df.count())
            and row_count > _MAX_REDATED_FRACTION * bronze_df.count()
        ):
            return None

        key_columns = record_key(feed, self.rules)
        empty_df = silver_table.read().filter(lit(False))
        changes = Changes(silver_table, key_columns, empty_df, empty_df, stage)
        if row_count:
            id_filter = KeyFilter(affected_ids_df, feed.id_column, stage=stage)
            replacement_df = clean_and_correct(
                id_filter(bronze_df), feed, self.rules, has_uploads
            )
            changes = differences(
                silver_table,
                replacement_df,
                id_filter(silver_table.read()),
                key_columns,
                stage,
            )
            changes.apply()
            silver_table.record_in_step_with(bronze_table)
        if has_uploads:
            self._store_rejects(feed)
        self._mark_finished(silver_table)
        return changes

    def _patch_sales(self, stage: Stage) -> None:
        """Patch the sales tables, leaving the fact for a full rebuild if added or removed products shift other keys."""
        silver_table = self.warehouse.silver(SALES.name)
        fact_table, product_dim = map(
            self.warehouse.gold, ("fact_sales", "dim_product")
        )
        gold_was_in_sync = fact_table.is_in_step_with(
            silver_table
        ) and product_dim.is_in_step_with(silver_table)
        changes = self._patch_cleaned(SALES, stage)
        if not (changes and gold_was_in_sync):
            return
        old_keys_df = stage(
            product_dim.read()
            .select("product_id", col("product_key").alias("earlier_key"))
            .distinct()
        )
        new_keys_df = self._store_products()
        if (
            new_keys_df.join(old_keys_df, "product_id")
            .filter("product_key <> earlier_key")
            .isEmpty()
        ):
            if changes.touched:
                update_sales_fact(fact_table, changes, new_keys_df, self.rules)
            fact_table.record_built_from(silver_table)
            self._mark_finished(fact_table)
