"""The full refresh: from five raw feeds to 19 stored tables and ten published views."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.gold import dimensions, facts, monthly
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import fits_broadcast
from tillbook.plans.star_updates import rebuild_price_totals
from tillbook.reports.views import FACTS, publish_views, view_name
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import run_concurrently
from tillbook.silver.cleaning import clean
from tillbook.silver.corrections import (
    clean_and_correct,
    rejected_uploads,
    rejects_table,
)
from tillbook.silver.quality import audit_dates
from tillbook.sources import bronze
from tillbook.sources.csv_feeds import CsvSource
from tillbook.sources.feeds import ACCOUNTS, CARD, FEEDS, MAIN, PAYROLL, SALES, Feed
from tillbook.storage import files
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.table import Table
from tillbook.storage.warehouse import BRONZE, GOLD, SILVER, Warehouse

logger = logging.getLogger(__name__)

DIMENSIONS = (
    "dim_date",
    "dim_accounts",
    "dim_categories",
    "dim_employee",
    "dim_product",
)
TABLES = {
    BRONZE: tuple(feed.name for feed in FEEDS),
    SILVER: tuple(feed.name for feed in FEEDS),
    GOLD: (*DIMENSIONS, *FACTS.values()),
}


class Refresh:
    """A single refresh run. Each layer reads the previous layer's stored tables and writes its own concurrently.

    Each completed table gets a marker file identifying the refresh and the run. Any later overwrite removes the marker
    with the old files, so a partially written table never has one. To resume an interrupted refresh, rerun it with
    the same `name`: tables with a marker are skipped and all others are written.

    Fact table schemas are always replaced on write. Other tables reject new columns, which indicate schema drift in
    a feed, unless `replace_schemas` is set.

    The warehouse persists the rules of its last refresh, and the next refresh reuses them unless given its own.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Rules = DEFAULT_RULES,
        name: str | None = None,
        replace_schemas: bool = False,
    ) -> None:
        if name is not None and not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                "a refresh's name may hold only letters, digits, '_' and '-'"
            )
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.rules = (
            warehouse.rules.resolve(while_changing=True)
            if rules is DEFAULT_RULES
            else rules
        )
        self.name = name or uuid.uuid4().hex
        self.replace_schemas = replace_schemas
        tables = (
            [
                warehouse.table(layer, table)
                for layer in TABLES
                for table in TABLES[layer]
            ]
            if name
            else []
        )
        self.run_number = 1 + max(
            (self.completed_in_run(table) or 0 for table in tables), default=0
        )

    def run_from_csv(self, sources: Mapping[Feed, CsvSource]) -> DataFrame:
        """Run all layers on CSV files, and return the published KPI summary view."""
        return self.run(lambda feed: sources[feed].read(self.spark, feed))

    def run(self, read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
        """Run all layers in order, and return the published KPI summary view."""
        logger.info("starting run %d of refresh %s", self.run_number, self.name)
        self.load_bronze(read_feed)
        with self.warehouse.rules.changing_to(self.rules):
            self.build_silver()
            steps = [
                self.build_gold,
                self.report_unreadable_values,
                self.report_unparsed_dates,
            ]
            run_concurrently(self.spark, lambda step: step(), steps)
            publish_views(self.warehouse, self.rules)
        return self.spark.table(view_name(self.warehouse, "business_kpi_summary"))

    def load_bronze(self, read_feed: Callable[[Feed], DataFrame]) -> None:
        """Load the five raw feeds into bronze, preserving uploaded statements, which are not part of any feed."""

        def build_bronze_df(feed: Feed) -> DataFrame:
            feed_df = bronze.from_feed(read_feed(feed))
            table = self.warehouse.bronze(feed.name)
            if not self._has_uploads(feed):
                return feed_df
            uploads_df = bronze.uploaded_rows(table.read()).select(
                *feed.stamped_columns, *bronze.LINEAGE_COLUMNS
            )
            casts = {
                name: col(name).cast(feed_df.schema[name].dataType)
                for name in feed.stamped_columns
            }
            return feed_df.unionByName(
                uploads_df.withColumns(casts), allowMissingColumns=True
            )

        self._store_feeds(BRONZE, build_bronze_df)

    def build_silver(self, read_raw: Callable[[Feed], DataFrame] | None = None) -> None:
        """Clean the bronze tables and apply their uploads, or clean external raw feeds if `read_raw` is given."""
        tables_from_bronze = []

        def build_silver_df(feed: Feed) -> DataFrame:
            table = self.warehouse.silver(feed.name)
            if read_raw:
                raw_df = read_raw(feed)
                return table.arranged(
                    clean(raw_df, feed, self.rules, stage), raw_df.count()
                )
            tables_from_bronze.append(table)
            bronze_df = self.warehouse.bronze(feed.name).read()
            has_uploads = self._has_uploads(feed)
            if has_uploads:
                self._store_rejects(feed)
            cleaned_df = clean_and_correct(
                bronze_df, feed, self.rules, has_uploads, stage
            )
            return (
                table.rebalanced(cleaned_df)
                if has_uploads
                else table.arranged(cleaned_df, bronze_df.count())
            )

        with temporary_stages(self.spark, compact=True) as stage:
            self._store_feeds(SILVER, build_silver_df)
        for table in tables_from_bronze:
            table.record_in_step_with(self.warehouse.bronze(table.name))
        rebuild_price_totals(self.warehouse)

    def report_unreadable_values(self) -> dict[tuple[str, str], int]:
        """Log and return the number of unparseable values stored as text in bronze, by feed and column."""
        counts = union_by_name(
            bronze.unreadable_values(
                self.warehouse.bronze(feed.name).read()
            ).withColumn("feed", lit(feed.name))
            for feed in FEEDS
        ).collect()
        for column, count, feed in counts:
            logger.warning(
                "%d values of %s in %s are kept only as text", count, column, feed
            )
        return {(feed, column): count for column, count, feed in counts}

    def report_unparsed_dates(self) -> dict[str, int]:
        """Log and return null-date counts per silver table. These rows get a null month and do not fail the refresh."""
        audit_df = audit_dates({feed: self._silver(feed) for feed in FEEDS})
        counts = {row.table_name: row.unparsed_dates for row in audit_df.collect()}
        for table_name, count in counts.items():
            logger.log(
                logging.WARNING if count else logging.INFO,
                "%d rows of %s have no date",
                count,
                table_name,
            )
        return counts

    def build_gold(self) -> None:
        """Write the star schema. Fact tables look up their surrogate keys in the newly written dimensions."""
        steps = [
            self._store_sales,
            self._store_payroll,
            self.build_summary,
            self._store_transactions,
            self._store_fixed_dimensions,
        ]
        run_concurrently(self.spark, lambda step: step(), steps)

    def build_summary(self) -> None:
        """Write only the monthly summary, plus the shortage alerts if that table exists."""
        cash_flow_df = monthly.monthly_cash_flow(
            *map(self._silver, (MAIN, CARD, PAYROLL)), self.rules
        )
        summary_df = self._store(
            GOLD,
            "fact_monthly_summary",
            lambda: monthly.monthly_summary(cash_flow_df, self.rules),
        )
        if self.warehouse.gold("shortage_alerts").exists():
            self._store(
                GOLD, "shortage_alerts", lambda: monthly.shortage_alerts(summary_df)
            )

    def completed_in_run(self, table: Table) -> int | None:
        """Return the run number from the table's completion marker for this refresh, or None if there is none."""
        prefix = self._mark(run="")
        markers = [
            name
            for name in files.list_names(self.spark, f"{table.location}/.marks")
            if name.startswith(prefix)
        ]
        return int(markers[0].removeprefix(prefix)) if markers else None

    def _mark(self, run: int | str) -> str:
        return f"{self.name}.run{run}"

    def _mark_finished(self, table: Table) -> None:
        """Write the completion marker, replacing the stale one left when a table is updated without an overwrite."""
        marker_dir = f"{table.location}/.marks"
        if stale_marker := next(files.list_names(self.spark, marker_dir), None):
            files.rename(
                self.spark,
                f"{marker_dir}/{stale_marker}",
                f"{marker_dir}/{self._mark(self.run_number)}",
            )
        else:
            files.touch(self.spark, f"{marker_dir}/{self._mark(self.run_number)}")

    def _store(
        self,
        layer: str,
        name: str,
        build_df: Callable[[], DataFrame],
        rebalance: bool = True,
        source: Feed | None = None,
    ) -> DataFrame:
        table = self.warehouse.table(layer, name)
        if self.completed_in_run(table) is None:
            table.overwrite(
                build_df(), self.replace_schemas or name in FACTS.values(), rebalance
            )
            if source:
                table.record_built_from(self.warehouse.silver(source.name))
            self._mark_finished(table)
            logger.info("stored %s", table.full_name)
        return table.read()

    def _store_feeds(self, layer: str, build_df: Callable[[Feed], DataFrame]) -> None:
        """Write all feeds concurrently without rebalancing, preserving the partitioning from `build_df`."""
        run_concurrently(
            self.spark,
            lambda feed: self._store(layer, feed.name, lambda: build_df(feed), False),
            FEEDS,
        )

    def _store_rejects(self, feed: Feed) -> None:
        bronze_df = self.warehouse.bronze(feed.name).read()
        self._store(
            SILVER,
            rejects_table(feed),
            lambda: rejected_uploads(bronze_df, feed, self.rules),
        )

    def _has_uploads(self, feed: Feed) -> bool:
        return self.warehouse.bronze(feed.name).has_partition((bronze.FROM_UPLOAD,))

    def _silver(self, feed: Feed) -> DataFrame:
        return self.warehouse.silver(feed.name).read()

    def _store_fixed_dimensions(self) -> None:
        self._store(
            GOLD, "dim_date", lambda: dimensions.dim_date(self.spark, self.rules)
        )
        self._store(GOLD, "dim_accounts", lambda: dimensions.dim_accounts(self.spark))
        self._store(
            GOLD,
            "dim_categories",
            lambda: dimensions.dim_categories(self.spark, self.rules),
        )

    def _store_transactions(self) -> None:
        ledgers = {feed: self._silver(feed) for feed in ACCOUNTS}
        self._store(
            GOLD,
            "fact_transactions",
            lambda: facts.fact_transactions(ledgers, self.rules),
            rebalance=False,
        )

    def _store_products(self) -> DataFrame:
        """Write the product dimension, and return its mapping of product IDs to surrogate keys."""
        products_df = self._store(
            GOLD,
            "dim_product",
            lambda: dimensions.dim_product(self._silver(SALES)),
            source=SALES,
        )
        return products_df.select("product_id", "product_key").distinct()

    def _store_sales(self) -> None:
        sales_df = self._silver(SALES)
        keys_df = self._store_products()
        # Silver is partitioned by the same periods, so a rebalance is needed only if the join shuffles the rows.
        can_broadcast = fits_broadcast(keys_df)
        self._store(
            GOLD,
            "fact_sales",
            lambda: facts.fact_sales(
                sales_df, keys_df, self.rules, keys_fit=can_broadcast
            ),
            not can_broadcast,
            SALES,
        )

    def _store_payroll(self) -> None:
        payroll_df = self._silver(PAYROLL)
        employees_df = self._store(
            GOLD, "dim_employee", lambda: dimensions.dim_employee(payroll_df)
        )
        keys_df = employees_df.select("employee_id", "employee_key").distinct()
        self._store(
            GOLD, "fact_payroll", lambda: facts.fact_payroll(payroll_df, keys_df)
        )
