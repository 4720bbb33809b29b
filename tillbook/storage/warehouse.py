"""The bronze, silver and gold layers, and the partitioning scheme of each large table."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import cached_property

from pyspark.sql import SparkSession

from tillbook.rules import Rules
from tillbook.sources.bronze import ORIGIN
from tillbook.sources.feeds import FEEDS
from tillbook.storage import files
from tillbook.storage.rule_history import RuleHistory
from tillbook.storage.scratch import new_scratch_path
from tillbook.storage.table import Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def _partitioning(by_day: bool) -> dict[str, dict[str, dict[str, str]]]:
    """Return the partition columns and their types, by layer and table.

    Incrementally loaded tables are partitioned by time because most new rows belong to the last few days.
    """
    month_columns = {"month_key": "string"}
    calendar_columns = {"year": "int", "month": "int"} | (
        {"day": "int"} if by_day else {}
    )
    date_columns = {"date": "date"} if by_day else {}
    feed_names = [feed.name for feed in FEEDS]
    return {
        BRONZE: {
            **dict.fromkeys(feed_names, {ORIGIN: "string"}),
            "upload_register": {"batch_id": "bigint"},
            "upload_lines": {"feed": "string"},
        },
        SILVER: {
            **dict.fromkeys(
                [*feed_names, "counted_sales", "history_payments"], calendar_columns
            ),
            **{f"{name}_rejects": {"reason": "string"} for name in feed_names},
        },
        GOLD: {
            "fact_transactions": {"account_key": "bigint"} | date_columns,
            "fact_sales": month_columns | date_columns,
            "fact_sales_incremental": month_columns | date_columns,
            "fact_payroll": month_columns if by_day else {},
            "fact_monthly_summary": month_columns,
            "shortage_alerts": month_columns,
            "hourly_sales": calendar_columns,
            "product_price_totals": calendar_columns,
            "account_balances": {"business_bucket": "int"},
            "employee_history": {"valid_from_year": "int"},
        },
    }


class Warehouse:
    """Raw (bronze), cleaned (silver) and modelled (gold) tables, with one database per layer under a root directory.

    With `by_day`, large tables use daily partitions, so a late correction rewrites only one day. Monthly partitions
    are faster for small datasets and those that never receive small loads. The granularity is fixed on first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bronze: str = "tillbook_bronze",
        silver: str = "tillbook_silver",
        gold: str = "tillbook_gold",
        file_format: str = "parquet",
        by_day: bool = True,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.databases = {BRONZE: bronze, SILVER: silver, GOLD: gold}
        self.file_format = file_format
        self.read_only = read_only
        self.rules = RuleHistory(spark, f"{self.location}/_rules")
        self._asked_by_day = by_day
        self._tables: dict[str, Table] = {}

    @classmethod
    def with_prefix(
        cls, spark: SparkSession, location: str, prefix: str, **options: str | bool
    ) -> Warehouse:
        """Create a warehouse whose databases are `<prefix>_bronze`, `<prefix>_silver` and `<prefix>_gold`."""
        return cls(
            spark,
            location,
            f"{prefix}_{BRONZE}",
            f"{prefix}_{SILVER}",
            f"{prefix}_{GOLD}",
            **options,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, by_day: bool = False) -> Warehouse:
        """Create an empty warehouse in the shared directory, for a run that must be isolated from existing tables."""
        prefix = f"tillbook_{uuid.uuid4().hex[:12]}"
        return cls.with_prefix(
            spark, new_scratch_path(spark, "warehouse"), prefix, by_day=by_day
        )

    @classmethod
    def named_or_scratch(
        cls, spark: SparkSession, warehouse: Warehouse | None, rules: Rules
    ) -> Warehouse:
        """Return `warehouse`, or a scratch warehouse if it is None. Raise if its stored rules differ from `rules`."""
        if warehouse:
            warehouse.rules.adopt(replace(rules))
        return warehouse or cls.scratch(spark)

    @cached_property
    def by_day(self) -> bool:
        """Whether the recorded partition granularity is daily. Existing tables with none recorded are monthly."""
        marker_dir = f"{self.location}/_partitioned_by"
        is_new = self.databases.keys().isdisjoint(
            files.list_names(self.spark, self.location)
        )
        granularity = next(
            files.list_names(self.spark, marker_dir),
            "day" if is_new and self._asked_by_day else "month",
        )
        if not self.read_only:
            files.make_folder(self.spark, f"{marker_dir}/{granularity}")
        return granularity == "day"

    def table(self, layer: str, name: str) -> Table:
        location = f"{self.location}/{layer}/{name}"
        partition_by = _partitioning(self.by_day)[layer].get(name, {})
        table = Table(
            self.spark,
            self.databases[layer],
            name,
            location,
            self.file_format,
            partition_by,
            self.read_only,
        )
        return self._tables.setdefault(location, table)

    def bronze(self, name: str) -> Table:
        return self.table(BRONZE, name)

    def silver(self, name: str) -> Table:
        return self.table(SILVER, name)

    def gold(self, name: str) -> Table:
        return self.table(GOLD, name)

    def attach(self) -> list[Table]:
        """Register all stored tables in the session's catalog and return them."""
        names = {
            layer: files.list_names(self.spark, f"{self.location}/{layer}")
            for layer in self.databases
        }
        tables = [
            self.table(layer, name)
            for layer in names
            for name in sorted(names[layer])
            if name[0] != "_"
        ]
        return [table for table in tables if table.exists()]

    def stream_progress(self, name: str) -> str:
        """Return a stream's checkpoint location, stored next to its tables so they share a lifecycle."""
        return f"{self.location}/_streams/{name}"
