"""A common interface to the bronze, silver and gold layers, whether stored or computed on demand."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.gold import dimensions, facts, monthly
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import run_concurrently
from tillbook.silver.cleaning import clean, cleaned_dates
from tillbook.sources import bronze
from tillbook.sources.feeds import (
    ACCOUNTS,
    CARD,
    FEEDS,
    MAIN,
    PAYROLL,
    REGISTER,
    SALES,
    UPLOADS,
    Feed,
    read_table,
)
from tillbook.storage import files
from tillbook.storage.scratch import stage
from tillbook.storage.warehouse import GOLD, Warehouse


class Books:
    """Computes each layer on demand from a folder of raw tables."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def register(self) -> DataFrame:
        """Read the business register, with each business's region, format and owner."""
        return read_table(self.spark, self.folder, REGISTER)

    def uploads(self) -> DataFrame:
        """Read the uploaded statements, one file per row."""
        return read_table(self.spark, self.folder, UPLOADS)

    def raw(self, feed: Feed) -> DataFrame:
        return read_table(self.spark, self.folder, feed.name)

    def cleaned(self, feed: Feed) -> DataFrame:
        return clean(self.raw(feed), feed, self.rules, stage)

    def cleaned_dates(self, feed: Feed) -> DataFrame:
        return cleaned_dates(self.raw(feed), feed, self.rules, stage)

    def cleaned_feeds(self, feeds: Collection[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the cleaned DataFrame for each feed, listing and opening their files concurrently."""
        return dict(zip(feeds, run_concurrently(self.spark, self.cleaned, feeds)))

    def transactions(self, *accounts: Feed) -> DataFrame:
        """Return the transaction fact table for the given accounts, or for all three by default."""
        return facts.fact_transactions(
            self.cleaned_feeds(accounts or ACCOUNTS), self.rules
        )

    def sale_lines(self) -> DataFrame:
        """Return the sales fact rows, which may not include `product_key`."""
        return facts.sale_lines(self.cleaned(SALES), self.rules)

    def monthly_pay(self) -> DataFrame:
        """Return the payroll fact rows, which may not include `employee_key`."""
        return facts.monthly_pay(self.cleaned(PAYROLL))

    def cash_flow(self) -> DataFrame:
        """Return cash inflows and outflows per business and month, without baselines or flags."""
        return monthly.monthly_cash_flow(
            *self.cleaned_feeds([MAIN, CARD, PAYROLL]).values(), self.rules
        )

    def monthly_summary(self) -> DataFrame:
        return monthly.monthly_summary(self.cash_flow(), self.rules)

    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(*self._sales_and_keys)

    def dim_employee(self) -> DataFrame:
        return dimensions.dim_employee(*self._payroll_and_keys)

    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(*self._sales_and_keys, self.rules)

    def fact_payroll(self) -> DataFrame:
        return facts.fact_payroll(*self._payroll_and_keys)

    # The surrogate keys, dimension and fact table all read the same feed, so stage it to clean it only once.
    @cached_property
    def _sales_and_keys(self) -> tuple[DataFrame, DataFrame]:
        unused_columns = (
            "transaction_time",
            "time_full",
            "received_at",
            "year",
            "month",
            "day",
        )
        sales = stage(self.cleaned(SALES).drop(*unused_columns), compact=True)
        return sales, dimensions.surrogate_keys(sales, "product_id", "product_key")

    @cached_property
    def _payroll_and_keys(self) -> tuple[DataFrame, DataFrame]:
        payroll = stage(self.cleaned(PAYROLL), compact=True)
        return payroll, dimensions.surrogate_keys(
            payroll, "employee_id", "employee_key"
        )


class StoredBooks(Books):
    """Reads materialized layers from a refreshed warehouse. `rules` holds the rules the warehouse was built with."""

    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> None:
        super().__init__(
            warehouse.spark, warehouse.location, warehouse.rules.resolve(rules)
        )
        self.warehouse = warehouse

    def raw(self, feed: Feed) -> DataFrame:
        return bronze.feed_rows(self.warehouse.bronze(feed.name).read_files())

    def cleaned(self, feed: Feed) -> DataFrame:
        return self.warehouse.silver(feed.name).read_files()

    def cleaned_dates(self, feed: Feed) -> DataFrame:
        return self.cleaned(feed).select(feed.date_column)

    def transactions(self, *accounts: Feed) -> DataFrame:
        account_keys = [ACCOUNTS[feed].key for feed in accounts or ACCOUNTS]
        df = self.warehouse.gold("fact_transactions").read_files()
        return df.filter(col("account_key").isin(account_keys)).select(
            *facts.FACT_TRANSACTIONS_COLUMNS
        )

    def sale_lines(self) -> DataFrame:
        return self.fact_sales()

    def monthly_pay(self) -> DataFrame:
        return self.fact_payroll()

    def cash_flow(self) -> DataFrame:
        return self.monthly_summary().drop(*monthly.ASSESSMENT_COLUMNS)

    def monthly_summary(self) -> DataFrame:
        summary = self.warehouse.gold("fact_monthly_summary").read_files()
        return summary.select(
            *monthly.MONTH_KEYS, *summary.drop(*monthly.MONTH_KEYS).columns
        )

    def dim_product(self) -> DataFrame:
        return self.warehouse.gold("dim_product").read_files()

    def dim_employee(self) -> DataFrame:
        return self.warehouse.gold("dim_employee").read_files()

    def fact_sales(self) -> DataFrame:
        return (
            self.warehouse.gold("fact_sales")
            .read_files()
            .select(*facts.FACT_SALES_COLUMNS)
        )

    def fact_payroll(self) -> DataFrame:
        return self.warehouse.gold("fact_payroll").read_files()


def open_books(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> Books:
    """Return `StoredBooks` if `folder` holds a refreshed Parquet warehouse, otherwise `Books` over its raw Parquet tables."""
    if files.exists(spark, f"{folder}/{GOLD}/fact_monthly_summary"):
        return StoredBooks(Warehouse(spark, folder, read_only=True), rules)
    return Books(spark, folder, rules)
