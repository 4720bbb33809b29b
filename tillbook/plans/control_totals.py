"""Control totals computed from stored tables, used to reconcile each layer with its sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
)

from tillbook.functions.money import MONEY_TYPE, total_or_zero
from tillbook.functions.text import quoted
from tillbook.operators.frames import union_by_name
from tillbook.plans.refresh import TABLES, Refresh
from tillbook.reports.views import REPORTS, view_name
from tillbook.sources.bronze import feed_rows
from tillbook.sources.feeds import FEEDS, Feed
from tillbook.storage.warehouse import GOLD, Warehouse

_FACT_AMOUNT_COLUMNS = {
    "fact_transactions": "signed_amount",
    "fact_monthly_summary": "net_cash_flow",
    "fact_sales": "revenue",
    "fact_payroll": "total_paid",
}


def bronze_totals(warehouse: Warehouse) -> DataFrame:
    """Return each bronze table's row count, null ID count, total amount and text length, to detect data loss."""

    def compute_totals(feed: Feed) -> DataFrame:
        df = feed_rows(warehouse.bronze(feed.name).read())
        text = concat_ws(
            "",
            *[quoted(name) for name, data_type in df.dtypes if data_type == "string"],
        )
        return df.agg(
            lit(feed.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(isnull(feed.id_column)).alias("null_ids"),
            total_or_zero(feed.money_column).alias("total_money"),
            coalesce(F.sum(length(text)), lit(0)).alias("text_chars"),
        )

    return union_by_name(map(compute_totals, FEEDS))


def silver_totals(
    warehouse: Warehouse, read_raw: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Return each silver table's raw, cleaned, dropped and null-date row counts, and its control total."""

    def compute_totals(feed: Feed) -> DataFrame:
        silver_df = (
            warehouse.silver(feed.name)
            .read()
            .select(lit(True).alias("kept"), feed.date_column, feed.value_column)
        )
        combined_df = silver_df.unionByName(
            read_raw(feed).select(lit(False).alias("kept")), allowMissingColumns=True
        )
        raw_count = count_if(~col("kept"))
        clean_count = count_if("kept")
        return combined_df.agg(
            lit(feed.name).alias("table_name"),
            raw_count.alias("raw_rows"),
            clean_count.alias("clean_rows"),
            (raw_count - clean_count).alias("dropped_rows"),
            count_if(col("kept") & isnull(feed.date_column)).alias("unparsed_dates"),
            total_or_zero(feed.value_column).alias("control_total"),
        )

    return union_by_name(map(compute_totals, FEEDS))


def gold_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each star schema table and the control total of each fact table."""

    def compute_totals(name: str) -> DataFrame:
        total = (
            total_or_zero(_FACT_AMOUNT_COLUMNS[name])
            if name in _FACT_AMOUNT_COLUMNS
            else lit(None).cast(MONEY_TYPE)
        )
        df = warehouse.gold(name).read()
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total.alias("control_total"),
        )

    return union_by_name(map(compute_totals, TABLES[GOLD]))


def view_totals(warehouse: Warehouse) -> DataFrame:
    """Query every published view by name, as a dashboard would, and count its rows and businesses."""
    return union_by_name(
        warehouse.spark.sql(
            f"""SELECT 'vw_{name}' AS view_name, count(*) AS row_count, count(DISTINCT business_id) AS business_count
                FROM {view_name(warehouse, name)}"""
        )
        for name in REPORTS
    )


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the 19 tables."""
    return union_by_name(
        _count_table_rows(warehouse, layer, name)
        for layer, names in TABLES.items()
        for name in names
    )


def refresh_status(refresh: Refresh) -> DataFrame:
    """Return each table's row count after a completed refresh, and the number of the run that wrote it."""

    def get_table_status(layer: str, name: str) -> DataFrame:
        run_number = refresh.completed_in_run(refresh.warehouse.table(layer, name))
        return _count_table_rows(refresh.warehouse, layer, name).withColumn(
            "completed_in_run", lit(run_number).cast("int")
        )

    return union_by_name(
        get_table_status(layer, name)
        for layer, names in TABLES.items()
        for name in names
    )


def _count_table_rows(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    df = warehouse.table(layer, name).read()
    return df.agg(
        lit(layer).alias("layer"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
    )
