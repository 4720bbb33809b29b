"""Point-of-sale streams that maintain the silver sales table and hourly revenue."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    make_dt_interval,
    timestamp_add,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.dates import standard_time
from tillbook.functions.money import total_or_zero
from tillbook.operators.dedup import first_per_key, nulls_last
from tillbook.operators.sieve import find_duplicate_keys
from tillbook.plans.loads import load_feeds
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.silver.cleaning import add_derived_columns, parse_dates, dedup_order
from tillbook.sources.feeds import SALES
from tillbook.storage.changes import KeyFilter, keep_first, replace_groups
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.landing import LandingZone

LATE_AFTER = timedelta(hours=24)

_HOUR_KEY = ["business_id", "hour_start"]
_HOUR_GROUP_COLUMNS = [*_HOUR_KEY, "year", "month", "day"]


def start_clean_sales(
    warehouse: Warehouse, landing: LandingZone, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that keeps silver sales, and any gold tables, consistent with cleaning all received sales."""
    sales_df = landing.read(warehouse.spark, SALES.name, SALES.schema)
    return landing.start(
        sales_df,
        warehouse,
        "clean_sales",
        lambda batch_df, _: load_feeds(warehouse, {SALES: batch_df}, rules),
    )


def start_hourly_sales(
    warehouse: Warehouse,
    landing: LandingZone,
    rules: Rules = DEFAULT_RULES,
    late_after: timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Start a stream that maintains `hourly_sales`: revenue by business and sale hour, split into on-time and late."""
    sales_df = landing.read(warehouse.spark, SALES.name, SALES.schema)
    return landing.start(
        sales_df,
        warehouse,
        "hourly_sales",
        lambda batch_df, _: load_hourly_sales(warehouse, batch_df, rules, late_after),
    )


def load_hourly_sales(
    warehouse: Warehouse,
    batch_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    late_after: timedelta = LATE_AFTER,
) -> None:
    """Aggregate raw sales into `hourly_sales`, using each sale's first received record with an id, date and time.

    Duplicates can arrive arbitrarily late, so deduplicated sales are stored in `counted_sales` rather than in streaming
    state, which would have to retain every id indefinitely. Each batch reads only the affected days and recomputes the
    affected hours.
    """
    rules = warehouse.rules.adopt(rules)
    parsed_df = parse_dates(batch_df, SALES, rules).dropna(
        subset=["transaction_id", "transaction_date"]
    )
    valid_df = parsed_df.filter(standard_time(col("transaction_time")).isNotNull())
    order_by = [col("received_at"), *dedup_order(batch_df, SALES)]
    with temporary_stages(warehouse.spark, compact=True) as stage:
        duplicate_keys = find_duplicate_keys(batch_df, SALES.key, stage)
        deduped_df = _with_hour_and_lateness(
            first_per_key(valid_df, SALES.key, nulls_last(order_by), duplicate_keys),
            late_after,
        )
        changes = keep_first(
            warehouse.silver("counted_sales"), deduped_df, SALES.key, order_by, stage
        )
        changed_hours_df = stage(
            changes.both_sides().select(*_HOUR_GROUP_COLUMNS).distinct()
        )
        sales_df = KeyFilter(changed_hours_df, *_HOUR_KEY, stage=stage)(
            changes.result(changes.touched)
        )
        hourly_df = stage(
            _sum_by_hour(sales_df).join(changed_hours_df, _HOUR_GROUP_COLUMNS, "semi")
        )
        replace_groups(
            warehouse.gold("hourly_sales"), hourly_df, changed_hours_df, _HOUR_KEY
        )
        changes.apply()


def _with_hour_and_lateness(sales_df: DataFrame, late_after: timedelta) -> DataFrame:
    sold_at = concat_ws(" ", "transaction_date", "time_full").cast("timestamp_ntz")
    deadline = sold_at + make_dt_interval(secs=lit(late_after.total_seconds()))
    hour_start = timestamp_add(
        "HOUR", "hour", col("transaction_date").cast("timestamp_ntz")
    )
    derived_columns = {"hour_start": hour_start, "late": col("received_at") > deadline}
    return (
        add_derived_columns(sales_df, SALES)
        .withColumns(derived_columns)
        .drop("hour", "time_full")
    )


def _sum_by_hour(sales_df: DataFrame) -> DataFrame:
    is_late = col("late")
    return sales_df.groupBy(*_HOUR_GROUP_COLUMNS).agg(
        count_if(~is_late).alias("on_time_sales"),
        total_or_zero("revenue", ~is_late).alias("on_time_revenue"),
        count_if(is_late).alias("late_sales"),
        total_or_zero("revenue", is_late).alias("late_revenue"),
    )
