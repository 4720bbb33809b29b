"""Matching of outbound transfers from the main account to inbound transfers on the wage account or card.

Transfers with the same business and amount form a FIFO queue: each outbound transfer (departure) matches the earliest
unmatched inbound transfer (arrival) up to a few days later. Once all rows are numbered in order, each day's outbound
transfers match a contiguous range of row numbers. Only the daily counts, which are bounded by the calendar, need to be
processed sequentially, and the rows themselves are paired with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import with_row_number
from tillbook.rules import DEBIT, INTERNAL_TRANSFER, MAIN_ACCOUNT
from tillbook.storage.scratch import stage

_QUEUE_KEYS = ["business_id", "amount"]


def match_transfers(transactions: DataFrame, max_days: int = 3) -> DataFrame:
    """Return each transfer leg exactly once, in a `MATCHED` pair or unmatched as `NOT_ARRIVED` or `NO_SOURCE`."""
    is_outbound = col("account_key") == MAIN_ACCOUNT.key
    transfers = (
        transactions.filter(
            (col("category_name") == INTERNAL_TRANSFER)
            & (is_outbound == col("type").eqNullSafe(DEBIT))
        )
        .select(
            *_QUEUE_KEYS,
            is_outbound.alias("departs"),
            "date",
            "account_key",
            "transaction_id",
        )
        .dropna()
    )
    numbered = with_row_number(transfers, transfers.columns, "number")

    match_number = col("first_claim") + col("number") - col("first_departure")
    match_ranges = stage(_daily_match_ranges(numbered, max_days))
    outbound = join_dimension(
        numbered.filter("departs"), match_ranges, [*_QUEUE_KEYS, "date"]
    ).select(
        # An unmatched outbound transfer keeps its own row number as the join key, so it cannot join an inbound row.
        when(match_number <= col("last_claim"), match_number)
        .otherwise(col("number"))
        .alias("number"),
        struct(*_QUEUE_KEYS, "transaction_id", "date").alias("out"),
    )
    inbound = numbered.filter(~col("departs")).select(
        "number",
        struct(*_QUEUE_KEYS, "account_key", "transaction_id", "date").alias("in"),
    )
    status = (
        when(isnull("in"), "NOT_ARRIVED")
        .when(isnull("out"), "NO_SOURCE")
        .otherwise("MATCHED")
    )
    return outbound.join(inbound, "number", "full").select(
        *[coalesce(f"out.{name}", f"in.{name}").alias(name) for name in _QUEUE_KEYS],
        *[
            col(f"out.{name}").alias(f"out_{name}")
            for name in ("transaction_id", "date")
        ],
        *[
            col(f"in.{name}").alias(f"in_{name}")
            for name in ("account_key", "transaction_id", "date")
        ],
        status.alias("status"),
    )


def _daily_match_ranges(numbered: DataFrame, max_days: int) -> DataFrame:
    """Assign a range of inbound row numbers to each queue and outbound date that has candidates within `max_days`."""
    outbound_number = when(col("departs"), col("number"))
    inbound_number = when(~col("departs"), col("number"))
    match_window = (
        Window.partitionBy(*_QUEUE_KEYS)
        .orderBy(unix_date("date"))
        .rangeBetween(0, max_days)
    )
    daily_stats = (
        numbered.groupBy(*_QUEUE_KEYS, "date")
        .agg(
            F.min(outbound_number).alias("first_departure"),
            count(outbound_number).alias("departures"),
            F.min(inbound_number).alias("first_arrival"),
            F.max(inbound_number).alias("last_arrival"),
        )
        .withColumn("earliest", F.min("first_arrival").over(match_window))
        .withColumn("latest", F.max("last_arrival").over(match_window))
        .dropna(subset=["first_departure", "earliest"])
    )

    def append_match_range(acc: Column, day: Column) -> Column:
        start = greatest(day.earliest, try_element_at(acc, lit(-1)).last_claim + 1)
        end = least(day.latest, start + day.departures - 1)
        match_range = struct(
            day.date,
            day.first_departure,
            start.alias("first_claim"),
            end.alias("last_claim"),
        )
        return array_append(acc, match_range)

    sorted_days = sort_array(
        collect_list(
            struct("date", "first_departure", "departures", "earliest", "latest")
        )
    )
    empty_ranges = array().cast(
        "array<struct<date date, first_departure bigint, first_claim bigint, last_claim bigint>>"
    )
    queues = daily_stats.groupBy(*_QUEUE_KEYS).agg(sorted_days.alias("days"))
    return queues.select(
        *_QUEUE_KEYS, inline(aggregate("days", empty_ranges, append_match_range))
    )
