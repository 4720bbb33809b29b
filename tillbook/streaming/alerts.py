"""Cash shortage alerts that are raised, updated and retracted as bank, card and payroll rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.frames import union_by_name
from tillbook.plans.loads import load_monthly_summary
from tillbook.plans.star_updates import SUMMARY_FEEDS
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.landing import LandingZone


def start_shortage_alerts(
    warehouse: Warehouse, landing: LandingZone, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that maintains `shortage_alerts`, the monthly summary and its three upstream silver tables.

    The feeds are unioned into one stream so that they share a checkpoint and the tables have a single writer.
    """
    feed_streams = [
        landing.read(warehouse.spark, feed.name, feed.schema).withColumn(
            "feed", lit(feed.name)
        )
        for feed in SUMMARY_FEEDS
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        feed_dfs = {
            feed: batch_df.filter(batch_df.feed == feed.name).select(
                *feed.stamped_columns
            )
            for feed in SUMMARY_FEEDS
        }
        load_monthly_summary(warehouse, feed_dfs, rules, alerts=True)

    return landing.start(
        union_by_name(feed_streams, fill_missing=True),
        warehouse,
        "shortage_alerts",
        process_batch,
    )
