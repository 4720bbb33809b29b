"""Cross-business analytics: peer benchmarks and ownership hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillbook.functions.money import MONEY_TYPE, percent
from tillbook.gold.monthly import MONTH_KEYS
from tillbook.operators.hierarchy import roll_up
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import cumulative_counts, lower_medians
from tillbook.rules import CRITICAL
from tillbook.storage.scratch import stage

_GROUP_AMOUNT_COLUMNS = {
    "group_revenue": "cash_revenue",
    "group_expenses": "total_expenses",
    "group_net_cash_flow": "net_cash_flow",
}


def peer_benchmark(cash_flow: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each business's monthly cash margin, with its rank and the median among peers of the same shop format.

    Peer groups can be heavily skewed, so ranks and medians are derived from cumulative counts per margin value.
    """
    peer_keys = ["month_key", "shop_format"]
    margins = stage(
        cash_flow.select(
            *MONTH_KEYS,
            percent(col("net_cash_flow"), col("cash_revenue")).alias("net_margin_pct"),
        )
        .dropna()
        .join(businesses.select("business_id", "shop_format"), "business_id", "left")
    )
    counts = stage(cumulative_counts(margins, peer_keys, "net_margin_pct"))
    ranks = counts.select(
        *peer_keys,
        "net_margin_pct",
        col("overall").alias("peer_count"),
        (col("overall") - col("running") + 1).cast("int").alias("margin_rank"),
    )
    medians = lower_medians(counts).select(
        *peer_keys, col("net_margin_pct").alias("peer_median_pct")
    )
    ranked_margins = join_dimension(
        margins, ranks, [*peer_keys, "net_margin_pct"], match_nulls=True
    )
    return join_dimension(ranked_margins, medians, peer_keys, match_nulls=True).select(
        "business_id",
        *peer_keys,
        "net_margin_pct",
        "peer_count",
        "peer_median_pct",
        "margin_rank",
    )


def ownership_rollup(summary: DataFrame, businesses: DataFrame) -> DataFrame:
    """Aggregate each registered business and all its descendants, counting each once even with ownership cycles."""
    business_totals = summary.groupBy("business_id").agg(
        *[
            F.sum(source_column).alias(name)
            for name, source_column in _GROUP_AMOUNT_COLUMNS.items()
        ],
        count_if(col("shortage_flag") == CRITICAL).alias("critical_months"),
    )
    nodes = businesses.join(business_totals, "business_id", "left").select(
        col("business_id").alias("node"),
        col("parent_id").alias("parent"),
        lit(1).cast("bigint").alias("group_size"),
        *[
            coalesce(name, lit(0)).alias(name)
            for name in (*_GROUP_AMOUNT_COLUMNS, "critical_months")
        ],
    )
    return roll_up(
        nodes, ["group_size", *_GROUP_AMOUNT_COLUMNS, "critical_months"]
    ).select(
        col("node").alias("business_id"),
        "group_size",
        col("depth").cast("int").alias("group_depth"),
        *[col(name).cast(MONEY_TYPE) for name in _GROUP_AMOUNT_COLUMNS],
        "critical_months",
    )
