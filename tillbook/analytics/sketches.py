"""Approximate aggregates across all businesses, using sketches whose size does not grow with sales volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
)

from tillbook.functions.dates import month_start
from tillbook.storage.scratch import stage

_QUANTILES = {"p50_revenue": 0.5, "p90_revenue": 0.9, "p99_revenue": 0.99}


def sale_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate sale revenue quantiles per month and category, with a relative rank error of at most 1 / `accuracy`.

    Tasks with many groups fall back to sort-based aggregation, so the result is materialized eagerly in small splits.
    """
    quantiles = percentile_approx("revenue", list(_QUANTILES.values()), accuracy)
    estimates = (
        sales.filter(col("revenue").isNotNull())
        .groupBy("month_key", "product_category")
        .agg(
            count("*").alias("num_sales"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
    return stage(estimates, compact=True)


def monthly_activity(sales: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return one row per month with HyperLogLog sketches of its business and product IDs.

    At the default precision a sketch takes at most 16 KB and has a standard error below 1%.
    """
    return (
        sales.filter(col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(
            count("*").alias("num_sales"),
            hll_sketch_agg("business_id", precision_bits).alias("businesses"),
            hll_sketch_agg("product_id", precision_bits).alias("products"),
        )
    )


def active_counts(activity: DataFrame) -> DataFrame:
    """Estimate distinct businesses and products per month, quarter and year by merging `monthly_activity` sketches."""
    year = substring("month_key", 1, 4)
    quarter = concat(lit("Q"), F.quarter(month_start()), lit(" "), year)
    periods = create_map(
        lit("month"), "month_key", lit("quarter"), quarter, lit("year"), year
    )
    return (
        activity.select("*", explode(periods).alias("level", "period"))
        .groupBy("level", "period")
        .agg(
            F.sum("num_sales").alias("num_sales"),
            hll_sketch_estimate(hll_union_agg("businesses")).alias("active_businesses"),
            hll_sketch_estimate(hll_union_agg("products")).alias("products_sold"),
        )
    )
