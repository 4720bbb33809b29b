"""What sells, when, and why takings changed. All of these read the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    quarter,
    row_number,
    when,
    year,
)

from tillbook.functions.dates import daypart_sql, is_weekend
from tillbook.functions.money import (
    MONEY_TYPE,
    divide_by_count,
    percent,
    total,
    total_or_zero,
)
from tillbook.rules import DEFAULT_RULES, Rules

_QUARTER_KEYS = ["business_id", "calendar_year", "quarter"]


def top_products(sales: DataFrame, count: int = 5) -> DataFrame:
    """Each business's best-selling products of every quarter, with their shares of its revenue."""
    products = (
        sales.dropna(subset=["date", "product_id", "revenue"])
        .groupBy(
            "business_id",
            year("date").alias("calendar_year"),
            quarter("date").alias("quarter"),
            "product_id",
        )
        .agg(total("revenue").alias("revenue"), F.sum("transaction_qty").alias("units"))
    )
    # The quarter's total rides along as a row without a product that ranks first. The limit on the rank then applies
    # before the shuffle, and no task sees more than a few rows per quarter from each partition.
    with_totals = (
        products.withColumn("product_id", explode(array("product_id", lit(None))))
        .groupBy(*_QUARTER_KEYS, "product_id")
        .agg(
            total("revenue").alias("total_revenue"),
            F.sum("units").alias("total_units_sold"),
        )
    )
    best_first = Window.partitionBy(*_QUARTER_KEYS).orderBy(
        isnotnull("product_id"), desc("total_revenue"), "product_id"
    )
    leaders = with_totals.withColumn("place", row_number().over(best_first)).filter(
        col("place") <= count + 1
    )
    return leaders.select(
        *_QUARTER_KEYS,
        (col("place") - 1).alias("product_rank"),
        "product_id",
        "total_revenue",
        "total_units_sold",
        percent(col("total_revenue"), first("total_revenue").over(best_first)).alias(
            "revenue_share_pct"
        ),
    ).filter(col("product_rank") > 0)


def price_volume_bridge(
    sales: DataFrame, base_year: int = 2022, later_year: int = 2023
) -> DataFrame:
    """Split each business's change in revenue between two years into price, volume and product range.

    For a product that sold in both years, the price effect is what its later units fetched beyond the old mean price,
    and the rest of its change is volume. All other products make up the range effect.
    """
    in_base = year("date") == base_year
    in_later = year("date") == later_year
    products = (
        sales.dropna(subset=["product_id", "revenue"])
        .filter(in_base | in_later)
        .groupBy("business_id", "product_id")
        .agg(
            F.sum(when(in_base, col("transaction_qty")).otherwise(0))
            .cast("decimal(15,0)")
            .alias("base_units"),
            F.sum(when(in_later, col("transaction_qty")).otherwise(0))
            .cast("decimal(15,0)")
            .alias("later_units"),
            total_or_zero("revenue", in_base).alias("base"),
            total_or_zero("revenue", in_later).alias("later"),
        )
    )
    continues = (col("base_units") > 0) & (col("later_units") > 0)
    # These products are too wide for an exact decimal quotient. Cutting off after a tenth of a cent rounds the same.
    tenths_of_cents = expr(
        "((later * base_units - later_units * base) * 1000) div base_units"
    )
    price = when(continues, tenths_of_cents.cast("decimal(19,0)") / 1000).cast(
        MONEY_TYPE
    )
    change = col("later") - col("base")
    return products.groupBy("business_id").agg(
        total_or_zero("base").alias("base_revenue"),
        total_or_zero("later").alias("later_revenue"),
        total_or_zero(price).alias("price_effect"),
        total_or_zero(change - price).alias("volume_effect"),
        total_or_zero(change, ~continues).alias("range_effect"),
    )


def weekday_daypart_sales(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Takings by weekday and time of day, averaged over the days of that weekday on which the business traded."""
    time_of_day = expr(daypart_sql("hour", rules.dayparts)).alias("time_of_day")
    daily = (
        sales.filter(col("date").isNotNull())
        .groupBy("business_id", "date", time_of_day)
        .agg(F.count("*").alias("sales"), total("revenue").alias("revenue"))
        .withColumns(
            {"day_name": date_format("date", "EEEE"), "is_weekend": is_weekend("date")}
        )
    )
    weekday = Window.partitionBy("business_id", "day_name")
    return (
        daily.withColumn("day_number", dense_rank().over(weekday.orderBy("date")))
        .withColumn("days", F.max("day_number").over(weekday))
        .groupBy("business_id", "day_name", "is_weekend", "time_of_day")
        .agg(
            F.sum("sales").alias("num_transactions"),
            total_or_zero("revenue").alias("total_revenue"),
            F.max("days").cast("bigint").alias("trading_days"),
        )
        .withColumn(
            "avg_daily_revenue",
            divide_by_count(col("total_revenue"), col("trading_days")),
        )
    )
