"""Daily point-of-sale revenue forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from tillbook.functions.money import total, zero_if_null
from tillbook.storage.scratch import stage

_PATTERN_HALF_LIFE_DAYS = 365
_ACTIVE_WITHIN = timedelta(weeks=4)

# Weekday factors are shrunk toward 1 by a prior equivalent to this many sales.
_PRIOR_SALES = 20

# Sales count at which the last week gets the same weight as the longer-term average, which lags seasonal changes.
_RELIABLE_WEEK_SALES = 650


def forecast_daily_sales(
    sales: DataFrame,
    train_through: date = date(2023, 11, 30),
    horizon_days: int = 28,
    half_life_days: float = 21,
) -> DataFrame:
    """Forecast daily revenue after `train_through` for every business with a sale in the four weeks up to that date.

    The forecast is the business's recent daily level times its weekday factor. Both come from weighted sums, so no
    time series is ever collected. The level tracks seasonality by weighting recent days more heavily, especially for
    high-volume businesses. The weekly pattern changes slowly, so its weights decay over years. Both use all history.
    """
    daily = stage(
        sales.filter(col("date") <= train_through + timedelta(horizon_days))
        .groupBy("business_id", "date")
        .agg(total("revenue").alias("revenue"), count("*").alias("sales"))
    )
    history = daily.filter(daily.date <= train_through)
    actuals = daily.filter(daily.date > train_through).drop("sales")

    forecast_dates = sequence(
        lit(train_through + timedelta(1)), lit(train_through + timedelta(horizon_days))
    )
    week_total = aggregate("by_weekday", lit(0.0), lambda acc, revenue: acc + revenue)
    raw_factor = coalesce(
        7 * try_divide(col("by_weekday")[F.weekday("date")], week_total), lit(1.0)
    )
    weekday_factor = (col("sales") * raw_factor + _PRIOR_SALES) / (
        col("sales") + _PRIOR_SALES
    )
    return (
        _fit_levels_and_seasonality(
            history, train_through, decay=0.5 ** (1 / half_life_days)
        )
        .withColumn("date", explode(forecast_dates))
        .join(actuals, ["business_id", "date"], "left")
        .select(
            "business_id",
            "date",
            F.round(col("level") * weekday_factor, 4).alias("forecast_revenue"),
            zero_if_null("revenue").alias("actual_revenue"),
        )
    )


def _fit_levels_and_seasonality(
    daily: DataFrame, as_of: date, decay: float
) -> DataFrame:
    def decay_weight(day: Column) -> Column:
        return F.pow(decay, datediff(lit(as_of), day))

    def sum_weights(start: Column, end: Column) -> Column:
        return (decay_weight(end) - decay * decay_weight(start)) / (1 - decay)

    day = col("date")
    month = col("month")
    revenue = col("revenue").cast("double")
    in_last_week = day > as_of - timedelta(weeks=1)
    decayed_revenue = revenue * F.pow(
        0.5, datediff(lit(as_of), day) / _PATTERN_HALF_LIFE_DAYS
    )
    weekday_columns = [f"weekday_{weekday}" for weekday in range(7)]
    monthly = daily.groupBy("business_id", trunc(day, "month").alias("month")).agg(
        F.sum(revenue * decay_weight(day)).alias("weighted"),
        F.sum("sales").alias("sales"),
        F.sum(when(in_last_week, revenue)).alias("week_revenue"),
        F.sum(when(in_last_week, col("sales"))).alias("week_sales"),
        F.min(day).alias("first_sale"),
        F.max(day).alias("last_sale"),
        *[
            F.sum(when(F.weekday(day) == weekday, decayed_revenue)).alias(name)
            for weekday, name in enumerate(weekday_columns)
        ],
    )
    # Days without sales count as zero. Days before the first sale and months with no data at all are excluded.
    first_sale = F.min("first_sale")
    observed_weight = F.sum(sum_weights(month, least(last_day(month), lit(as_of))))
    weight_before_first_sale = sum_weights(
        trunc(first_sale, "month"), date_sub(first_sale, 1)
    )
    weighted_avg = coalesce(
        try_divide(F.sum("weighted"), observed_weight - weight_before_first_sale),
        lit(0.0),
    )
    last_week_weight = F.sum("week_sales") / (
        F.sum("week_sales") + _RELIABLE_WEEK_SALES
    )
    level = weighted_avg + coalesce(
        last_week_weight * (F.sum("week_revenue") / 7 - weighted_avg), lit(0.0)
    )
    return (
        monthly.groupBy("business_id")
        .agg(
            greatest(level, lit(0.0)).alias("level"),
            array(*[greatest(F.sum(name), lit(0.0)) for name in weekday_columns]).alias(
                "by_weekday"
            ),
            F.sum("sales").alias("sales"),
            F.max("last_sale").alias("last_sale"),
        )
        .filter(col("last_sale") > as_of - _ACTIVE_WITHIN)
    )
