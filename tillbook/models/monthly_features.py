"""Build features for predicting a future month from a business's monthly history.

Features are normalized by business size, so a single model works for both small and large businesses. They use only a
trailing 12-month window: the row's own month and the eleven before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    exp,
    greatest,
    inline,
    last_day,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    weekday,
)

from tillbook.functions.dates import month_key, month_start
from tillbook.gold.monthly import dated_months, lead_by_months

FEATURES = (
    "usual_margin",
    "loss_share",
    "revenue_now",
    "revenue_lately",
    "expenses_now",
    "revenue_a_year_before",
    "banked_days_now",
    "banked_days_then",
)
_NOISY_FEATURES = (
    "usual_margin",
    "revenue_now",
    "revenue_lately",
    "revenue_a_year_before",
)
_DAYS_PER_MONTH = 365.25 / 12

# Multiple of the typical business size at which the size factor is 0.5, midway between small (0) and large (1).
_LARGE_BUSINESS_THRESHOLD = 3


def build_monthly_features(cash_flow: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return one row per dated month and `horizon`, with `FEATURES` and the `actual` net cash flow at that horizon.

    Over the trailing 12 months, `size` is the mean of revenue and expenses, `usual_net` and `net_spread` are the mean
    and standard deviation of net cash flow, and `months_known` is the number of months with data.
    """
    business_window = Window.partitionBy("business_id").orderBy("month_index")
    trailing_year = business_window.rangeBetween(-11, 0)
    trailing_quarter = business_window.rangeBetween(-2, 0)
    revenue = col("cash_revenue").cast("double")
    expenses = col("total_expenses").cast("double")
    net = col("net_cash_flow").cast("double")
    horizon_structs = [
        struct(
            lit(horizon).alias("horizon"),
            lead_by_months("net_cash_flow", horizon).alias("actual"),
            lead_by_months(revenue, horizon % -12).alias("same_season"),
        )
        for horizon in horizons
    ]
    history_df = dated_months(cash_flow).select(
        "business_id",
        "month_key",
        revenue.alias("revenue"),
        expenses.alias("expenses"),
        greatest(
            avg((F.abs(revenue) + F.abs(expenses)) / 2).over(trailing_year), lit(1.0)
        ).alias("size"),
        count("*").over(trailing_year).alias("months_known"),
        avg(net).over(trailing_year).alias("usual_net"),
        stddev_pop(net).over(trailing_year).alias("net_spread"),
        avg(revenue).over(trailing_year).alias("usual_revenue"),
        avg(revenue).over(trailing_quarter).alias("recent_revenue"),
        avg((net < 0).cast("double")).over(trailing_year).alias("loss_share"),
        array(*horizon_structs).alias("ahead"),
    )

    avg_revenue = col("usual_revenue")
    horizon = col("horizon")
    target_month_start = add_months(month_start(), horizon)
    # Divide current-month deviations by the horizon, since they are less predictive further out.
    unscaled_features = {
        "usual_margin": col("usual_net"),
        "revenue_now": (col("revenue") - avg_revenue) / horizon,
        "revenue_lately": col("recent_revenue") - avg_revenue,
        "expenses_now": (col("expenses") - avg_revenue + col("usual_net")) / horizon,
        "revenue_a_year_before": coalesce("same_season", avg_revenue) - avg_revenue,
        "banked_days_now": avg_revenue * _extra_banked_share(month_start()) / horizon,
        "banked_days_then": avg_revenue * _extra_banked_share(target_month_start),
    }
    features = {
        name: clip(amount / col("size"), 1)
        for name, amount in unscaled_features.items()
    }
    exploded_df = history_df.select("*", inline("ahead")).drop("ahead")
    return exploded_df.withColumns(
        {**features, "target_month": month_key(target_month_start)}
    )


def clip(value: Column, limit: float) -> Column:
    """Clip a value to [-`limit`, `limit`] so that a single outlier month cannot dominate a fit."""
    return greatest(lit(-limit), least(value, lit(limit)))


def _extra_banked_share(first_day: Column) -> Column:
    """Return the fraction by which a month's days of banked revenue exceed the average. Banks post only on weekdays."""

    def roll_back_to_weekday(day: Column) -> Column:
        return date_sub(day, greatest(weekday(day) - 4, lit(0)))

    banked_days = datediff(
        roll_back_to_weekday(last_day(first_day)),
        roll_back_to_weekday(date_sub(first_day, 1)),
    )
    return banked_days / _DAYS_PER_MONTH - 1


def fit_linear_scorer(
    estimator: Estimator, train_df: DataFrame, label: Column
) -> Column:
    """Fit a linear model to rows from `build_monthly_features` and return its score as a plain column expression.

    Larger businesses have less noisy, more predictive figures, so interaction terms let the model weight features by
    size relative to a typical business. Fitted values are rounded because their last digits depend on task completion
    order.
    """
    typical_size = round(train_df.agg(exp(avg(log("size")))).first()[0], 2)
    size_factor = col("size") / (col("size") + _LARGE_BUSINESS_THRESHOLD * typical_size)
    terms = [
        *map(col, FEATURES),
        size_factor,
        *[size_factor * col(name) for name in _NOISY_FEATURES],
    ]
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*terms)).alias("features"), label.alias("label")
        )
    )
    weighted_terms = (
        term * round(float(weight), 6)
        for term, weight in zip(terms, model.coefficients)
    )
    return sum(weighted_terms, start=lit(round(model.intercept, 6)))
