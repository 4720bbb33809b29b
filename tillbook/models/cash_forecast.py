"""Forecast monthly net cash flow with prediction intervals."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, percentile, sqrt

from tillbook.models.monthly_features import (
    fit_linear_scorer,
    build_monthly_features,
    clip,
)
from tillbook.storage.scratch import stage

# Weight of the prior (zero correction, normally distributed errors), as an equivalent number of training examples.
_PRIOR_EXAMPLES = 30

# Prior standard deviation of net cash flow as a fraction of business size, for businesses with little history.
_PRIOR_SPREAD = 0.25
_PRIOR_MONTHS = 4


def forecast_net_cash(
    cash_flow: DataFrame,
    train_through: str = "2023-09",
    months: int = 3,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast the months after `train_through` for every business that has a row for that month.

    Each forecast is the business's trailing 12-month mean plus a correction from a single ridge regression, fitted on
    the historical residuals of all businesses. The prediction interval is the business's own volatility, scaled to
    contain a `coverage` fraction of historical outcomes. With fewer training examples, the correction shrinks towards
    zero and the interval towards that of a normal distribution.
    """
    features_df = stage(
        build_monthly_features(cash_flow, range(1, months + 1)).filter(
            col("month_key") <= train_through
        )
    )
    train_df = features_df.filter(
        (col("target_month") <= train_through) & isnotnull("actual")
    )
    baseline_residual = (col("actual").cast("double") - col("usual_net")) / col("size")
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]

    correction, z_bounds = lit(0.0), list(map(NormalDist().inv_cdf, quantile_levels))
    if num_examples := train_df.count():
        data_weight = num_examples / (num_examples + _PRIOR_EXAMPLES)
        regression = LinearRegression(
            solver="normal", regParam=_PRIOR_EXAMPLES / num_examples
        )
        correction = data_weight * fit_linear_scorer(
            regression, train_df, clip(baseline_residual, 1)
        )
        # Clipping and rounding leave at most 2,001 distinct values, so exact percentiles need little memory.
        scaled_error = F.round(
            clip((baseline_residual - correction) / _volatility(), 10), 2
        )
        empirical_bounds = train_df.agg(
            percentile(scaled_error, quantile_levels)
        ).first()[0]
        z_bounds = [
            prior + data_weight * (empirical - prior)
            for prior, empirical in zip(z_bounds, empirical_bounds)
        ]
    z_low, z_high = z_bounds

    def forecast_at(z_score: float) -> Column:
        return F.round(
            col("usual_net") + col("size") * (correction + z_score * _volatility()), 2
        )

    return features_df.filter(col("month_key") == train_through).select(
        "business_id",
        col("target_month").alias("month_key"),
        forecast_at(0).alias("forecast"),
        forecast_at(min(z_low, 0)).alias("forecast_low"),
        forecast_at(max(z_high, 0)).alias("forecast_high"),
        "actual",
    )


def _volatility() -> Column:
    """Return the standard deviation of net cash flow relative to size, shrunk towards the prior for short histories."""
    num_months = col("months_known")
    sum_of_squares = (
        num_months * (col("net_spread") / col("size")) ** 2
        + _PRIOR_MONTHS * _PRIOR_SPREAD**2
    )
    return sqrt(sum_of_squares / (num_months - 1 + _PRIOR_MONTHS))
