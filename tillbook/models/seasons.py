"""Regional seasonal indexes, controlling for business size."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, lead

from tillbook.functions.dates import month_start
from tillbook.functions.money import total_or_zero
from tillbook.gold.monthly import month_window

_MONTHS = range(1, 13)
_COUNT_COLUMNS = [f"count_{month}" for month in _MONTHS]
_REVENUE_COLUMNS = [f"revenue_{month}" for month in _MONTHS]
_MAX_STEPS = 200


def fit_seasonal_indexes(monthly: DataFrame, register: DataFrame) -> DataFrame:
    """Fit monthly `cash_revenue` as a level per business times an index per region and calendar month.

    Fitted and actual revenue have the same total for every business and every calendar month. Each region's indexes
    are normalised to a mean of 1. A business's first and last months are excluded because they may be incomplete.

    Businesses with the same observation counts per calendar month can be pooled without changing the fit, so Spark
    pre-aggregates them by that pattern. This bounds the solver's input at (years + 1)^12 rows per region. It is
    far smaller in practice, since most businesses trade over a contiguous range of months.
    """
    is_interior = (
        lag("month_key").over(month_window()).isNotNull()
        & lead("month_key").over(month_window()).isNotNull()
    )
    observed = (
        monthly.where(isnotnull("month_key"))
        .select(
            "business_id",
            F.month(month_start()).alias("month"),
            "cash_revenue",
            is_interior.alias("is_inner"),
        )
        .where(col("is_inner") & (col("cash_revenue") > 0))
    )
    month_conditions = [col("month") == month for month in _MONTHS]
    business_totals = observed.groupBy("business_id").agg(
        *[
            count_if(condition).alias(name)
            for condition, name in zip(month_conditions, _COUNT_COLUMNS)
        ],
        *[
            total_or_zero("cash_revenue", condition).alias(name)
            for condition, name in zip(month_conditions, _REVENUE_COLUMNS)
        ],
    )
    patterns = (
        business_totals.join(
            register.select("business_id", "region_name"), "business_id", "left"
        )
        .groupBy("region_name", *_COUNT_COLUMNS)
        .agg(
            count("*").alias("businesses"),
            *[F.sum(name).cast("double").alias(name) for name in _REVENUE_COLUMNS],
        )
    )
    return patterns.groupBy("region_name").applyInPandas(
        _fit_region,
        "region_name string, month int, observations bigint, seasonal_index double",
    )


def _fit_region(patterns: pd.DataFrame) -> pd.DataFrame:
    counts = patterns[_COUNT_COLUMNS].to_numpy()
    revenues = patterns[_REVENUE_COLUMNS].to_numpy()
    observations = patterns["businesses"].to_numpy() @ counts
    is_observed = observations > 0
    return pd.DataFrame(
        {
            "region_name": patterns["region_name"].iloc[0],
            "month": np.array(_MONTHS)[is_observed],
            "observations": observations[is_observed],
            "seasonal_index": _solve_log_indexes(
                counts[:, is_observed], revenues[:, is_observed]
            ),
        }
    )


def _solve_log_indexes(counts: np.ndarray, revenues: np.ndarray) -> np.ndarray:
    """Solve in log space with damped Newton steps, which converge quickly even if few businesses span two seasons."""
    indexes = np.ones(counts.shape[1])
    for _ in range(_MAX_STEPS):
        shares = counts * indexes / (counts @ indexes)[:, None]
        # Work on pairs of months so that rounding errors from large businesses do not dominate small businesses.
        flows = revenues.T @ shares
        pair_weights = (revenues.sum(axis=1) * shares.T) @ shares
        np.fill_diagonal(pair_weights, 0)
        step = np.linalg.lstsq(
            np.diag(pair_weights.sum(axis=1)) - pair_weights,
            (flows - flows.T).sum(axis=1),
            rcond=1e-14,
        )[0]
        indexes *= np.exp(step / max(1.0, np.ptp(step)))
        indexes /= indexes.mean()
        if np.ptp(step) < 1e-12:
            break
    return indexes


# The solver is the only Python code that runs on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
