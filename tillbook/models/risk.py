"""Early-warning model that predicts the probability of a loss next month."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, isnotnull, lit

from tillbook.models.monthly_features import (
    FEATURES,
    fit_linear_scorer,
    build_monthly_features,
)
from tillbook.storage.scratch import stage

# L2 regularisation strength, as an equivalent number of prior examples. Only matters for small training sets.
_PRIOR_EXAMPLES = 30


def predict_shortage_risk(
    cash_flow: DataFrame, train_through: str = "2023-05"
) -> DataFrame:
    """For each month after `train_through`, return the `risk` that the next is critical, and the actual outcome.

    A single logistic regression is trained on all businesses' months up to and including `train_through`.
    """
    next_critical = (col("actual") < 0).alias("next_critical")
    features = stage(
        build_monthly_features(cash_flow, [1]).select(
            "business_id", "month_key", "size", *FEATURES, next_critical
        )
    )
    is_train = col("month_key") <= train_through
    log_odds = _fit_risk_model(features.filter(is_train & isnotnull("next_critical")))
    risk = (1 / (1 + exp(-log_odds))).alias("risk")
    return features.filter(~is_train).select(
        "business_id", "month_key", risk, "next_critical"
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    num_positive, num_negative = train_df.agg(
        count_if("next_critical"), count_if(~col("next_critical"))
    ).first()
    if not (num_positive and num_negative):
        return lit(math.log((num_positive + 1) / (num_negative + 1)))
    regression = LogisticRegression(
        regParam=_PRIOR_EXAMPLES / (num_positive + num_negative)
    )
    return fit_linear_scorer(regression, train_df, col("next_critical").cast("double"))
