"""Detection of duplicate, recurring and outlier card charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    min_by,
)

from tillbook.functions.money import MONEY_TYPE, total
from tillbook.gold.facts import vendor_category
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import (
    cumulative_counts,
    lower_medians,
    with_previous_row,
)
from tillbook.rules import DEBIT, DEFAULT_RULES, INTERNAL_TRANSFER, Rules
from tillbook.storage.scratch import stage

_PAYEE_KEYS = ["business_id", "vendor"]
_MONTHLY_GAP_DAYS = (26, 35)


def filter_charges(card: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return debits from the cleaned card feed, excluding incomplete rows and card repayments recorded as debits."""
    is_charge = (col("type") == DEBIT) & (
        vendor_category(col("vendor"), rules) != INTERNAL_TRANSFER
    )
    return (
        card.filter(is_charge)
        .select("business_id", "transaction_id", "date", "vendor", "amount")
        .dropna()
    )


def find_duplicate_charges(charges: DataFrame, max_days: int = 3) -> DataFrame:
    """Find charges that repeat an earlier charge's vendor and amount under a different ID within `max_days`."""
    with_previous = with_previous_row(
        charges,
        [*_PAYEE_KEYS, "amount"],
        ["date", "transaction_id"],
        ["transaction_id", "date"],
    )
    return with_previous.select(
        *charges.columns,
        col("previous.transaction_id").alias("previous_transaction_id"),
        datediff("date", "previous.date").alias("days_apart"),
    ).filter(col("days_apart") <= max_days)


def recurring_charges(
    charges: DataFrame, min_days: int = 4, min_monthly_share: float = 0.75
) -> DataFrame:
    """Find vendors that charge a business roughly monthly, with the next due date. Tolerates some irregular gaps."""
    daily_totals = charges.groupBy(*_PAYEE_KEYS, "date").agg(
        total("amount").alias("amount")
    )
    gap_days = datediff(
        "date", lag("date").over(Window.partitionBy(*_PAYEE_KEYS).orderBy("date"))
    )
    charge_days = col("charge_days")
    return (
        daily_totals.withColumn("gap", gap_days)
        .groupBy(*_PAYEE_KEYS)
        .agg(
            count("*").alias("charge_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by("amount", "date").alias("first_amount"),
            max_by("amount", "date").alias("last_amount"),
            total("amount").alias("total_spend"),
            add_months(F.max("date"), 1).alias("next_due"),
            count_if(col("gap").between(*_MONTHLY_GAP_DAYS)).alias("monthly_gaps"),
        )
        .filter(
            (charge_days >= min_days)
            & (col("monthly_gaps") >= min_monthly_share * (charge_days - 1))
        )
        .drop("monthly_gaps")
    )


def find_outlier_charges(
    charges: DataFrame,
    min_charges: int = 8,
    mad_threshold: int = 6,
    median_factor: int = 2,
) -> DataFrame:
    """Find charges far above the median for their business and vendor.

    An outlier exceeds both `median_factor` times the median and the median plus `mad_threshold` median absolute
    deviations (MAD). Both statistics are exact and are computed from counts per amount to avoid collecting each group.
    """
    charges = stage(charges)
    frequent_payees = lower_medians(
        cumulative_counts(charges, _PAYEE_KEYS, "amount")
    ).filter(col("overall") >= min_charges)
    medians = stage(
        frequent_payees.select(*_PAYEE_KEYS, col("amount").alias("median_amount"))
    )
    with_median = join_dimension(charges, medians, _PAYEE_KEYS).dropna()

    amount = col("amount")
    median = col("median_amount")
    deviations = with_median.withColumn(
        "typical_deviation", F.abs(amount - median).cast(MONEY_TYPE)
    )
    mads = lower_medians(
        cumulative_counts(deviations, _PAYEE_KEYS, "typical_deviation")
    )
    candidates = join_dimension(
        with_median.filter(amount > median_factor * median),
        stage(mads.select(*_PAYEE_KEYS, "typical_deviation")),
        _PAYEE_KEYS,
    )
    return candidates.filter(
        amount > median + mad_threshold * col("typical_deviation")
    ).select(*charges.columns, "median_amount", "typical_deviation")
