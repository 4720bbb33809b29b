"""Reconciliation of point-of-sale (POS) revenue and the payroll register with bank transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillbook.functions.dates import month_key
from tillbook.functions.money import MONEY_TYPE, percent, total_or_zero
from tillbook.gold.monthly import MONTH_KEYS, month_window
from tillbook.rules import DEBIT, MAIN_ACCOUNT, SALES_REVENUE, WAGE_ACCOUNT, WAGES


def reconcile_deposits(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile POS revenue with bank deposits by business and month.

    Revenue deposited just after month end cancels out in `running_difference`, while missing deposits persist.
    """
    main_transactions = transactions.filter(col("account_key") == MAIN_ACCOUNT.key)
    deposit_amount = when(col("category_name") == SALES_REVENUE, col("amount"))
    deposits = main_transactions.select(
        "business_id",
        month_key("date").alias("month_key"),
        deposit_amount.alias("deposited"),
    )
    combined = sales.select(*MONTH_KEYS, "revenue").unionByName(
        deposits, allowMissingColumns=True
    )
    difference = (col("bank_revenue") - col("pos_revenue")).cast(MONEY_TYPE)
    return (
        combined.filter(col("month_key").isNotNull())
        .groupBy(*MONTH_KEYS)
        .agg(
            total_or_zero("revenue").alias("pos_revenue"),
            total_or_zero("deposited").alias("bank_revenue"),
        )
        .withColumns(
            {
                "difference": difference,
                "difference_pct": percent(difference, col("pos_revenue")),
                "running_difference": F.sum(difference)
                .over(month_window())
                .cast(MONEY_TYPE),
            }
        )
    )


def reconcile_payroll(payroll: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile the cleaned payroll register with bank wage payments by business, account and month."""
    register_entries = payroll.select(
        "business_id",
        col("account").alias("account_name"),
        month_key("pay_date").alias("month_key"),
        "amount",
        lit(False).alias("at_bank"),
    )
    is_checking = col("account_key").isin(MAIN_ACCOUNT.key, WAGE_ACCOUNT.key)
    wage_debits = transactions.filter(
        is_checking & (col("category_name") == WAGES) & (col("type") == DEBIT)
    )
    bank_entries = wage_debits.select(
        "business_id",
        "account_name",
        month_key("date").alias("month_key"),
        "amount",
        lit(True).alias("at_bank"),
    )

    is_bank_entry = col("at_bank")
    difference = (col("bank_total") - col("register_total")).cast(MONEY_TYPE)
    status = (
        when(col("register_rows") == 0, "BANK_ONLY")
        .when(col("bank_rows") == 0, "REGISTER_ONLY")
        .when(difference == 0, "MATCHED")
        .otherwise("DIFFERENT")
    )
    return (
        register_entries.unionByName(bank_entries)
        .filter(col("month_key").isNotNull())
        .groupBy("business_id", "account_name", "month_key")
        .agg(
            count_if(~is_bank_entry).alias("register_rows"),
            total_or_zero("amount", ~is_bank_entry).alias("register_total"),
            count_if(is_bank_entry).alias("bank_rows"),
            total_or_zero("amount", is_bank_entry).alias("bank_total"),
        )
        .withColumns({"difference": difference, "status": status})
    )
