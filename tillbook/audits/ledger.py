"""Row-level audits of the transaction fact table. Data may be heavily skewed, so no business is processed as one group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillbook.functions.money import MONEY_TYPE
from tillbook.operators.dedup import posting_order
from tillbook.operators.ordered import with_previous_row, with_running_sum
from tillbook.rules import CARD_ACCOUNT


def balance_breaks(transactions: DataFrame) -> DataFrame:
    """Find ledger lines whose balance does not reconcile with the previous line, indicating a missing or altered line."""
    account_keys = ["business_id", "account_key"]
    sort_key = posting_order(transactions).alias("posted")
    valid_transactions = transactions.dropna(subset=["date", "transaction_id"])
    lines = valid_transactions.select(
        *account_keys, "date", sort_key, "transaction_id", "signed_amount", "balance"
    )
    # A card balance is the amount owed, so outflows increase it.
    sign = when(col("account_key") == CARD_ACCOUNT.key, -1).otherwise(1)
    expected_balance = col("previous.balance") + sign * col("signed_amount")
    return (
        with_previous_row(
            lines, account_keys, ["date", "posted"], ["transaction_id", "balance"]
        )
        .filter(col("balance") != expected_balance)
        .select(
            *account_keys,
            "transaction_id",
            "date",
            col("previous.transaction_id").alias("previous_transaction_id"),
            "balance",
            expected_balance.cast(MONEY_TYPE).alias("expected_balance"),
            (col("balance") - expected_balance).cast(MONEY_TYPE).alias("unexplained"),
        )
    )


def audit_sample(transactions: DataFrame, num_points: int = 50) -> DataFrame:
    """Draw a deterministic, systematic monetary-unit sample of each business's ledger lines.

    `num_points` sampling points are spaced evenly over the cumulative absolute amount. A line is selected if its
    interval contains a point, so larger amounts are more likely to be selected and large enough amounts always are.
    """
    if num_points < 1:
        raise ValueError("a sample needs at least one point")
    order_columns = ["account_key", "transaction_id"]
    lines = transactions.filter(col("amount") != 0).select(
        "business_id", *order_columns, "date", "amount", F.abs("amount").alias("width")
    )

    def count_points_up_to(position_expr: str) -> Column:
        return expr(
            f"({2 * num_points} * CAST({position_expr} AS {MONEY_TYPE}) + overall) div (2 * overall)"
        )

    hits = (count_points_up_to("running") - count_points_up_to("running - width")).cast(
        "int"
    )
    return (
        with_running_sum(lines, ["business_id"], order_columns, "width")
        .withColumns(
            {"hits": hits, "population_total": col("overall").cast(MONEY_TYPE)}
        )
        .filter(col("hits") > 0)
        .drop("width", "running", "overall")
    )
