"""The latest balance of every account, from three ledger streams that arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.frames import union_by_name
from tillbook.rules import CARD_ACCOUNT, DEFAULT_RULES, Rules
from tillbook.silver.cleaning import parse_dates
from tillbook.sources.feeds import ACCOUNTS
from tillbook.storage.changes import replace_groups
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.landing import LandingZone

BALANCE_COLUMNS = (
    "business_id",
    "account_name",
    "as_of_date",
    "transaction_id",
    "balance",
    "is_overdrawn",
)
BUSINESS_BUCKETS = 64

_ACCOUNT_KEY = ["business_id", "account_name"]


def start_account_balances(
    warehouse: Warehouse, landing: LandingZone, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that maintains `account_balances`.

    The state holds the latest ledger entry per account, by date, transaction id and arrival time. A late entry for an
    earlier day therefore never reverts a balance, while a resend of the latest entry corrects it. The table has
    `BUSINESS_BUCKETS` partitions, and each micro-batch rewrites only those in which a balance changed.
    """
    rules = warehouse.rules.adopt(rules)
    order_columns = ["date", "transaction_id", "received_at", "balance"]
    ledger_df = union_by_name(
        parse_dates(
            landing.read(warehouse.spark, feed.name, feed.schema), feed, rules
        ).select("business_id", lit(account.name).alias("account_name"), *order_columns)
        for feed, account in ACCOUNTS.items()
    )
    latest_df = (
        ledger_df.dropna()
        .groupBy(*_ACCOUNT_KEY)
        .agg(F.max(struct(*order_columns)).alias("line"))
    )
    balances_df = latest_df.select(
        *_ACCOUNT_KEY,
        col("line.date").alias("as_of_date"),
        "line.transaction_id",
        "line.balance",
        ((col("account_name") != CARD_ACCOUNT.name) & (col("line.balance") < 0)).alias(
            "is_overdrawn"
        ),
    )
    return landing.start(
        balances_df,
        warehouse,
        "account_balances",
        lambda batch_df, _: _upsert(warehouse, batch_df),
    )


def _upsert(warehouse: Warehouse, updates_df: DataFrame) -> None:
    with temporary_stages(warehouse.spark) as stage:
        updates_df = stage(
            updates_df.withColumn(
                "business_bucket", pmod("business_id", BUSINESS_BUCKETS).cast("int")
            )
        )
        account_keys_df = updates_df.select(*_ACCOUNT_KEY, "business_bucket")
        replace_groups(
            warehouse.gold("account_balances"),
            updates_df,
            account_keys_df,
            _ACCOUNT_KEY,
        )
