"""Daily and per-category cash analytics built on the transaction fact table.

Transactions are first aggregated to one row per business and day or month, so the date range bounds the size of every
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
    unix_date,
    when,
    year,
)

from tillbook.functions.dates import month_key
from tillbook.functions.money import MONEY_TYPE, percent, total_or_zero, zero_if_null
from tillbook.functions.text import lookup_value
from tillbook.gold.monthly import MONTH_KEYS, month_window
from tillbook.operators.dedup import posting_order
from tillbook.rules import (
    CARD_ACCOUNT,
    COGS,
    DEFAULT_RULES,
    INTERNAL_TRANSFER,
    MAIN_ACCOUNT,
    OPERATING_EXPENSE,
    SALES_REVENUE,
    WAGE_ACCOUNT,
    Rules,
)

_BALANCE_ACCOUNTS = {
    "main_balance": MAIN_ACCOUNT,
    "secondary_balance": WAGE_ACCOUNT,
    "card_balance": CARD_ACCOUNT,
}


def _daily_closing_balances(transactions: DataFrame) -> DataFrame:
    """Return each account's closing balance per business and posting date, or null if it had no posting that day."""
    sort_key = struct(posting_order(transactions))
    closing_balances = [
        max_by("balance", when(col("account_key") == account.key, sort_key)).alias(name)
        for name, account in _BALANCE_ACCOUNTS.items()
    ]
    return (
        transactions.dropna(subset=["date", "balance"])
        .groupBy("business_id", "date")
        .agg(*closing_balances)
    )


def daily_cash_position(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the three closing balances and net cash for every calendar day from a business's first to last posting."""
    # Forward-fill balances until the day before the next posting date.
    date_window = Window.partitionBy("business_id").orderBy("date")
    last_day = coalesce(date_sub(lead("date").over(date_window), 1), "date")
    intervals = _daily_closing_balances(transactions).select(
        "business_id",
        greatest("date", lit(rules.calendar_start)).alias("first_day"),
        least(last_day, lit(rules.calendar_end)).alias("last_day"),
        *[
            last(name, ignorenulls=True).over(date_window).alias(name)
            for name in _BALANCE_ACCOUNTS
        ],
    )
    main_balance, secondary_balance, card_balance = map(zero_if_null, _BALANCE_ACCOUNTS)
    return intervals.filter(col("first_day") <= col("last_day")).select(
        "business_id",
        explode(sequence("first_day", "last_day")).alias("date"),
        *_BALANCE_ACCOUNTS,
        (main_balance + secondary_balance - card_balance)
        .cast(MONEY_TYPE)
        .alias("net_cash"),
    )


def overdraft_spells(positions: DataFrame) -> DataFrame:
    """Return periods of consecutive days in `daily_cash_position` with a negative main account balance."""
    date_window = Window.partitionBy("business_id").orderBy("date")
    with_last_day_flag = positions.withColumn(
        "is_last_day", lead("date").over(date_window).isNull()
    )
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the period.
    overdrawn_days = with_last_day_flag.filter(col("main_balance") < 0).withColumn(
        "spell", unix_date("date") - row_number().over(date_window)
    )
    return (
        overdrawn_days.groupBy("business_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.min("main_balance").alias("lowest_balance"),
            min_by("date", struct("main_balance", "date")).alias("lowest_date"),
            bool_or("is_last_day").alias("is_open"),
        )
        .drop("spell")
    )


def payroll_cover(payroll: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each pay date's wages with the previous day's combined closing balance of both bank accounts.

    A month with a healthy closing balance can still include a payroll that relied on an overdraft or same-day revenue.
    Balances are forward-filled between postings, so the cash metrics are null only until a prior posting exists.
    """
    payroll_by_date = payroll.dropna(subset=["pay_date"]).groupBy(
        "business_id", col("pay_date").alias("date")
    )
    payroll_totals = payroll_by_date.agg(
        count("*").alias("payments"), total_or_zero("amount").alias("wages")
    )
    # Sort payroll rows before postings on the same date to exclude same-day balances.
    as_of_window = Window.partitionBy("business_id").orderBy("date", isnull("payments"))
    main_balance, secondary_balance = (
        last(name, ignorenulls=True).over(as_of_window)
        for name in ("main_balance", "secondary_balance")
    )
    cash, wages = col("cash_before"), col("wages")
    shortfall = when(
        cash.isNotNull(), greatest(wages - greatest(cash, lit(0)), lit(0))
    ).cast(MONEY_TYPE)
    return (
        payroll_totals.unionByName(
            _daily_closing_balances(transactions), allowMissingColumns=True
        )
        .withColumn(
            "cash_before",
            coalesce(
                main_balance + secondary_balance, main_balance, secondary_balance
            ).cast(MONEY_TYPE),
        )
        .filter(isnotnull("payments"))
        .select(
            "business_id",
            col("date").alias("pay_date"),
            "payments",
            "wages",
            "cash_before",
        )
        .withColumns({"cover_pct": percent(cash, wages), "shortfall": shortfall})
    )


def balance_bridge(transactions: DataFrame) -> DataFrame:
    """Break down the main account's balance change between successive months with data by flow type.

    Net cash flow excludes taxes, owner's draws and other categories, so a business can look healthy while its balance
    declines. These are reported as `other_flows`. Any residual is `unexplained` and suggests missing transactions.
    """
    flow_categories = {
        "takings": [SALES_REVENUE],
        "direct_costs": [COGS, OPERATING_EXPENSE],
        "transfers": [INTERNAL_TRANSFER],
    }
    flow_columns = [*flow_categories, "other_flows"]
    flow_type = lookup_value(
        col("category_name"),
        {
            category: flow
            for flow in flow_categories
            for category in flow_categories[flow]
        },
        "other_flows",
    )
    monthly_flows = (
        transactions.filter(
            (col("account_key") == MAIN_ACCOUNT.key) & isnotnull("date")
        )
        .groupBy("business_id", month_key("date").alias("month_key"))
        .agg(
            *[
                total_or_zero("signed_amount", flow_type == name).alias(name)
                for name in flow_columns
            ],
            max_by("balance", struct("date", posting_order(transactions))).alias(
                "closing_balance"
            ),
        )
    )
    opening_balance = lag("closing_balance").over(month_window())
    unexplained = (
        (col("closing_balance") - opening_balance - expr(" + ".join(flow_columns)))
        .cast(MONEY_TYPE)
        .alias("unexplained")
    )
    return monthly_flows.select(
        *MONTH_KEYS,
        opening_balance.alias("opening_balance"),
        *flow_columns,
        "closing_balance",
        unexplained,
    )


def category_statement(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate inflows and outflows per business and year at the category, category type and total levels."""
    signed_amount = col("signed_amount")
    category_totals = (
        transactions.filter(col("date").isNotNull())
        .groupBy("business_id", year("date").alias("calendar_year"), "category_key")
        .agg(
            total_or_zero(signed_amount, signed_amount > 0).alias("inflow"),
            total_or_zero(-signed_amount, signed_amount < 0).alias("outflow"),
            count("*").alias("lines"),
        )
    )
    # Derive subtotals from the category totals. A rollup over transactions would replicate every row for each level.
    category_type = lookup_value(
        col("category_key"),
        {category.key: category.type for category in rules.categories},
    )
    category_name = lookup_value(
        col("category_key"),
        {category.key: category.name for category in rules.categories},
    )
    null_string = lit(None).cast("string")
    levels = stack(
        lit(3),
        lit("category"),
        category_type,
        category_name,
        lit("type"),
        category_type,
        null_string,
        lit("total"),
        null_string,
        null_string,
    )
    return (
        category_totals.select(
            "*", levels.alias("level", "category_type", "category_name")
        )
        .groupBy(
            "business_id", "calendar_year", "level", "category_type", "category_name"
        )
        .agg(
            total_or_zero("inflow").alias("inflow"),
            total_or_zero("outflow").alias("outflow"),
            total_or_zero(col("inflow") - col("outflow")).alias("net_flow"),
            F.sum("lines").alias("num_transactions"),
        )
    )
