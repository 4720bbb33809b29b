"""Checks for monthly feed coverage, late-arriving data and referential integrity of the star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tillbook.functions.dates import month_key
from tillbook.functions.money import (
    MONEY_TYPE,
    percent,
    total,
    total_or_zero,
    zero_if_null,
)
from tillbook.operators.frames import union_by_name
from tillbook.operators.joins import null_safe_join
from tillbook.rules import CREDIT, DEBIT, DEFAULT_RULES, Rules
from tillbook.silver.cleaning import parse_dates, record_key
from tillbook.sources.feeds import CARD, MAIN, PAYROLL, SALES, SECONDARY, Feed

_ROW_COUNT_COLUMNS = {
    MAIN: "main_rows",
    SECONDARY: "secondary_rows",
    CARD: "card_rows",
    SALES: "sales_rows",
    PAYROLL: "payroll_rows",
}


def feed_coverage_gaps(
    cleaned_feeds: Mapping[Feed, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find months in which at least one feed has no rows, between each business's first and last active month.

    The monthly summary skips months without main-account rows. `omitted_spend` is their card and payroll spend.
    """
    spend_by_feed = {
        CARD: when(col("type") == DEBIT, col("amount")),
        PAYROLL: col("amount"),
    }
    activity = union_by_name(
        df.select(
            "business_id",
            trunc(feed.date_column, "month").alias("active_month"),
            lit(feed.name).alias("feed"),
            spend_by_feed.get(feed, lit(None)).cast(MONEY_TYPE).alias("spend"),
        )
        for feed, df in cleaned_feeds.items()
    )
    row_counts = [
        count_if(col("feed") == feed.name).alias(name)
        for feed, name in _ROW_COUNT_COLUMNS.items()
    ]
    dated_activity = activity.filter(col("active_month").isNotNull())
    active_months = dated_activity.groupBy("business_id", "active_month").agg(
        *row_counts, total("spend").alias("spend")
    )

    # Fill gaps by expanding each active month into a range that ends just before the next active month.
    next_active_month = lead("active_month").over(
        Window.partitionBy("business_id").orderBy("active_month")
    )
    range_bounds = {
        "first": greatest("active_month", lit(rules.calendar_start.replace(day=1))),
        "last": least(
            coalesce(add_months(next_active_month, -1), "active_month"),
            lit(rules.calendar_end),
        ),
    }
    month_ranges = active_months.withColumns(range_bounds).filter(
        col("first") <= col("last")
    )
    is_active = col("month") == col("active_month")
    return (
        month_ranges.withColumn(
            "month", explode(sequence("first", "last", expr("INTERVAL 1 MONTH")))
        )
        .select(
            "business_id",
            month_key("month").alias("month_key"),
            *[
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in _ROW_COUNT_COLUMNS.values()
            ],
            zero_if_null(when(is_active & (col("main_rows") == 0), col("spend"))).alias(
                "omitted_spend"
            ),
        )
        .filter(least(*_ROW_COUNT_COLUMNS.values()) == 0)
    )


def with_first_arrival(
    cleaned: DataFrame, raw: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set `received_at` to each record's earliest arrival time, since deduplication may keep a later version."""
    key_columns = record_key(feed, rules)
    first_arrivals = (
        parse_dates(raw, feed, rules)
        .groupBy(*key_columns)
        .agg(F.min("received_at").alias("_first"))
    )
    joined = null_safe_join(cleaned, first_arrivals, key_columns, "left").withColumn(
        "received_at", least("received_at", "_first")
    )
    return joined.drop("_first")


def month_close_completeness(
    cleaned_feeds: Mapping[Feed, DataFrame], wait_days: Sequence[int] = (1, 3, 7, 30)
) -> DataFrame:
    """Measure the data still missing per feed and month at each of the `wait_days` cutoffs after month end.

    This shows how long to wait before reporting monthly figures to owners. Inflows and outflows both count as missing.
    Apply `with_first_arrival` to the feeds first, so that on-time records corrected later are not counted as late.
    """
    arrivals = union_by_name(
        df.filter(isnotnull(feed.date_column)).select(
            lit(feed.name).alias("table_name"),
            last_day(feed.date_column).alias("month_end"),
            col("received_at").cast("date").alias("arrival"),
            F.abs(feed.value_column).alias("money"),
        )
        for feed, df in cleaned_feeds.items()
    )
    is_missing = datediff("arrival", "month_end") > col("days_waited")
    return (
        arrivals.groupBy("table_name", "month_end", "arrival")
        .agg(count("*").alias("rows"), F.sum("money").alias("money"))
        .withColumn("days_waited", explode(lit(sorted(set(wait_days)))))
        .groupBy("table_name", month_key("month_end").alias("month_key"), "days_waited")
        .agg(
            F.sum("rows").alias("final_rows"),
            F.sum(when(is_missing, col("rows")).otherwise(0)).alias("missing_rows"),
            total_or_zero("money", is_missing).alias("missing_money"),
        )
        .withColumn(
            "complete_pct",
            percent(col("final_rows") - col("missing_rows"), col("final_rows")),
        )
    )


def star_integrity_audit(
    tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the count and total amount of fact rows with a missing or ambiguous dimension match.

    `tables` holds the three detail fact tables, `dim_product` and `dim_employee`, keyed by table name.
    """
    ledger = tables["fact_transactions"].withColumns(
        {"rows": lit(1), "money": col("amount")}
    )
    sales = _with_match_counts(
        tables["fact_sales"],
        tables["dim_product"],
        "product_key",
        "revenue",
        isnull("date_key"),
    )
    payroll = _with_match_counts(
        tables["fact_payroll"],
        tables["dim_employee"],
        "employee_key",
        "total_paid",
        lit(False),
    )
    ledger_checks = {
        "ledger_no_date_key": isnull("date_key"),
        "ledger_unknown_category": _is_null_or_not_in(
            "category_name", list(rules.category_keys)
        ),
        "ledger_odd_type": _is_null_or_not_in("type", [DEBIT, CREDIT]),
    }
    sale_checks = {
        "sale_no_date_key": col("off_calendar"),
        "sale_no_product": isnull("product_key"),
        "sale_ambiguous_product": col("matches") > 1,
    }
    pay_checks = {
        "pay_no_employee": isnull("employee_key"),
        "pay_ambiguous_employee": col("matches") > 1,
    }
    return union_by_name(
        map(
            _run_checks,
            [ledger, sales, payroll],
            [ledger_checks, sale_checks, pay_checks],
        )
    )


def _is_null_or_not_in(column: str, values: list[str]) -> Column:
    return isnull(column) | ~col(column).isin(values)


def _with_match_counts(
    fact: DataFrame,
    dimension: DataFrame,
    join_key: str,
    amount_column: str,
    is_off_calendar: Column,
) -> DataFrame:
    """Pre-aggregate a fact table by join key to avoid skew, and add each key's dimension row count as `matches`."""
    aggregated = fact.groupBy(join_key, is_off_calendar.alias("off_calendar")).agg(
        count("*").alias("rows"), F.sum(amount_column).alias("money")
    )
    return aggregated.join(
        dimension.groupBy(join_key).agg(count("*").alias("matches")), join_key, "left"
    )


def _run_checks(counted: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate all checks in a single pass and return one row per check. `counted` needs `rows` and `money` columns."""
    results = [
        struct(
            lit(name).alias("check_name"),
            coalesce(F.sum("rows"), lit(0)).alias("checked_rows"),
            coalesce(F.sum(when(is_failing, col("rows"))), lit(0)).alias(
                "failing_rows"
            ),
            total_or_zero("money", is_failing).alias("failing_money"),
        )
        for name, is_failing in checks.items()
    ]
    return counted.agg(array(*results).alias("results")).select(inline("results"))
