"""Clean raw feeds: parse dates, deduplicate records and derive the columns needed for cash flow aggregations.

Invalid values become null and never cause a row to be dropped. Columns not in the feed's schema pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, expr, lit, substring

from tillbook.functions.dates import parse_date, standard_time
from tillbook.functions.money import MONEY_TYPE
from tillbook.functions.text import quoted
from tillbook.operators.dedup import first_per_key, nulls_last
from tillbook.operators.sieve import find_duplicate_keys
from tillbook.rules import DEBIT, DEFAULT_RULES, Rules
from tillbook.sources.feeds import MAIN, PAYROLL, SALES, SECONDARY, Feed
from tillbook.storage.scratch import Stage


def clean(
    raw_df: DataFrame,
    feed: Feed,
    rules: Rules = DEFAULT_RULES,
    stage: Stage | None = None,
) -> DataFrame:
    """Clean any of the five feeds. Derived columns are added last to keep them out of the shuffle.

    If `stage` is provided, a large feed is scanned eagerly for duplicate keys, and only rows with those keys are
    shuffled. `raw_df` is then read multiple times and must return the same rows each time.
    """
    return add_derived_columns(_deduplicate(raw_df, feed, rules, stage), feed)


def cleaned_dates(
    raw_df: DataFrame,
    feed: Feed,
    rules: Rules = DEFAULT_RULES,
    stage: Stage | None = None,
) -> DataFrame:
    """Return only the date column of `clean`. Later columns cannot affect which date is kept, so they are pruned."""
    sort_columns = raw_df.columns[: raw_df.columns.index(feed.date_column) + 1]
    pruned_df = raw_df.select(
        *map(quoted, dict.fromkeys([*sort_columns, *record_key(feed, rules)]))
    )
    return _deduplicate(pruned_df, feed, rules, stage).select(feed.date_column)


def _deduplicate(
    raw_df: DataFrame, feed: Feed, rules: Rules, stage: Stage | None
) -> DataFrame:
    parsed_df = parse_dates(raw_df, feed, rules)
    key_columns = record_key(feed, rules)
    duplicate_keys = (
        find_duplicate_keys(parsed_df, key_columns, stage) if stage else None
    )
    return first_per_key(
        parsed_df, key_columns, nulls_last(dedup_order(raw_df, feed)), duplicate_keys
    )


def record_key(feed: Feed, rules: Rules) -> tuple[str, ...]:
    """Return the columns that form the feed's deduplication key."""
    return (*feed.key, *rules.payments_differ_by) if feed is PAYROLL else feed.key


def dedup_order(raw_df: DataFrame, feed: Feed) -> list[Column | str]:
    """Return the deduplication tiebreakers: all non-key columns in schema order. The lowest-sorting row is kept."""
    return [
        F.col(quoted(name)).cast("string") if "map<" in data_type else quoted(name)
        for name, data_type in raw_df.dtypes
        if name not in feed.key
    ]


def parse_dates(
    raw_df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the feed's date column to a date, or to null if no configured format matches."""
    col = F.col(feed.date_column)
    is_string = dict(raw_df.dtypes)[feed.date_column] == "string"
    return raw_df.withColumn(
        feed.date_column,
        parse_date(col, rules.date_formats) if is_string else col.cast("date"),
    )


def add_derived_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's derived columns. The date column must already be parsed."""
    date_parts_df = add_date_parts(df, feed)
    if feed is SALES:
        return _add_time_and_revenue(date_parts_df)
    if feed is PAYROLL:
        # Reserved for a future data quality rule, so that adding one does not change the schema for consumers.
        return date_parts_df.withColumn("silver_dq_flag", lit(None).cast("string"))
    return sign_amounts(date_parts_df)


def add_date_parts(df: DataFrame, feed: Feed) -> DataFrame:
    """Add `year`, `month` and `day` columns, in reverse order for the checking account feeds."""
    parts = (
        ("day", "month", "year")
        if feed in (MAIN, SECONDARY)
        else ("year", "month", "day")
    )
    return df.withColumns({part: expr(f"{part}({feed.date_column})") for part in parts})


def sign_amounts(df: DataFrame) -> DataFrame:
    """Add `signed_amount`: `amount` negated for debits and unchanged for any other type, including null."""
    return df.withColumn(
        "signed_amount", expr(f"if(type = '{DEBIT}', -amount, amount)")
    )


def _add_time_and_revenue(sales_df: DataFrame) -> DataFrame:
    raw_time = F.col("transaction_time")
    is_string = dict(sales_df.dtypes)["transaction_time"] == "string"
    time_full = (
        standard_time(raw_time) if is_string else date_format(raw_time, "HH:mm:ss")
    )
    return sales_df.withColumns(
        {
            "hour": substring(time_full, 1, 2).cast("int"),
            "revenue": (F.col("transaction_qty") * F.col("unit_price")).try_cast(
                MONEY_TYPE
            ),
            "time_full": time_full,
        }
    )
