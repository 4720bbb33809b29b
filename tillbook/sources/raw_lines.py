"""Lossless, untyped representation of uploaded files, from which they can be reprocessed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from tillbook.functions.money import MONEY_TYPE
from tillbook.functions.text import has_broken_quotes, cast_field
from tillbook.sources.feeds import FEEDS, SALES, METADATA_COLUMNS, Feed
from tillbook.sources.statements import field_at, places_of, records, split_statements

_EXACT_MONEY_TYPE = "decimal(22,6)"
_NUMERIC_COLUMN_TYPES = {
    name: _EXACT_MONEY_TYPE if data_type == MONEY_TYPE else data_type
    for feed in FEEDS
    for name, data_type in feed.columns.items()
    if data_type != "string"
}


def parse_raw_lines(uploads_df: DataFrame) -> DataFrame:
    """Split uploads of the five feeds into one row per record, with the file's `header` and all `fields` as text.

    Lines with malformed quoting are also preserved verbatim in `as_written`. `unreadable` lists the numeric columns
    that failed to parse, `exact_money` keeps up to six decimal places, and `line_money` is rounded only after
    multiplying by the quantity.
    """
    known_uploads_df = uploads_df.filter(
        col("feed").isin([feed.name for feed in FEEDS])
    )
    statements_df = split_statements(
        known_uploads_df.select("file_id", *METADATA_COLUMNS, "feed", "content")
    )
    lines_df = records(
        statements_df.withColumn("places", places_of(lit(list(_NUMERIC_COLUMN_TYPES))))
    )
    fields_df = lines_df.withColumns(
        {
            name: field_at(col("places")[i])
            for i, name in enumerate(_NUMERIC_COLUMN_TYPES)
        }
    )

    def parse_number(name: str) -> Column:
        return cast_field(col(name), _NUMERIC_COLUMN_TYPES[name])

    def flag_unreadable(name: str) -> Column:
        is_declared = col("feed").isin(
            [feed.name for feed in FEEDS if name in feed.columns]
        )
        return when(is_declared & isnotnull(name) & parse_number(name).isNull(), name)

    def select_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
        return coalesce(
            *[when(col("feed") == feed.name, build_expr(feed)) for feed in FEEDS]
        )

    amount = select_by_feed(lambda feed: parse_number(feed.money_column))
    quantity = when(
        col("feed") == SALES.name, parse_number("transaction_qty")
    ).otherwise(1)
    return fields_df.select(
        "file_id",
        col("line_number").cast("bigint"),
        *[*METADATA_COLUMNS, "feed", "header", "fields"],
        when(has_broken_quotes(col("line")), col("line")).alias("as_written"),
        select_by_feed(lambda feed: col(feed.id_column)).alias("id_text"),
        select_by_feed(lambda feed: col(feed.money_column)).alias("money_text"),
        array_except(
            array(*map(flag_unreadable, _NUMERIC_COLUMN_TYPES)),
            array(lit(None).cast("string")),
        ).alias("unreadable"),
        amount.alias("exact_money"),
        (quantity * amount).try_cast(MONEY_TYPE).alias("line_money"),
    )


def count_unreadable_by_column(lines_df: DataFrame) -> DataFrame:
    """Count unparseable numeric values by feed and column."""
    names_df = lines_df.select("feed", explode("unreadable").alias("column_name"))
    return names_df.groupBy("feed", "column_name").agg(
        count("*").alias("unreadable_values")
    )
