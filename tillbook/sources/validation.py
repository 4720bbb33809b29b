"""Validate uploaded statements against their feed's schema, and infer file schemas to diagnose schema drift."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from tillbook.functions.dates import parse_date, standard_time
from tillbook.functions.money import MONEY_TYPE
from tillbook.functions.text import (
    INTEGER_PATTERN,
    has_broken_quotes,
    lookup_value,
    matches,
    cast_field,
)
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.feeds import FEEDS, Feed
from tillbook.sources.statements import (
    field_at,
    places_of,
    record_count,
    records,
    split_statements,
)

# Listed in priority order: a rejected record is counted under the first reason that applies.
REJECTION_REASONS = ("bad_shape", "bad_number", "missing_id", "bad_date")

_NUMBER_TYPES = ("bigint", "int", MONEY_TYPE)

# One bit flag per candidate type for schema inference, ordered from narrowest to widest.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}


def _split_known_uploads(uploads_df: DataFrame) -> DataFrame:
    known_uploads_df = uploads_df.filter(
        col("feed").isin([feed.name for feed in FEEDS])
    )
    return split_statements(
        known_uploads_df.select("file_id", "business_id", "feed", "content")
    )


def _checked_columns(feed: Feed) -> dict[str, list[str]]:
    """Return the date and numeric columns to validate, grouped by type. The ID is the first bigint column."""
    numeric_columns = {
        dtype: [name for name in feed.columns if feed.columns[name] == dtype]
        for dtype in _NUMBER_TYPES
    }
    return {"date": [feed.date_column], **numeric_columns}


def find_rejected_records(
    uploads_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the invalid records of all five feeds, each with its raw text and one of `REJECTION_REASONS`."""
    by_feed = {feed.name: _checked_columns(feed) for feed in FEEDS}
    by_type = {
        dtype: {feed: columns[dtype] for feed, columns in by_feed.items()}
        for dtype in ("date", *_NUMBER_TYPES)
    }
    positions = struct(
        *[
            places_of(lookup_value(col("feed"), by_type[dtype])).alias(dtype)
            for dtype in by_type
        ]
    )

    def get_field(dtype: str, index: int = 0) -> Column:
        return field_at(get(col("places")[dtype], index))

    cast_failures = [
        get_field(dtype, index).isNotNull()
        & cast_field(get_field(dtype, index), dtype).isNull()
        for dtype in _NUMBER_TYPES
        for index in range(max(map(len, by_type[dtype].values())))
    ]
    rejection_conditions = {
        "bad_shape": (size("fields") != col("width")) | has_broken_quotes(col("line")),
        "bad_number": reduce(operator.or_, cast_failures),
        "missing_id": get_field("bigint").isNull(),
        "bad_date": parse_date(get_field("date"), rules.date_formats).isNull(),
    }
    statements_df = _split_known_uploads(uploads_df).withColumns(
        {"places": positions, "width": size("header")}
    )
    # Use explode to drop valid records. A filter would be pushed down and re-split each line for every check.
    reason = explode(
        coalesce(
            *[
                when(rejection_conditions[name], lit([name]))
                for name in REJECTION_REASONS
            ]
        )
    )
    return records(statements_df.drop("header")).select(
        "file_id",
        "business_id",
        "feed",
        "line_number",
        col("line").alias("text"),
        reason.alias("reason"),
    )


def build_validation_report(uploads_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return per-file counts of missing and extra columns, total and accepted records, and rejections by reason."""
    expected_columns = lookup_value(
        col("feed"), {feed.name: list(feed.columns) for feed in FEEDS}
    )
    statements_df = _split_known_uploads(uploads_df).select(
        "file_id",
        "business_id",
        "feed",
        size(array_except(expected_columns, "header")).alias("missing_columns"),
        size(
            F.filter("header", lambda name: ~array_contains(expected_columns, name))
        ).alias("extra_columns"),
        record_count().alias("records"),
    )
    counts_df = rejected_df.groupBy("file_id").agg(
        *[count_if(col("reason") == name).alias(name) for name in REJECTION_REASONS]
    )
    report_df = statements_df.join(counts_df, "file_id", "left").fillna(
        0, REJECTION_REASONS
    )
    return report_df.withColumn(
        "accepted", expr(" - ".join(["records", *REJECTION_REASONS]))
    )


def _compatible_type_mask(value: Column) -> Column:
    bits = _TYPE_BITS
    integer_mask = (
        when(
            value.try_cast("int").isNotNull(),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(value.try_cast("bigint").isNotNull(), bits["bigint"] | bits["double"])
        .otherwise(bits["double"])
    )
    return (
        when(~F.ascii(value).between(ord("-"), ord("9")), 0)
        .when(matches(value, INTEGER_PATTERN), integer_mask)
        .when(matches(value, INTEGER_PATTERN + r"\.[0-9]+"), bits["double"])
        .when(parse_date(value, ["yyyy-MM-dd"]).isNotNull(), bits["date"])
        .when(standard_time(value) == value, bits["timestamp"])
        .otherwise(0)
    )


def infer_schemas(uploads_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file, falling back to `string`."""
    statements_df = split_statements(uploads_df.select("file_id", "feed", "content"))
    column_stats_df = (
        records(statements_df.select("file_id", "lines"))
        .select("file_id", posexplode_outer("fields").alias("offset", "value"))
        .filter(col("value") != "")
        .groupBy("file_id", "offset")
        .agg(
            bit_and(_compatible_type_mask(col("value"))).alias("fitting"),
            count("*").alias("value_count"),
        )
    )
    candidate_types = [
        when(col("fitting").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    columns_df = statements_df.select(
        "file_id", "feed", posexplode("header").alias("offset", "column_name")
    )
    return columns_df.join(column_stats_df, ["file_id", "offset"], "left").select(
        "file_id",
        "feed",
        (col("offset") + 1).alias("position"),
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )
