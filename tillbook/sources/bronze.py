"""Unified schema for a feed's bronze table, which stores both direct feed rows and uploaded records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, isnotnull, json_object_keys, lit

from tillbook.sources.feeds import UNREADABLE, Feed
from tillbook.sources.statements import read_statements
from tillbook.storage.table import Table

ORIGIN = "row_origin"
FROM_FEED = "feed"
FROM_UPLOAD = "upload"

# Lineage metadata stored with each bronze row. Uploaded records also carry their file ID and undeclared fields.
LINEAGE_COLUMNS = {
    UNREADABLE: "string",
    "file_id": "bigint",
    "extra_columns": "map<string,string>",
    ORIGIN: "string",
}


def from_feed(raw_df: DataFrame) -> DataFrame:
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in LINEAGE_COLUMNS.items()
        if name not in raw_df.columns
    }
    return raw_df.withColumns(missing | {ORIGIN: lit(FROM_FEED)})


def from_uploads(uploads_df: DataFrame, feed: Feed, table: Table) -> DataFrame:
    """Parse the feed's uploaded records, using the table's column types (such as string IDs) if it exists."""
    dtypes = dict(table.read().dtypes) if table.exists() else None
    return align_to_schema(
        read_statements(uploads_df, feed, dtypes).withColumn(ORIGIN, lit(FROM_UPLOAD)),
        table,
    )


def align_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Add any table columns missing from `df`, filled with nulls."""
    return (
        df.unionByName(table.read().filter(lit(False)), allowMissingColumns=True)
        if table.exists()
        else df
    )


def feed_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the rows loaded directly from the feed, without lineage columns."""
    return bronze_df.filter(col(ORIGIN) == FROM_FEED).drop(*LINEAGE_COLUMNS)


def uploaded_rows(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.filter(col(ORIGIN) == FROM_UPLOAD)


def unreadable_values(df: DataFrame) -> DataFrame:
    """Count the unparseable values, which bronze stores only as text, per `column_name`."""
    names_df = df.filter(isnotnull(UNREADABLE)).select(
        explode(json_object_keys(UNREADABLE)).alias("column_name")
    )
    return names_df.groupBy("column_name").agg(count("*").alias("unreadable_values"))
