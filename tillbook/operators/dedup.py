"""Deterministic deduplication, independent of input row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    spark_partition_id,
    struct,
)

from tillbook.operators.frames import union_by_name
from tillbook.operators.sieve import DuplicateKeys


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    duplicate_keys: DuplicateKeys | None = None,
) -> DataFrame:
    """Keep the first row per key in the given sort order. Null keys are treated as equal.

    Spark also applies the one-row limit before the shuffle, so each input partition contributes at most one row per
    key, regardless of skew. If `duplicate_keys` is given, only the rows matching that filter are shuffled and sorted.
    """
    if duplicate_keys:
        # This always-true filter blocks pushdown of later predicates, which would compute the columns they test twice.
        unique_rows = duplicate_keys.others(df).filter(spark_partition_id() >= 0)
        return union_by_name(
            [
                *(
                    first_per_key(subset, key, order)
                    for subset in duplicate_keys.dealt(df)
                ),
                unique_rows,
            ]
        )
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def nulls_last(columns: Sequence[Column | str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def sort_key(columns: Sequence[Column | str]) -> Column:
    """Build a struct that sorts in the same order as `nulls_last(columns)`."""
    fields = []
    for index, column in enumerate(columns):
        value = col(column) if isinstance(column, str) else column
        fields += [
            value.isNull().alias(f"missing_{index}"),
            value.alias(f"value_{index}"),
        ]
    return struct(*fields)


def posting_order(df: DataFrame, column: str = "transaction_id") -> Column:
    """Return a sort key that orders IDs as issued. String IDs sort by length first, so `T9` precedes `T10`."""
    return (
        struct(length(column), column)
        if dict(df.dtypes)[column] == "string"
        else col(column)
    )
