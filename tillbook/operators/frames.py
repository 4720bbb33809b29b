"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from plan literals. Unlike `createDataFrame`, reading it needs no Python worker."""
    values = array(*[struct(*[lit(value) for value in row]) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
