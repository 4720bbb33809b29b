"""Window functions for groups that are too large for one task.

A standard window sends a whole group to one task. These functions sort all rows globally by group and order, then
split them into consecutive blocks of at most `BLOCK_ROWS`. Blocks are processed independently, and only one or two
rows per block are combined across a group's blocks. `order` must uniquely identify a row within its group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillbook.storage.scratch import stage

BLOCK_ROWS = 2**16
_BLOCK_COLUMN = "_block"


def _with_monotonic_id(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add an ID that increases with `order`. IDs are consecutive within a partition, with gaps between partitions."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumn(name, monotonically_increasing_id())


def _with_block_id(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    return _with_monotonic_id(rows, order, _BLOCK_COLUMN).withColumn(
        _BLOCK_COLUMN, expr(f"{_BLOCK_COLUMN} div {BLOCK_ROWS}")
    )


def with_row_number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global, 1-based row number in ascending order, nulls first."""
    # Range partition boundaries are sampled, so materialise the rows before counting each partition.
    numbered = stage(
        _with_monotonic_id(rows, order, name).withColumn(
            "_partition", spark_partition_id()
        )
    )
    partition_stats = (
        numbered.groupBy("_partition").agg(F.min(name), count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition for partition, _, _ in partition_stats), default=0)
    )
    rows_before = 0
    for partition, first_id, row_count in sorted(partition_stats):
        offsets[partition] = rows_before + 1 - first_id
        rows_before += row_count
    return numbered.withColumn(name, col(name) + lit(offsets)[col("_partition")]).drop(
        "_partition"
    )


def with_previous_row(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row in the group, or null for the first row."""
    values = struct(*columns)
    block_window = Window.partitionBy(*group, _BLOCK_COLUMN).orderBy(*order)
    lagged = _with_block_id(rows, [*group, *order]).withColumns(
        {
            "previous": lag(values).over(block_window),
            "_is_last": lead(_BLOCK_COLUMN).over(block_window).isNull(),
        }
    )
    # A group's block boundary rows share one window partition, so each block's first row can look up its predecessor.
    is_interior = col("previous").isNotNull() & ~col("_is_last")
    boundary_window = Window.partitionBy(
        *group, when(is_interior, col(_BLOCK_COLUMN))
    ).orderBy(*order)
    filled = lagged.withColumn(
        "previous", coalesce("previous", lag(values).over(boundary_window))
    )
    return filled.drop(_BLOCK_COLUMN, "_is_last")


def with_running_sum(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add `running`, the group's cumulative sum of `value` through the current row, and `overall`, the group total.

    `value` must not be null.
    """
    return _with_running_aggregate(
        rows,
        group,
        order,
        value,
        F.sum,
        lambda block_sum, offset: block_sum + coalesce(offset, lit(0)),
    )


def with_running_max(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add `running`, the group's maximum `value` through the current row, and `overall`, the group maximum."""
    return _with_running_aggregate(rows, group, order, value, F.max, greatest)


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # A struct join key lets groups with null values match, and lets the window reuse the join's partitioning.
    blocks = stage(_with_block_id(rows, [*group, *order])).withColumn(
        "_group", struct(*group)
    )
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    group_window = Window.partitionBy("_group").orderBy(_BLOCK_COLUMN)
    block_aggs = blocks.groupBy("_group", _BLOCK_COLUMN).agg(
        aggregate(value).alias("_part")
    )
    prefix_aggs = block_aggs.withColumns(
        {
            "_before": aggregate("_part").over(group_window.rowsBetween(start, -1)),
            "overall": aggregate("_part").over(group_window.rowsBetween(start, end)),
        }
    )
    running_in_block = aggregate(value).over(
        Window.partitionBy("_group", _BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(start, 0)
    )
    running = combine(running_in_block, col("_before")).alias("running")
    return blocks.join(prefix_aggs, ["_group", _BLOCK_COLUMN]).select(
        *rows.columns, running, "overall"
    )


def cumulative_counts(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and value, with its `count`, cumulative `running` count and `overall` group count."""
    return with_running_sum(
        rows.groupBy(*group, value).count(), group, [value], "count"
    )


def lower_medians(counts: DataFrame) -> DataFrame:
    """Filter `cumulative_counts` output to each group's exact median, taking the lower one for even-sized groups."""
    median_rank = expr("(overall + 1) div 2")
    return counts.filter(
        median_rank.between(col("running") - col("count") + 1, col("running"))
    )
