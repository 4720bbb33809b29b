"""Null-safe joins and skew-tolerant dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.functions.text import quoted
from tillbook.storage.scratch import stage

BROADCAST_BYTES = 64 * 1024 * 1024
FEW_KEYS_BYTES = 8 * 1024 * 1024
ROWS_PER_SALT = 250_000
_MAX_HOT_KEYS = 10_000
_SALT_COLUMN = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the named key columns, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def size_in_bytes(rows: DataFrame) -> int:
    """Measure a flat table's in-memory size: 8 bytes per row and per value, plus all string and binary data."""
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, start=lit(8 * (len(rows.columns) + 1)).cast("bigint"))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure `rows` and return whether it is small enough to broadcast."""
    return size_in_bytes(rows) <= BROADCAST_BYTES


def keys_fit_broadcast(keys: DataFrame) -> bool:
    """Measure `keys` and return whether it is small enough to broadcast for each of a load's many joins."""
    return size_in_bytes(keys) <= min(FEW_KEYS_BYTES, BROADCAST_BYTES)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
    known_to_fit: bool = False,
) -> DataFrame:
    """Left-join a dimension that has one row per key and grows with the data.

    Measures the dimension and broadcasts it if it is small enough, otherwise salts the join. Either side may be read
    more than once, so both should be materialised or cheap to recompute. Set `known_to_fit` to skip the size check
    when a table at least as large has already passed `fits_broadcast`.
    """
    keys = list(keys)
    if known_to_fit or fits_broadcast(dimension):
        dimension = broadcast(dimension)
    else:
        facts, dimension = _salt_hot_keys(facts, dimension, keys)
        keys.append(_SALT_COLUMN)
    joined = (
        null_safe_join(facts, dimension, keys, "left")
        if match_nulls
        else facts.join(dimension, keys, "left")
    )
    return joined.drop(_SALT_COLUMN)


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key with one salt value per `ROWS_PER_SALT` fact rows, replicating its dimension row for each.

    Only the hashes of the `_MAX_HOT_KEYS` most frequent keys are broadcast. Keys beyond that limit are not salted, and
    each holds under 1 / `_MAX_HOT_KEYS` of the rows. The salt is a row hash, so partitioning is deterministic across
    task retries. Identical rows share a salt, so heavily duplicated rows should be aggregated before the join.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    key_counts = facts.groupBy(key_hash).count().filter(col("count") > ROWS_PER_SALT)
    top_keys = key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    hot_keys = broadcast(
        stage(
            top_keys.select(
                "_key_hash", ceil(col("count") / ROWS_PER_SALT).alias("_salts")
            )
        )
    )
    num_salts = coalesce("_salts", lit(1))

    tagged_facts = facts.select("*", key_hash).join(hot_keys, "_key_hash", "left")
    tagged_dimension = dimension.select("*", key_hash).join(
        hot_keys, "_key_hash", "left"
    )
    hashable_columns = [
        quoted(name) for name, dtype in facts.dtypes if "map<" not in dtype
    ]
    return (
        tagged_facts.select(
            *map(quoted, facts.columns),
            pmod(xxhash64(*hashable_columns), num_salts).alias(_SALT_COLUMN),
        ),
        tagged_dimension.select(
            *dimension.columns,
            explode(sequence(lit(0), num_salts - 1)).alias(_SALT_COLUMN),
        ),
    )
