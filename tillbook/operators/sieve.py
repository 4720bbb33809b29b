"""Pre-filters that find rows that may match another row, so that the rest can skip the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    to_json,
    unix_date,
    xxhash64,
)

from tillbook.functions.text import quoted
from tillbook.operators.joins import keys_fit_broadcast, null_safe_join
from tillbook.storage.layout import is_large, estimate_task_count
from tillbook.storage.scratch import Stage

MOST_WORDS = 2**21
_KEYS_PER_WORD = 4
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 100
_DAY_BUCKETS = 4_096
# Approximate memory footprint of a full row, as a multiple of its key's.
_KEYS_PER_ROW = 4


class BloomFilter:
    """A Bloom filter over materialised keys, broadcast as a table of at most `MOST_WORDS` 64-bit words.

    A key gets the same result in every row and table, and there are no false negatives, even for null keys.
    The false positive rate is about 1% up to eight million keys. Beyond that the rate rises and the size stays fixed.
    """

    def __init__(self, keys: DataFrame, stage: Stage) -> None:
        key_hash = xxhash64(
            *[col(field.name).try_cast(field.dataType) for field in keys.schema]
        )
        bit_positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        bits = [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        self._mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        self._word = shiftrightunsigned(key_hash, 18) % min(
            MOST_WORDS, 1 + keys.count() // _KEYS_PER_WORD
        )
        words = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        self._words = broadcast(stage(words))

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._rows_that(rows, passing=True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._rows_that(rows, passing=False)

    def _rows_that(self, rows: DataFrame, passing: bool) -> DataFrame:
        probed = rows.join(self._words, self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return probed.filter(might_contain if passing else ~might_contain).drop(
            "_word", "_bits"
        )


class DuplicateKeys(BloomFilter):
    """A Bloom filter of the keys that occur more than once among the `row_count` rows of `keys`."""

    def __init__(self, keys: DataFrame, row_count: int, stage: Stage) -> None:
        self._hot = _find_hot_keys(keys, stage)
        super().__init__(
            _keys_having(keys, self._hot, count("*") > 1, row_count, stage), stage
        )
        self._tasks = estimate_task_count(_KEYS_PER_ROW * self(keys).count())

    def dealt(self, rows: DataFrame) -> list[DataFrame]:
        """Return the rows that match the filter, split into DataFrames with disjoint keys.

        Rows are repartitioned by key into enough partitions to keep each task small, whatever the duplicate rate.
        Rows with hot keys would cause skew, so they are returned separately without repartitioning.
        """
        candidates, key = self(rows), self._hot.columns
        if self._hot.isEmpty():
            return [candidates.repartition(self._tasks, *key)]
        regular_rows, hot_rows = (
            null_safe_join(candidates, broadcast(self._hot), key, how)
            for how in ("anti", "semi")
        )
        return [regular_rows.repartition(self._tasks, *key), hot_rows]


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], stage: Stage
) -> DuplicateKeys | None:
    """Return a Bloom filter of duplicate keys, or None if `rows` is small enough to shuffle in full."""
    row_count = rows.count()
    return (
        DuplicateKeys(rows.select(*key), row_count, stage)
        if is_large(row_count)
        else None
    )


def build_shared_key_filter(
    keys: DataFrame, stored: DataFrame, stage: Stage
) -> BloomFilter:
    """Build a Bloom filter of the `keys` that also occur in `stored`."""
    key_count = keys.count()
    stored_count = stored.count()
    if 4 * key_count < stored_count:
        stored = BloomFilter(keys, stage)(stored)
    tagged_keys = keys.withColumn("_stored", lit(False)).union(
        stored.select(*keys.columns, lit(True))
    )
    hot_keys = _find_hot_keys(tagged_keys.drop("_stored"), stage)
    on_both_sides = F.min("_stored") != F.max("_stored")
    return BloomFilter(
        _keys_having(
            tagged_keys, hot_keys, on_both_sides, key_count + stored_count, stage
        ),
        stage,
    )


def _find_hot_keys(keys: DataFrame, stage: Stage) -> DataFrame:
    """Detect hot keys by sampling."""
    sample_counts = keys.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys.columns).count()
    return stage(
        sample_counts.filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD).select(
            *keys.columns
        )
    )


def _keys_having(
    rows: DataFrame, hot: DataFrame, condition: Column, row_count: int, stage: Stage
) -> DataFrame:
    """Return the keys that satisfy an aggregate `condition`, repartitioning by key first to keep each task small.

    The `hot` keys would cause skew, so they skip the aggregation and are always included.
    """
    key = hot.columns
    repartitioned = null_safe_join(rows, broadcast(hot), key, "anti").repartition(
        estimate_task_count(row_count), *key
    )
    matching_keys = (
        repartitioned.groupBy(*key)
        .agg(condition.alias("_holds"))
        .filter("_holds")
        .select(*key)
    )
    return stage(matching_keys.union(hot))


def exclude_keys(rows: DataFrame, keys: DataFrame, stage: Stage) -> list[DataFrame]:
    """Return the exact anti-join of `rows` with materialised `keys`, in parts. The first part is not shuffled."""
    if keys_fit_broadcast(keys):
        return [null_safe_join(rows, broadcast(keys), keys.columns, "anti")]
    bloom_filter = BloomFilter(keys, stage)
    return [
        bloom_filter.others(rows),
        null_safe_join(bloom_filter(rows), keys, keys.columns, "anti"),
    ]


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, time_column: str, stage: Stage
) -> DataFrame:
    """Return `incoming.exceptAll(stored)`, unaffected by later changes to `stored`. `incoming` should be staged.

    Rows are bucketed by the day of `time_column`. Buckets with no stored rows are entirely new, and those with the same
    count and 64-bit checksum on both sides are already stored. Only the remaining buckets are compared row by row.
    """
    day_bucket = coalesce(
        pmod(unix_date(col(time_column).try_cast("date")), _DAY_BUCKETS), lit(-1)
    )
    values = [
        to_json(quoted(name)) if "<" in dtype else col(quoted(name))
        for name, dtype in incoming.dtypes
    ]
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    row_hash = xxhash64(*values, *[value.isNull() for value in values]).alias("code")
    checksum_halves = [
        F.sum(shiftright(shiftleft("code", shift), 32)) for shift in (0, 32)
    ]

    def collect_checksums(rows: DataFrame) -> dict[int, tuple[int, ...]]:
        checksums = (
            rows.select(day_bucket.alias("day"), row_hash)
            .groupBy("day")
            .agg(count("*"), *checksum_halves)
        )
        return {row[0]: row[1:] for row in checksums.collect()}

    incoming_checksums = collect_checksums(incoming)
    stored_checksums = collect_checksums(
        stored.filter(day_bucket.isin(list(incoming_checksums)))
    )
    new_rows = (
        incoming.filter(
            day_bucket.isin(list(incoming_checksums.keys() - stored_checksums.keys()))
        )
        if stored_checksums
        else incoming
    )
    if mismatched := [
        bucket
        for bucket in stored_checksums
        if stored_checksums[bucket] != incoming_checksums[bucket]
    ]:
        return new_rows.union(
            stage(
                incoming.filter(day_bucket.isin(mismatched)).exceptAll(
                    stored.filter(day_bucket.isin(mismatched))
                )
            )
        )
    return new_rows
