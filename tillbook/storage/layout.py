"""Helpers that limit task and output file sizes for large writes."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Roughly the number of rows one task can sort or count in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000
SPLIT_BYTES = 16 * 1024 * 1024

# Parquet files can only be split at row group boundaries.
COMPACT_WRITE_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.block.size": str(SPLIT_BYTES // 2),
}

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_LOCK = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


def estimate_task_count(rows: int) -> int:
    return 1 + rows // ROWS_PER_TASK


def is_large(rows: int) -> bool:
    """Return whether the row count justifies extra jobs and files to avoid a shuffle."""
    return rows > ROWS_PER_TASK


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap each task's input split at about `SPLIT_BYTES`.

    A partitioned write sorts each task's rows first, and ledger rows are twenty times larger in memory than on disk.
    The session's original setting is restored when the last overlapping context exits.
    """
    with _LOCK:
        if _parse_byte_size(setting := spark.conf.get(_SPLIT_SETTING)) > SPLIT_BYTES:
            _original_settings[spark] = setting
            spark.conf.set(_SPLIT_SETTING, str(SPLIT_BYTES))
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                if spark in _original_settings:
                    spark.conf.set(_SPLIT_SETTING, _original_settings.pop(spark))


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
