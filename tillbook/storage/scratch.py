"""Staging of intermediate results in the cluster's shared directory, where they survive executor loss.

Results are written as Parquet rather than checkpointed. This also truncates the lineage, while giving the
optimizer accurate size statistics and enabling column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import files
from tillbook.storage.layout import COMPACT_WRITE_OPTIONS, small_splits

Stage = Callable[[DataFrame], DataFrame]


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillbook-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on one machine may do without it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_local_temp_folder().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tillbook-{label}-{uuid.uuid4().hex}"


def _materialize(
    spark: SparkSession, rows: DataFrame, path: str, compact: bool
) -> DataFrame:
    with small_splits(spark) if compact else nullcontext():
        rows.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize `rows` in the shared directory and read them back. The files are deleted on application exit.

    `compact` uses the same write settings as tables, which suits large numbers of narrow rows.
    """
    staging_dir = new_scratch_path(rows.sparkSession, "stage")
    staged_df = _materialize(rows.sparkSession, rows, staging_dir, compact)
    fs, jvm_path = files.hadoop_path(rows.sparkSession, staging_dir)
    fs.deleteOnExit(jvm_path)
    return staged_df


@contextmanager
def temporary_stages(spark: SparkSession, compact: bool = False) -> Iterator[Stage]:
    """Yield a function like `stage` whose files are deleted when the context exits."""
    staging_dir = new_scratch_path(spark, "stages")
    try:
        yield lambda rows: _materialize(
            spark, rows, f"{staging_dir}/{uuid.uuid4().hex}", compact
        )
    finally:
        fs, jvm_path = files.hadoop_path(spark, staging_dir)
        fs.delete(jvm_path, True)
