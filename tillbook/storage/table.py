"""An external table in the Spark catalog, stored in its own directory.

Every write is staged next to the table and then swapped in, making it all-or-nothing.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillbook.functions.text import quoted, sql_string
from tillbook.session import run_concurrently
from tillbook.storage import files
from tillbook.storage.layout import COMPACT_WRITE_OPTIONS, is_large, small_splits
from tillbook.storage.pending import (
    CLEARED,
    DONE,
    READY,
    PendingWrite,
    PartitionSwap,
    find_interrupted_writes,
    new_write,
)

Partition = tuple[str | int | date | None, ...]

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAILY_PARTITION_COLUMNS = ("day", "date")

_DATABASE_CREATION_LOCK = threading.Lock()


class SchemaChangeError(ValueError):
    """Raised when a write would make a disallowed change to a table's schema."""


class TableNotFoundError(LookupError):
    """Raised when a required table is missing or has not been fully written."""


class Table:
    """A handle to a table that may not exist yet. `partition_by` maps its partition columns to their types.

    A swap interrupted in an earlier run is completed on first use. A `read_only` table raises on read
    instead, because the writer may still be running.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        location: str,
        file_format: str = "parquet",
        partition_by: Mapping[str, str] | None = None,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.database = database
        self.name = name
        self.full_name = f"{database}.{name}"
        self.location = location
        self.file_format = file_format
        self.partition_by = partition_by or {}
        self.read_only = read_only
        self._database_folder = location.rpartition("/")[0]
        self._pending_folder = f"{self._database_folder}/_pending/{name}"
        self._label_folder = f"{location}/.label"
        self._in_catalog = False
        self._registration = threading.Lock()

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it in the catalog if an earlier session wrote it."""
        with self._registration:
            if not self._in_catalog:
                self._finish_interrupted_write()
                self._in_catalog = (
                    self._find_in_catalog() or self._register_stored_files()
                )
            return self._in_catalog

    def read(self) -> DataFrame:
        """Read the table, with the partition columns last."""
        if not self.exists():
            raise TableNotFoundError(
                f"{self.full_name} has not been stored in {self.location}"
            )
        return self.spark.table(self.full_name)

    def read_files(self) -> DataFrame:
        """Read the table directly from its files, for readers that do not share its catalog."""
        with self._registration:
            self._finish_interrupted_write()
        return self._scan_folder()

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return up to `num_rows` arbitrary rows. The scan stops once the limit is reached."""
        return self.read().limit(num_rows)

    def overwrite(
        self, df: DataFrame, replace_schema: bool = False, rebalance: bool = True
    ) -> DataFrame:
        """Replace all rows, creating the database and table if needed, and return the stored data.

        Changes to column names or types are rejected before anything is written, unless `replace_schema` is set.
        `df` may be derived from the table itself.
        Disable `rebalance` to avoid a shuffle if each task already holds rows for only a few partitions.
        """
        if self.exists() and not replace_schema:
            self.require_same_schema(df)
        self._write(df, None, rebalance)
        return self.read().selectExpr(*map(quoted, df.columns))

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        self.replace_partitions(df, (), rebalance)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], rebalance: bool = True
    ) -> None:
        """Truncate `partitions` and append `df`, whose rows may belong to any partition. Other files are untouched.

        `df` may be derived from the table itself. An unpartitioned table has the single partition `()`.
        """
        if not self.exists() or () in partitions:
            self.overwrite(df, rebalance=rebalance)
            return
        self.require_same_schema(df)
        self._write(df, list(map(self._folder_of, partitions)), rebalance)

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that a small partition gets one file and a large one is split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def arranged(self, df: DataFrame, row_count: int) -> DataFrame:
        """Prepare `df`, with about `row_count` rows across any partitions, for writing with `rebalance` disabled.

        Large inputs skip the shuffle, unless every task could then write a file for each daily partition.
        """
        skip_shuffle = is_large(row_count) and self.partition_by.keys().isdisjoint(
            _DAILY_PARTITION_COLUMNS
        )
        return df if skip_shuffle else self.rebalanced(df)

    def record_in_step_with(self, source: Table) -> None:
        """Mark this table as in sync with `source`. The next write to either table invalidates the marker."""
        label = uuid.uuid4().hex
        source._relabel(label)
        self._relabel(label)

    def is_in_step_with(self, source: Table) -> bool:
        return (label := self._label()) is not None and label == source._label()

    def record_built_from(self, source: Table) -> None:
        """Like `record_in_step_with`, but reuse the source's marker so it stays in sync with other tables."""
        if label := source._label():
            self._relabel(label)

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that enables partition pruning. The partitions may all omit the same trailing columns."""
        if not partitions or () in partitions:
            return lit(bool(partitions))
        literals = [
            sql_string("/".join("" if value is None else str(value) for value in part))
            for part in partitions
        ]
        columns = list(self.partition_by)[: max(map(len, partitions))]
        column_exprs = ", ".join(
            f"coalesce(string({column}), '')" for column in columns
        )
        return expr(
            f"concat_ws('/', {column_exprs}) IN ({', '.join(sorted(literals))})"
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        return set(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def has_partition(self, partition: Partition) -> bool:
        return self.exists() and files.exists(
            self.spark, f"{self.location}/{self._folder_of(partition)}"
        )

    def abandoned_writes(self) -> list[str]:
        """Return the staging directories in which killed runs left unpublished data."""
        started = {
            path.partition("/")[0]
            for path in files.glob_paths(self.spark, self._pending_folder, "*/rows")
        }
        finished = {
            path.partition("/")[0]
            for path in files.glob_paths(self.spark, self._pending_folder, f"*/{DONE}")
        }
        return [
            f"{self._pending_folder}/{write_id}"
            for write_id in sorted(started - finished)
        ]

    def require_same_schema(self, df: DataFrame) -> None:
        """Raise unless `df` matches the table's column names and types, ignoring order."""
        mismatched_columns = sorted(
            {name for name, _ in set(self.read().dtypes) ^ set(df.dtypes)}
        )
        if mismatched_columns:
            raise SchemaChangeError(
                f"the write would change these columns of {self.full_name}: {mismatched_columns}"
            )

    def _label(self) -> str | None:
        return next(files.list_names(self.spark, self._label_folder), None)

    def _relabel(self, label: str) -> None:
        if old_label := self._label():
            files.rename(
                self.spark,
                f"{self._label_folder}/{old_label}",
                f"{self._label_folder}/{label}",
            )
        else:
            files.make_folder(self.spark, f"{self._label_folder}/{label}")

    def _write(
        self, df: DataFrame, replaced_dirs: list[str] | None, rebalance: bool
    ) -> None:
        with new_write(self.spark, self._pending_folder) as write:
            with small_splits(self.spark):
                self._writer(self.rebalanced(df) if rebalance else df).save(write.rows)
            staged_dirs = []
            if replaced_dirs is not None and self.partition_by:
                staged_dirs = files.glob_paths(
                    self.spark,
                    write.rows,
                    "/".join(f"{name}=*" for name in self.partition_by),
                )
            elif not _has_files(self.spark, write.rows):
                # Spark writes no files for an empty partitioned table, but later sessions need one to infer the schema.
                self._write_no_rows(
                    _schema_ddl(df),
                    f"{write.rows}/{self._folder_of((None,) * len(self.partition_by))}",
                )
            if self._label():
                self._relabel(uuid.uuid4().hex)
            with self._registration:
                self._in_catalog = False
                write.commit(PartitionSwap(_schema_ddl(df), replaced_dirs, staged_dirs))
                self._swap_in(write)
                self._in_catalog = True

    def _swap_in(self, write: PendingWrite) -> None:
        """Swap staged data into the table. Each step is idempotent and computes no rows."""
        swap = write.swap()
        if write.state == READY:
            self._clear(swap)
            write.advance(CLEARED)
        self._publish(write, swap)
        write.advance(DONE)

    def _clear(self, swap: PartitionSwap) -> None:
        if swap.replaced is not None:
            paths = [
                f"{self.location}/{partition_dir}" for partition_dir in swap.replaced
            ]
            run_concurrently(
                self.spark, lambda path: self._write_no_rows(swap.columns, path), paths
            )
        elif files.exists(self.spark, self.location):
            # Force static mode, since dynamic partition overwrite would leave every partition in place.
            writer = self._writer(self._no_rows(swap.columns)).option(
                "partitionOverwriteMode", "static"
            )
            writer.save(self.location, mode="overwrite")

    def _publish(self, write: PendingWrite, swap: PartitionSwap) -> None:
        files.move_into(self.spark, write.rows, self.location)
        if swap.replaced is None:
            self._register(swap.columns)
        elif self.spark.catalog.tableExists(self.full_name):
            if swap.filled:
                self.spark.sql(
                    f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, swap.filled))}"
                )
            self.spark.catalog.refreshTable(self.full_name)

    def _finish_interrupted_write(self) -> None:
        for write in find_interrupted_writes(self.spark, self._pending_folder):
            if self.read_only:
                raise TableNotFoundError(
                    f"{self.full_name} is being written; if that job has stopped, run it again"
                )
            self._find_in_catalog()
            self._swap_in(write)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .options(**COMPACT_WRITE_OPTIONS)
            .partitionBy(*self.partition_by)
        )

    def _no_rows(self, schema_ddl: str) -> DataFrame:
        return self.spark.sql(
            f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema_ddl}>) AS row) WHERE false"
        )

    def _write_no_rows(self, schema_ddl: str, partition_folder: str) -> None:
        self._no_rows(schema_ddl).drop(*self.partition_by).write.save(
            partition_folder, self.file_format, mode="overwrite"
        )

    def _folder_of(self, partition: Partition) -> str:
        values = [
            _NULL_PARTITION if value is None else str(value) for value in partition
        ]
        if not all(
            value.replace("-", "").replace("_", "").isalnum() for value in values
        ):
            raise ValueError(f"{partition} cannot name a partition of {self.full_name}")
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def _scan_folder(self) -> DataFrame:
        df = self.spark.read.format(self.file_format).load(self.location)
        return df.withColumns(
            {
                name: col(name).cast(data_type)
                for name, data_type in self.partition_by.items()
            }
        )

    def _find_in_catalog(self) -> bool:
        """Return whether this table is in the catalog. Raise if a different table is registered under its name."""
        if not self.spark.catalog.tableExists(self.full_name):
            return False
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.full_name} AS JSON").first()[0]
        )
        catalog_path = (
            metadata.get("location", "") if metadata["type"] == "EXTERNAL" else ""
        )
        if self.location not in {
            files.qualify_path(self.spark, path)
            for path in (catalog_path, unquote(catalog_path))
            if path
        }:
            raise ValueError(
                f"{self.full_name} is kept in {catalog_path or 'the catalog'}; use other database names here"
            )
        return True

    def _register_stored_files(self) -> bool:
        if has_data_files := _has_files(self.spark, self.location):
            self._register(_schema_ddl(self._scan_folder()))
        return has_data_files

    def _register(self, schema_ddl: str) -> None:
        database_location = sql_string(self._database_folder)
        with _DATABASE_CREATION_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
            )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
        self.spark.sql(
            f"""CREATE TABLE {self.full_name} ({schema_ddl})
                USING {self.file_format} {partition_clause} LOCATION {sql_string(self.location)}"""
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.full_name)


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)


def _partition_spec(partition_folder: str) -> str:
    parts = [part.split("=", 1) for part in partition_folder.split("/")]
    values = [
        f"{name} = {'NULL' if value == _NULL_PARTITION else sql_string(unquote(value))}"
        for name, value in parts
    ]
    return f"PARTITION ({', '.join(values)})"


def _has_files(spark: SparkSession, path: str) -> bool:
    return any(
        not name.startswith(("_", ".")) for name in files.list_names(spark, path)
    )
