"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillbook.functions.money import MONEY_TYPE
from tillbook.sources.feeds import FEEDS, REGISTER, UPLOADS, UPLOADS_SCHEMA
from tillbook.storage.table import Table
from tillbook.storage.warehouse import Warehouse

DEFAULT_RECEIVED_AT = datetime(2023, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}
_REGISTER_SCHEMA = "business_id bigint, business_name string, region_name string, shop_format string, parent_id bigint"
COLUMNS = {
    **{feed.name: feed.stamped_columns for feed in FEEDS},
    UPLOADS: dict(column.split() for column in UPLOADS_SCHEMA.split(", ")),
    REGISTER: dict(column.split() for column in _REGISTER_SCHEMA.split(", ")),
}


def arrow_table(table_name, rows):
    """Build a raw Arrow table from tuples. Amounts may be strings; feed rows may omit business_id and received_at."""
    columns = COLUMNS[table_name]
    default_metadata = {"business_id": 1, "received_at": DEFAULT_RECEIVED_AT}
    records = [default_metadata | dict(zip(columns, row)) for row in rows]
    for record in records:
        for column, dtype in columns.items():
            if dtype == MONEY_TYPE and record[column] is not None:
                record[column] = Decimal(str(record[column]))
    return pa.Table.from_pylist(
        records,
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]),
    )


def raw_rows(spark, feed, rows):
    return spark.createDataFrame(arrow_table(feed.name, rows), feed.schema)


def uploads(spark, *files):
    """Build uploads for business 1 from (feed name, content) pairs, received in order with IDs starting at 1."""
    rows = [
        (file_id, 1, feed_name, "statement.csv", datetime(2023, 1, file_id), content)
        for file_id, (feed_name, content) in enumerate(files, start=1)
    ]
    return spark.createDataFrame(arrow_table(UPLOADS, rows), UPLOADS_SCHEMA)


def write_raw_tables(folder, tables):
    """Write all seven raw tables as Parquet. Any table missing from `tables` is written empty."""
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def collect_tuples(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual_df, expected):
    """Assert that rows match, ignoring order. `expected` is tuples or a DataFrame with columns in any order."""
    if hasattr(expected, "dtypes"):
        assert sorted(actual_df.dtypes) == sorted(expected.dtypes)
        expected = collect_tuples(expected, *actual_df.columns)
    actual_rows = Counter(collect_tuples(actual_df))
    expected_rows = Counter(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def run_sql(folder, sql):
    """Run SQL in DuckDB against the raw tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)


def stored_files(table):
    return set(table.read().inputFiles())


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class SimulatedFailure(Exception):
    """A made-up failure."""


@contextmanager
def dying_at(table_name):
    """Inject a failure into every write to tables named `table_name`."""

    def inject_failure(write):
        def wrapper(table, *args, **kwargs):
            if table.name == table_name:
                raise SimulatedFailure(table_name)
            return write(table, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("overwrite", "replace_partitions"):
            patch.setattr(Table, method, inject_failure(getattr(Table, method)))
        yield


@contextmanager
def dying_in_swap(table_name, step="_publish"):
    """Inject a failure at a swap step for tables named `table_name`, by default after the old rows are deleted."""
    original_step = getattr(Table, step)

    def wrapper(table, *args):
        if table.name == table_name:
            raise SimulatedFailure(table_name)
        return original_step(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, step, wrapper)
        yield


def reopen_warehouse(warehouse, **options):
    """The same folder under other database names, as a new session would find it."""
    return Warehouse.with_prefix(
        warehouse.spark, warehouse.location, f"new_{uuid.uuid4().hex[:8]}", **options
    )
