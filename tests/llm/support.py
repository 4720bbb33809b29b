"""Helpers for building small test corpora and comparing results against reference SQL."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa

from tests.support import assert_same_rows
from tillbook import duckdb_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 !!",
    "\x00",
    "İstanbul K 漢字 🙂 é",
    "a\u00a0b\u2028c",
    "same",
    "same",
]


def documents(spark, texts, ids=None, **extra_columns):
    """Create a DataFrame with one row per text. `doc_id` counts from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table)


def collect_sorted(df, sort_key="doc_id"):
    return df.orderBy(sort_key).collect()


def random_words(count, seed):
    """Generate `count` synthetic words from random letters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def random_text(word_count, seed):
    return " ".join(random_words(word_count, seed)) + "."


def assert_columns_match_sql(actual, data_dir, query_name):
    """Assert that `actual` matches the named DuckDB query on the columns that the query returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(duckdb_sql.statement(query_name))
        assert_same_rows(actual.select(*expected.columns), expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "InArrow")
    )
