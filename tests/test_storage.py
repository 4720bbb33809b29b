from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    configured,
    reopen_warehouse,
    run_sql,
    collect_tuples,
)
from tillbook import duckdb_sql
from tillbook.gold.queries import table_preview
from tillbook.plans.queries import table_overwrite_schema
from tillbook.storage import files, scratch
from tillbook.storage.table import SchemaChangeError
from tillbook.storage.warehouse import Warehouse

SCHEMA = "id bigint, value int, month_key string"
ROWS = [(1, 5, "2022-01"), (2, 5, "2022-02"), (3, 5, "2022-03"), (None, 5, None)]


@pytest.fixture
def table(spark, warehouse):
    partitioned_by_month = warehouse.gold("fact_sales")
    partitioned_by_month.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    return partitioned_by_month


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, table):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert_same_rows(
            table.overwrite(spark.createDataFrame(ROWS[:1], SCHEMA)), ROWS[:1]
        )


@pytest.mark.parametrize(
    "schema",
    ["id bigint, value bigint, month_key string", "id bigint, v int, month_key string"],
)
def test_schema_change_requires_replace_schema(spark, table, schema):
    new_schema_df = spark.createDataFrame(ROWS[:1], schema)
    with pytest.raises(SchemaChangeError):
        table.overwrite(new_schema_df)
    assert_same_rows(table.read(), ROWS)
    assert_same_rows(table.overwrite(new_schema_df, replace_schema=True), new_schema_df)


def test_table_can_be_overwritten_from_its_own_rows(table):
    table.overwrite(table.read().filter("id > 1"))
    assert_same_rows(table.overwrite(table.read_files().filter("id < 3")), ROWS[1:2])


def test_task_failure_during_overwrite_preserves_existing_rows(spark, table):
    view = f"{table.database}.vw_all"
    spark.sql(f"CREATE VIEW {view} AS SELECT * FROM {table.full_name}")
    failing_df = table.read().withColumn(
        "value", when(col("id") == 3, raise_error("made-up failure")).otherwise(0)
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(failing_df, rebalance=False)
    for df in (spark.table(table.full_name), spark.table(view), table.read_files()):
        assert_same_rows(df, ROWS)
    assert table.abandoned_writes() == []


def test_interrupted_swap_is_completed_on_read(warehouse, table, monkeypatch):
    partition_paths = []
    original_rename = files.rename

    def fail_on_second_partition(spark, path, new_path):
        partition_paths.extend([path] * ("month_key=" in path))
        if len(partition_paths) == 2:
            raise SimulatedFailure(path)
        original_rename(spark, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "rename", fail_on_second_partition)
        table.overwrite(table.read().filter("id > 0"))
    assert_same_rows(table.read(), ROWS[:3])


def test_reopened_warehouse_keeps_original_partitioning(warehouse, table):
    assert (
        reopen_warehouse(warehouse, by_day=True).gold(table.name).partition_by
        == table.partition_by
    )


def test_overwrite_rejects_table_registered_at_another_location(
    spark, warehouse, table, tmp_path
):
    conflicting_table = Warehouse(
        spark, str(tmp_path / "elsewhere"), **warehouse.databases
    ).gold(table.name)
    with pytest.raises(ValueError, match="other database names"):
        conflicting_table.overwrite(
            spark.createDataFrame(ROWS[:1], SCHEMA), replace_schema=True
        )
    assert_same_rows(table.read(), ROWS)


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="has not been stored"):
        warehouse.gold("fact_sales").read()


def test_overwrite_schema_check_reports_each_attempt(spark, messy_folder):
    sources = [
        "credit_card",
        "credit_card WHERE type = 'Debit'",
        f"({duckdb_sql.statement('clean_credit_card')})",
    ]
    totals_queries = [
        f"SELECT count(*), sum(amount) FROM {source}" for source in sources
    ]
    raw_totals, debit_totals, cleaned_totals = (
        run_sql(messy_folder, sql)[1][0] for sql in totals_queries
    )
    attempts_df = table_overwrite_schema(spark, messy_folder)
    assert collect_tuples(
        attempts_df, "outcome", "column_count", "row_count", "total_amount"
    ) == [
        ("written", 8, *raw_totals),
        ("written", 8, *debit_totals),
        ("refused", 8, *debit_totals),
        ("written", 12, *cleaned_totals),
    ]


def test_preview_returns_five_complete_fact_rows(spark, messy_folder):
    preview_rows = set(collect_tuples(table_preview(spark, messy_folder)))
    assert len(preview_rows) == 5 and preview_rows <= set(
        run_sql(messy_folder, duckdb_sql.statement("fact_sales"))[1]
    )


def test_temporary_stages_use_checkpoint_dir_and_delete_only_their_own_files(spark):
    retained_df = scratch.stage(spark.range(3))
    with scratch.temporary_stages(spark) as stage:
        staged_file = Path(urlsplit(stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not staged_file.exists() and retained_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    # Stub the session, since no cluster is available in tests.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
