"""Code paths for large datasets must produce the same tables as those for small ones, without unnecessary shuffles."""

from datetime import datetime

import pytest

from tests.large_books import (
    ARRIVAL_TIMES,
    as_if_many,
    generate_large_sales,
    shuffling_at_most,
)
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_same_rows,
    configured,
    raw_rows,
    uploads,
    write_raw_tables,
)
from tillbook import duckdb_sql
from tillbook.analytics.sketches import sale_quantiles
from tillbook.operators import sieve
from tillbook.operators.dedup import first_per_key, nulls_last
from tillbook.plans.incremental import assign_product_keys, load_sales_fact
from tillbook.query_index import all_queries
from tillbook.silver.cleaning import clean
from tillbook.sources.bronze import feed_rows
from tillbook.sources.feeds import SALES
from tillbook.storage.layout import SPLIT_BYTES, small_splits
from tillbook.storage.scratch import stage
from tillbook.streaming.sales import load_hourly_sales

FULL_SALES_SCAN_QUERIES = [
    "purge_departed_businesses",
    "apply_rule_change",
    "gold_build",
    "approx_active_counts",
    "approx_sale_quantiles",
    "business_segments",
    "fact_sales",
    "table_preview",
    "star_integrity_audit",
]
EARLY, LATE = (
    [
        sale
        for sale in generate_large_sales()
        if (sale[-1] == ARRIVAL_TIMES[-1]) == is_late
    ]
    for is_late in (False, True)
)


@pytest.fixture(scope="module")
def bulky_folder(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("bulky"), {SALES.name: generate_large_sales()}
    )


@pytest.mark.parametrize("words", [sieve.MOST_WORDS, 2], ids=["roomy", "overfull"])
def test_finds_all_duplicate_keys_including_null_and_skewed_keys(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MOST_WORDS", words)
    key_expr = (
        "CASE WHEN id < 1100 THEN id % 1000 WHEN id < 1103 THEN NULL ELSE -1 END AS key"
    )
    df = spark.range(1_000_001).selectExpr(key_expr, "id")
    deduplicated_df = first_per_key(
        df,
        ["key"],
        nulls_last(["id"]),
        duplicate_keys := sieve.find_duplicate_keys(df, ["key"], stage),
    )
    assert_same_rows(
        deduplicated_df, [*[(i, i) for i in range(1000)], (None, 1100), (-1, 1103)]
    )
    assert not duplicate_keys.others(df).isEmpty()


def test_finds_new_rows_on_existing_new_and_mixed_dates(spark):
    day1, day2, day3, day4 = (datetime(2022, 1, day) for day in (1, 2, 3, 4))
    existing_rows = [(1, 1, day1), (1, 1, day1), (2, 2, day2), (5, 5, None)]
    new_rows = [(2, 2, day2), (None, 3, day3), (4, 4, day4), (4, 4, day4), (6, 6, None)]
    schema = "a int, b int, at timestamp_ntz"
    incoming_df, stored_df = (
        spark.createDataFrame(existing_rows + extra_rows, schema)
        for extra_rows in (new_rows, [(3, None, day3)])
    )
    assert_same_rows(sieve.find_new_rows(incoming_df, stored_df, "at", stage), new_rows)


def test_session_split_size_is_restored_after_overlapping_writes(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with configured(spark, {conf_key: "1GB"}):
        with small_splits(spark):
            with pytest.raises(SimulatedFailure), small_splits(spark):
                raise SimulatedFailure
            assert spark.conf.get(conf_key) == str(SPLIT_BYTES)
        assert spark.conf.get(conf_key) == "1GB"


def test_large_merge_compares_only_previously_loaded_sales(spark, warehouse):
    with shuffling_at_most(spark, 0.8):
        load_sales_fact(warehouse, raw_rows(spark, SALES, EARLY))
    with shuffling_at_most(spark, 0.3):
        load_sales_fact(warehouse, raw_rows(spark, SALES, LATE))
    rebuilt_df = assign_product_keys(warehouse, raw_rows(spark, SALES, EARLY + LATE))
    assert_same_rows(warehouse.gold("fact_sales_incremental").read(), rebuilt_df)


def test_large_hourly_sales_batch_does_not_shuffle_already_aggregated_sales(
    spark, warehouse, daily_warehouse
):
    def make_timed_sales_df(sales):
        rows = [
            (
                *sale[:2],
                f"{sale[4]}:30:00",
                *sale[3:8],
                sale[2],
                (sale[0] or 0) // 7,
                sale[10],
            )
            for sale in sales
        ]
        return raw_rows(spark, SALES, rows)

    load_hourly_sales(warehouse, make_timed_sales_df(EARLY))
    with shuffling_at_most(spark, 0.3):
        load_hourly_sales(warehouse, make_timed_sales_df(LATE))
    load_hourly_sales(daily_warehouse, make_timed_sales_df(EARLY + LATE))
    assert_same_rows(
        warehouse.gold("hourly_sales").read(),
        daily_warehouse.gold("hourly_sales").read(),
    )


def test_quantile_sketches_use_small_input_splits(spark, monkeypatch):
    monkeypatch.setattr("tillbook.storage.layout.SPLIT_BYTES", 20_000)
    columns = (
        "string(id % 200) AS month_key",
        "'Tea' AS product_category",
        "id AS revenue",
    )
    sales_df = stage(spark.range(0, 20_000, numPartitions=1).selectExpr(*columns))
    size_checked_df = sales_df.filter(
        "assert_true(input_file_block_length() <= 20000) IS NULL"
    )
    expected = [
        (str(month), "Tea", 100, month + 9_800, month + 17_800, month + 19_600)
        for month in range(200)
    ]
    assert_same_rows(sale_quantiles(size_checked_df), expected)


def test_fully_duplicated_sales_are_sorted_only_in_small_partitions(spark):
    raw_df = stage(raw_rows(spark, SALES, EARLY * 2).coalesce(1))
    with as_if_many(spark), configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        cleaned_df = clean(raw_df, SALES, stage=stage)
        partition_counts_df = (
            cleaned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert partition_counts_df.filter("count > 200").isEmpty()
        assert (
            cleaned_df._jdf.queryExecution().executedPlan().toString().count("Sort [")
            == 1
        )
        assert_same_rows(cleaned_df, clean(raw_rows(spark, SALES, EARLY), SALES))


def test_large_initial_load_does_not_shuffle_sales_by_month(spark, warehouse):
    incoming_df = raw_rows(spark, SALES, EARLY)
    with shuffling_at_most(spark, 0.3):
        load_sales_fact(warehouse, incoming_df)
    assert_same_rows(
        warehouse.gold("fact_sales_incremental").read(),
        assign_product_keys(warehouse, incoming_df),
    )


def test_large_sales_fact_is_written_without_shuffling_by_month(spark, tmp_path):
    folder = write_raw_tables(
        tmp_path,
        {
            SALES.name: [
                (*sale[:8], sale[2], *sale[9:]) for sale in generate_large_sales()
            ]
        },
    )
    with shuffling_at_most(spark, 0.4):
        fact_df = all_queries()["fact_sales"](spark, folder)
    assert_matches_sql(fact_df, folder, duckdb_sql.statement("fact_sales"))
