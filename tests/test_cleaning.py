"""Tests for deduplication and derived columns in the silver layer."""

from datetime import date
from itertools import permutations

from pyspark.sql.functions import lower

from tests.support import assert_same_rows, raw_rows, collect_tuples
from tillbook.silver.cleaning import clean, cleaned_dates
from tillbook.sources.feeds import CARD, SALES


def test_deduplication_keeps_first_sorted_record_regardless_of_input_order(spark):
    duplicates = [
        ("10/2/2022", "Mill"),
        ("9/2/2022", None),
        ("2022-09-02", "mill"),
        ("09/02/2022", "Mill"),
        ("junk", "A"),
    ]
    rows = [
        (txn_id, *record, "Debit", 5, 0)
        for txn_id, records in enumerate(permutations(duplicates))
        for record in records
    ]
    deduplicated_rows = collect_tuples(
        clean(raw_rows(spark, CARD, rows).repartition(5), CARD), "date", "vendor"
    )
    assert deduplicated_rows == [(date(2022, 9, 2), "Mill")] * 120


def test_deduplicates_null_ids_and_negates_only_exact_debit_matches(spark):
    transactions = [
        (None, "Debit"),
        (None, "Debit"),
        (1, "debit"),
        (2, None),
        (3, "Credit"),
    ]
    raw_df = raw_rows(
        spark,
        CARD,
        [
            (txn_id, "2022-01-01", "Mill", txn_type, 5, 0)
            for txn_id, txn_type in transactions
        ],
    )
    assert_same_rows(
        clean(raw_df, CARD).select("transaction_id", "signed_amount"),
        [(None, -5), (1, 5), (2, 5), (3, 5)],
    )


def test_extra_column_is_preserved_and_included_in_deduplication_order(spark):
    raw_df = raw_rows(
        spark,
        CARD,
        [(1, "junk", "A", "Debit", 5, 0), (1, "2022-01-01", "B", "Debit", 5, 0)],
    )
    extra_column_df = raw_df.select(lower("vendor").alias("till.no"), "*")
    assert collect_tuples(clean(extra_column_df, CARD), "`till.no`", "date") == [
        ("a", None)
    ]
    assert collect_tuples(cleaned_dates(extra_column_df, CARD)) == [(None,)]


def test_revenue_overflow_yields_null_and_keeps_row(spark):
    sale = (
        1,
        "2022-01-01",
        "25:00:00",
        2**31 - 1,
        "9999999999999999.99",
        1,
        "Tea",
        "Chai",
        "Large",
    )
    cleaned_df = clean(raw_rows(spark, SALES, [sale]), SALES)
    assert collect_tuples(cleaned_df, "transaction_id", "hour", "revenue") == [
        (1, None, None)
    ]
