"""Test CSV ingestion. All file contents are synthetic, and some are deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_tuples, uploads
from tillbook.gold.facts import fact_transactions
from tillbook.gold.monthly import monthly_checking
from tillbook.silver.cleaning import clean
from tillbook.sources.bronze import unreadable_values
from tillbook.sources.feeds import CARD, SALES
from tillbook.sources.raw_lines import parse_raw_lines, count_unreadable_by_column
from tillbook.sources.validation import (
    infer_schemas,
    find_rejected_records,
    build_validation_report,
)

CARD_HEADER = "transaction_id,date,vendor,type,amount,balance"


def test_cleaning_accepts_inferred_types_and_string_ids(spark, tmp_path):
    header = ",".join(SALES.columns)
    (tmp_path / "sales.csv").write_text(
        f"{header}\nPOS-1,2022-01-03,07:06:11,3,2.35,10,Tea,Chai,Large\n"
    )
    inferred_df = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
    cleaned_rows = collect_tuples(
        clean(inferred_df, SALES),
        "transaction_id",
        "transaction_date",
        "time_full",
        "hour",
        "revenue",
    )
    assert cleaned_rows == [("POS-1", date(2022, 1, 3), "07:06:11", 7, Decimal("7.05"))]


def test_invalid_record_is_rejected_with_first_failure_reason(spark):
    reason_by_line = {
        '1,2022-01-01,"Mill,Debit,1.00,2.00': "bad_shape",
        "End of statement": "bad_shape",
        ",never,Mill,Debit,$1.00,2.00": "bad_number",
        ",never,Mill,Debit,1.00,2.00": "missing_id",
        "1,never,Mill,Debit,1.00,2.00": "bad_date",
    }
    content = "\n".join([CARD_HEADER, *reason_by_line, "1,1/2/2022,,,,"])
    files_df = uploads(
        spark, (CARD.name, content), (CARD.name, ""), ("loyalty_cards", "a\n1")
    )
    rejected_df = find_rejected_records(files_df)
    expected = [
        (1, line_number, *rejection)
        for line_number, rejection in enumerate(reason_by_line.items(), start=2)
    ]
    assert_same_rows(
        rejected_df.select("file_id", "line_number", "text", "reason"), expected
    )
    assert_same_rows(
        build_validation_report(files_df, rejected_df).drop("business_id", "feed"),
        [(1, 0, 0, 6, 2, 1, 1, 1, 1), (2, 6, 0, 0, 0, 0, 0, 0, 0)],
    )


def test_schema_inference_picks_narrowest_compatible_type(spark):
    content = "a,b,c,d,e,f,g\n007,1,1,2022-01-31,07:00:00,7:00:00\n-1,3000000000,1.5,,23:59:59,08:00:00,,beyond\n"
    inferred_df = infer_schemas(uploads(spark, ("any", content))).orderBy("position")
    assert collect_tuples(inferred_df, "inferred_type", "value_count") == [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("date", 1),
        ("timestamp", 2),
        ("string", 2),
        ("string", 0),
    ]
