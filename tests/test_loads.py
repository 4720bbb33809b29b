"""Loads, rule changes and data deletion must propagate to every layer and match a full refresh."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    raw_rows,
    run_sql,
    collect_tuples,
    uploads,
)
from tillbook import duckdb_sql
from tillbook.plans import queries
from tillbook.plans.refresh import Refresh
from tillbook.reports.queries import business_kpi_summary, shortage_detection
from tillbook.reports.views import view_name
from tillbook.silver.cleaning import clean
from tillbook.sources.feeds import CARD, MAIN, PAYROLL, SALES, SECONDARY
from tillbook.sources.queries import ingest_checking_main

SHORT_NAMES = {
    MAIN: MAIN.name,
    SECONDARY: SECONDARY.name,
    CARD: CARD.name,
    SALES: "sales",
    PAYROLL: "payroll",
}
RECENT_TIMESTAMP = datetime(2023, 12, 1)

# Synthetic data for two businesses. The second has stopped sending data.
RAW_TABLES = {
    MAIN: [
        (
            1,
            "2022-01-05",
            "Takings",
            "Sales Revenue",
            "Credit",
            10,
            900,
            1,
            RECENT_TIMESTAMP,
        ),
        (2, "2022-01-05", "Gone", "Sales Revenue", "Credit", 20, 900, 2),
    ],
    SECONDARY: [],
    CARD: [],
    SALES: [
        (1, "2022-01-05", "09:00:00", 1, 3, 7, "Tea", "Chai", "Small"),
        (2, "2022-01-05", "09:00:00", 1, 5, 7, "Tea", "Chai", "Small", 2),
        (3, None, "09:00:00", 1, 5, 8, "Tea", "Gone", "Small", 2),
    ],
    PAYROLL: [
        (4, "Gone", "Barista", "Employee Pay", "Checking Main", "2022-01-15", 30, 2)
    ],
}
STATEMENT = "transaction_id,date,amount\n1,2022-01-06,99.00\nGone,never,\n"


@pytest.fixture
def refreshed(spark, daily_warehouse):
    Refresh(daily_warehouse).run(lambda feed: raw_rows(spark, feed, RAW_TABLES[feed]))
    return daily_warehouse


def expected_corrected_rows(folder, feed):
    """Upsert uploaded corrections into the cleaned feed and return the rows in the raw format."""
    column_names = [*feed.columns, "business_id"]
    date_col = feed.date_column
    key_sql = ", ".join(feed.key)
    select_list = ", ".join(
        f"{name}::varchar" if name == date_col else name for name in column_names
    )
    cleaned_sql = f"SELECT {key_sql}, {select_list} FROM ({duckdb_sql.statement(f'clean_{SHORT_NAMES[feed]}')})"
    uploaded_sql = rf"""
        SELECT {key_sql}, {select_list} FROM (
            SELECT * REPLACE (try_strptime({date_col}, ['%Y-%m-%d', '%m/%d/%Y'])::date AS {date_col})
            FROM ({duckdb_sql.statement(f'ingest_{SHORT_NAMES[feed]}')})
            JOIN (SELECT file_id, received_at FROM feed_files) USING (file_id)
            WHERE regexp_full_match({date_col}, '\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}'))
        WHERE {feed.id_column} IS NOT NULL AND {date_col} IS NOT NULL AND {feed.money_column} IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {key_sql} ORDER BY received_at DESC, file_id DESC, {", ".join(column_names)})"""
    key_len = len(feed.key)
    rows, corrections = (
        {row[:key_len]: row[key_len:] for row in run_sql(folder, sql)[1]}
        for sql in (cleaned_sql, uploaded_sql)
    )
    for key, correction in corrections.items():
        rows[key] = [
            old if new is None else new
            for old, new in zip(rows.get(key, correction), correction)
        ]
    return list(rows.values())


def test_rule_change_matches_sql_with_updated_rules(spark, sample_folder):
    old_sql = new_sql = duckdb_sql.statement("shortage_detection")
    replacements = {"'%m/%d/%Y'": "'%m/%d/%Y', '%Y/%m/%d', '%d.%m.%Y'"}
    replacements |= {r"/\d{4}'": r"/\d{4}|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}'"}
    replacements |= {
        "< 3 * avg": "< 2.5 * avg",
        "> 6 * avg": "> 6.5 * avg",
        "< 4 * avg": "< 4.5 * avg",
    }
    replacements |= {
        "1.5x": "1.25x",
        "are 20%": "are 30%",
        "dropped 20%": "dropped 10%",
    }
    for before, after in replacements.items():
        assert before in new_sql
        new_sql = new_sql.replace(before, after)
    result_df = queries.apply_rule_change(spark, sample_folder(0.01))
    columns = [
        "was.shortage_flag AS old_flag" if name == "old_flag" else f"now.{name}"
        for name in result_df.columns
    ]
    expected_sql = f"""SELECT {", ".join(columns)} FROM ({new_sql}) now LEFT JOIN ({old_sql}) was
               ON now.business_id = was.business_id AND now.month_key IS NOT DISTINCT FROM was.month_key"""
    assert_matches_sql(result_df, sample_folder(0.01), expected_sql)
