"""Streaming jobs must produce the same tables regardless of batching, arrival order and restarts."""

import random
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import messy_books
from tests.support import (
    arrow_table,
    assert_same_rows,
    dying_at,
    stored_files,
    collect_tuples,
)
from tillbook.books import Books
from tillbook.sources.feeds import CARD, FEEDS, MAIN, PAYROLL, SALES, UPLOADS
from tillbook.streaming.alerts import start_shortage_alerts
from tillbook.streaming.balances import BALANCE_COLUMNS, start_account_balances
from tillbook.streaming.landing import LandingZone
from tillbook.streaming.sales import start_clean_sales, start_hourly_sales
from tillbook.streaming.uploads import start_uploads, upload_totals


@pytest.fixture
def run_stream(warehouse, tmp_path):
    """Return a helper that writes each table's rows to the landing zone and runs a stream to completion."""
    for name in [UPLOADS, *[feed.name for feed in FEEDS]]:
        (tmp_path / name).mkdir()

    def run(start_stream, tables):
        for name, rows in tables.items():
            pq.write_table(
                arrow_table(name, rows), tmp_path / name / f"{uuid.uuid4().hex}.parquet"
            )
        start_stream(warehouse, LandingZone(str(tmp_path))).awaitTermination()

    return run


def test_out_of_order_sales_match_batch_cleaning(
    spark, warehouse, messy_folder, run_stream
):
    sales = messy_books.generate_raw_tables(seed=1)[SALES.name]
    random.Random(0).shuffle(sales)
    for batch in (sales[:700], sales[500:]):
        run_stream(start_clean_sales, {SALES.name: batch})
    assert_same_rows(
        warehouse.silver(SALES.name).read(), Books(spark, messy_folder).cleaned(SALES)
    )


def test_hourly_sales_keep_earliest_received_duplicate_after_batch_failure(
    warehouse, run_stream
):
    def make_sale(transaction_id, day, time, price, *received_parts):
        return (
            transaction_id,
            day,
            time,
            1,
            price,
            1,
            "Coffee",
            "Latte",
            "Small",
            1,
            datetime(2023, *received_parts),
        )

    first_batch = [
        make_sale(1, "2023-03-12", "2:30:00", 1, 3, 13, 2, 30),
        make_sale(2, "2023-03-12", "02:30:00", 2, 3, 13, 2, 30, 1),
        make_sale(3, "2023-04-01", "10:00:00", 4, 4, 9),
        make_sale(4, "2023-03-12", "noon", 8, 3, 12),
        make_sale(None, "2023-03-12", "02:00:00", 16, 3, 12),
    ]
    second_batch = [
        make_sale(1, "2023-01-01", "09:00:00", 32, 9, 1),
        make_sale(3, "2023-03-12", "02:59:59", None, 3, 12, 5),
        make_sale(4, "2023-03-12", "03:00:00", 64, 3, 12, 9),
    ]
    run_stream(start_hourly_sales, {SALES.name: first_batch})
    with dying_at("counted_sales"), pytest.raises(StreamingQueryException):
        run_stream(start_hourly_sales, {SALES.name: second_batch})
    run_stream(start_hourly_sales, {})
    assert_same_rows(
        warehouse.gold("hourly_sales").read().drop("year", "month", "day"),
        [
            (1, datetime(2023, 3, 12, 2), 2, 1, 1, 2),
            (1, datetime(2023, 3, 12, 3), 1, 64, 0, 0),
        ],
    )


def test_balance_update_rewrites_only_affected_partition(warehouse, run_stream):
    def make_bank_row(transaction_id, business_id):
        return (
            transaction_id,
            "2022-05-01",
            "Rent",
            "Operating Expense",
            "Debit",
            1,
            transaction_id,
            business_id,
        )

    balances = warehouse.gold("account_balances")
    run_stream(
        start_account_balances,
        {MAIN.name: [make_bank_row(1, 1), make_bank_row(2, 2), make_bank_row(3, 3)]},
    )
    files_before = stored_files(balances)
    run_stream(start_account_balances, {MAIN.name: [make_bank_row(4, 2)]})
    assert {
        Path(path).parent.name for path in files_before ^ stored_files(balances)
    } == {"business_bucket=2"}
    assert_same_rows(
        balances.read().select("business_id", "balance"), [(1, 1), (2, 4), (3, 3)]
    )


def test_balances_ignore_older_transactions_and_apply_corrections(
    warehouse, run_stream
):
    def make_bank_row(transaction_id, day, balance, received_day):
        return (
            transaction_id,
            day,
            "Rent",
            "Operating Expense",
            "Debit",
            1,
            balance,
            1,
            datetime(2022, 6, received_day),
        )

    def make_card_row(balance, received_day):
        return (
            1,
            "2022-05-01",
            "Mill",
            "Credit",
            1,
            balance,
            1,
            datetime(2022, 6, received_day),
        )

    run_stream(
        start_account_balances,
        {
            MAIN.name: [make_bank_row(5, "2022-05-02", -20, 1)],
            CARD.name: [make_card_row(30, 1)],
        },
    )
    ignored_rows = [
        make_bank_row(9, "2022-05-01", 500, 2),
        make_bank_row(6, "2022-05-03", None, 2),
        make_bank_row(None, "2022-05-04", 7, 2),
    ]
    run_stream(
        start_account_balances,
        {MAIN.name: ignored_rows, CARD.name: [make_card_row(-3, 2)]},
    )
    assert_same_rows(
        warehouse.gold("account_balances").read().select(*BALANCE_COLUMNS),
        [
            (1, "Checking Main", date(2022, 5, 2), 5, -20, True),
            (1, "Credit Card", date(2022, 5, 1), 1, -3, False),
        ],
    )


def test_shortage_alert_is_inserted_updated_and_deleted(warehouse, run_stream):
    def run_and_collect_alerts(tables):
        run_stream(start_shortage_alerts, tables)
        return collect_tuples(
            warehouse.gold("shortage_alerts").read(),
            "month_key",
            "shortage_flag",
            "net_cash_flow",
        )

    def make_deposit(transaction_id):
        return (
            transaction_id,
            "2022-01-10",
            "Takings",
            "Sales Revenue",
            "Credit",
            100,
            900,
        )

    payroll_row = (
        7,
        "Worker A",
        "Barista",
        "Employee Pay",
        "Checking Secondary",
        "2022-01-15",
        130,
    )
    card_row = 1, "1/20/2022", "Mill", "Debit", 20, 20
    assert run_and_collect_alerts(
        {MAIN.name: [make_deposit(1)], PAYROLL.name: [payroll_row]}
    ) == [("2022-01", "CRITICAL", -30)]
    assert run_and_collect_alerts(
        {CARD.name: [card_row], PAYROLL.name: [payroll_row]}
    ) == [("2022-01", "CRITICAL", -50)]
    assert run_and_collect_alerts({MAIN.name: [make_deposit(2)]}) == []


@pytest.mark.parametrize("dies_at", ["checking_main", "upload_register"])
def test_upload_is_loaded_exactly_once_despite_duplicates_and_replay(
    warehouse, run_stream, dies_at
):
    def make_upload(upload_id, business_id, feed, content):
        return (
            upload_id,
            business_id,
            feed,
            f"{upload_id}.csv",
            datetime(2023, 1, upload_id),
            content,
        )

    # Synthetic statement data.
    statement = "transaction_id,amount\n1,2.00\n2,3.00\n"
    first_batch = [
        make_upload(1, 1, CARD.name, statement),
        make_upload(2, 1, CARD.name, statement),
        make_upload(3, 1, CARD.name, ""),
    ]
    second_batch = [
        make_upload(4, 1, CARD.name, statement),
        make_upload(5, 2, CARD.name, statement),
        make_upload(6, 2, "other", statement),
    ]
    run_stream(start_uploads, {UPLOADS: first_batch})
    with dying_at(dies_at), pytest.raises(StreamingQueryException):
        run_stream(start_uploads, {UPLOADS: second_batch})
    run_stream(start_uploads, {})
    expected = [
        (1, CARD.name, 4, 2, 2, 5),
        (2, CARD.name, 1, 1, 2, 5),
        (2, "other", 1, 0, 0, 0),
    ]
    assert_same_rows(upload_totals(warehouse), expected)
