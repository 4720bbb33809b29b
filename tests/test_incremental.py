"""Incremental loads must match a full rebuild, be idempotent, recover from failures, and skip unchanged months."""

from datetime import date
from pathlib import Path

import pytest
from tests.support import (
    assert_same_rows,
    raw_rows,
    stored_files,
    collect_tuples,
    uploads,
)
from tillbook.plans import incremental
from tillbook.silver.cleaning import clean
from tillbook.sources.feeds import PAYROLL, SALES
from tillbook.storage.scratch import stage


def make_sale(txn_id, txn_date, product):
    return txn_id, txn_date, "09:00:00", 1, "3.00", product, "Coffee", "Latte", "Small"


def make_deposit(txn_id, txn_date, amount, business_id=1):
    return (
        txn_id,
        txn_date,
        "Takings",
        "Sales Revenue",
        "Credit",
        amount,
        9000,
        business_id,
    )


def payment(pay_date, role, amount=100):
    return 7, "Worker A", role, "Employee Pay", "Checking Secondary", pay_date, amount


def test_late_arriving_sales_preserve_product_keys_and_update_only_affected_partitions(
    spark, warehouse
):
    fact_table = warehouse.gold("fact_sales_incremental")
    initial_sales = [
        make_sale(1, "2022-01-05", 50),
        make_sale(2, "2022-02-05", 70),
        make_sale(3, "2022-03-05", 50),
    ]
    late_sales = [
        make_sale(1, "1/5/2022", 50),
        make_sale(3, "2022-02-06", 50),
        make_sale(4, "2022-02-07", 10),
        make_sale(5, "junk", None),
    ]
    incremental.load_sales_fact(warehouse, raw_rows(spark, SALES, initial_sales))
    initial_files = stored_files(fact_table)

    incremental.load_sales_fact(warehouse, raw_rows(spark, SALES, late_sales))
    assert_same_rows(
        fact_table.read().select("transaction_id", "month_key", "product_key"),
        [
            (1, "2022-01", 1),
            (2, "2022-02", 2),
            (3, "2022-02", 1),
            (4, "2022-02", 3),
            (5, None, None),
        ],
    )
    assert {
        Path(path).parent.name for path in initial_files - stored_files(fact_table)
    } == {"month_key=2022-03"}
    assert not any(
        "2022-01" in path for path in stored_files(fact_table) - initial_files
    )

    files_before_replay = [stored_files(table) for table in warehouse.attach()]
    incremental.load_sales_fact(
        warehouse, raw_rows(spark, SALES, initial_sales + late_sales)
    )
    assert [stored_files(table) for table in warehouse.attach()] == files_before_replay


def test_late_arriving_payment_splits_existing_scd2_version(spark, warehouse):
    initial_payments = [
        payment("2021-12-15", "Barista"),
        payment("2022-03-15", "Barista"),
    ]
    for payments in (initial_payments, [payment("2/15/2022", "Lead")]):
        incremental.load_employee_history(warehouse, raw_rows(spark, PAYROLL, payments))
    assert_same_rows(
        warehouse.gold("employee_history")
        .read()
        .select("version", "role", "valid_from", "valid_to", "is_current"),
        [
            (1, "Barista", date(2021, 12, 15), date(2022, 2, 15), False),
            (2, "Lead", date(2022, 2, 15), date(2022, 3, 15), False),
            (3, "Barista", date(2022, 3, 15), None, True),
        ],
    )
