"""Test analytics and audit queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, write_raw_tables
from tillbook.query_index import all_queries
from tillbook.sources.feeds import CARD, MAIN, PAYROLL, SALES, SECONDARY


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, tables):
        return all_queries()[query_name](
            spark,
            write_raw_tables(tmp_path, {feed.name: tables[feed] for feed in tables}),
        )

    return run_query


def make_bank_transaction(
    transaction_id, day, amount, balance, category="Sales Revenue"
):
    return (
        transaction_id,
        day,
        "Line",
        category,
        "Credit" if amount >= 0 else "Debit",
        abs(amount),
        balance,
    )


def payment(employee_id, pay_date, amount=100):
    return (
        employee_id,
        "Worker",
        "Barista",
        "Employee Pay",
        "Checking Secondary",
        pay_date,
        amount,
    )


def make_sale(transaction_id, day, product, quantity, price):
    return (
        transaction_id,
        day,
        "09:00:00",
        quantity,
        price,
        product,
        "Tea",
        "Chai",
        "Small",
    )


def test_turnover_is_null_when_previous_month_is_missing(run):
    employees_by_month = {"01": [1, 2], "02": [1, 3], "04": [1, 3], "05": [1, 2, 3]}
    payments = [
        payment(employee_id, f"2022-{month}-15")
        for month in employees_by_month
        for employee_id in employees_by_month[month]
    ]
    assert_same_rows(
        run("staff_turnover", {PAYROLL: payments}),
        [
            (1, "2022-01", 2, None, None, None, None, None),
            (1, "2022-02", 2, 1, 0, 100, 1, 50.0),
            (1, "2022-04", 2, None, None, None, None, None),
            (1, "2022-05", 3, 0, 1, 0, 0, 0.0),
        ],
    )


def test_on_time_row_with_late_correction_is_not_counted_as_missing(run):
    arrivals = [
        (1, 10, datetime(2022, 1, 31)),
        (1, 9, datetime(2022, 3, 20)),
        (2, 5, datetime(2022, 2, 4)),
    ]
    rows = [
        (
            *make_bank_transaction(transaction_id, "2022-01-30", amount, 0),
            1,
            received_at,
        )
        for transaction_id, amount, received_at in arrivals
    ]
    expected = [
        (1, 2, 1, 5, 50.0),
        (3, 2, 1, 5, 50.0),
        (7, 2, 0, 0, 100.0),
        (30, 2, 0, 0, 100.0),
    ]
    assert_same_rows(
        run("month_close_completeness", {MAIN: rows}).drop("table_name", "month_key"),
        expected,
    )


def test_payroll_cover_forward_fills_balances_past_calendar_end(run):
    tables = {
        MAIN: [
            make_bank_transaction(1, "2023-12-15", 0, 200),
            make_bank_transaction(2, "2023-12-31", 0, 4),
        ],
        SECONDARY: [make_bank_transaction(1, "2023-12-20", 0, 6)],
        PAYROLL: [
            payment(1, "2023-12-15"),
            payment(1, "2023-12-31"),
            payment(1, "2024-03-15", 500),
        ],
    }
    assert_same_rows(
        run("payroll_cover", tables).select(
            "pay_date", "cash_before", "cover_pct", "shortfall"
        ),
        [
            (date(2023, 12, 15), None, None, None),
            (date(2023, 12, 31), 206, 206.0, 0),
            (date(2024, 3, 15), 10, 2.0, 490),
        ],
    )


def test_net_spend_includes_charges_without_date_or_vendor(run):
    rows = [
        (1, "2022-01-05", "Mill", "Debit", 10, 0),
        (2, "2022-01-06", "Mill", "Credit", 3, 0),
        (3, "never", "Mill", "Debit", 20, 0),
        (4, "2022-01-05", None, "Debit", 40, 0),
        (5, "2022-01-05", "Payment to CC", "Debit", 80, 0),
    ]
    spend = run("net_vendor_spend", {CARD: rows}).select(
        "calendar_year", "canonical_vendor", "net_spend"
    )
    assert_same_rows(spend, [(2022, "Mill", 7), (None, "Mill", 20), (2022, None, 40)])


def test_balance_bridge_reports_unexplained_difference(run):
    rows = [
        make_bank_transaction(1, "2022-01-31", 100, 100),
        make_bank_transaction(2, "2022-02-01", 50, 150),
        make_bank_transaction(3, "2022-02-02", -20, 130, "COGS"),
        make_bank_transaction(4, "2022-02-03", -10, 120, "Internal Transfer"),
        make_bank_transaction(5, "2022-02-04", -5, 108, "Taxes"),
    ]
    assert_same_rows(
        run("balance_bridge", {MAIN: rows}),
        [
            (1, "2022-01", None, 100, 0, 0, 0, 100, None),
            (1, "2022-02", 100, 50, -20, -10, -5, 108, -7),
        ],
    )


def test_overdraft_ends_day_before_balance_becomes_non_negative(run):
    balances = {"01": 5, "02": -3, "04": -8, "07": 0, "09": -1}
    rows = [
        make_bank_transaction(int(day), f"2022-01-{day}", 0, balance)
        for day, balance in balances.items()
    ]
    assert_same_rows(
        run("overdraft_spells", {MAIN: rows}),
        [
            (1, date(2022, 1, 2), date(2022, 1, 6), 5, -8, date(2022, 1, 4), False),
            (1, date(2022, 1, 9), date(2022, 1, 9), 1, -1, date(2022, 1, 9), True),
        ],
    )


def test_weekly_seasonality_includes_sales_older_than_one_year(run):
    last_week_sales = [
        make_sale(day, f"2023-11-{day}", 1, 1, 10) for day in range(24, 31)
    ]
    old_saturday_sales = [make_sale(100 + i, "2022-01-08", 1, 1, 10) for i in range(50)]
    forecasts = run(
        "daily_sales_forecast", {SALES: last_week_sales + old_saturday_sales}
    )
    friday_revenue, saturday_revenue = (
        row.forecast_revenue for row in forecasts.orderBy("date").take(2)
    )
    assert saturday_revenue > 5 * friday_revenue > 0


def test_revenue_change_decomposes_into_price_volume_and_range_effects(run):
    sales = [make_sale(1, "2022-05-01", 1, 10, 2), make_sale(2, "2023-05-01", 1, 12, 3)]
    sales += [make_sale(3, "2022-05-01", 2, 1, 5), make_sale(4, "2023-05-01", 3, 2, 7)]
    assert_same_rows(
        run("price_volume_bridge", {SALES: sales}), [(1, 25, 50, 12, 4, 9)]
    )


def test_coverage_gaps_report_omitted_spend_for_months_without_bank_transactions(run):
    tables = {
        MAIN: [make_bank_transaction(1, "2022-01-05", 10, 10)],
        CARD: [
            (1, "2022-03-05", "Mill", "Debit", 20, 20),
            (2, "2022-03-06", "Mill", "Credit", 5, 15),
        ],
        PAYROLL: [payment(1, "2022-01-15"), payment(1, "2022-03-15")],
    }
    assert_same_rows(
        run("feed_coverage_gaps", tables),
        [
            (1, "2022-01", 1, 0, 0, 0, 1, 0),
            (1, "2022-02", 0, 0, 0, 0, 0, 0),
            (1, "2022-03", 0, 0, 2, 0, 1, 120),
        ],
    )


def test_recurring_charges_include_monthly_and_exclude_weekly_charges(run):
    bills = {"2021-10-31": 9, "2021-11-30": 9, "2021-12-31": 9, "2022-01-31": 12}
    charges = [(day, "Music", amount) for day, amount in bills.items()]
    charges += [(f"2022-01-{day}", "Mill", 5) for day in (10, 17, 24, 31)]
    rows = [
        (transaction_id, day, vendor, "Debit", amount, 0)
        for transaction_id, (day, vendor, amount) in enumerate(charges)
    ]
    expected = (
        1,
        "Music",
        4,
        date(2021, 10, 31),
        date(2022, 1, 31),
        9,
        12,
        39,
        date(2022, 2, 28),
    )
    assert_same_rows(run("recurring_charges", {CARD: rows}), [expected])


def test_sales_deposited_next_month_clear_cumulative_difference(run):
    tables = {
        SALES: [
            make_sale(1, "2022-01-31", 1, 10, 10),
            make_sale(2, "2022-02-01", 1, 5, 10),
        ],
        MAIN: [
            make_bank_transaction(1, "2022-01-31", 80, 80),
            make_bank_transaction(2, "2022-02-02", 70, 150),
        ],
    }
    assert_same_rows(
        run("pos_deposit_reconciliation", tables),
        [(1, "2022-01", 100, 80, -20, -20.0, -20), (1, "2022-02", 50, 70, 20, 40.0, 0)],
    )


def test_payroll_bank_reconciliation_reports_difference_and_status(run):
    debits = {1: 100, 2: 90, 4: 7}
    tables = {
        PAYROLL: [payment(1, f"2022-0{month}-15") for month in (1, 2, 3)],
        SECONDARY: [
            make_bank_transaction(month, f"2022-0{month}-15", -amount, 0, "Payroll")
            for month, amount in debits.items()
        ],
    }
    assert_same_rows(
        run("payroll_bank_reconciliation", tables).select(
            "month_key", "difference", "status"
        ),
        [
            ("2022-01", 0, "MATCHED"),
            ("2022-02", -10, "DIFFERENT"),
            ("2022-03", -100, "REGISTER_ONLY"),
            ("2022-04", 7, "BANK_ONLY"),
        ],
    )
