"""Test the full refresh and the CLI, using five synthetic CSV files for one small shop."""

import json
import uuid
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_tuples
from tillbook import cli
from tillbook.books import Books, StoredBooks, open_books
from tillbook.gold.monthly import shortage_alerts
from tillbook.plans.control_totals import refresh_status
from tillbook.plans.refresh import TABLES, Refresh
from tillbook.query_index import all_queries
from tillbook.reports.views import publish_views, view_name
from tillbook.sources.feeds import CARD, MAIN, PAYROLL, SALES, SECONDARY

SHOP_CSV_LINES = {
    MAIN: [
        "3,2022-01-31,Rent,Operating Expense,Debit,100.00,5700.00",
        "1,2022-01-03,Deposit,Sales Revenue,Credit,1000.00,6000.00",
        "1,1/3/2022,Deposit,Sales Revenue,Credit,1000.00,6000.00",
        "2,1/31/2022,Beans,COGS,Debit,200.00,5800.00",
        "4,2/5/2022,Deposit,Sales Revenue,Credit,400.00,6100.00",
        "5,2022-02-20,Draw,Owner Draw,Debit,50.00,6050.00",
    ],
    SECONDARY: [
        "1,2022-01-14,Funding,Internal Transfer,Credit,400.00,400.00",
        "2,1/15/2022,Pay run,Payroll,Debit,400.00,0.00",
    ],
    CARD: [
        "1,2022-01-05,Local Print Shop,Debit,30.00,30.00",
        "2,1/9/2022,Utility Company,Debit,20.00,50.00",
        "3,2022-01-12,Coffee Supplier,Debit,40.00,90.00",
        "4,2022-01-20,Corner Hardware,Debit,10.00,100.00",
        "5,2022-01-28,Payment to CC,Credit,100.00,0.00",
    ],
    SALES: [
        "1,2022-01-03,06:00:00,2,3.00,10,Coffee,Latte,Small",
        "2,1/3/2022,11:59:59,1,3.25,10,Coffee,Latte,Small",
        "3,2022-01-04,12:00:00,3,2.50,20,Tea,Chai,Large",
        "4,2022-01-04,22:00:00,1,2.50,20,Tea,Chai,Lg",
        "5,not a date,15:00:00,1,4.00,30,Bakery,Scone,Plain",
    ],
    PAYROLL: [
        "7,Worker A,Barista,Employee Pay,Checking Secondary,2022-01-15,300.00",
        "7,Worker A,Barista,Employee Pay,Checking Secondary,1/15/2022,350.00",
        "9,Worker B,Designer,Contractor Pay,Checking Secondary,2022-01-15,100.00",
        "7,Worker A,Manager,Employee Pay,Checking Secondary,2022-02-15,500.00",
        "9,Worker B,Designer,Contractor Pay,Checking Secondary,2022-03-15,80.00",
    ],
}
LANDING_REPORT = [
    (
        1,
        "2022-01",
        1,
        1000,
        800,
        200,
        5700,
        40.0,
        None,
        Decimal("19.25"),
        "STARTUP_PERIOD",
        False,
    ),
    (1, "2022-02", 1, 400, 500, -100, 6050, 125.0, 7.6, None, "CRITICAL", True),
]


def all_tables(warehouse):
    return [
        warehouse.table(layer, name)
        for layer, names in TABLES.items()
        for name in names
    ]


def test_stored_books_match_derived_books(spark, warehouse, messy_folder):
    derived = Books(spark, messy_folder)
    alerts_table = warehouse.gold("shortage_alerts")
    alerts_table.overwrite(
        shortage_alerts(derived.monthly_summary()).filter("business_id = 1")
    )
    Refresh(warehouse).run(derived.raw)
    assert_same_rows(alerts_table.read(), shortage_alerts(derived.monthly_summary()))
    stored = open_books(spark, warehouse.location)
    assert isinstance(stored, StoredBooks)
    for dataset in (
        "transactions",
        "cash_flow",
        "monthly_summary",
        "dim_product",
        "fact_sales",
        "fact_payroll",
    ):
        assert getattr(stored, dataset)().columns == getattr(derived, dataset)().columns
        assert_same_rows(getattr(stored, dataset)(), getattr(derived, dataset)())


def test_cli_lists_queries_and_rejects_unknown_parameters(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "top_products", "anywhere", "--set", "limit=3"])
    assert "it has: count" in capsys.readouterr().err
