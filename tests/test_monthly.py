"""Test monthly shortage flags and advice against hand-calculated results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from tests.support import collect_tuples, write_raw_tables
from tillbook.analytics.queries import revenue_stress_test, shortage_advice
from tillbook.books import Books
from tillbook.functions.money import MONEY_TYPE
from tillbook.gold.monthly import monthly_summary
from tillbook.rules import DEFAULT_RULES, Rules, ShortageRules
from tillbook.sources.feeds import MAIN

# (month, revenue, expenses, balance, expected expense baseline, expected flag)
SAMPLE_YEAR = [
    ("2022-01", 1000, 1100, 5000, None, "CRITICAL"),
    ("2022-02", 1000, 500, 5000, "1100.00", "STARTUP_PERIOD"),
    ("2022-03", 1000, 500, 100, "800.00", "STARTUP_PERIOD"),
    ("2022-04", 1000, 900, 1000, "700.00", "WARNING"),
    ("2022-05", 1000, 800, 5000, "633.33", "EXPENSE_SPIKE"),
    ("2022-06", 700, 400, 5000, "733.33", "INCOME_DROP"),
    ("2022-07", 1000, 840, 1050, "700.00", "HEALTHY"),
    ("2022-09", 720, 500, 5000, "680.00", "HEALTHY"),
    ("2022-10", 0, 0, 5000, "580.00", "INCOME_DROP"),
    ("2022-11", 1000, 400, 5000, "446.67", "HEALTHY"),
]


def classify_months(spark, months, rules=DEFAULT_RULES):
    rows = [
        (1, month[0], *[Decimal(str(amount)) for amount in month[1:4]])
        for month in months
    ]
    amount_schema = ", ".join(
        f"{name} {MONEY_TYPE}"
        for name in ("cash_revenue", "total_expenses", "month_end_balance")
    )
    df = spark.createDataFrame(
        rows, f"business_id bigint, month_key string, {amount_schema}"
    )
    summary_df = monthly_summary(
        df.withColumn("net_cash_flow", expr("cash_revenue - total_expenses")), rules
    )
    return collect_tuples(
        summary_df.orderBy("month_key"),
        col("avg_3m_expenses").cast("string"),
        "shortage_flag",
    )


def test_first_matching_rule_determines_flag(spark):
    assert classify_months(spark, SAMPLE_YEAR) == [month[4:] for month in SAMPLE_YEAR]


@pytest.mark.parametrize(
    ("usual", "latest", "flag"),
    [
        ((9, 3), (9, "3.60"), "HEALTHY"),
        ((9, 3), (9, "3.61"), "EXPENSE_SPIKE"),
        ((3, 1), ("2.40", 1), "HEALTHY"),
        ((3, 1), ("2.39", 1), "INCOME_DROP"),
    ],
)
def test_thresholds_are_exact_to_the_cent(spark, usual, latest, flag):
    months = [(f"2022-0{month}", *usual, 10**10) for month in (1, 2, 3)] + [
        ("2022-04", *latest, 10**10)
    ]
    assert classify_months(spark, months)[-1][1] == flag


def test_thresholds_and_baselines_are_configurable(spark):
    rules = Rules(
        shortage=ShortageRules(
            baseline_months=1, startup_months=1, cash_buffer=Decimal("0.1")
        )
    )
    expected = [
        (None, "CRITICAL"),
        ("1100.00", "HEALTHY"),
        ("500.00", "HEALTHY"),
        ("500.00", "EXPENSE_SPIKE"),
    ]
    assert classify_months(spark, SAMPLE_YEAR[:4], rules) == expected


def test_zero_revenue_cut_leaves_flags_unchanged(spark, messy_folder):
    flags = collect_tuples(
        revenue_stress_test(spark, messy_folder, cuts=[0]),
        "stressed_flag",
        "actual_flag",
    )
    assert flags and all(stressed == actual for stressed, actual in flags)


def test_advice_covers_exactly_the_flagged_months(spark, messy_folder):
    flagged_df = (
        Books(spark, messy_folder).monthly_summary().filter("needs_ai_suggestion")
    )
    advice_rows = collect_tuples(
        shortage_advice(spark, messy_folder), "business_id", "month_key", "advice"
    )
    assert sorted((row[:2] for row in advice_rows), key=str) == sorted(
        collect_tuples(flagged_df, "business_id", "month_key"), key=str
    )
    assert all(text.endswith(".") and "null" not in text for _, _, text in advice_rows)


def test_advice_includes_loss_cause_and_recommendation(spark, tmp_path):
    rows = []
    months = [(400, 3000), (400, 3600), (400, 4200), (2500, 200), (1300, -100)]
    for month, (cogs, balance) in enumerate(months, start=1):
        rows.append(
            (
                2 * month,
                f"{month}/5/2022",
                "Takings",
                "Sales Revenue",
                "Credit",
                1000,
                None,
            )
        )
        rows.append(
            (2 * month + 1, f"{month}/9/2022", "Beans", "COGS", "Debit", cogs, balance)
        )
    advice = dict(
        collect_tuples(
            shortage_advice(spark, write_raw_tables(tmp_path, {MAIN.name: rows})),
            "month_key",
            "advice",
        )
    )
    assert advice.keys() == {"2022-04", "2022-05"}
    assert advice["2022-04"] == (
        "In April 2022 you spent 1,500.00 more than you took in. "
        "The biggest change for the worse was in the cost of goods: 2,500.00 against 400.00 on average. "
        "The account holds 200.00, enough for 0.5 months of usual expenses. "
        "Having 400.00 more would give you a safe buffer of 1.5 months. "
        "Use up stock before you reorder, and compare your suppliers' latest prices with earlier invoices."
    )
    assert "That makes 2 flagged months in a row." in advice["2022-05"]
    assert "overdrawn by 100.00" in advice["2022-05"]
