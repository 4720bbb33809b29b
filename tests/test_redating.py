"""Changing date formats must produce the same tables as a full refresh, without rewriting months that lose no rows."""

from dataclasses import replace

import pytest

from tests.support import assert_same_rows, raw_rows, collect_tuples, uploads
from tillbook.functions.dates import parses_differently
from tillbook.plans.maintenance import change_rules
from tillbook.plans.refresh import Refresh
from tillbook.rules import Rules
from tillbook.sources.feeds import SALES

DEFAULT_RULES = Rules()
EXTENDED_DATE_RULES = replace(
    DEFAULT_RULES, date_formats=(*DEFAULT_RULES.date_formats, "dd.MM.yyyy")
)


def make_sale(txn_id, txn_date, product=7):
    return txn_id, txn_date, "9:00:00", 1, 4, product, "Tea", "Chai", "Small"


def refresh(warehouse, rows_by_feed):
    Refresh(warehouse).run(
        lambda feed: raw_rows(warehouse.spark, feed, rows_by_feed.get(feed, []))
    )


def test_product_keys_are_reassigned_when_deduplication_keeps_a_different_product(
    daily_warehouse,
):
    refresh(
        daily_warehouse,
        {
            SALES: [
                make_sale(1, "2022-01-05"),
                make_sale(2, "2022-03-05"),
                make_sale(2, "07.02.2022", product=5),
            ]
        },
    )
    change_rules(daily_warehouse, EXTENDED_DATE_RULES)
    assert_same_rows(
        daily_warehouse.gold("fact_sales").read().select("product_id", "product_key"),
        [(5, 1), (7, 2)],
    )


def test_reordering_formats_affects_only_ambiguous_dates(spark):
    df = spark.createDataFrame(
        [("3/4/2022",), ("4/4/2022",), ("13/4/2022",), ("2022-03-04",), (None,)],
        "day string",
    )
    month_first = ["yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy"]
    day_first = ["yyyy-MM-dd", "d/M/yyyy", "M/d/yyyy"]
    assert collect_tuples(
        df.filter(parses_differently(df.day, month_first, day_first))
    ) == [("3/4/2022",)]
