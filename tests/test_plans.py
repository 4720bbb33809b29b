"""Test the physical plan properties that determine whether queries scale to large datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.support import configured, collect_tuples
from tillbook.books import Books
from tillbook.plans.refresh import Refresh
from tillbook.query_index import all_queries
from tillbook.reports.views import REPORTS, report, view_name
from tillbook.silver.cleaning import clean
from tillbook.sources.feeds import FEEDS
from tillbook.storage.scratch import temporary_stages
from tillbook.storage.warehouse import Warehouse

UNSTAGED_QUERIES = [
    *REPORTS,
    "balance_breaks",
    "double_card_charges",
    "recurring_charges",
    "feed_coverage_gaps",
    "overdraft_spells",
    "category_statement",
    "revenue_stress_test",
    "shortage_advice",
    "shortage_flag_backtest",
    "top_products",
    "weekday_daypart_sales",
    "daily_sales_forecast",
]


def get_explain_output(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture(scope="module")
def refreshed(spark, sample_folder, tmp_path_factory):
    warehouse = Warehouse.with_prefix(
        spark, str(tmp_path_factory.mktemp("planned")), "planned", by_day=False
    )
    Refresh(warehouse).run(Books(spark, sample_folder(0.001)).raw)
    return warehouse


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_cleaning_uses_one_shuffle_with_map_side_deduplication(
    spark, messy_folder, feed
):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_explain_output(Books(spark, messy_folder).cleaned(feed)),
        re.MULTILINE,
    )
    assert operators.count("Exchange") == 1 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")


@pytest.mark.parametrize("name", UNSTAGED_QUERIES)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    spark, refreshed, as_if_large, name
):
    plan = get_explain_output(all_queries()[name](spark, refreshed.location))
    assert not re.findall("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_kpi_summary_prunes_sales_scan_to_two_columns(spark, refreshed):
    plan = get_explain_output(spark.table(view_name(refreshed, "business_kpi_summary")))
    assert "ReadSchema: struct<revenue:decimal(18,2),business_id:bigint>" in plan


def test_vendor_report_scans_only_card_debits(spark, refreshed):
    plan = get_explain_output(
        spark.table(view_name(refreshed, "credit_card_vendor_spend"))
    )
    assert (
        re.search(r"PartitionFilters: .*account_key\S* = 3", plan)
        and "EqualTo(type,Debit)" in plan
    )


@pytest.mark.parametrize("name", REPORTS)
def test_business_filter_is_pushed_down_to_every_scan(spark, refreshed, name):
    plan = get_explain_output(
        spark.table(view_name(refreshed, name)).where("business_id = 2")
    )
    assert plan.count("EqualTo(business_id,2)") == plan.count("ReadSchema") > 0


def test_payroll_report_splits_skewed_join_partition(spark, refreshed):
    payroll_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        *[
            "if(id % 3 = 0, 1, id) AS business_id",
            "if(id % 3 = 0, '2022-03', '2022-04') AS month_key",
        ],
        *[
            "md5(string(id)) AS employee_name",
            "'Barista' AS role",
            "'Bonus' AS type",
            "decimal(id) AS total_paid",
        ],
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with configured(spark, skew_join_conf):
        analysis_df = report(
            "payroll_analysis",
            payroll=payroll_df,
            summary=refreshed.gold("fact_monthly_summary").read(),
        )
        assert len(
            analysis_df.toArrow()
        ) == 60_000 and "skew=true" in get_explain_output(analysis_df)
