"""Test models and estimates for holdout accuracy, future data leakage and behavior on sparse input."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, isnull, sort_array, when

from tests.support import (
    assert_same_rows,
    raw_rows,
    run_sql,
    collect_tuples,
    write_raw_tables,
)
from tillbook import duckdb_sql
from tillbook.analytics import sketches
from tillbook.analytics.queries import approx_active_counts
from tillbook.books import Books
from tillbook.models import queries
from tillbook.models.cash_forecast import forecast_net_cash
from tillbook.models.categories import suggest_categories
from tillbook.models.risk import predict_shortage_risk
from tillbook.models.sales_forecast import forecast_daily_sales
from tillbook.models.seasons import fit_seasonal_indexes
from tillbook.models.segments import segment_businesses, build_trading_profiles
from tillbook.silver.cleaning import clean
from tillbook.sources.feeds import MAIN, SALES
from tillbook.storage.scratch import stage


@pytest.fixture(scope="module")
def books(spark, sample_folder):
    return Books(spark, sample_folder(0.1))


@pytest.fixture(scope="module")
def cash_flow(books):
    return stage(books.cash_flow())


@pytest.fixture(scope="module")
def sales(books):
    return stage(books.sale_lines())


def perturb_later_rows(df, is_after_cutoff, *amount_cols):
    """Alter the amount columns in rows after the cutoff and repartition the result."""
    perturbed_cols = {
        name: when(is_after_cutoff, -3 * col(name)).otherwise(col(name))
        for name in amount_cols
    }
    return df.withColumns(perturbed_cols).repartition(3)


def test_risk_model_ranks_critical_months_higher_without_leakage(cash_flow):
    scored_df = predict_shortage_risk(cash_flow)
    rows = scored_df.collect()
    assert len(rows) == cash_flow.filter("month_key >= '2023-06'").count() and all(
        0 <= row.risk <= 1 for row in rows
    )
    positives, negatives = (
        np.array([row.risk for row in rows if row.next_critical is label])
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() >= 0.58

    perturbed_df = perturb_later_rows(
        cash_flow, col("month_key") > "2023-06", "cash_revenue", "net_cash_flow"
    )
    scored_dfs = scored_df, predict_shortage_risk(perturbed_df)
    assert_same_rows(
        *[df.filter("month_key = '2023-06'").drop("next_critical") for df in scored_dfs]
    )


def test_cash_forecast_beats_naive_baseline_with_calibrated_intervals(cash_flow):
    forecast_df = forecast_net_cash(cash_flow)
    baseline = dict(
        collect_tuples(
            cash_flow.filter("month_key = '2023-09'"), "business_id", "net_cash_flow"
        )
    )
    rows = forecast_df.collect()
    assert {row[:2] for row in rows} == {
        (business, f"2023-{month}") for business in baseline for month in (10, 11, 12)
    }
    observed_rows = [row for row in rows if row.actual is not None]
    total_abs_error = sum(
        abs(float(row.actual) - row.forecast) for row in observed_rows
    )
    assert total_abs_error <= sum(
        abs(row.actual - baseline[row.business_id]) for row in observed_rows
    )
    assert (
        0.65
        <= np.mean(
            [
                row.forecast_low <= row.actual <= row.forecast_high
                for row in observed_rows
            ]
        )
        <= 0.95
    )

    perturbed_df = perturb_later_rows(
        cash_flow, col("month_key") > "2023-09", "cash_revenue", "net_cash_flow"
    )
    assert_same_rows(
        forecast_net_cash(perturbed_df).drop("actual"), forecast_df.drop("actual")
    )


def test_sales_forecast_beats_seasonal_naive_baseline(sales):
    daily_revenue = {
        row[:2]: float(row[2] or 0)
        for row in sales.groupBy("business_id", "date").sum("revenue").collect()
    }
    forecast_df = forecast_daily_sales(sales)
    rows = forecast_df.collect()
    active_ids = {
        business
        for business, day in daily_revenue
        if day and date(2023, 11, 3) <= day <= date(2023, 11, 30)
    }
    assert sorted(row[:2] for row in rows) == [
        (b, date(2023, 12, day)) for b in sorted(active_ids) for day in range(1, 29)
    ]
    assert all(
        float(row.actual_revenue) == daily_revenue.get(row[:2], 0) for row in rows
    )

    actual, forecast = np.array(
        [(float(row.actual_revenue), row.forecast_revenue) for row in rows]
    ).T
    baseline = [
        daily_revenue.get(
            (row.business_id, date(2023, 11, 24 + (row.date.day - 1) % 7)), 0
        )
        for row in rows
    ]
    assert ((actual - forecast) ** 2).sum() <= 0.8 * ((actual - baseline) ** 2).sum()

    perturbed_df = perturb_later_rows(
        sales, isnull("date") | (col("date") > "2023-11-30"), "revenue"
    )
    assert_same_rows(
        forecast_daily_sales(perturbed_df).drop("actual_revenue"),
        forecast_df.drop("actual_revenue"),
    )


def test_segments_are_compact_and_deterministic(sales):
    profiles_df = build_trading_profiles(sales)
    segmented_df = segment_businesses(profiles_df)
    matrix = np.array(collect_tuples(segmented_df))
    features = matrix[:, 1:-1]
    segments = matrix[:, -1].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(segment_businesses(profiles_df.repartition(5)), segmented_df)


def test_identical_profiles_share_a_segment(spark):
    profiles_df = spark.createDataFrame(
        [(n, n % 2 * 1.0) for n in range(8)], "business_id bigint, morning_share double"
    )
    assert set(
        collect_tuples(segment_businesses(profiles_df), "morning_share", "segment")
    ) == {(0.0, 0), (1.0, 1)}


def test_category_model_is_accurate_on_holdout_rows(books):
    rows = collect_tuples(
        suggest_categories(books.cleaned(MAIN)),
        "label",
        "predicted_category",
        "confidence",
    )
    assert all(predicted and 0 <= confidence <= 1 for _, predicted, confidence in rows)
    assert np.mean([label == predicted for label, predicted, _ in rows if label]) >= 0.9


def test_category_model_trains_only_on_labels_before_cutoff_and_ignores_case(spark):
    rows = [
        (1, "2023-01-01", "Hill Dairy, inv 12", "COGS", "Debit", "20.50", 0),
        (2, "2023-01-02", "Tax Office", "Taxes", "Debit", "20.50", 0),
        (3, "2023-07-01", "HILL DAIRY, INV 13", "Marketing", "Debit", "21.50", 0),
        (4, "2023-01-03", "hill dairy, inv 13", None, "Debit", "21.50", 0),
        (5, "pending", "Vale Tax Office", "Payroll", "Debit", "9.10", 0),
        (6, None, None, None, None, None, None),
    ]
    predictions_df = suggest_categories(clean(raw_rows(spark, MAIN, rows), MAIN))
    actual = {row[0]: row[2:] for row in collect_tuples(predictions_df)}
    assert [actual[txn_id][:2] for txn_id in (3, 4, 5)] == [
        ("Marketing", "COGS"),
        (None, "COGS"),
        ("Payroll", "Other"),
    ]
    assert (
        actual.keys() == {3, 4, 5, 6}
        and actual[3][2] == actual[4][2]
        and actual[6][1] in ("COGS", "Other")
    )


def test_seasonal_fit_matches_observed_revenue_totals(spark, books):
    observed_sql = f"""
        SELECT region_name, business_id, month_key[6:]::int, cash_revenue::double
        FROM ({duckdb_sql.statement("monthly_checking")}) LEFT JOIN businesses USING (business_id)
        WINDOW own AS (PARTITION BY business_id)
        QUALIFY month_key > min(month_key) OVER own AND month_key < max(month_key) OVER own AND cash_revenue > 0"""
    rows = run_sql(books.folder, observed_sql)[1]
    fit = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.seasonal_indexes(spark, books.folder))
    }
    assert fit.keys() == {(region, month) for region, _, month, _ in rows}

    group_ids = np.array(
        [list(fit).index((region, month)) for region, _, month, _ in rows]
    )
    business_ids = np.array([row[1] for row in rows])
    revenue = np.array([row[3] for row in rows])
    observation_counts, indexes = np.array(list(fit.values())).T
    level = (
        np.bincount(business_ids, revenue)[business_ids]
        / np.bincount(business_ids, indexes[group_ids])[business_ids]
    )
    assert np.bincount(group_ids, level * indexes[group_ids]) == pytest.approx(
        np.bincount(group_ids, revenue), rel=1e-9
    )
    assert list(np.bincount(group_ids)) == list(
        observation_counts
    ) and indexes.mean() == pytest.approx(1)


def test_recovers_seasonal_indexes_when_only_a_small_business_connects_months(spark):
    true_indexes = {2: 1, 3: 40, 4: 3, 5: 900}
    businesses = {1: (10**9, [2, 3]), 2: (1, [3, 4]), 3: (10**8, [4, 5])}
    rows = [
        (b, f"2022-0{month}", level * true_indexes[month])
        for b, (level, months) in businesses.items()
        for month in months
    ]
    rows += [
        (business, boundary_month, 7)
        for business in businesses
        for boundary_month in ("2021-01", "2023-01", None)
    ]
    monthly_df = spark.createDataFrame(
        rows, "business_id bigint, month_key string, cash_revenue bigint"
    )
    fit_df = fit_seasonal_indexes(
        monthly_df, spark.createDataFrame([], "business_id bigint, region_name string")
    )
    expected = {
        month: 4 * index / sum(true_indexes.values())
        for month, index in true_indexes.items()
    }
    assert dict(collect_tuples(fit_df, "month", "seasonal_index")) == pytest.approx(
        expected, rel=1e-6
    )


def test_models_handle_a_single_day_of_history(spark, tmp_path):
    tables = {
        MAIN.name: [(1, "2023-09-30", "Takings", "Sales Revenue", "Credit", 50, 50)],
        SALES.name: [
            (n, "2023-11-30", "09:00:00", n, 4, 1, "Tea", "Chai", "Small", n)
            for n in (1, -1)
        ],
    }
    folder = write_raw_tables(tmp_path, tables)
    intervals = collect_tuples(
        queries.net_cash_forecast(spark, folder),
        "forecast_low",
        "forecast",
        "forecast_high",
    )
    assert len(intervals) == 3 and all(
        -math.inf < low < forecast == 50 < high < math.inf
        for low, forecast, high in intervals
    )
    forecast_df = queries.daily_sales_forecast(spark, folder).select(
        "business_id", "forecast_revenue"
    )
    assert all(
        revenue > 0 if business == 1 else revenue == 0
        for business, revenue in collect_tuples(forecast_df)
    )
    assert collect_tuples(queries.shortage_risk_model(spark, folder)) == [
        (1, "2023-09", 0.5, None)
    ]
    assert collect_tuples(
        queries.ledger_category_model(spark, folder), "predicted_category"
    ) == [("Other",)]


def test_models_score_exactly_the_expected_rows_on_messy_data(spark, messy_folder):
    def query_expected(sql):
        return run_sql(
            messy_folder,
            duckdb_sql.inline_dependencies(f"-- uses: dated_months, fact_sales\n{sql}"),
        )[1]

    risk_df = (
        queries.shortage_risk_model(spark, messy_folder)
        .filter("risk BETWEEN 0 AND 1")
        .drop("risk")
    )
    outcomes_sql = """
        SELECT own.business_id, own.month_key, later.shortage_flag = 'CRITICAL' FROM dated_months own
        LEFT JOIN dated_months later ON later.business_id = own.business_id AND later.serial = own.serial + 1
        WHERE own.month_key >= '2023-06'"""
    assert_same_rows(risk_df, query_expected(outcomes_sql))

    cash_df = queries.net_cash_forecast(spark, messy_folder).filter(
        "forecast BETWEEN forecast_low AND forecast_high"
    )
    actuals_sql = """
        SELECT business_id, month_key, net_cash_flow
        FROM (SELECT business_id, unnest(['2023-10', '2023-11', '2023-12']) AS month_key
              FROM dated_months origin WHERE origin.month_key = '2023-09')
        LEFT JOIN dated_months USING (business_id, month_key)"""
    assert_same_rows(
        cash_df.filter("forecast_high < 1e9").select(
            "business_id", "month_key", "actual"
        ),
        query_expected(actuals_sql),
    )

    segmented_df = (
        queries.business_segments(spark, messy_folder)
        .filter("segment BETWEEN 0 AND 4")
        .drop("segment")
    )
    hour_predicates = [
        f"hour BETWEEN {start} AND {end}"
        for start, end in [(6, 11), (12, 14), (15, 17), (18, 21)]
    ]
    shares_sql = ", ".join(
        f"count(*) FILTER ({predicate}) / count(*)"
        for predicate in [*hour_predicates, "isodow(date) > 5"]
    )
    assert_same_rows(
        segmented_df,
        query_expected(
            f"SELECT business_id, {shares_sql} FROM fact_sales GROUP BY business_id"
        ),
    )

    predictions_df = queries.ledger_category_model(spark, messy_folder)
    labels_sql = """
        SELECT transaction_id, if(category IN ('Taxes', 'cogs'), 'Other', category) FROM clean_checking_main
        WHERE category IS NULL OR date IS NULL OR date >= '2023-07-01'"""
    valid_predictions_df = predictions_df.filter(
        "predicted_category IS NOT NULL AND confidence BETWEEN 0 AND 1"
    )
    assert_same_rows(
        valid_predictions_df.select("transaction_id", "label"),
        query_expected(labels_sql),
    )


def test_category_model_predicts_the_only_training_class(spark):
    rows = [
        (1, "2022-01-01", "Mill", "COGS", "Debit", 5, 0),
        (2, "2023-12-01", "Unseen", None, "Credit", 7, 0),
    ]
    predictions_df = suggest_categories(clean(raw_rows(spark, MAIN, rows), MAIN))
    assert collect_tuples(predictions_df, "predicted_category", "confidence") == [
        ("COGS", 1.0)
    ]


@pytest.fixture(params=["sample", "messy"])
def either_books(request, spark, books, messy_folder):
    return books if request.param == "sample" else Books(spark, messy_folder)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(either_books):
    sales_df = either_books.sale_lines()
    grouped_df = sales_df.groupBy("month_key", "product_category").agg(
        sort_array(collect_list("revenue"))
    )
    sorted_revenue = {row[:2]: row[2] for row in collect_tuples(grouped_df) if row[2]}
    estimates = {
        row[:2]: row[2:] for row in collect_tuples(sketches.sale_quantiles(sales_df))
    }
    assert estimates.keys() == sorted_revenue.keys()
    for group, (count, *values) in estimates.items():
        assert count == len(sorted_revenue[group]) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(sorted_revenue[group], value) + 1
            max_rank = bisect_right(sorted_revenue[group], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_active_counts_are_within_tolerance(spark, either_books):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT business_id), count(DISTINCT product_id)
        FROM (SELECT *, unnest([month_key, 'Q' || quarter(date) || ' ' || year(date), month_key[:4]]) AS period
              FROM ({duckdb_sql.statement("fact_sales")}) WHERE date IS NOT NULL)
        GROUP BY period"""
    exact_counts = {
        row[0]: row[1:] for row in run_sql(either_books.folder, exact_sql)[1]
    }
    estimates = {
        row[1]: row[2:]
        for row in collect_tuples(approx_active_counts(spark, either_books.folder))
    }
    assert estimates.keys() == exact_counts.keys()
    for period, counts in exact_counts.items():
        assert estimates[period][0] == counts[0] and estimates[period] == pytest.approx(
            counts, rel=0.05, abs=2
        )
