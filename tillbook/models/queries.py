"""Entry points that train each model on a folder of books and return its results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.books import open_books
from tillbook.gold.monthly import monthly_checking
from tillbook.models import seasons
from tillbook.models.cash_forecast import forecast_net_cash
from tillbook.models.categories import suggest_categories
from tillbook.models.risk import predict_shortage_risk
from tillbook.models.sales_forecast import forecast_daily_sales
from tillbook.models.segments import segment_businesses, build_trading_profiles
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.feeds import MAIN


def seasonal_indexes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the seasonal revenue index for each region and calendar month."""
    books = open_books(spark, folder, rules)
    return seasons.fit_seasonal_indexes(
        monthly_checking(books.cleaned(MAIN)), books.register()
    )


def business_segments(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster businesses by the times of day and week at which they make sales."""
    books = open_books(spark, folder, rules)
    return segment_businesses(
        build_trading_profiles(books.sale_lines(), books.rules), num_segments
    )


def shortage_risk_model(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    train_through: str = "2023-05",
) -> DataFrame:
    """Predict each business's probability of a next-month loss, for the months after the training period."""
    return predict_shortage_risk(
        open_books(spark, folder, rules).cash_flow(), train_through
    )


def net_cash_forecast(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    train_through: str = "2023-09",
) -> DataFrame:
    """Forecast each business's net cash flow for the next three months, with an 80% prediction interval."""
    return forecast_net_cash(
        open_books(spark, folder, rules).cash_flow(), train_through
    )


def daily_sales_forecast(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    train_through: date = date(2023, 11, 30),
) -> DataFrame:
    """Forecast each business's daily point-of-sale revenue for the next four weeks."""
    return forecast_daily_sales(
        open_books(spark, folder, rules).sale_lines(), train_through
    )


def ledger_category_model(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    train_before: date = date(2023, 7, 1),
) -> DataFrame:
    """Suggest a category for each main-account line that is uncategorised, undated or after the training period."""
    books = open_books(spark, folder, rules)
    return suggest_categories(books.cleaned(MAIN), books.rules, train_before)
