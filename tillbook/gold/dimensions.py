"""The five dimension tables: three derived from the rules and two from the cleaned feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    year,
)

from tillbook.functions.dates import date_key, is_weekend, month_key
from tillbook.functions.money import mean, divide_by_count
from tillbook.operators.frames import create_literal_df
from tillbook.operators.joins import join_dimension
from tillbook.operators.ordered import with_row_number
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.sources.feeds import ACCOUNTS
from tillbook.storage.scratch import stage

PRODUCT_COLUMNS = ("product_id", "product_category", "product_type", "product_detail")


def dim_date(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive calendar range."""
    num_days = (rules.calendar_end - rules.calendar_start).days + 1
    date_col = date_add(lit(rules.calendar_start), col("id").cast("int"))
    return spark.range(0, num_days, numPartitions=1).select(
        date_key(date_col, rules).alias("date_key"),
        date_col.alias("date"),
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
        quarter(date_col).alias("quarter"),
        date_format(date_col, "MMMM").alias("month_name"),
        date_format(date_col, "EEEE").alias("day_name"),
        month_key(date_col).alias("month_key"),
        is_weekend(date_col).alias("is_weekend"),
    )


def dim_accounts(spark: SparkSession) -> DataFrame:
    """Build the account dimension from the three accounts that every business has."""
    return create_literal_df(
        spark,
        ACCOUNTS.values(),
        "account_key bigint, account_name string, account_type string",
    )


def dim_categories(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the category dimension from the configured categories."""
    return create_literal_df(
        spark,
        rules.categories,
        "category_key bigint, category_name string, category_type string",
    )


def dim_employee(payroll: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Build the employee dimension with one row per employee, name, role, pay type and account.

    An employee's rows share one surrogate key. Pass `keys` to reuse precomputed `surrogate_keys`.
    """
    return with_surrogate_keys(
        employee_attributes(payroll), "employee_id", "employee_key", keys
    )


def employee_attributes(payroll: DataFrame) -> DataFrame:
    """Return the `dim_employee` rows without surrogate keys."""
    return payroll.select(
        "employee_id", "employee_name", "role", col("type").alias("pay_type"), "account"
    ).distinct()


def dim_product(sales: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Build the product dimension with one row per product and description, including its mean unit price.

    A product's rows share one surrogate key. Pass `keys` to reuse precomputed `surrogate_keys`.
    """
    products = sales.groupBy(*PRODUCT_COLUMNS).agg(
        mean("unit_price").alias("standard_unit_price")
    )
    return with_surrogate_keys(products, "product_id", "product_key", keys)


def price_totals(sales: DataFrame, period_columns: Iterable[str]) -> DataFrame:
    """Sum and count unit prices per product description and period."""
    return sales.groupBy(*PRODUCT_COLUMNS, *period_columns).agg(
        F.sum("unit_price").alias("price_total"), count("unit_price").alias("prices")
    )


def standard_prices(totals: DataFrame) -> DataFrame:
    """Aggregate `price_totals` into `dim_product` rows without surrogate keys."""
    return totals.groupBy(*PRODUCT_COLUMNS).agg(
        divide_by_count(F.sum("price_total"), F.sum("prices")).alias(
            "standard_unit_price"
        )
    )


def surrogate_keys(
    df: DataFrame, id_column: str, key_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys to the distinct IDs in ascending order, nulls first, starting at `after` + 1."""
    numbered_ids = with_row_number(
        df.select(id_column).distinct(), [id_column], key_column
    )
    return numbered_ids.withColumn(key_column, (col(key_column) + after).cast("int"))


def with_surrogate_keys(
    dimension: DataFrame, id_column: str, key_column: str, keys: DataFrame | None
) -> DataFrame:
    """Join `keys` to a dimension, generating them with `surrogate_keys` if none are provided."""
    if keys is None:
        dimension = stage(dimension)
        keys = surrogate_keys(dimension, id_column, key_column)
    return join_dimension(dimension, keys, [id_column], match_nulls=True)
