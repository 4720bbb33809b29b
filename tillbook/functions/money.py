"""Exact decimal arithmetic for monetary amounts.

Division uses enough decimal places that rounding half away from zero gives the same result as rounding the exact
quotient. The `_sql` variants are for the published views, which must be defined as SQL strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY_TYPE = "decimal(18,2)"

# The precision is low enough that dividing by a count keeps 18 decimal places. Spark's built-in avg keeps six,
# which can cause double rounding.
_DIVIDEND_TYPE = "decimal(22,2)"


def zero_if_null(money: Column | str) -> Column:
    return coalesce(money, lit(0).cast(MONEY_TYPE))


def total(money: Column | str, condition: Column | None = None) -> Column:
    """Sum amounts, optionally filtered by `condition`. Return null if there are no values to sum."""
    money = col(money) if isinstance(money, str) else money
    return F.sum(money if condition is None else when(condition, money)).cast(
        MONEY_TYPE
    )


def total_or_zero(money: Column | str, condition: Column | None = None) -> Column:
    return zero_if_null(total(money, condition))


def divide_by_count(money: Column, count: Column) -> Column:
    """Divide an amount by a count and round to cents. Return null if the count is zero."""
    return try_divide(money.cast(_DIVIDEND_TYPE), count).cast(MONEY_TYPE)


def mean(money: Column | str) -> Column:
    """Return the mean of the non-null values, rounded to cents."""
    return divide_by_count(F.sum(money), F.count(money))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to one decimal place, or null if `denominator` is not positive."""
    return when(
        denominator > 0,
        F.round(try_divide(numerator, denominator.cast(MONEY_TYPE)), 3) * 100,
    ).cast("double")


def total_sql(money: str) -> str:
    return f"CAST(sum({money}) AS {MONEY_TYPE})"


def mean_sql(expr: str, result_type: str = MONEY_TYPE) -> str:
    return f"CAST(try_divide(CAST(sum({expr}) AS {_DIVIDEND_TYPE}), count({expr})) AS {result_type})"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded to one decimal place, or null if `denominator` is not positive."""
    return f"CASE WHEN {denominator} > 0 THEN CAST(round(try_divide({numerator}, {denominator}), 1) AS double) END"


def signed_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded to one decimal place. `denominator` may be negative; zero yields null."""
    return f"CAST(round(try_divide({numerator}, {denominator}), 3) * 100 AS double)"


def percent_sql(numerator: str, denominator: str, otherwise: str = "NULL") -> str:
    """Build SQL for a percentage rounded to one decimal place, or `otherwise` if `denominator` is not positive."""
    return f"CASE WHEN {denominator} > 0 THEN {signed_percent_sql(numerator, denominator)} ELSE {otherwise} END"
