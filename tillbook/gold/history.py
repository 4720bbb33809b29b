"""Employee history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

HISTORY_COLUMNS = (
    "employee_id",
    "version",
    "business_id",
    "employee_name",
    "role",
    "pay_type",
    "account",
    "valid_from",
    "valid_to",
    "is_current",
)


def employee_versions(payroll: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, starting a new version when an employee's business, name, role, type or account changes.

    A version is valid from its first pay date (inclusive) to that of the next version (exclusive). Cleaned payroll
    has at most one payment per employee per day, so the date range bounds the size of each window partition.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("pay_date")
    tracked_attributes = struct(
        "business_id", "employee_name", "role", "type", "account"
    )
    changes = (
        payroll.dropna(subset=["employee_id", "pay_date"])
        .withColumn(
            "is_change",
            ~tracked_attributes.eqNullSafe(
                lag(tracked_attributes).over(employee_window)
            ),
        )
        .filter("is_change")
    )
    next_valid_from = lead("pay_date").over(employee_window)
    version_columns = {
        "version": row_number().over(employee_window),
        "pay_type": col("type"),
        "valid_from": col("pay_date"),
        "valid_to": next_valid_from,
        "is_current": next_valid_from.isNull(),
    }
    return changes.withColumns(version_columns).select(*HISTORY_COLUMNS)
