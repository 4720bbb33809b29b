"""Month-over-month staff turnover for each business."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, isnull, lag, when

from tillbook.functions.dates import month_index
from tillbook.functions.money import percent, total, total_or_zero
from tillbook.gold.monthly import MONTH_KEYS, dated_months, lead_by_months


def staff_turnover(monthly_pay: DataFrame) -> DataFrame:
    """Compute headcount, new hires, returning employees and departures per business and month.

    Every metric except `headcount` is null unless the business has payroll in the previous calendar month. Otherwise
    the first month would count everyone as a new hire, and a missing month would count everyone as leaving and returning.
    """
    previous_paid_month = lag(month_index()).over(
        Window.partitionBy("business_id", "employee_id").orderBy("month_key")
    )
    employee_months = (
        monthly_pay.dropna(subset=["month_key", "employee_id"])
        .groupBy(*MONTH_KEYS, "employee_id")
        .agg(total("total_paid").alias("paid"))
        .withColumn("months_since", month_index() - previous_paid_month)
    )
    is_new_hire = isnull("months_since")
    monthly_totals = employee_months.groupBy(*MONTH_KEYS).agg(
        count("*").alias("headcount"),
        count_if(is_new_hire).alias("hires"),
        count_if(col("months_since") > 1).alias("returns"),
        total_or_zero("paid", is_new_hire).alias("new_hire_pay"),
    )
    previous_headcount = lead_by_months("headcount", -1)
    departures = previous_headcount - (col("headcount") - col("hires") - col("returns"))
    return dated_months(monthly_totals).select(
        *MONTH_KEYS,
        "headcount",
        *[
            when(previous_headcount.isNotNull(), col(name)).alias(name)
            for name in ("hires", "returns", "new_hire_pay")
        ],
        departures.alias("departures"),
        percent(departures, previous_headcount).alias("turnover_pct"),
    )
