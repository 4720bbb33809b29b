"""Cash shortage analytics: episodes, drivers, flag backtests and revenue stress tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tillbook.functions.money import MONEY_TYPE, divide_by_count, percent, total
from tillbook.gold.monthly import (
    EXPENSE_COLUMNS,
    MONTH_KEYS,
    baseline,
    dated_months,
    month_window,
    monthly_summary,
    lead_by_months,
)
from tillbook.rules import DEFAULT_RULES, Rules


def shortage_episodes(summary: DataFrame) -> DataFrame:
    """Group consecutive flagged months into episodes. An episode is `recovered` if the next calendar month has data."""
    month_index_window = Window.partitionBy("business_id").orderBy("month_index")
    return (
        dated_months(summary)
        .withColumn("is_followed", lead_by_months("month_key", 1).isNotNull())
        .filter("needs_ai_suggestion")
        .withColumn(
            "episode", col("month_index") - row_number().over(month_index_window)
        )
        .groupBy("business_id", "episode")
        .agg(
            F.min("month_key").alias("start_month"),
            F.max("month_key").alias("end_month"),
            count("*").cast("int").alias("months"),
            max_by("shortage_flag", "shortage_severity").alias("worst_flag"),
            total("net_cash_flow").alias("total_net_cash_flow"),
            F.min("month_end_balance").alias("lowest_balance"),
            bool_and("is_followed").alias("recovered"),
        )
        .drop("episode")
    )


def with_ranked_causes(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a `causes` array comparing revenue and the four expenses with their baselines, worst cash impact first."""
    metrics = ("cash_revenue", *EXPENSE_COLUMNS)
    with_baselines = summary.withColumns(
        {f"usual_{metric}": baseline(metric, rules) for metric in metrics}
    )

    def build_cause(metric: str) -> Column:
        deviation = col(metric) - col(f"usual_{metric}")
        return struct(
            (-deviation if metric in EXPENSE_COLUMNS else deviation)
            .cast(MONEY_TYPE)
            .alias("cash_impact"),
            lit(metric).alias("driver"),
            col(metric).alias("amount"),
            col(f"usual_{metric}").alias("baseline"),
        )

    return with_baselines.select(
        *summary.columns, sort_array(array(*map(build_cause, metrics))).alias("causes")
    )


def shortage_drivers(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return five ranked rows per flagged month with a baseline: one for revenue and one for each expense."""
    flagged_months = with_ranked_causes(summary, rules).filter(
        col("needs_ai_suggestion") & (col("month_number") > 1)
    )
    return flagged_months.select(
        *MONTH_KEYS, "shortage_flag", posexplode("causes").alias("offset", "cause")
    ).select(
        *MONTH_KEYS,
        "shortage_flag",
        *[f"cause.{name}" for name in ("driver", "amount", "baseline", "cash_impact")],
        (col("offset") + 1).alias("driver_rank"),
    )


def flag_backtest(summary: DataFrame, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Return flag transition frequencies across all businesses for each horizon, measured in calendar months."""
    future_flags = {
        f"flag_after_{months}": lead_by_months("shortage_flag", months)
        for months in horizons
    }
    flags_by_horizon = map_from_arrays(lit(list(horizons)), array(*future_flags))
    total_pairs = F.sum("pairs").over(
        Window.partitionBy("horizon_months", "shortage_flag")
    )
    return (
        dated_months(summary)
        .withColumns(future_flags)
        .select(
            "shortage_flag",
            explode(flags_by_horizon).alias("horizon_months", "later_flag"),
        )
        .dropna()
        .groupBy("horizon_months", "shortage_flag", "later_flag")
        .agg(count("*").alias("pairs"))
        .withColumn("share_pct", percent(col("pairs"), total_pairs))
    )


def revenue_stress_test(
    summary: DataFrame, rules: Rules = DEFAULT_RULES, cuts: Sequence[int] = (10, 25, 50)
) -> DataFrame:
    """Recompute monthly flags with revenue reduced by each percentage in `cuts` and expenses held constant.

    Lost revenue carries forward to all later balances and also lowers the baselines.
    """
    scenario_keys = ["business_id", "cut_pct"]
    lost_revenue = divide_by_count(col("cash_revenue") * col("cut_pct"), lit(100))
    stressed_cash_flow = summary.withColumn(
        "cut_pct", explode(lit(sorted(set(cuts))))
    ).select(
        *scenario_keys,
        "month_key",
        "total_expenses",
        (col("cash_revenue") - lost_revenue).cast(MONEY_TYPE).alias("cash_revenue"),
        (col("net_cash_flow") - lost_revenue).cast(MONEY_TYPE).alias("net_cash_flow"),
        (
            col("month_end_balance")
            - F.sum(lost_revenue).over(month_window(scenario_keys))
        )
        .cast(MONEY_TYPE)
        .alias("month_end_balance"),
        col("shortage_flag").alias("actual_flag"),
    )
    return monthly_summary(stressed_cash_flow, rules, by=scenario_keys).select(
        *scenario_keys,
        "month_key",
        col("cash_revenue").alias("stressed_revenue"),
        col("net_cash_flow").alias("stressed_net_cash_flow"),
        col("month_end_balance").alias("stressed_balance"),
        col("shortage_flag").alias("stressed_flag"),
        "actual_flag",
    )
