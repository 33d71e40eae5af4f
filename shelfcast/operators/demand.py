"""Demand pattern classification, safety stock and intermittent demand statistics.

The functions take daily rows ``(id, date, sales)``, unique by id and date. Some also require ``day``, the
zero-based row index within the series.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    try_divide,
    when,
)

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
SPARSE_INTERVAL = Fraction("1.32")
VARIABLE_CV2 = Fraction("0.49")


def _expanding_window(end_offset: int) -> WindowSpec:
    """Return a per-series window from the first row to ``end_offset``. Spark evaluates it incrementally."""
    return (
        Window.partitionBy("id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )


def classify_demand(daily_df: DataFrame) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent, lumpy or no demand. Requires ``day``.

    Thresholds are compared in integer arithmetic, so rounding cannot misclassify a series on a boundary.
    """
    size_counts_df = daily_df.groupBy("id", "sales").agg(
        count("*").alias("n"), F.min("day").alias("first_day")
    )
    stats_df = (
        size_counts_df.selectExpr(
            "*", "if(sales > 0, CAST(sales AS decimal(38)), NULL) AS size"
        )
        .groupBy("id")
        .agg(
            expr("sum(if(sales > 0, n, 0)) AS n_demands"),
            expr("sum(n) - min(if(sales > 0, first_day, NULL)) AS span"),
            expr("sum(size * n) * sum(size * n) AS squared_total"),
            expr("sum(size * size * n) AS total_squares"),
        )
    )
    cv2_numerator = "(n_demands * total_squares - squared_total)"
    is_sparse = f"span * {SPARSE_INTERVAL.denominator} >= n_demands * {SPARSE_INTERVAL.numerator}"
    is_variable = f"{cv2_numerator} * {VARIABLE_CV2.denominator} >= squared_total * {VARIABLE_CV2.numerator}"
    return stats_df.selectExpr(
        "id",
        "n_demands",
        "try_divide(span, n_demands) AS mean_interval",
        f"double({cv2_numerator}) / double(squared_total) AS size_cv2",
        f"""CASE
            WHEN n_demands = 0 THEN 'no_demand'
            WHEN {is_sparse} THEN if({is_variable}, 'lumpy', 'intermittent')
            ELSE if({is_variable}, 'erratic', 'smooth')
        END AS pattern""",
    ).selectExpr("*", "pattern <> 'smooth' AS is_hard")


def compute_safety_stock(
    daily_df: DataFrame, lead_days: int = 7, service_percent: int = 95
) -> DataFrame:
    """Compute the reorder point and safety stock that cover ``service_percent`` of past lead-time windows.

    Only windows since the series' first sale are used, and returns (negative sales) count as zero demand.
    The reorder point is always an observed lead-time demand, never an interpolated value.
    """
    lead_time_window = (
        Window.partitionBy("id")
        .orderBy("date")
        .rowsBetween(1 - lead_days, Window.currentRow)
    )
    lead_demand_df = daily_df.select(
        "id",
        expr("sum(greatest(sales, 0))").over(lead_time_window).alias("demand"),
        (F.max("sales").over(_expanding_window(1 - lead_days)) > 0).alias(
            "is_launched"
        ),
    )
    demand_window = Window.partitionBy("id").orderBy("demand")
    full_window = demand_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distribution_df = (
        lead_demand_df.filter("is_launched")
        .groupBy("id", "demand")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "covered": F.sum("n").over(demand_window),
                "n_windows": F.sum("n").over(full_window),
            }
        )
    )
    meets_service_level = f"covered * 100 >= n_windows * {service_percent}"
    return (
        distribution_df.groupBy("id", "n_windows")
        .agg(
            expr("sum(demand * n) / n_windows AS mean_lead_demand"),
            expr(f"min(if({meets_service_level}, demand, NULL)) AS reorder_point"),
            expr(
                f"n_windows - min(if({meets_service_level}, covered, NULL)) AS short_windows"
            ),
        )
        .selectExpr(
            "id",
            "n_windows",
            "mean_lead_demand",
            "reorder_point",
            "greatest(reorder_point - mean_lead_demand, 0D) AS safety_stock",
            "short_windows",
        )
    )


def find_zero_runs(
    daily_df: DataFrame, min_days: int = 7, prior_days: int = 28
) -> DataFrame:
    """Find zero-sales runs after a series' first sale, with the mean sales before each run. Requires ``day``."""
    lagged_cumulative_sales = coalesce(
        F.sum("sales").over(_expanding_window(-prior_days - 1)), lit(0)
    )
    flagged_df = daily_df.withColumns(
        {
            "run": expr("count_if(sales <> 0)").over(_expanding_window(0)),
            "is_launched": F.max("sales").over(_expanding_window(0)) > 0,
            "prior_sales": F.sum("sales").over(_expanding_window(0))
            - lagged_cumulative_sales,
            "is_last": lead("date")
            .over(Window.partitionBy("id").orderBy("date"))
            .isNull(),
        }
    )
    return (
        flagged_df.filter("sales = 0 AND is_launched")
        .groupBy("id", "run")
        .agg(
            expr("min(date) AS start_date"),
            expr("max(date) AS end_date"),
            expr("count(*) AS n_days"),
            expr("any(is_last) AS ongoing"),
            expr(f"min_by(prior_sales / least(day, {prior_days}), date) AS prior_mean"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )


def croston_rates(daily_df: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate each series' daily demand with Croston's method, or 0 if it has no sales. Requires ``day``.

    Demand sizes and inter-demand intervals are smoothed separately, and the Syntetos-Boylan (2005) bias
    correction is applied to their ratio. Exponential smoothing is computed as the equivalent weighted sum.
    Days before the first sale are ignored: the interval is initialized to the mean interval since that sale.
    """
    series_window = Window.partitionBy("id").orderBy("date")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    demand_day = when(col("sales") > 0, col("day"))
    demand_rank = count(demand_day).over(_expanding_window(0))
    n_demands = count(demand_day).over(full_window)
    mean_interval = try_divide(
        F.max("day").over(full_window) + 1 - col("day"), n_demands
    )
    weight = when(demand_rank == 1, 1.0).otherwise(alpha) * F.pow(
        1 - alpha, n_demands - demand_rank
    )
    weighted_df = daily_df.withColumns(
        {
            "wait": coalesce(
                col("day") - F.max(demand_day).over(_expanding_window(-1)),
                mean_interval,
            ),
            "weight": when(demand_day.isNotNull(), weight),
        }
    )
    smoothed_df = weighted_df.groupBy("id").agg(
        expr("count(weight) AS n_demands"),
        expr("sum(weight * sales) AS demand_size"),
        expr("sum(weight * wait) AS demand_interval"),
    )
    return smoothed_df.withColumn(
        "daily_rate",
        expr("coalesce(demand_size / demand_interval, 0)") * (1 - alpha / 2),
    )
