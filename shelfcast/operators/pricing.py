"""Price coverage and price elasticity for each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def audit_price_gaps(daily: DataFrame) -> DataFrame:
    """Count each series' days with observed and filled prices. ``daily`` has ``own_price``, null where missing."""
    running_window = (
        Window.partitionBy("id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily_with_counts = daily.withColumn(
        "priced_so_far", count("own_price").over(running_window)
    )
    gaps = daily_with_counts.groupBy(
        "id", expr("if(own_price IS NULL, priced_so_far, NULL) AS priced_before_gap")
    ).agg(count("*").alias("n_days"), F.sum("sales").alias("sales"))
    totals = gaps.groupBy("id").agg(
        expr("sum(if(priced_before_gap IS NULL, n_days, 0)) AS priced_days"),
        expr("sum(if(priced_before_gap > 0, n_days, 0)) AS forward_days"),
        expr("sum(if(priced_before_gap = 0, n_days, 0)) AS leading_days"),
        expr("max(if(priced_before_gap IS NULL, 0, n_days)) AS longest_gap"),
        expr("sum(if(priced_before_gap IS NULL, 0, sales)) AS unpriced_sales"),
    )
    return totals.selectExpr(
        "id",
        "priced_days",
        "forward_days",
        "if(priced_days > 0, leading_days, 0) AS backward_days",
        "if(priced_days > 0, 0, leading_days) AS zero_days",
        "longest_gap",
        "unpriced_sales",
    )


def estimate_elasticity(
    weekly: DataFrame, min_weeks: int = 8, min_price_range: float = 0.001
) -> DataFrame:
    """Regress each series' log weekly demand on its log price. ``weekly`` comes from ``History.weekly``.

    Only weeks with positive sales and a positive observed price are used. The estimates are null if there
    are too few such weeks or too little price variation.
    """
    observations = weekly.selectExpr(
        "id",
        "sales / n_days AS demand",
        "if(sales > 0 AND own_price > 0, own_price, NULL) AS price",
    )
    has_enough_data = f"count(price) >= {min_weeks} AND max(price) - min(price) >= double({min_price_range})"
    return observations.groupBy("id").agg(
        expr("count(price) AS n_weeks"),
        expr(
            f"if({has_enough_data}, regr_slope(ln(demand), ln(price)), NULL) AS elasticity"
        ),
        expr(
            f"if({has_enough_data}, regr_intercept(ln(demand), ln(price)), NULL) AS intercept"
        ),
    )
