"""Sales rollups over the product and location hierarchies.

All sums use map-side partial aggregation, so even a store with a third of all series does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, inline_outer

from shelfcast.functions.calendar import snap_flag
from shelfcast.functions.numbers import to_decimal_amount
from shelfcast.schemas import UNKNOWN


def explode_hierarchy_nodes(levels: Sequence[str]) -> Column:
    """Generate a ``(level, node)`` row for each ancestor of a series, plus one for the grand total."""
    node_exprs = [
        f"struct('{level}' AS level, coalesce({level}, '{UNKNOWN}') AS node)"
        for level in levels
    ]
    return expr(
        f"inline(array({', '.join(node_exprs)}, struct('total' AS level, 'all' AS node)))"
    )


def count_series_per_node(series_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Count the series under each node. The output ``id`` is a ``(level, node)`` struct."""
    counts_df = (
        series_df.select(explode_hierarchy_nodes(levels))
        .groupBy("level", "node")
        .count()
    )
    return counts_df.selectExpr("struct(level, node) AS id", "count AS n_series")


def aggregate_sales_by_node(daily_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Sum daily sales per node, returning ``(id, date, sales)`` rows that any series operator accepts."""
    return (
        daily_df.select("date", "sales", explode_hierarchy_nodes(levels))
        .groupBy("level", "node", "date")
        .agg(F.sum("sales").alias("sales"))
        .selectExpr("struct(level, node) AS id", "date", "sales")
    )


def weekly_rollup(weekly_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Aggregate units, revenue and selling series per node and week from ``History.weekly`` rows with prices."""
    leaf_totals_df = weekly_df.groupBy(*levels, "wm_yr_wk").agg(
        F.sum("sales").alias("units"),
        F.sum(to_decimal_amount(expr("sales * sell_price"))).alias("revenue"),
        count_if("has_selling_day").alias("selling_series"),
    )
    return (
        leaf_totals_df.select("*", explode_hierarchy_nodes(levels))
        .groupBy("level", "node", "wm_yr_wk")
        .agg(
            expr("sum(units) AS units"),
            expr("double(sum(revenue)) AS revenue"),
            expr("sum(selling_series) AS selling_series"),
        )
    )


def calendar_lift(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Compute each category's mean sales lift on event and SNAP benefit days, relative to days with neither.

    ``daily_df`` must have ``cat_id`` and ``state_id``. It is pre-aggregated by date before the join to
    ``calendar_df``, which has one row per date.
    """
    totals_df = daily_df.groupBy(
        expr(f"coalesce(cat_id, '{UNKNOWN}') AS cat_id"), "state_id", "date"
    ).agg(count("*").alias("n_days"), F.sum("sales").alias("sales"))
    demand_drivers = expr("""array_distinct(filter(
            array(
                struct('event' AS kind, event_name_1 AS driver),
                struct('event' AS kind, event_name_2 AS driver),
                struct('event_type' AS kind, event_type_1 AS driver),
                struct('event_type' AS kind, event_type_2 AS driver),
                struct('snap' AS kind, if(snap = 1, 'snap', NULL) AS driver)
            ),
            occasion -> occasion.driver IS NOT NULL
        ))""")
    means_df = (
        totals_df.join(calendar_df, "date")
        .withColumn("snap", snap_flag())
        .select("cat_id", "n_days", "sales", inline_outer(demand_drivers))
        .groupBy("cat_id", "kind", "driver")
        .agg(
            F.sum("n_days").alias("n_days"),
            (F.sum("sales") / F.sum("n_days")).alias("mean_sales"),
        )
    )
    baseline_mean = expr("max(if(kind IS NULL, mean_sales, NULL))").over(
        Window.partitionBy("cat_id")
    )
    return (
        means_df.withColumn("plain_mean", baseline_mean)
        .filter("kind IS NOT NULL")
        .selectExpr("*", "try_divide(mean_sales, plain_mean) AS lift")
    )
