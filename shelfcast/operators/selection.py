"""Rank series by sales volume and select series for training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    expr,
    row_number,
    try_divide,
)

from shelfcast.config import MIN_TOTAL_SALES, TOP_N_SERIES
from shelfcast.operators.history import History
from shelfcast.operators.prices import filter_prices_by_series
from shelfcast.operators.running import (
    RunningAggregate,
    running_row_number,
    with_running_aggregates,
)
from shelfcast.storage.workspace import checkpoint

# Maximum number of selected series for which the join keys are small enough to broadcast.
_MAX_BROADCAST_SERIES = 10_000


def _sales_rank_order() -> list[Column]:
    return [desc("total_sales"), asc("id")]


def series_totals(daily: DataFrame) -> DataFrame:
    """Aggregate total sales, day count, selling-day count, and first and last sale dates per series."""
    return daily.groupBy("id").agg(
        expr("coalesce(sum(sales), 0) AS total_sales"),
        expr("count(*) AS n_days"),
        expr("count_if(sales > 0) AS selling_days"),
        expr("min(if(sales > 0, date, NULL)) AS first_sale"),
        expr("max(if(sales > 0, date, NULL)) AS last_sale"),
    )


def top_series(totals: DataFrame, n: int = TOP_N_SERIES) -> DataFrame:
    """Return the top ``n`` rows by ``total_sales`` with their ``sales_rank``, breaking ties by id."""
    top_sellers = totals.orderBy(_sales_rank_order()).limit(n)
    return top_sellers.withColumn(
        "sales_rank", row_number().over(Window.orderBy(_sales_rank_order()))
    )


def rank_by_volume(
    totals: DataFrame, n: int = TOP_N_SERIES, min_total_sales: int = MIN_TOTAL_SALES
) -> DataFrame:
    """Rank all series by sales, adding cumulative sales and a flag for those selected for training."""
    ranked = with_running_aggregates(
        totals,
        group=[],
        order=_sales_rank_order(),
        sales_rank=running_row_number(),
        cumulative_sales=RunningAggregate(F.sum, col("total_sales")),
    )
    has_volume = col("total_sales") >= min_total_sales
    return ranked.withColumns(
        {"has_volume": has_volume, "selected": has_volume & (col("sales_rank") <= n)}
    )


def top_per_store(
    totals: DataFrame, n: int = TOP_N_SERIES, min_total_sales: int = MIN_TOTAL_SALES
) -> DataFrame:
    """Return each store's top ``n`` series that meet ``min_total_sales``, with their share of store sales.

    Spark also applies the rank limit before the shuffle, so no single task sorts all series of a large store.
    """
    store_window = Window.partitionBy("store_id").orderBy(_sales_rank_order())
    top_sellers = totals.withColumn(
        "store_rank", row_number().over(store_window)
    ).filter(col("store_rank") <= n)
    store_totals = totals.groupBy("store_id").agg(
        F.sum("total_sales").alias("store_sales")
    )
    return (
        top_sellers.filter(col("total_sales") >= min_total_sales)
        .join(store_totals, "store_id")
        .withColumn("store_share", try_divide("total_sales", "store_sales"))
        .select("store_id", "store_rank", "id", "total_sales", "store_share")
    )


def select_for_training(
    history: History,
    prices: DataFrame,
    n: int | None = TOP_N_SERIES,
    min_total_sales: int = MIN_TOTAL_SALES,
) -> History:
    """Select the top ``n`` series by sales (all if ``None``), drop those below ``min_total_sales``, and join prices.

    Dropped series are not replaced. Selection runs before the join, so only the selected series' prices are shuffled.
    """
    if n is None:
        return history.with_volume(min_total_sales).with_prices(prices)
    top_sellers = top_series(history.with_totals().series, n)
    selected = checkpoint(top_sellers.filter(col("total_sales") >= min_total_sales))
    lookup = broadcast(selected) if n <= _MAX_BROADCAST_SERIES else selected
    return replace(history, series=selected, max_series=lambda: n).with_prices(
        filter_prices_by_series(prices, lookup)
    )
