"""Derive one price per series and day from the weekly price file."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from shelfcast.functions.arrays import (
    merge_spans,
    spans_to_array,
    spans_to_filled_array,
)
from shelfcast.functions.numbers import nan_to_null, deterministic_mean
from shelfcast.operators.partitioning import hint_merge_join, task_count
from shelfcast.schemas import PRICE_KEY, STORE_ITEM_KEY


def mean_weekly_prices(prices: DataFrame, min_rows: int = 0) -> DataFrame:
    """Average prices to one row per store, item and week, so duplicate keys cannot fan out a join with sales.

    The mean is deterministic because a last-bit difference could cross a tree's split threshold. The result
    is partitioned by store and item, with the partition count sized for the number of price rows or
    ``min_rows``, whichever is larger.
    """
    partitioned = prices.repartition(
        task_count(prices.sparkSession, max(prices.count(), min_rows)), *STORE_ITEM_KEY
    )
    return partitioned.groupBy(*PRICE_KEY).agg(
        deterministic_mean(nan_to_null("sell_price")).alias("sell_price")
    )


def filter_prices_by_series(prices: DataFrame, series: DataFrame) -> DataFrame:
    """Filter prices to the given series before any further processing."""
    return prices.join(
        series.select(*STORE_ITEM_KEY), list(STORE_ITEM_KEY), "left_semi"
    )


def price_spans(
    prices: DataFrame, weeks: Sequence[int | None], n_series: int = 0
) -> DataFrame:
    """Return the sorted ``(start, end, value)`` price spans for each store and item.

    ``weeks`` holds the week at each position of a time axis; prices for other weeks are ignored. Duplicate keys
    are averaged first, so no array is longer than the axis, however many rows one item has. Consecutive
    weeks with the same price are merged into one span.
    """
    weekly_prices = (
        mean_weekly_prices(prices, n_series * len(set(weeks)))
        .filter("sell_price IS NOT NULL")
        .join(
            broadcast(prices.sparkSession.createDataFrame(week_spans(weeks))),
            "wm_yr_wk",
        )
    )
    span = struct("start", "end", col("sell_price").alias("value"))
    unmerged_spans = weekly_prices.groupBy(*STORE_ITEM_KEY).agg(
        sort_array(collect_list(span)).alias("price_spans")
    )
    return unmerged_spans.withColumn("price_spans", merge_spans(col("price_spans")))


def with_price_spans(
    series: DataFrame, prices: DataFrame, weeks: Sequence[int | None], n_series: int = 0
) -> DataFrame:
    """Left-join ``price_spans`` on store and item; null where there is no price.

    The join sorts the series within the price partitions. Pass ``n_series`` to keep those small when prices are sparse.
    """
    return series.join(
        hint_merge_join(price_spans(prices, weeks, n_series)),
        list(STORE_ITEM_KEY),
        "left",
    )


def filled_prices(length: int) -> Column:
    """Return the price at each position, forward-filled and then backfilled, defaulting to 0."""
    return coalesce(
        spans_to_filled_array(col("price_spans"), length),
        array_repeat(lit(0.0), length),
    )


def observed_prices() -> Column:
    """Return the observed price at each position, or null; the array ends at the last observed price."""
    return coalesce(spans_to_array(col("price_spans")), array())


def week_spans(weeks: Sequence[int | None]) -> pa.Table:
    """Split a time axis into ``(wm_yr_wk, start, end)`` spans of consecutive positions in the same week."""
    spans, start = [], 0
    for week, positions in groupby(weeks):
        end = start + len(list(positions))
        spans.append({"wm_yr_wk": week, "start": start, "end": end})
        start = end
    schema = pa.schema({"wm_yr_wk": pa.int64(), "start": pa.int32(), "end": pa.int32()})
    return pa.Table.from_pylist(spans, schema)
