"""Approximate aggregates from fixed-size sketches, which are built per task and can be merged across groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from shelfcast.functions.arrays import constant_array, explode_parallel_arrays
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.partitioning import series_task_count
from shelfcast.schemas import UNKNOWN

# KLL quantile sketch size, giving a maximum rank error of about 0.04%.
KLL_SIZE = 8192
# Log2 of the number of HyperLogLog registers, giving distinct counts a standard error under 1%.
HLL_LOG_REGISTERS = 14


def selling_day_quantiles(
    daily: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of positive daily sales per store and category."""
    probabilities = constant_array(
        (percentile / 100 for percentile in percentiles), "double"
    )
    quantiles = kll_sketch_get_quantile_bigint("sketch", probabilities)
    return (
        daily.filter("sales > 0")
        .groupBy("store_id", expr(f"coalesce(cat_id, '{UNKNOWN}') AS cat_id"))
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint("sales", KLL_SIZE).alias("sketch"),
        )
        .select(
            "*",
            explode_parallel_arrays(
                percent=constant_array(percentiles, "int"), value=quantiles
            ),
        )
        .select("store_id", "cat_id", "percent", "n", "value")
    )


def equal_frequency_cuts(
    features: DataFrame, columns: Sequence[str], n_bins: int = 64
) -> DataFrame:
    """Estimate equal-frequency bin edges for each of the given columns in a single pass.

    Per-task sketches are merged in two stages, by bucket and then by feature, so that no task merges
    much more than the square root of the number of sketches.
    """
    probabilities = constant_array((i / n_bins for i in range(1, n_bins)), "double")
    bin_edges = kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        features.withColumn(
            "_bucket",
            spark_partition_id() % math.isqrt(series_task_count(features.sparkSession)),
        )
        .groupBy("_bucket")
        .agg(
            count("*").alias("n"),
            *[kll_sketch_agg_double(name, KLL_SIZE).alias(name) for name in columns],
        )
        .unpivot("n", list(columns), "feature", "sketch")
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .select("feature", "n", posexplode(bin_edges).alias("place", "value"))
        .selectExpr("feature", "place + 1 AS cut", "n", "value")
    )


def sketch_selling_items(feed: DataFrame, calendar: Calendar) -> DataFrame:
    """Build an HLL sketch of the items sold per store and week. Duplicate postings do not affect the sketch."""
    positive_sales = feed.filter(
        "sales > 0 AND store_id IS NOT NULL AND item_id IS NOT NULL"
    )
    # Items are hashed first because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("item_id"), HLL_LOG_REGISTERS)
    return (
        positive_sales.join(calendar.table("wm_yr_wk"), "d")
        .groupBy("store_id", "wm_yr_wk")
        .agg(sketch.alias("items"))
    )


def count_selling_items(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into approximate distinct counts per store and week, per store, per week and overall.

    ``all_stores`` distinguishes rows aggregated over all stores from rows for a store whose id is ``all``.
    """
    return (
        sketches.cube("store_id", "wm_yr_wk")
        .agg(
            grouping("store_id").alias("merged"),
            hll_sketch_estimate(hll_union_agg("items")).alias("n_items"),
        )
        .selectExpr(
            "coalesce(store_id, 'all') AS store_id",
            "merged = 1 AS all_stores",
            "coalesce(string(wm_yr_wk), 'all') AS week",
            "n_items",
        )
    )
