"""Jobs that analyse demand patterns, gaps and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import clustering, statistics
from shelfcast.operators import demand, hierarchy, pricing, sketches
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs


def flag_hard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the series whose intermittent or erratic demand needs separate treatment."""
    return demand.classify_demand(Tables(spark, data_dir).history().daily("day"))


def estimate_intermittent_demand(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Estimate each series' daily demand with Croston's method, which suits intermittent demand."""
    return demand.croston_rates(Tables(spark, data_dir).history().daily("day"), alpha)


def safety_stock(
    spark: SparkSession, data_dir: str, lead_days: int = 7, service_percent: int = 95
) -> DataFrame:
    """Compute each series' safety stock from its historical lead-time demand."""
    return demand.compute_safety_stock(
        Tables(spark, data_dir).history().daily(), lead_days, service_percent
    )


def zero_sales_runs(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Find long runs of zero-sales days, which likely indicate stock-outs or delistings."""
    return demand.find_zero_runs(
        Tables(spark, data_dir).history().daily("day"), min_days
    )


def sales_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 28
) -> DataFrame:
    """Compute each series' autocorrelation to guide lag feature selection."""
    return statistics.autocorrelation(Tables(spark, data_dir).history(), max_lag)


def cluster_weekly_shapes(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster the series that meet the minimum sales volume by their weekday demand profile."""
    profiles = clustering.compute_weekday_profiles(
        Tables(spark, data_dir).history().with_volume().daily()
    )
    return clustering.cluster_profiles(profiles, n_clusters)


def price_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed, forward-filled, backfilled and zero-filled daily prices per series."""
    tables = Tables(spark, data_dir)
    return pricing.audit_price_gaps(
        tables.history().with_prices(tables.weekly_prices).daily("own_price")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly sales per series."""
    tables = Tables(spark, data_dir)
    return pricing.estimate_elasticity(
        tables.history().with_prices(tables.weekly_prices).weekly("own_price")
    )


def weekly_hierarchy_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll sales up to weekly units and revenue by department, category, store, state and chain."""
    tables = Tables(spark, data_dir)
    levels = ("dept_id", "cat_id", "store_id", "state_id")
    weekly = (
        tables.history().with_prices(tables.weekly_prices).weekly(*levels, "sell_price")
    )
    return hierarchy.weekly_rollup(weekly, levels)


def event_and_snap_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's sales lift on event and SNAP days relative to regular days."""
    history = Tables(spark, data_dir).history()
    return hierarchy.calendar_lift(
        history.daily("cat_id", "state_id"), history.calendar_by_date()
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of positive daily sales per store and category."""
    return sketches.selling_day_quantiles(
        Tables(spark, data_dir).history().daily("store_id", "cat_id")
    )


def approx_selling_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write mergeable HLL sketches to ``item_sketches`` and estimate the distinct items sold per store and week."""
    tables = Tables(spark, data_dir)
    hll_sketches = sketches.sketch_selling_items(tables.sales_feed, tables.calendar)
    return sketches.count_selling_items(
        Outputs(spark, out_dir).table("item_sketches").replace(hll_sketches).read()
    )
