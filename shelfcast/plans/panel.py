"""Jobs that validate, reshape and select the training inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.config import MIN_TOTAL_SALES, TOP_N_SERIES
from shelfcast.operators import compaction, feed, panel, selection, validation, wide
from shelfcast.schemas import CALENDAR_COLUMNS
from shelfcast.sources.csv_files import InputFiles
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs

TRAINING_INPUTS = ("sales_wide", "day_calendar", "weekly_prices")


def build_panel(
    spark: SparkSession, inputs: InputFiles, out_dir: str | None = None
) -> DataFrame:
    """Build the ``panel`` table from the three CSV inputs, with price gaps filled, ordered by id and date."""
    panel_df = panel.build_panel(*inputs.read(spark))
    return Outputs(spark, out_dir).table("panel").replace(panel_df).read()


def build_feed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel with prices from the sales feed, including series not yet in the wide file."""
    tables = Tables(spark, data_dir)
    feed_sales = feed.feed_as_long_sales(tables.sales_feed, tables.calendar)
    return panel.panel_from_long(
        feed_sales, tables.calendar, tables.weekly_prices, tables.sales_feed.count()
    )


def unpivot_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide sales into the ``sales_long`` table, with one row per series and day label."""
    long_sales = wide.unpivot_sales(Tables(spark, data_dir).sales_wide)
    return Outputs(spark, out_dir).table("sales_long").replace(long_sales).read()


def load_requested_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the panel for the requested series only, and write unmatched ids to the ``unknown_ids`` table."""
    tables = Tables(spark, data_dir)
    requested_ids = tables.series_requests.selectExpr("series_id AS id")
    Outputs(spark, out_dir).table("unknown_ids").replace(
        panel.unknown_ids(tables.sales_wide, requested_ids)
    )
    return panel.load_series(
        tables.sales_wide, tables.calendar, tables.weekly_prices, requested_ids
    )


def select_training_panel(
    spark: SparkSession,
    data_dir: str,
    n: int = TOP_N_SERIES,
    min_total_sales: int = MIN_TOTAL_SALES,
) -> DataFrame:
    """Return daily training rows for the top ``n`` series that meet ``min_total_sales``, with their ``sales_rank``."""
    tables = Tables(spark, data_dir)
    selected = selection.select_for_training(
        tables.history(), tables.weekly_prices, n, min_total_sales
    )
    return (
        selected.daily("sales_rank", "state_id", "sell_price")
        .join(selected.calendar_by_date(), "date")
        .select(
            "id",
            "date",
            "sales_rank",
            "state_id",
            *CALENDAR_COLUMNS,
            "sales",
            "sell_price",
        )
    )


def rank_series_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all series by total sales and flag those that would be selected for training."""
    return selection.rank_by_volume(
        selection.series_totals(Tables(spark, data_dir).history().daily())
    )


def top_series_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-selling series per store, so that a large store cannot dominate the training set."""
    return selection.top_per_store(
        Tables(spark, data_dir).history().with_totals().series
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count data quality violations that would silently distort training, and write their keys to ``input_faults``."""
    tables = Tables(spark, data_dir)
    violations = validation.find_violations(
        tables.sales_wide, tables.calendar, tables.weekly_prices
    )
    return validation.count_violations(
        Outputs(spark, out_dir).table("input_faults").replace(violations).read()
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the training inputs downcast to the smallest numeric types that fit, and return a per-column profile."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    inputs = {name: tables.as_stored(name) for name in TRAINING_INPUTS}
    profiles = [
        compaction.profile_numeric_columns(df).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in inputs.items()
    ]
    # Safe to collect to the driver: the profile has one row per column, regardless of table size.
    profile = reduce(DataFrame.unionByName, profiles).toArrow()
    for name, df in inputs.items():
        types = {
            row["column_name"]: row["narrow_type"]
            for row in profile.to_pylist()
            if row["table_name"] == name
        }
        outputs.table(name).replace(compaction.downcast_columns(df, types))
    return spark.createDataFrame(profile)
