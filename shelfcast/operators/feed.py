"""Validation and aggregation of store postings, and upserts into the sales history.

A posting may be delivered more than once, so postings are deduplicated. They are then summed per series
and date into a *feed day*, which overwrites any existing history value for that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from shelfcast.functions.arrays import constant_array
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.history import History
from shelfcast.operators.partitioning import (
    repartition_by_series,
    hint_merge_join,
    task_count,
)
from shelfcast.schemas import ID_COLUMNS
from shelfcast.storage.table import Table
from shelfcast.storage.workspace import scratch_folder

DAY_KEY = ("id", "date")


def validate_postings(feed_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each posting's ``date`` and a ``fault`` column with its validation error, or null if it is valid."""
    fault_expr = "CASE WHEN id IS NULL THEN 'no_id' WHEN date IS NULL THEN 'unknown_day' END AS fault"
    return feed_df.join(calendar.table("date", "date_place"), "d", "left").selectExpr(
        "*", fault_expr
    )


def get_valid_postings(feed_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the postings that have a series id and match a calendar day, adding its ``date``."""
    return feed_df.filter("id IS NOT NULL").join(
        calendar.table("date", "date_place"), "d"
    )


def unusable_postings(feed_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the distinct postings to quarantine, each with its ``fault``."""
    return (
        validate_postings(feed_df, calendar)
        .filter("fault IS NOT NULL")
        .select(*feed_df.columns, "fault")
        .distinct()
    )


def sum_posted_sales() -> Column:
    """Return an aggregate expression that sums posted units, treating null as 0."""
    return expr("sum(bigint(coalesce(sales, 0)))")


def aggregate_feed_by_day(feed_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Sum distinct postings into ``(id, date, date_place, sales)``.

    Deduplication and aggregation share a single shuffle, whose partition count scales with the feed size.
    """
    valid_df = get_valid_postings(feed_df, calendar).select(
        "posting_id", *DAY_KEY, "date_place", "sales"
    )
    partitioned_df = valid_df.repartition(
        task_count(feed_df.sparkSession, feed_df.count()), *DAY_KEY
    )
    return (
        partitioned_df.distinct()
        .groupBy(*DAY_KEY, "date_place")
        .agg(sum_posted_sales().alias("sales"))
    )


def get_latest_series_attributes(
    feed_df: DataFrame, order_col: str = "posted_at"
) -> DataFrame:
    """Return the latest non-null value of each id column per series, ordered by ``order_col``."""
    versions_df = (
        feed_df.filter("id IS NOT NULL")
        .groupBy(*ID_COLUMNS)
        .agg(F.max(order_col).alias(order_col))
    )
    latest_exprs = [
        f"max(if({name} IS NULL, NULL, struct({order_col}, {name}))).{name} AS {name}"
        for name in ID_COLUMNS[1:]
    ]
    return versions_df.groupBy("id").agg(*map(expr, latest_exprs))


def feed_as_long_sales(feed_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the feed days in the unpivoted sales schema: ``(id columns, d, sales)``."""
    day_label = get(
        constant_array((day.label for day in calendar.dates()), "string"), "date_place"
    )
    n_postings = feed_df.count()
    feed_days_df, attributes_df = (
        repartition_by_series(df, n_postings)
        for df in (
            aggregate_feed_by_day(feed_df, calendar),
            get_latest_series_attributes(feed_df),
        )
    )
    enriched_df = feed_days_df.join(hint_merge_join(attributes_df), "id")
    return enriched_df.select(*ID_COLUMNS, day_label.alias("d"), "sales")


def initialize_history_table(table: Table, history: History) -> None:
    """Create the history table from the wide sales if it does not already exist."""
    if not table.exists():
        table.replace(
            history.daily().selectExpr(
                "*", "'wide' AS source", "bigint(NULL) AS previous_sales"
            )
        )


def upsert_feed_days(table: Table, feed_days_df: DataFrame) -> None:
    """Upsert feed days into a history table.

    ``source`` and ``previous_sales`` are always relative to the original wide sales, so the upsert is
    idempotent.
    """
    with scratch_folder(table.spark, "feed") as staging_path:
        feed_days_df = Table(table.spark, staging_path).replace(feed_days_df).read()
        existing_df = table.matching(feed_days_df)
        wide_sales_df = existing_df.selectExpr(
            *DAY_KEY, "if(source = 'wide', sales, previous_sales) AS previous_sales"
        )
        table.upsert(
            feed_days_df.join(
                hint_merge_join(wide_sales_df), list(DAY_KEY), "left"
            ).selectExpr(
                *DAY_KEY,
                "sales",
                "if(previous_sales IS NULL, 'new', 'restated') AS source",
                "previous_sales",
            )
        )
