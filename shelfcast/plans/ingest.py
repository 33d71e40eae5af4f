"""Jobs that ingest uploaded files and the store sales feed into persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import feed, price_updates, wide_export
from shelfcast.schemas import CALENDAR_TYPES, ID_COLUMNS, PRICE_KEY, PRICE_TYPES
from shelfcast.sources import uploads
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs
from shelfcast.storage.workspace import checkpoint


def ingest_sales_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploaded wide-format sales files into ``uploaded_sales`` in long format, quarantining invalid lines."""
    outputs = Outputs(spark, out_dir)
    lines = _quarantine(
        uploads.read_sales_lines(Tables(spark, data_dir).csv_uploads),
        outputs,
        "rejected_sales",
    )
    long_sales = uploads.filter_accepted(lines).selectExpr(
        "file_id", "line_no", *ID_COLUMNS, "inline(days)"
    )
    return outputs.table("uploaded_sales").replace(long_sales).read()


def ingest_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid uploaded price lines to ``uploaded_prices`` and return every line with its validation status."""
    outputs = Outputs(spark, out_dir)
    lines = _quarantine(
        uploads.read_price_lines(Tables(spark, data_dir).csv_uploads),
        outputs,
        "rejected_prices",
    )
    outputs.table("uploaded_prices").replace(uploads.filter_accepted(lines))
    return lines.filter("line_no IS NOT NULL").select(
        "file_id", "line_no", "status", *PRICE_TYPES
    )


def ingest_calendar_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest valid line per day label from the uploaded calendars to ``uploaded_calendar``."""
    outputs = Outputs(spark, out_dir)
    lines = _quarantine(
        uploads.read_calendar_lines(Tables(spark, data_dir).csv_uploads),
        outputs,
        "rejected_calendar",
    )
    days = uploads.get_latest_per_key(lines, ["d"]).select(*CALENDAR_TYPES, "file_id")
    return outputs.table("uploaded_calendar").replace(days).read()


def upsert_weekly_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded price files into the ``prices`` table, keeping one row per store, item and week."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    lines = _quarantine(
        uploads.read_price_lines(tables.csv_uploads), outputs, "rejected_prices"
    )
    price_table = outputs.table("prices", PRICE_KEY)
    price_updates.initialise_price_table(price_table, tables.weekly_prices)
    price_updates.upsert_price_lines(price_table, lines)
    return price_table.read().select(*PRICE_TYPES, "action", "file_id")


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the sales feed into the ``history`` table, inserting new days and series and updating restated days."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    history_table = outputs.table("history", feed.DAY_KEY)
    feed.initialize_history_table(history_table, tables.history())
    outputs.table("unusable_postings").replace(
        feed.unusable_postings(tables.sales_feed, tables.calendar)
    )
    feed.upsert_feed_days(
        history_table, feed.aggregate_feed_by_day(tables.sales_feed, tables.calendar)
    )
    return history_table.read()


def export_wide_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the history merged with the feed as CSV, in the wide format used for training.

    Each export is written to a new numbered directory under ``wide_sales``. Returns each series' cells as written.
    """
    tables = Tables(spark, data_dir)
    export = wide_export.WideExport.of(tables.history(), tables.sales_feed)
    write_csv(
        export.as_columns(), Outputs(spark, out_dir).numbered_folder("wide_sales")
    )
    return export.as_text()


def _quarantine(lines: DataFrame, outputs: Outputs, table_name: str) -> DataFrame:
    """Write rejected lines to ``table_name`` and return all lines, checkpointed so the files are parsed only once."""
    parsed = checkpoint(lines)
    outputs.table(table_name).replace(uploads.filter_rejected(parsed))
    return parsed
