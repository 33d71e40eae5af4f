"""Export the merged sales history in wide format, with one column per day label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_join, col, get, size, transform

from shelfcast.functions.arrays import constant_array
from shelfcast.operators.feed import get_latest_series_attributes, get_valid_postings
from shelfcast.operators.history import History
from shelfcast.operators.merged import MergedHistory
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.schemas import ID_COLUMNS, quote_identifier
from shelfcast.storage.workspace import checkpoint


@dataclass(frozen=True)
class WideExport:
    """Sales prepared for a wide-format export.

    ``series`` holds the id columns and ``cells``, an array of sales aligned with ``labels``. Missing days are null.
    """

    series: DataFrame
    labels: list[str]

    @classmethod
    def of(cls, history: History, feed: DataFrame) -> WideExport:
        """Build an export covering every label from the earliest to the latest date of any series, without a pivot."""
        feed_date_range = (
            get_valid_postings(feed, history.calendar)
            .agg(F.min("date"), F.max("date"))
            .first()
        )
        history_dates = (
            []
            if history.series.select("id").isEmpty()
            else [day.date for day in history.days]
        )
        dates = sorted(date for date in (*feed_date_range, *history_dates) if date)
        merged = MergedHistory.of(history, feed)
        # When labels share a date, only the first gets its sales, to avoid double counting on re-import.
        index_by_label = {
            label: index if label == day.label else None
            for index, day in enumerate(merged.axis)
            if dates and dates[0] <= day.date <= dates[-1]
            for label in day.labels
        }
        known = history.series.select(*ID_COLUMNS)
        attributes = known.unionByName(
            get_latest_series_attributes(feed).join(
                hint_merge_join(known), "id", "left_anti"
            )
        )
        cells = transform(
            constant_array(index_by_label.values(), "int"), merged.sales_at
        )
        series = merged.series.join(hint_merge_join(attributes), "id").select(
            *ID_COLUMNS, cells.alias("cells")
        )
        return cls(checkpoint(series), list(index_by_label))

    def as_columns(self) -> DataFrame:
        """Return the id columns and one column per label."""
        day_exprs = [
            f"get(cells, {index}) AS {quote_identifier(label)}"
            for index, label in enumerate(self.labels)
        ]
        return self.series.selectExpr(*ID_COLUMNS, *day_exprs)

    def as_text(self) -> DataFrame:
        """Return each series' comma-separated cells, with the first and last label and the non-null cell count."""
        labels = constant_array(self.labels, "string")
        return self.series.select(
            "id",
            get(labels, 0).alias("first_d"),
            get(labels, len(self.labels) - 1).alias("last_d"),
            size(array_compact("cells")).alias("filled_cells"),
            array_join(col("cells").cast("array<string>"), ",", "").alias("cells"),
        )
