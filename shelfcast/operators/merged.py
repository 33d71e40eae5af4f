"""Sales history merged with feed days, where each series can have its own gaps and end date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from shelfcast.config import WARMUP_DAYS, FoldSettings
from shelfcast.functions.arrays import constant_array, spans_to_array
from shelfcast.operators.calendar import Day
from shelfcast.operators.features import add_sales_features
from shelfcast.operators.feed import DAY_KEY, aggregate_feed_by_day
from shelfcast.operators.folds import walk_forward_folds
from shelfcast.operators.history import History
from shelfcast.operators.partitioning import repartition_by_series, hint_merge_join
from shelfcast.schemas import SALES_FEATURES


@dataclass(frozen=True)
class MergedHistory:
    """Wide and posted sales, packed as one row per series. Posted sales take precedence.

    ``series`` has the history's ``cells`` and ``copies``, the ``posted`` sales indexed by position on
    ``axis`` (the full calendar), and the sorted ``dates`` present in either source. ``cell_places`` maps
    each axis index to the corresponding index in ``cells``.
    """

    series: DataFrame
    axis: list[Day]
    cell_places: list[int | None]

    @classmethod
    def of(cls, history: History, feed_df: DataFrame) -> MergedHistory:
        """Merge the history and the feed with a single join of packed series.

        Postings are aggregated by day first, so the collected arrays are bounded by the calendar length.
        """
        span = expr(
            "struct(date_place AS start, date_place + 1 AS end, sales AS value, date)"
        )
        n_postings = feed_df.count()
        feed_days_df = repartition_by_series(
            aggregate_feed_by_day(feed_df, history.calendar), n_postings
        )
        posted_df = feed_days_df.groupBy("id").agg(
            sort_array(collect_list(span)).alias("spans")
        )
        cell_index_by_date = {
            day.date: index
            for index, day in enumerate(history.days[history.first_day :])
        }
        wide_dates = when(col("in_wide"), constant_array(cell_index_by_date, "date"))
        dates = coalesce(
            sort_array(array_union(wide_dates, "spans.date")), wide_dates, "spans.date"
        )
        wide_df = history.series.selectExpr("id", "cells", "copies", "true AS in_wide")
        series_df = repartition_by_series(
            wide_df.join(hint_merge_join(posted_df), "id", "full"),
            history.max_rows() + n_postings,
        ).select(
            "id",
            "cells",
            "copies",
            spans_to_array(col("spans")).alias("posted"),
            get("spans", 0)["date"].alias("first_posted"),
            dates.alias("dates"),
        )
        axis = history.calendar.dates()
        return cls(series_df, axis, [cell_index_by_date.get(day.date) for day in axis])

    def sales_at(self, axis_index: Column) -> Column:
        """Return a series' merged sales at ``axis_index``, or null if it has no data for that date."""
        cell_index = get(constant_array(self.cell_places, "int"), axis_index)
        wide_sales = when(
            cell_index.isNotNull(),
            coalesce(get("cells", cell_index), lit(0)) * col("copies"),
        )
        return coalesce(get("posted", axis_index), wide_sales)

    def daily(self, last_days: int | None = None) -> DataFrame:
        """Explode into ``(id, date, sales, is_posted)``, optionally keeping the latest ``last_days`` rows per series."""
        return self._unfold("0" if last_days is None else f"size(dates) - {last_days}")

    def sizes(self) -> DataFrame:
        """Return each series' daily row count as ``n_days``."""
        return self.series.selectExpr("id", "bigint(size(dates)) AS n_days")

    def folds(self, settings: FoldSettings = FoldSettings()) -> DataFrame:
        """Return the walk-forward folds, counted back from each series' own end date."""
        return walk_forward_folds(self.series, settings)

    def touched_features(self) -> DataFrame:
        """Compute lag and rolling features for feed days and for rows whose lookback window includes one.

        Each series is exploded only from the warm-up before its first feed day. Series without one are skipped.
        """
        recent_df = self._unfold(
            f"coalesce(int(array_position(dates, first_posted)) - 1 - {WARMUP_DAYS}, size(dates))"
        )
        series_window = Window.partitionBy("id").orderBy("date")
        expanding_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_posted_date = expr("max(if(is_posted, date, NULL))").over(expanding_window)
        flagged_df = recent_df.withColumn(
            "is_touched",
            last_posted_date >= lag("date", WARMUP_DAYS).over(series_window),
        )
        return (
            add_sales_features(flagged_df)
            .filter("is_touched")
            .select(*DAY_KEY, "sales", *SALES_FEATURES)
        )

    def _unfold(self, offset_expr: str) -> DataFrame:
        dates = constant_array((day.date for day in self.axis), "date")
        return (
            self.series.selectExpr(
                "*", f"get(dates, greatest({offset_expr}, 0)) AS since"
            )
            .select("*", posexplode(dates).alias("place", "date"))
            .filter("date >= since")
            .withColumn("sales", self.sales_at(col("place")))
            .filter("sales IS NOT NULL")
            .selectExpr(
                *DAY_KEY, "sales", "get(posted, place) IS NOT NULL AS is_posted"
            )
        )


def apply_restatements(history: History, feed_df: DataFrame) -> History:
    """Overwrite the history's sales with matching feed days, without adding new series or dates."""
    days = history.days[history.first_day :]
    restated_df = aggregate_feed_by_day(feed_df, history.calendar).filter(
        col("date") <= (days[-1].date if days else None)
    )
    posted_df = restated_df.groupBy("id").agg(
        map_from_entries(collect_list(struct("date", "sales"))).alias("posted")
    )

    def restate_cell(cell: Column, date: Column) -> Column:
        return coalesce(try_element_at("posted", date), cell * col("copies"))

    cells = zip_with(
        "cells", constant_array((day.date for day in days), "date"), restate_cell
    )
    series_df = (
        history.series.join(hint_merge_join(posted_df), "id", "left")
        .withColumn("cells", cells)
        .drop("posted")
    )
    return history.with_series(series_df).without_copies()
