"""Sales history, packed as one row per series until daily rows are needed.

Exploding to daily rows multiplies the row count by the calendar length and repeats the id columns. Series
are therefore deduplicated, filtered, joined to prices and shuffled while their days are still one array,
and are exploded only in the partition that runs their windows, aggregations and model fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    first,
    get,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.config import MIN_TOTAL_SALES, FoldSettings
from shelfcast.functions.arrays import array_of, constant_array, explode_parallel_arrays
from shelfcast.operators.calendar import Calendar, Day
from shelfcast.operators.features import build_features
from shelfcast.operators.folds import walk_forward_folds
from shelfcast.operators.partitioning import (
    repartition_by_series,
    first_shuffle_task_count,
    measure_key_skew,
)
from shelfcast.operators.prices import (
    filled_prices,
    observed_prices,
    week_spans,
    with_price_spans,
)
from shelfcast.operators.wide import deduplicate_with_counts, pack_cells
from shelfcast.schemas import ID_COLUMNS, day_columns

# Maximum number of duplicates of a row to shuffle to a single task.
_MAX_SHUFFLED_COPIES = 1_000


@dataclass(frozen=True)
class History:
    """A set of sales series that share a time axis.

    ``series`` has one row per id, with the id columns, ``copies`` (the source row's occurrence count) and
    ``cells`` (the source values for ``days``, starting at ``first_day``). A day's sales equal its cell
    multiplied by ``copies``, treating a missing cell as 0. ``max_series`` returns an upper bound on the
    series count, which is used to size tasks.
    """

    series: DataFrame
    calendar: Calendar
    days: list[Day]
    max_series: Callable[[], int]
    first_day: int = 0
    even_tasks: int | None = None

    @classmethod
    def from_wide(
        cls, wide_df: DataFrame, calendar: Calendar, last_days: int | None = None
    ) -> History:
        """Pack a wide sales table, pruning day columns that have no date or precede the ``last_days`` window.

        Rows that share an id must be exact duplicates. Deduplication requires a sort, so ids are counted
        first and the sort's parallelism is sized to the table and its files. Only heavily duplicated rows
        are pre-aggregated, so that each is shuffled once per input partition.
        """
        days = calendar.dates(day_columns(wide_df.columns))
        first_day = 0 if last_days is None else max(len(days) - last_days, 0)
        value_columns = (*ID_COLUMNS[1:], "cells")
        conflict_error = raise_error(
            concat(lit("These sales rows share an id but differ: "), "id")
        )
        packed_df = _pack_cells_by_date(wide_df, days[first_day:])
        n_rows, max_copies = measure_key_skew(wide_df, "id")
        n_tasks = first_shuffle_task_count(packed_df, n_rows, len(days) - first_day)
        copies = F.count("*")
        if max_copies > _MAX_SHUFFLED_COPIES:
            packed_df = _collapse_skewed_duplicates(packed_df)
            copies = F.sum("copies")
        series_df = (
            packed_df.repartition(n_tasks, "id")
            .withColumn("digest", xxhash64(*value_columns))
            .groupBy("id")
            .agg(
                *[first(name).alias(name) for name in value_columns],
                when(F.min("digest") == F.max("digest"), copies)
                .otherwise(conflict_error)
                .alias("copies"),
            )
        )
        return cls(
            series_df if days else series_df.limit(0),
            calendar,
            days,
            lambda: n_rows,
            first_day,
        )

    def max_rows(self) -> int:
        """Return an upper bound on the number of daily rows."""
        return self.max_series() * (len(self.days) - self.first_day)

    def with_series(self, series_df: DataFrame) -> History:
        """Return a copy with the same time axis and new rows, which must be derived from ``self.series``."""
        return replace(self, series=series_df)

    def with_totals(self) -> History:
        """Add ``total_sales`` to each series."""
        return self.with_series(self.series.withColumn("total_sales", _total_sales()))

    def with_volume(self, min_total_sales: int = MIN_TOTAL_SALES) -> History:
        """Filter to series with enough total sales to train a model."""
        return self.with_series(
            self.with_totals().series.filter(col("total_sales") >= min_total_sales)
        )

    def with_prices(self, prices_df: DataFrame) -> History:
        """Join weekly prices, making ``sell_price`` and ``own_price`` available on daily rows."""
        weeks = [day.week for day in self.days]
        return self.with_series(
            with_price_spans(self.series, prices_df, weeks, self.max_series())
        )

    def only(self, ids_df: DataFrame) -> History:
        """Filter to series whose id appears in ``ids_df``."""
        return self.with_series(
            self.series.join(ids_df.select("id").distinct(), "id", "left_semi")
        )

    def without_copies(self) -> History:
        """Reset ``copies`` to 1, so duplicate source rows are counted once instead of summed."""
        return self.with_series(self.series.withColumn("copies", lit(1).cast("bigint")))

    def without_sales(self) -> History:
        """Clear the sales, so jobs that need only dates and prices do not read the day columns."""
        no_sales_df = self.without_copies().series.withColumn("cells", array_of([]))
        return self.with_series(no_sales_df)

    def extended(self, n_days: int) -> History:
        """Append the next ``n_days`` calendar dates, which have no sales yet. Call before ``with_prices``."""
        future_days = [
            day
            for day in self.calendar.dates()
            if self.days and day.date > self.days[-1].date
        ]
        return replace(self, days=self.days + future_days[:n_days])

    def spread_evenly(self, n_tasks: int) -> History:
        """Range-partition the series evenly over ``n_tasks``, as hash partitioning is uneven with few series.

        This requires an extra scan of ``series``, so it works best on data that is already materialized.
        """
        return replace(self, even_tasks=n_tasks)

    def daily(self, *columns: str) -> DataFrame:
        """Explode into daily rows of ``id``, ``date``, ``sales`` and ``columns``, partitioned by series.

        ``columns`` may include any column of ``series``, ``day`` (the zero-based index on the time axis),
        the raw ``cell`` and, after ``with_prices``, ``sell_price`` (gaps filled) and
        ``own_price`` (null in the gaps).
        """
        daily_arrays = self._per_day_arrays({"date", "cell", *columns})
        passthrough_columns = [name for name in columns if name not in daily_arrays]
        return (
            self._partitioned()
            .select(
                "id",
                "copies",
                *passthrough_columns,
                explode_parallel_arrays(**daily_arrays),
            )
            .select("id", "date", expr("coalesce(cell, 0) * copies AS sales"), *columns)
        )

    def weekly(self, *columns: str) -> DataFrame:
        """Explode into one row per series and week, without generating daily rows.

        Returns ``id``, ``wm_yr_wk``, ``n_days``, ``sales``, ``has_selling_day`` and ``columns``, which may
        include any column of ``series`` and, after ``with_prices``, ``sell_price`` and ``own_price``.
        """
        weeks, starts, ends = (
            week_spans([day.week for day in self.days[self.first_day :]])
            .to_pydict()
            .values()
        )
        spans = explode_parallel_arrays(
            wm_yr_wk=constant_array(weeks, "bigint"),
            start=constant_array(starts, "int"),
            end=constant_array(ends, "int"),
        )
        price_arrays = self._per_day_arrays(set(columns))
        return (
            self._partitioned()
            .withColumns(price_arrays)
            .select("*", spans)
            .withColumn("cells", expr("slice(cells, start + 1, end - start)"))
            .withColumns({name: get(name, "start") for name in price_arrays})
            .groupBy("id", "wm_yr_wk", *columns)
            .agg(
                expr("sum(end - start) AS n_days"),
                F.sum(_total_sales()).alias("sales"),
                expr("coalesce(max(array_max(cells)) > 0, false) AS has_selling_day"),
            )
        )

    def features(self, *columns: str) -> DataFrame:
        """Return the supervised learning table: sales, model features and ``columns`` for each day after warm-up."""
        return build_features(
            self.daily("state_id", "sell_price", *columns), self.calendar_by_date()
        )

    def fingerprint(self) -> str:
        """Return a hash of all series data and its calendar days, independent of row order."""
        checksum = self.series.agg(
            F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38)"))
        ).first()[0]
        return hashlib.sha256(
            f"{checksum} {self.calendar.describe(self.days)}".encode()
        ).hexdigest()

    def folds(self, settings: FoldSettings = FoldSettings()) -> DataFrame:
        """Return the walk-forward folds of every series."""
        dates = constant_array((day.date for day in self.days), "date")
        return walk_forward_folds(
            self.series.select("id", dates.alias("dates")), settings
        )

    def calendar_by_date(self) -> DataFrame:
        """Return the calendar with one row per date, ready to be joined to daily rows."""
        return self.calendar.table_by_date(self.days)

    def _partitioned(self) -> DataFrame:
        if self.even_tasks:
            return self.series.repartitionByRange(self.even_tasks, "id")
        return repartition_by_series(self.series, self.max_rows())

    def _per_day_arrays(self, columns: set[str]) -> dict[str, Column]:
        selected_days = self.days[self.first_day :]
        builders = {
            "day": lambda: constant_array(range(self.first_day, len(self.days)), "int"),
            "date": lambda: constant_array((day.date for day in selected_days), "date"),
            "cell": lambda: col("cells"),
            "sell_price": lambda: F.slice(
                filled_prices(len(self.days)), self.first_day + 1, len(selected_days)
            ),
            "own_price": lambda: F.slice(
                observed_prices(), self.first_day + 1, len(selected_days)
            ),
        }
        return {name: build() for name, build in builders.items() if name in columns}


def _total_sales() -> Column:
    return expr(
        "copies * aggregate(cells, 0L, (total, cell) -> total + coalesce(cell, 0))"
    )


def _collapse_skewed_duplicates(packed_df: DataFrame) -> DataFrame:
    """Deduplicate the rows of skewed ids, recording their count in ``copies``. All other rows get a count of 1.

    Only the few skewed ids are aggregated, so a task never has to buffer the rest of its input partition.
    """
    counts_df = packed_df.groupBy(col("id").alias("repeated_id")).count()
    skewed_ids_df = broadcast(counts_df.filter(col("count") > _MAX_SHUFFLED_COPIES))
    join_condition = col("id").eqNullSafe(col("repeated_id"))
    non_skewed_df = packed_df.join(
        skewed_ids_df, join_condition, "left_anti"
    ).withColumn("copies", lit(1))
    return non_skewed_df.unionByName(
        deduplicate_with_counts(
            packed_df.join(skewed_ids_df, join_condition, "left_semi")
        )
    )


def _pack_cells_by_date(wide_df: DataFrame, days: list[Day]) -> DataFrame:
    """Pack day columns into an array with one cell per date, summing non-null values of labels that share a date."""
    packed_df = pack_cells(
        wide_df, [label for day in days for label in day.labels], text_as="bigint"
    )
    label_counts = [len(day.labels) for day in days]
    if all(count == 1 for count in label_counts):
        return packed_df

    def sum_slice(start: Column, length: Column) -> Column:
        cells = F.slice("cells", start, length)
        null_value = lit(None).cast("bigint")
        return aggregate(
            cells, null_value, lambda acc, cell: coalesce(acc + cell, acc, cell)
        )

    slice_starts = constant_array(accumulate(label_counts[:-1], initial=1), "int")
    return packed_df.withColumn(
        "cells", zip_with(slice_starts, constant_array(label_counts, "int"), sum_slice)
    )
