"""The daily panel: one row per series and day label, with calendar columns and a filled price.

For wide-format sales, use ``build_panel`` or ``load_series``, which shuffle whole series. For long-format
sales, use ``panel_from_long``, whose steps can also be called individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    last,
    lit,
)

from shelfcast.functions.arrays import constant_array, explode_parallel_arrays
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.partitioning import (
    broadcast_if_small,
    repartition_by_series,
    series_task_count,
    hint_merge_join,
)
from shelfcast.operators.prices import (
    filled_prices,
    mean_weekly_prices,
    filter_prices_by_series,
    with_price_spans,
)
from shelfcast.operators.wide import deduplicate_with_counts, pack_cells
from shelfcast.schemas import (
    CALENDAR_COLUMNS,
    ID_COLUMNS,
    PANEL_COLUMNS,
    PRICE_KEY,
    STORE_ITEM_KEY,
    day_columns,
)
from shelfcast.storage.workspace import checkpoint

# Duplicate rows are re-expanded in blocks of this many copies, which are distributed across tasks.
_COPIES_PER_BLOCK = 1024


def build_panel(wide: DataFrame, calendar: Calendar, prices: DataFrame) -> DataFrame:
    """Build the panel of all rows, ordered by id and date, with undated labels last.

    Series are sorted before they are exploded into days. A row that occurs ``c`` times yields each of its
    days ``c`` times; its ``k``-th copy explodes into the ``k``-th slice of that sequence, so every packed
    row produces the same number of daily rows and a heavily duplicated row is distributed across tasks.
    """
    days = calendar.in_date_order(day_columns(wide.columns))
    labels = [day.label for day in days]
    n_tasks = series_task_count(wide.sparkSession)
    series = with_price_spans(
        deduplicate_with_counts(pack_cells(wide, labels)),
        prices,
        [day.week for day in days],
    )
    series_copies = (
        series.selectExpr(
            "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_BLOCK})) AS block"
        )
        .repartition(n_tasks, "id", "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_COPIES_PER_BLOCK}, copies) - 1)) AS part",
        )
        .repartitionByRange(n_tasks, "id", "part")
        .sortWithinPartitions("id", "part")
        .withColumn("prices", filled_prices(len(days)))
    )
    day_index = expr(f"int((part * {len(days)} + step) div copies)")
    daily = series_copies.withColumn(
        "step", explode(constant_array(range(len(days)), "int"))
    ).select(
        *ID_COLUMNS,
        get(constant_array(labels, "string"), day_index).alias("d"),
        get("cells", day_index).alias("sales"),
        get("prices", day_index).alias("sell_price"),
    )
    return select_panel_columns(join_calendar(daily, calendar))


def filter_inputs_by_ids(
    wide: DataFrame, prices: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the sales and prices to the series in ``ids``.

    The ids are deduplicated, checkpointed and counted first, so a small set of distinct ids is broadcast
    and filters both scans before any shuffle, no matter how many duplicates were requested.
    """
    requested_ids = broadcast_if_small(checkpoint(ids.select("id").distinct()))
    return _with_matching_prices(wide.join(requested_ids, "id", "left_semi"), prices)


def filter_inputs_by_id(
    wide: DataFrame, prices: DataFrame, series_id: str
) -> tuple[DataFrame, DataFrame]:
    """Filter the sales and prices to one series, which must exist; the id filter is pushed down to the scan."""
    series_sales = wide.filter(col("id") == series_id)
    if series_sales.select("id").isEmpty():
        raise ValueError(f"The sales have no series {series_id!r}.")
    return _with_matching_prices(series_sales, prices)


def load_series(
    wide: DataFrame, calendar: Calendar, prices: DataFrame, ids: DataFrame
) -> DataFrame:
    """Build the panel, including the day label ``d``, for the series in ``ids``. Duplicate rows are dropped."""
    return _build_labelled_panel(*filter_inputs_by_ids(wide, prices, ids), calendar)


def load_one_series(
    wide: DataFrame, calendar: Calendar, prices: DataFrame, series_id: str
) -> DataFrame:
    """Build one series' panel in date order."""
    panel = _build_labelled_panel(
        *filter_inputs_by_id(wide, prices, series_id), calendar
    )
    return panel.sortWithinPartitions(asc_nulls_last("date"))


def unknown_ids(wide: DataFrame, ids: DataFrame) -> DataFrame:
    """Count the requests for each id that is missing from the sales, including null ids."""
    request_counts = ids.groupBy("id").agg(count("*").alias("n_requests"))
    return request_counts.join(
        hint_merge_join(wide.select("id").distinct()), "id", "left_anti"
    )


def join_calendar(long_sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the date, week and calendar columns for each row's day label; null for an unknown label."""
    return long_sales.join(
        calendar.table("date", "wm_yr_wk", *CALENDAR_COLUMNS), "d", "left"
    )


def join_prices(dated_sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each row's observed weekly ``sell_price``, or null. The row count is preserved."""
    return dated_sales.join(
        hint_merge_join(mean_weekly_prices(prices)), list(PRICE_KEY), "left"
    )


def fill_prices(panel: DataFrame) -> DataFrame:
    """Forward-fill and then backfill missing prices within each series, defaulting to 0."""
    date_window = Window.partitionBy("id").orderBy(asc_nulls_last("date"))
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_known = last("sell_price", ignorenulls=True).over(running_window)
    first_known = first("sell_price", ignorenulls=True).over(full_window)
    return panel.withColumn("sell_price", coalesce(last_known, first_known, lit(0.0)))


def aggregate_daily(panel: DataFrame) -> DataFrame:
    """Aggregate to one row per series and date, summing sales (nulls as 0) and averaging prices.

    The other columns are series or date attributes and are preserved. Rows with a null date are dropped.
    """
    measures = {
        "sales": coalesce(F.sum("sales"), lit(0)),
        "sell_price": avg("sell_price"),
    }
    return (
        panel.filter("date IS NOT NULL")
        .groupBy(*[name for name in panel.columns if name not in measures])
        .agg(
            *[
                measure.alias(name)
                for name, measure in measures.items()
                if name in panel.columns
            ]
        )
    )


def select_panel_columns(df: DataFrame) -> DataFrame:
    """Select the panel columns present in ``df``, in panel schema order."""
    return df.select(*[name for name in PANEL_COLUMNS if name in df.columns])


def panel_from_long(
    long_sales: DataFrame, calendar: Calendar, prices: DataFrame, n_rows: int = 0
) -> DataFrame:
    """Build a panel with one row per series and date from rows ``(id columns, d, sales)``.

    Rows are aggregated before the price join, so a series' window partition is bounded by the calendar length.
    ``n_rows`` is an upper bound on the row count, used to size the sort tasks.
    """
    daily = aggregate_daily(join_calendar(long_sales, calendar).drop("d"))
    # The join reuses this partitioning only if the join key needs no implicit cast.
    join_key = [col(name).cast(prices.schema[name].dataType) for name in PRICE_KEY]
    partitioned = daily.repartition(
        series_task_count(daily.sparkSession, n_rows), *join_key
    )
    return select_panel_columns(
        fill_prices(repartition_by_series(join_prices(partitioned, prices), n_rows))
    )


def _with_matching_prices(
    wide: DataFrame, prices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return wide, filter_prices_by_series(
        prices, broadcast_if_small(checkpoint(wide.select(*STORE_ITEM_KEY).distinct()))
    )


def _build_labelled_panel(
    wide: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    days = calendar.in_date_order(day_columns(wide.columns))
    labels = [day.label for day in days]
    series = with_price_spans(
        pack_cells(wide, labels).dropDuplicates(["id"]),
        prices,
        [day.week for day in days],
    )
    daily = repartition_by_series(series).select(
        *ID_COLUMNS,
        explode_parallel_arrays(
            d=constant_array(labels, "string"),
            sales=col("cells"),
            sell_price=filled_prices(len(days)),
        ),
    )
    return join_calendar(daily, calendar).select(
        *ID_COLUMNS, "d", "date", "sales", "sell_price", *CALENDAR_COLUMNS
    )
