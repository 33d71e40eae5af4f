"""The rows from which series with gaps and last days of their own are predicted."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    last,
    lit,
    sequence,
    size,
    struct,
)

from shelfcast.config import WARMUP_DAYS
from shelfcast.functions.arrays import constant_array
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.features import add_model_features
from shelfcast.operators.partitioning import by_series, salted_lookup, sort_merged
from shelfcast.operators.prices import own_prices, price_spans
from shelfcast.schemas import SHELF_KEY


def outlook(
    daily: DataFrame,
    series: DataFrame,
    prices: DataFrame,
    calendar: Calendar,
    horizon_days: int,
) -> DataFrame:
    """Lay out each series' last known rows and the calendar's next dates, with their model features.

    ``daily`` has ``(id, date, sales)``, and ``series`` one row per id with its store, item and state. ``horizon``
    numbers the added dates from 1, and every row knows its series' ``n_days``, ``last_date`` and ``last_sales``.
    All of a series' dates lend prices, but only the warm-up before the added ones is unfolded.
    """
    axis = calendar.dates()
    shelf = struct(*SHELF_KEY).alias("shelf")
    places = calendar.table("date", "date_place").drop("d").distinct()
    dates = constant_array((day.date for day in axis), "date")
    packed = _pack_days(
        daily.join(broadcast(places), "date"), series.count() * len(axis)
    )
    spans = price_spans(
        prices.dropna(subset=list(SHELF_KEY)), [day.week for day in axis]
    ).select(shelf, "price_spans")
    priced = salted_lookup(series.select("id", "state_id", shelf), spans, "shelf", "id")
    added = f"filter(sequence(last_place + 1, last_place + {horizon_days}), place -> place < {len(axis)})"
    so_far = (
        Window.partitionBy("id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = (
        packed.join(sort_merged(priced), "id")
        .withColumns(
            {
                "own": own_prices(),
                "last_place": element_at("known", -1),
                "n_days": size("known"),
            }
        )
        .withColumn("places", expr(f"concat(known, {added})"))
        .withColumn("own", expr("transform(places, place -> get(own, place))"))
        .withColumn("skipped", greatest(col("n_days") - WARMUP_DAYS, lit(0)))
        .withColumn(
            "earlier", expr("try_element_at(array_compact(slice(own, 1, skipped)), -1)")
        )
        .withColumn(
            "opening_price", expr("coalesce(earlier, get(array_compact(own), 0), 0)")
        )
        .withColumn("row", explode(sequence("skipped", size("places") - 1)))
        .withColumns(
            {
                "date": get(dates, expr("places[row]")),
                "last_date": get(dates, "last_place"),
            }
        )
        .selectExpr(
            "id",
            "date",
            "state_id",
            "n_days",
            "opening_price",
            "own[row] AS own_price",
            "coalesce(get(recent_sales, row - skipped), 0) AS sales",
            "row + 1 - n_days AS horizon",
            "last_date",
            "element_at(recent_sales, -1) AS last_sales",
        )
        .withColumn(
            "sell_price",
            coalesce(last("own_price", ignorenulls=True).over(so_far), "opening_price"),
        )
    )
    return add_model_features(
        rows.drop("opening_price", "own_price"), calendar.table_by_date()
    )


def _pack_days(daily: DataFrame, n_rows: int) -> DataFrame:
    """List each series' ``known`` date places in order, and the ``recent_sales`` of a warm-up's last ones.

    ``collect_list`` sorts all that a task reads once it has met a few groups. So days are first packed within
    each Arrow batch, where they are read, and only those lists are shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_id = pa.Table.from_batches([batch]).group_by("id", use_threads=False)
            yield from by_id.aggregate(
                [("date_place", "list"), ("sales", "list")]
            ).to_batches()

    schema = f"id string, date_place_list array<int>, sales_list array<{dict(daily.dtypes)['sales']}>"
    return (
        by_series(
            daily.select("id", "date_place", "sales").mapInArrow(pack, schema), n_rows
        )
        .groupBy("id")
        .agg(
            expr(
                "sort_array(flatten(collect_list(arrays_zip(date_place_list, sales_list)))) AS days"
            )
        )
        .selectExpr(
            "id",
            "days.date_place_list AS known",
            f"slice(days.sales_list, -least(size(days), {WARMUP_DAYS}), {WARMUP_DAYS}) AS recent_sales",
        )
    )
