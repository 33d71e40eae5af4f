"""Tests for building the sales and price panel from wide or long input, and for series selection."""

import itertools
import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfcast.operators import calendar as calendar_module
from shelfcast.operators import panel, selection
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.history import History
from shelfcast.operators.prices import mean_weekly_prices
from shelfcast.operators.wide import unpivot_sales
from shelfcast.plans.panel import (
    load_requested_series,
    narrow_numeric_types,
    validate_inputs,
)
from shelfcast.schemas import CALENDAR_TYPES, EVENT_COLUMNS, PANEL_COLUMNS, SNAP_COLUMNS
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs
from tests import small_data as data
from tests.comparison import assert_same_rows, values
from tests.small_data import date_for_day, sales_row


@pytest.fixture(scope="module")
def inputs(spark):
    """Return five weeks of data for two series: one priced in weeks 2 and 4 only, the other unpriced."""
    wide = data.sales_table(
        sales_row("priced", [None, *range(2, 36)]), sales_row("unpriced", [1] * 35)
    )
    prices = data.price_table(
        ("priced", 2, 1.0),
        ("priced", 2, 3.0),
        ("priced", 3, math.nan),
        ("priced", 4, 3.0),
    )
    return (
        spark.createDataFrame(wide),
        data.make_calendar(spark, 35),
        spark.createDataFrame(prices),
    )


def test_price_gaps_are_filled_forward_then_backward_then_with_zero(inputs):
    panel_df = panel.build_panel(*inputs)
    assert panel_df.columns == list(PANEL_COLUMNS)
    assert (
        values(panel_df, "sell_price", by=["id", "date"])
        == [2.0] * 21 + [3.0] * 14 + [0.0] * 35
    )


def test_mean_weekly_price_is_order_independent(spark):
    orders = itertools.permutations([0.1, 0.2, 0.3, 1917.07])
    prices = data.price_table(
        *[("a", week, price) for week, order in enumerate(orders) for price in order]
    )
    means = values(
        mean_weekly_prices(spark.createDataFrame(prices)), "sell_price", by="wm_yr_wk"
    )
    assert set(means) == {math.fsum([0.1, 0.2, 0.3, 1917.07]) / 4}


def test_long_and_wide_sales_produce_same_panel(inputs):
    wide, calendar, prices = inputs
    from_wide = panel.build_panel(*inputs).fillna({"sales": 0})
    from_long = panel.panel_from_long(unpivot_sales(wide), calendar, prices)
    assert_same_rows(
        from_long, from_wide.withColumn("sales", from_wide["sales"].cast("bigint"))
    )


def test_aggregate_daily_sums_sales_and_averages_prices(spark):
    rows = [
        ("a", date_for_day(1), None, 2, 1.0),
        ("a", date_for_day(1), None, 3, 2.0),
        ("a", None, None, 9, 9.0),
    ]
    df = spark.createDataFrame(
        rows, "id string, date date, event_name_1 string, sales int, sell_price double"
    )
    assert values(panel.aggregate_daily(df), "sales", "sell_price") == [(5, 1.5)]


def test_panel_files_are_sorted_and_skewed_key_is_split_across_files(
    spark, inputs, tmp_path
):
    rows = [sales_row(f"series {n:04}", [1, 2, 3]) for n in range(3000)] + [
        sales_row("series 1500", [1, 2, 3])
    ] * 1500
    wide = spark.createDataFrame(data.sales_table(*rows))
    panel.build_panel(wide, data.make_calendar(spark, 2), inputs[2]).write.parquet(
        str(tmp_path / "panel")
    )
    files = [
        pq.read_table(path).to_pylist()
        for path in sorted((tmp_path / "panel").glob("part-*"))
    ]
    written = [(row["id"], row["sales"], row["date"]) for rows in files for row in rows]
    days = [(1, date_for_day(1)), (2, date_for_day(2)), (3, None)]
    assert written == sorted(
        ((row["id"], *day) for row in rows for day in days), key=lambda row: row[:2]
    )
    assert max(map(len, files)) < len(written) / 6


def test_load_one_series_deduplicates_and_allows_missing_optional_calendar_columns(
    spark, inputs
):
    wide, _, prices = inputs
    calendar = Calendar(
        spark.createDataFrame(
            data.calendar_table(35).drop_columns([*EVENT_COLUMNS, *SNAP_COLUMNS])
        )
    )
    rows = panel.load_one_series(wide.union(wide), calendar, prices, "priced").collect()
    assert [row.sales for row in rows] == [None, *range(2, 36)]
    assert {row.snap_CA for row in rows} == {None}


def test_unknown_series_error_includes_id(inputs):
    with pytest.raises(ValueError, match="'Priced'"):
        panel.load_one_series(*inputs, "Priced")


def test_unknown_requested_ids_are_reported(spark, messy_dir, tmp_path):
    load_requested_series(spark, messy_dir, str(tmp_path))
    assert values(
        Outputs(spark, str(tmp_path)).table("unknown_ids").read(), "id", by="id"
    ) == [None, "A/B", "a/b "]


def test_conflicting_rows_with_same_id_are_rejected(spark):
    wide = spark.createDataFrame(
        data.sales_table(sales_row("twice", [1, 2]), sales_row("twice", [1, 3]))
    )
    with pytest.raises(PySparkException, match="share an id but differ: twice"):
        History.from_wide(wide, data.make_calendar(spark, 2)).daily().collect()


@pytest.mark.parametrize(
    ("odd_day", "message"),
    [
        ({"date": "2011-02-30"}, "malformed date"),
        ({"date": "2011-2-3"}, "malformed date"),
        ({"d": "d_1"}, "twice"),
    ],
)
def test_invalid_calendar_is_rejected(spark, odd_day, message):
    days = data.table(
        CALENDAR_TYPES, [data.calendar_row(1), data.calendar_row(2, **odd_day)]
    )
    with pytest.raises(ValueError, match=message):
        Calendar(spark.createDataFrame(days))


def test_calendar_too_large_to_broadcast_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(calendar_module, "MAX_CALENDAR_DAYS", 10)
    with pytest.raises(ValueError, match="more than 10 days"):
        data.make_calendar(spark, 11)


@pytest.mark.parametrize(
    ("n", "chosen"),
    [(2, ["B", "top"]), (4, ["B", "a", "top"]), (None, ["B", "a", "top"])],
)
def test_selection_breaks_ties_by_id_and_requires_at_least_500_units(
    spark, inputs, n, chosen
):
    history = data.make_history(
        spark, top=[900, None], a=[250, 250], B=[501, -1], short=[499, 0]
    )
    assert (
        values(
            selection.select_for_training(history, inputs[2], n).series, "id", by="id"
        )
        == chosen
    )


def test_validation_records_offending_keys(spark, messy_dir, tmp_path):
    validate_inputs(spark, messy_dir, str(tmp_path))
    violations_df = Outputs(spark, str(tmp_path)).table("input_faults").read()
    duplicates_df = violations_df.filter("check_name = 'repeated_series'")
    assert values(duplicates_df, "id", "violations", by="id") == [
        ("spiked", 1),
        ("tripled", 2),
    ]
    gaps_df = violations_df.filter("check_name = 'calendar_gaps'")
    assert values(gaps_df, "date", "violations") == [
        (date_for_day(3), 1),
        (date_for_day(10), 1),
        (date_for_day(100), 5),
    ]


def test_numeric_downcasting_preserves_values(spark, messy_dir, tmp_path):
    narrow_numeric_types(spark, messy_dir, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    original = Tables(spark, messy_dir).sales_wide.toArrow()
    downcast_df = outputs.table("sales_wide").read()
    assert [dict(downcast_df.dtypes)[day] for day in ("d_1", "d_12", "d_15")] == [
        "tinyint",
        "smallint",
        "int",
    ]
    assert_same_rows(downcast_df.toArrow().cast(original.schema), original)
    assert outputs.table("weekly_prices").read().dtypes[2:] == [
        ("wm_yr_wk", "bigint"),
        ("sell_price", "float"),
    ]
