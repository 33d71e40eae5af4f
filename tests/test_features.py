"""Tests for calendar, price and sales features."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators import features
from shelfcast.schemas import SALES_FEATURES
from tests import small_data as data
from tests.comparison import values
from tests.small_data import date_for_day, make_panel


def test_drops_warm_up_rows_and_computes_features_for_linear_series(spark):
    features_df = (
        data.make_history(spark, ramp=range(1, 41))
        .with_prices(spark.createDataFrame(data.price_table()))
        .features()
    )
    actual = values(features_df, "date", *SALES_FEATURES)
    assert [row[0] for row in actual] == [date_for_day(day) for day in range(29, 41)]
    assert actual[0][1:] == pytest.approx((28, 22, 15, 1, 25, 14.5, 2.160247, 8.225975))


def test_price_change_is_zero_when_previous_price_is_null_or_zero(spark):
    features_df = features.add_price_features(
        make_panel(spark, "sell_price", a=[0, 0, 2, 3, 0]), windows=(2,)
    )
    assert values(features_df, "price_change_1") == [0, 0, 0, 0.5, -1]
    assert values(features_df, "price_rolling_mean_2") == [None, 0, 1, 2.5, 1.5]


def test_lags_use_row_offsets_not_calendar_days(spark):
    df_with_gap = make_panel(spark, "sales", a=[1, 2, 3, 4]).where("sales <> 3")
    assert values(features.add_sales_features(df_with_gap), "lag_1") == [None, 1, 2]


def test_rolling_std_is_zero_for_constant_sales_after_large_spike(spark):
    features_df = features.add_sales_features(
        make_panel(spark, "sales", a=[4e15] + [1_000_003] * 29)
    )
    assert values(features_df, "roll_mean_28", "roll_std_7", "roll_std_28")[-1] == (
        1_000_003,
        0,
        0,
    )


def test_rejects_negative_lag(spark):
    with pytest.raises(ValueError, match="future"):
        features.add_sales_features(make_panel(spark, "sales", a=[1]), lags=(-1,))


@settings(max_examples=8, deadline=None, database=None)
@given(
    series=st.lists(
        st.lists(st.integers(-5, 900), min_size=35, max_size=60), min_size=2, max_size=2
    ),
    windows=st.sets(st.integers(1, 30), min_size=1, max_size=3),
    blank=st.integers(0, 34),
)
def test_rolling_stats_over_preceding_rows_match_pandas_for_any_window(
    spark, series, windows, blank
):
    sales = [None if day == blank else units for day, units in enumerate(series[0])]
    features_df = features.add_sales_features(
        make_panel(spark, "sales", own=sales, other=series[1]), (), sorted(windows)
    )
    actual = features_df.where("id = 'own'").orderBy("date").toArrow().to_pandas()
    for n in windows:
        trailing_window = pd.Series(sales, dtype=float).shift(1).rolling(n)
        np.testing.assert_allclose(
            actual[f"roll_mean_{n}"], trailing_window.apply(pd.Series.mean), atol=1e-9
        )
        np.testing.assert_allclose(
            actual[f"roll_std_{n}"], trailing_window.apply(pd.Series.std), atol=1e-9
        )


def test_derives_calendar_features_from_panel_columns(spark):
    year_boundary_date = dt.date(2016, 1, 3)
    panel_df = spark.createDataFrame(
        [
            (state, year_boundary_date, None, "second", 1, None, 1)
            for state in ("CA", "NY", "TX", "wi")
        ],
        "state_id string, date date, event_name_1 string, event_name_2 string, snap_CA int, snap_TX int, snap_WI int",
    )
    features_df = features.add_calendar_features(panel_df)
    assert set(
        values(
            features_df, "dow", "weekofyear", "has_event_1", "has_event_2", "has_event"
        )
    ) == {(6, 53, 0, 1, 1)}
    assert values(features_df, "snap", by="state_id") == [1, 0, 0, 0]
