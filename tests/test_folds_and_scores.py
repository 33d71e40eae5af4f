"""Tests for walk-forward folds, the baseline and error metrics."""

import math

import pytest

from shelfcast.config import FoldSettings
from shelfcast.functions.metrics import mape, rmse
from shelfcast.operators import folds
from shelfcast.operators.baselines import naive_predictions
from tests.comparison import values
from tests.small_data import date_for_day, make_history, make_panel

PREDICTIONS_SCHEMA = "id string, model string, fold int, y_true double, y_pred double"


def test_minimum_series_length_for_each_fold_count(spark):
    panel = make_panel(
        spark, "sales", **{str(n): [1] * n for n in (1, 236, 237, 264, 265, 292, 293)}
    )
    counts = (
        folds.walk_forward_folds(folds.collect_series_dates(panel.union(panel)))
        .groupBy("id")
        .count()
    )
    assert dict(counts.collect()) == {"237": 1, "264": 1, "265": 2, "292": 2, "293": 3}


def test_windows_overlap_when_step_is_shorter_than_horizon(spark):
    panel = make_panel(spark, "sales", a=range(1, 11))
    settings = FoldSettings(horizon_days=3, n_folds=5, step_days=2, min_train_days=3)
    folds_df = folds.walk_forward_folds(
        folds.collect_series_dates(panel), settings, warmup_days=0
    )
    sort_cols = ["fold", "date"]
    assert values(folds.fold_test_rows(panel, folds_df), "sales", by=sort_cols) == [
        6,
        7,
        8,
        8,
        9,
        10,
    ]
    assert values(folds.fold_train_rows(panel, folds_df), "sales", by=sort_cols) == [
        *range(1, 6),
        *range(1, 8),
    ]
    assert (
        values(folds.fold_rows(panel, folds_df), "split", by=sort_cols)[:8]
        == ["train"] * 5 + ["test"] * 3
    )


def test_short_windows_are_dropped_and_long_windows_keep_latest_rows(spark):
    df = make_panel(spark, "sales", short=[1], long=[2, 3, 4])
    assert values(folds.filter_complete_windows(df, 2, ["id"]), "sales") == [3, 4]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 8), (0, 5), (20, 25)], (0.225, 4.242641)),
        ([(0, 1), (0, 1)], (math.inf, 1)),
        ([(-2, -1)], (0.5, 1)),
    ],
)
def test_zero_sales_days_are_excluded_from_mape_but_not_rmse(spark, pairs, expected):
    assert spark.createDataFrame(pairs, "y_true int, y_pred int").agg(
        mape(), rmse()
    ).first() == pytest.approx(expected)


@pytest.mark.parametrize("field", ["horizon_days", "n_folds", "step_days"])
def test_fold_settings_must_be_positive(field):
    with pytest.raises(ValueError, match=field):
        FoldSettings(**{field: 0})
