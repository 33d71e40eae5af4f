"""Backtest folds: ``(id, fold, train_end, test_start, test_end)``, with inclusive bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    expr,
    inline,
    row_number,
    sort_array,
)

from shelfcast.config import WARMUP_DAYS, FoldSettings
from shelfcast.operators.partitioning import hint_merge_join


def collect_series_dates(panel_df: DataFrame) -> DataFrame:
    """Collect each series' distinct dates into a sorted ``dates`` array, bounded by the calendar length."""
    return panel_df.groupBy("id").agg(sort_array(collect_set("date")).alias("dates"))


def build_fold_array(
    settings: FoldSettings = FoldSettings(), warmup_days: int = WARMUP_DAYS
) -> Column:
    """Build an array of folds from the sorted ``dates`` array, counting test windows back from its end.

    Window and step sizes count only the dates present. The first ``warmup_days`` have no features, so
    training starts after them. A fold is kept if its training period spans at least ``min_train_days``
    calendar days. Folds are numbered from 1 in date order, and ``train_rows`` is the training set size.
    """
    end_offsets = [
        settings.horizon_days + k * settings.step_days
        for k in reversed(range(settings.n_folds))
    ]
    train_end_indices = ", ".join(
        f"size(dates) - 1 - {offset}" for offset in end_offsets
    )
    return expr(f"""transform(
            filter(
                array({train_end_indices}),
                place -> datediff(get(dates, place), get(dates, {warmup_days})) >= {settings.min_train_days}
            ),
            (place, index) -> struct(
                index + 1 AS fold,
                get(dates, place) AS train_end,
                get(dates, place + 1) AS test_start,
                get(dates, place + {settings.horizon_days}) AS test_end,
                bigint(place + 1 - {warmup_days}) AS train_rows
            )
        )""")


def walk_forward_folds(
    dates_df: DataFrame,
    settings: FoldSettings = FoldSettings(),
    warmup_days: int = WARMUP_DAYS,
) -> DataFrame:
    """Explode ``(id, dates)`` into one row per fold. Pass ``warmup_days=0`` for dates from a feature table."""
    return dates_df.select("id", inline(build_fold_array(settings, warmup_days)))


def fold_rows(panel_df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Join each fold to its expanding training set and its test set, labeled by the ``split`` column."""
    return (
        panel_df.join(hint_merge_join(folds_df), "id")
        .filter("date <= train_end OR date BETWEEN test_start AND test_end")
        .withColumn("split", expr("if(date <= train_end, 'train', 'test')"))
    )


def fold_train_rows(panel_df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Join each fold to all rows up to and including its ``train_end``."""
    return panel_df.join(hint_merge_join(folds_df), "id").filter("date <= train_end")


def fold_test_rows(panel_df: DataFrame, folds_df: DataFrame) -> DataFrame:
    """Join each fold to the rows in its test window."""
    return panel_df.join(hint_merge_join(folds_df), "id").filter(
        "date BETWEEN test_start AND test_end"
    )


def filter_complete_windows(
    test_df: DataFrame, horizon_days: int, keys: Sequence[str] = ("id", "fold")
) -> DataFrame:
    """Keep the latest ``horizon_days`` rows of each test window, dropping windows that have fewer."""
    date_desc_window = Window.partitionBy(*keys).orderBy(desc("date"))
    n_rows = count("*").over(
        date_desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    should_keep = (n_rows >= horizon_days) & (
        row_number().over(date_desc_window) <= horizon_days
    )
    return (
        test_df.withColumn("_is_kept", should_keep).filter("_is_kept").drop("_is_kept")
    )
