"""Calendar, price, lag and rolling features for a daily panel.

Input rows must be unique by ``id`` and ``date``. Offsets are row-based within each series in date order,
so missing dates are skipped rather than filled. A rolling value is null unless its window is full, and
sales features use only preceding rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfcast.config import LAGS, WINDOWS
from shelfcast.functions.calendar import date_features, snap_flag
from shelfcast.operators.lookback import LookbackBuilder
from shelfcast.schemas import MODEL_FEATURES


def add_calendar_features(
    panel_df: DataFrame, calendar_df: DataFrame | None = None
) -> DataFrame:
    """Add ``dow``, ``weekofyear``, the event flags and the ``snap`` flag for each row's state.

    Pass ``calendar_df`` (one row per date) if the panel lacks the calendar columns. The features are then
    computed once per date instead of once per row.
    """
    if calendar_df is None:
        enriched_df = panel_df.withColumns(date_features())
    else:
        enriched_df = panel_df.join(
            calendar_df.withColumns(date_features()), "date", "left"
        )
    return enriched_df.withColumn("snap", snap_flag())


def add_price_features(
    panel_df: DataFrame,
    change_lags: Sequence[int] = (1,),
    windows: Sequence[int] = WINDOWS,
) -> DataFrame:
    """Add ``price_change_k`` and ``price_rolling_mean_n``. The rolling mean includes the current row.

    The price change is 0 when the lagged price is missing or 0.
    """
    lookback = LookbackBuilder()
    return lookback.add_to(
        panel_df, _price_feature_exprs(lookback, change_lags, windows)
    )


def add_sales_features(
    panel_df: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add ``lag_k``, ``roll_mean_n`` and ``roll_std_n`` (sample standard deviation) over preceding sales."""
    lookback = LookbackBuilder()
    return lookback.add_to(panel_df, _sales_feature_exprs(lookback, lags, windows))


def drop_warmup_rows(features_df: DataFrame) -> DataFrame:
    """Drop rows with a missing key, label or feature, such as the first 28 rows of each series."""
    return features_df.dropna(subset=["id", "date", "sales", *MODEL_FEATURES])


def add_model_features(
    panel_df: DataFrame, calendar_df: DataFrame | None = None
) -> DataFrame:
    """Add all model features to a panel with prices. Price and sales features share the same window passes."""
    lookback = LookbackBuilder()
    feature_exprs = {
        **_price_feature_exprs(lookback, (1,), WINDOWS),
        **_sales_feature_exprs(lookback, LAGS, WINDOWS),
    }
    return add_calendar_features(lookback.add_to(panel_df, feature_exprs), calendar_df)


def build_features(
    panel_df: DataFrame, calendar_df: DataFrame | None = None
) -> DataFrame:
    """Build the supervised learning table from a panel with prices, preserving the input columns."""
    return drop_warmup_rows(add_model_features(panel_df, calendar_df))


def feature_vector(feature_names: Sequence[str] = MODEL_FEATURES) -> Column:
    """Assemble a ``features`` array of doubles and record the feature order in the column metadata."""
    vector = expr(f"array({', '.join(f'double({name})' for name in feature_names)})")
    return vector.alias("features", metadata={"feature_order": list(feature_names)})


def _price_feature_exprs(
    lookback: LookbackBuilder, change_lags: Sequence[int], windows: Sequence[int]
) -> dict[str, str]:
    ratios = {
        k: f"try_divide(sell_price, {lookback.lag('sell_price', k)})"
        for k in change_lags
    }
    return {
        **{
            f"price_change_{k}": f"coalesce({ratio} - 1, 0D)"
            for k, ratio in ratios.items()
        },
        **{
            f"price_rolling_mean_{n}": lookback.mean("sell_price", n, nearest=0)
            for n in windows
        },
    }


def _sales_feature_exprs(
    lookback: LookbackBuilder, lags: Sequence[int], windows: Sequence[int]
) -> dict[str, str]:
    return {
        **{f"lag_{k}": lookback.lag("sales", k) for k in lags},
        **{f"roll_mean_{n}": lookback.mean("sales", n, nearest=1) for n in windows},
        **{f"roll_std_{n}": lookback.deviation("sales", n, nearest=1) for n in windows},
    }
