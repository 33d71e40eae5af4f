"""Baseline forecasts that need no fitting, used to benchmark the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, sqrt, try_divide, when

from shelfcast.functions.metrics import mae, rmse
from shelfcast.operators.features import add_sales_features
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.schemas import NAIVE

# Like the tree models, each predicts a test day from the actuals of the preceding days.
ONE_DAY_BASELINES = ("lag_1", "lag_7", "roll_mean_7", "roll_mean_28")


def naive_predictions(daily: DataFrame, folds: DataFrame) -> DataFrame:
    """Predict every test day as the sales on ``train_end``, which must be a date in the series.

    Returns ``(id, model, fold, date, y_true, y_pred)``.
    """
    return _get_test_rows(daily, folds, last_sales="sales").selectExpr(
        "id",
        f"'{NAIVE}' AS model",
        "fold",
        "date",
        "double(sales) AS y_true",
        "double(last_sales) AS y_pred",
    )


def one_day_predictions(daily: DataFrame, folds: DataFrame) -> DataFrame:
    """Return the naive and ``ONE_DAY_BASELINES`` predictions, with the same columns as ``naive_predictions``."""
    test_rows = _get_test_rows(
        add_sales_features(daily, lags=(1, 7)), folds, last_sales="sales"
    ).selectExpr(
        "id",
        "fold",
        "date",
        "double(sales) AS y_true",
        f"double(last_sales) AS {NAIVE}",
        *ONE_DAY_BASELINES,
    )
    return test_rows.unpivot(
        ["id", "fold", "date", "y_true"], [NAIVE, *ONE_DAY_BASELINES], "model", "y_pred"
    )


def scaled_errors(daily: DataFrame, folds: DataFrame) -> DataFrame:
    """Compute the naive baseline's errors per fold, scaled by the series' day-to-day changes since its first sale.

    MASE and RMSSE (Hyndman and Koehler, 2006) stay finite when a test window has no sales. They are
    null if sales are constant over the training period.
    """
    date_window = Window.partitionBy("id").orderBy("date")
    expanding_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_prior_sale = (
        F.max("sales").over(date_window.rowsBetween(Window.unboundedPreceding, -1)) > 0
    )
    change = when(has_prior_sale, col("sales") - lag("sales").over(date_window)).cast(
        "double"
    )
    running_stats = daily.withColumn("change", change).withColumns(
        {
            "changes_so_far": count("change").over(expanding_window),
            "absolute_so_far": expr("avg(abs(change))").over(expanding_window),
            "squared_so_far": expr("avg(change * change)").over(expanding_window),
        }
    )
    test_rows = _get_test_rows(
        running_stats,
        folds,
        y_pred="sales",
        n_changes="changes_so_far",
        absolute="absolute_so_far",
        squared="squared_so_far",
    ).withColumn("y_true", col("sales").cast("double"))
    return (
        test_rows.groupBy("id", "fold", "n_changes", "absolute", "squared")
        .agg(mae().alias("mae"), rmse().alias("rmse"))
        .withColumns(
            {
                "mase": try_divide("mae", "absolute"),
                "rmsse": try_divide("rmse", sqrt("squared")),
            }
        )
        .select("id", "fold", "n_changes", "mae", "mase", "rmsse")
    )


def _get_test_rows(daily: DataFrame, folds: DataFrame, **as_of_cols: str) -> DataFrame:
    """Return each fold's test rows; each ``name=column`` keyword adds that column's value as of ``train_end``."""
    fold_window = Window.partitionBy("id", "fold")
    train_end_values = {
        name: expr(f"max(if(date = train_end, {column}, NULL))").over(fold_window)
        for name, column in as_of_cols.items()
    }
    return (
        daily.join(hint_merge_join(folds), "id")
        .filter("date = train_end OR date BETWEEN test_start AND test_end")
        .withColumns(train_end_values)
        .filter("date >= test_start")
    )
