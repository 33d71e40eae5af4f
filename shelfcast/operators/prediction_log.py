"""Predictions that were really issued, scored against the sales that came.

The predictions that one model made for a series from one ``train_end`` form a window, which is scored
like a backtest fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from shelfcast.config import FoldSettings
from shelfcast.functions.metrics import mape, rmse
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.folds import filter_complete_windows
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.operators.scoring import compare_models, cv_summary
from shelfcast.schemas import NAIVE, TREES

WINDOW_KEY = ("id", "model", "train_end")


def join_actuals(log: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Return ``(id, model, train_end, date, y_true, y_pred)`` for the days of each window's latest issue.

    An issue replaces the earlier ones whole, even if it is shorter; within it, a day's last entry counts.
    ``y_true`` is null while the sales are unknown, and ``y_pred`` where the entry is no number.
    """
    entries = log.groupBy(*WINDOW_KEY, "date").agg(
        F.max(struct("issued_at", "log_id", "y_pred")).alias("last")
    )
    return (
        entries.withColumn(
            "latest_issue",
            F.max("last.issued_at").over(Window.partitionBy(*WINDOW_KEY)),
        )
        .filter("last.issued_at = latest_issue")
        .join(hint_merge_join(daily_sales), ["id", "date"], "left")
        .withColumn("y_pred", when(is_finite("last.y_pred"), col("last.y_pred")))
        .selectExpr(*WINDOW_KEY, "date", "double(sales) AS y_true", "y_pred")
    )


def score_windows(matched: DataFrame) -> DataFrame:
    """Score each window on the days that can be scored so far; without any, its scores are null.

    A positive ``bias`` means that predictions were too high.
    """
    error = col("y_pred") - col("y_true")
    return matched.groupBy(*WINDOW_KEY).agg(
        count(error).alias("n_days"),
        when(count(error) > 0, mape()).alias("mape"),
        rmse().alias("rmse"),
        avg(error).alias("bias"),
    )


def compare_issued_models(
    matched: DataFrame, series: DataFrame, horizon_days: int = FoldSettings.horizon_days
) -> DataFrame:
    """Compare baseline and trees for each of ``series``, as a training report does: on the very same days.

    A window counts if both models have ``horizon_days`` days in common that can be scored. A series without
    one has no ``best_model``.
    """
    models = [NAIVE, TREES]
    days = matched.groupBy("id", col("train_end").alias("fold"), "date", "y_true")
    paired = days.agg(
        *[
            F.max(when(col("model") == name, col("y_pred"))).alias(name)
            for name in models
        ]
    )
    complete = filter_complete_windows(paired.dropna(), horizon_days)
    predictions = complete.unpivot(["id", "fold", "y_true"], models, "model", "y_pred")
    compared = compare_models(cv_summary(predictions, series, models))
    return compared.withColumn(
        "best_model", when(col("folds_used_xgb") > 0, col("best_model"))
    )
