"""Backtest windows defined manually by planners: ``(plan_id, id, train_end, test_start, test_end)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    date_add,
    expr,
    get,
    sort_array,
    when,
)

from shelfcast.config import FoldSettings
from shelfcast.functions.arrays import constant_array
from shelfcast.functions.metrics import mape, rmse
from shelfcast.operators.history import History
from shelfcast.operators.partitioning import salted_left_join


def score_planned_folds(
    history: History, plans: DataFrame, horizon_days: int = FoldSettings.horizon_days
) -> DataFrame:
    """Assign each plan a validation ``status``, and score the baseline on those that are ``ok``.

    A test window needs ``horizon_days`` days with data, and only its last ``horizon_days`` days are scored, so
    scores are comparable across plans. Plans are evaluated on the packed series, without exploding the full history.
    """
    dates = constant_array(
        (day.date for day in history.days[history.first_day :]), "date"
    )

    def count_rows_before(date: Column) -> Column:
        return (array_position(sort_array(array_append(dates, date)), date) - 1).cast(
            "int"
        )

    status_expr = f"""CASE
        WHEN id IS NULL OR train_end IS NULL OR test_start IS NULL OR test_end IS NULL THEN 'incomplete'
        WHEN copies IS NULL THEN 'unknown_series'
        WHEN test_end < test_start THEN 'reversed'
        WHEN test_start <= train_end THEN 'overlap'
        WHEN train_rows = 0 THEN 'no_training'
        WHEN test_stop - rows_before_test < {horizon_days} THEN 'short_window'
        ELSE 'ok'
    END AS status"""
    plans_with_status = (
        salted_left_join(
            plans, history.series.select("id", "cells", "copies"), "id", "plan_id"
        )
        .withColumns(
            {
                "train_rows": count_rows_before(date_add("train_end", 1)),
                "rows_before_test": count_rows_before(col("test_start")),
                "test_stop": count_rows_before(date_add("test_end", 1)),
            }
        )
        .selectExpr("*", status_expr)
    )
    scored_indices = (
        f"if(status = 'ok', sequence(test_stop - {horizon_days}, test_stop - 1), NULL)"
    )
    predictions = plans_with_status.selectExpr(
        "*", f"explode_outer({scored_indices}) AS place"
    ).select(
        "plan_id",
        "id",
        "status",
        get(dates, "place").alias("date"),
        expr(
            "if(status = 'ok', double(coalesce(get(cells, place), 0) * copies), NULL) AS y_true"
        ),
        expr("double(coalesce(get(cells, train_rows - 1), 0) * copies) AS y_pred"),
    )
    return predictions.groupBy("plan_id", "id", "status").agg(
        F.min("date").alias("scored_from"),
        F.max("date").alias("scored_to"),
        when(col("status") == "ok", mape()).alias("mape"),
        rmse().alias("rmse"),
    )
