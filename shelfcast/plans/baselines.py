"""Jobs that generate backtest folds and evaluate baseline forecasts on them.

Folds cover the end of each series, so most of these jobs read only the most recent day columns of the sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import WARMUP_DAYS, FoldSettings
from shelfcast.models import statistics
from shelfcast.operators import baselines, hierarchy, planned_folds, scoring
from shelfcast.operators.merged import MergedHistory
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.schemas import ID_COLUMNS, NAIVE
from shelfcast.sources.tables import Tables


def walk_forward_folds(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Generate each series' walk-forward test windows, counting back from its last day."""
    return Tables(spark, data_dir).history(last_days=0).folds(folds)


def backtest_naive(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Backtest the naive last-value forecast for every series, giving the baseline error a model has to beat."""
    history = Tables(spark, data_dir).history(last_days=folds.reach)
    predictions = baselines.naive_predictions(history.daily(), history.folds(folds))
    return scoring.cv_summary(predictions, history.series.select("id"), [NAIVE]).drop(
        "model"
    )


def backtest_merged_history(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Backtest the naive baseline after merging the feed, when series can have gaps and different end dates."""
    tables = Tables(spark, data_dir)
    merged = MergedHistory.of(tables.history(), tables.sales_feed)
    series_folds = merged.folds(folds)
    bounds = series_folds.groupBy("id").agg(
        F.min("test_start").alias("first_test_start"),
        F.max("test_end").alias("last_test_end"),
    )
    predictions = baselines.naive_predictions(
        merged.daily(last_days=folds.reach), series_folds
    )
    summary = scoring.cv_summary(
        predictions, merged.sizes().join(hint_merge_join(bounds), "id", "left"), [NAIVE]
    )
    return summary.select(
        "id",
        "n_days",
        "folds_used",
        "first_test_start",
        "last_test_end",
        "cv_mape",
        "cv_rmse",
    )


def backtest_one_day_baselines(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Compare the fixed-origin naive baseline with one-day-ahead baselines, which use the same history as XGBoost."""
    history = Tables(spark, data_dir).history(last_days=folds.reach + WARMUP_DAYS)
    models = [NAIVE, *baselines.ONE_DAY_BASELINES]
    predictions = baselines.one_day_predictions(history.daily(), history.folds(folds))
    return scoring.flag_best(
        scoring.cv_summary(predictions, history.series.select("id"), models), models
    )


def backtest_by_hierarchy_level(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Backtest the naive baseline on sales aggregated by item, department, category, store, state and chain."""
    history = Tables(spark, data_dir).history(last_days=folds.reach)
    levels = ID_COLUMNS[1:]
    nodes = hierarchy.count_series_per_node(history.series, levels)
    sales = hierarchy.aggregate_sales_by_node(history.daily(*levels), levels)
    predictions = baselines.naive_predictions(
        sales, history.with_series(nodes).folds(folds)
    )
    return scoring.cv_summary(predictions, nodes, [NAIVE]).select(
        "id.*", "n_series", "cv_mape", "cv_rmse"
    )


def backtest_scaled_errors(
    spark: SparkSession, data_dir: str, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Score the baseline with MASE and RMSSE, which stay finite when a test window has no sales."""
    history = Tables(spark, data_dir).history()
    return baselines.scaled_errors(history.daily(), history.folds(folds))


def backtest_planned_folds(
    spark: SparkSession, data_dir: str, horizon_days: int = FoldSettings.horizon_days
) -> DataFrame:
    """Validate the planner-defined backtest windows and score the baseline on the valid ones."""
    tables = Tables(spark, data_dir)
    return planned_folds.score_planned_folds(
        tables.history(), tables.fold_plans, horizon_days
    )


def fit_exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential smoothing with additive weekday seasonality to every series, as a stronger baseline."""
    return statistics.fit_smoothing(Tables(spark, data_dir).history())
