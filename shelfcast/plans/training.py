"""Jobs that train models and save them to a given registry, or to ``models`` in their output directory.

Every run saves under a new version. To resume an interrupted run without refitting its saved models,
rerun it with the same version, inputs and settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from shelfcast.config import TrainingSettings
from shelfcast.functions.metrics import rmse
from shelfcast.models.inference import predict
from shelfcast.models.training import register_evaluated, train, train_selected_series
from shelfcast.operators.history import History
from shelfcast.operators.merged import apply_restatements
from shelfcast.operators.panel import filter_inputs_by_ids
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.operators.registry import find_retrain_candidates
from shelfcast.schemas import SCORE_COLUMNS, day_columns
from shelfcast.sources.csv_files import InputFiles, write_report
from shelfcast.sources.registry_files import series_key
from shelfcast.sources.tables import Tables
from shelfcast.sources.working_registry import WorkingRegistry
from shelfcast.storage.model_registry import VERSION_FORMAT, ModelRegistry, utc_now
from shelfcast.storage.table import Outputs
from shelfcast.storage.workspace import checkpoint

WHOLE_ASSORTMENT = TrainingSettings(top_n_series=None, skip_short_series=True)


def train_and_report(
    spark: SparkSession,
    inputs: InputFiles,
    models_dir: str,
    reports_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    version: str | None = None,
) -> DataFrame:
    """Backtest, train and save models from the three CSV inputs, then write the comparison report.

    Models are saved under a new timestamped version, unless ``version`` identifies a run to resume.
    """
    sales, calendar, prices = inputs.read(spark)
    registry = ModelRegistry(spark, models_dir)
    run = train(
        History.from_wide(sales, calendar),
        prices,
        registry,
        version or registry.new_version(),
        settings,
    )
    write_report(run.report, reports_dir)
    return run.report


def train_all_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = WHOLE_ASSORTMENT,
    version: str | None = None,
) -> DataFrame:
    """Train every series with enough sales under a new version, or resume the run identified by ``version``.

    The report is written to ``reports``, and series too short for features are listed in ``skipped_series``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    registry = ModelRegistry(spark, outputs.path("models"))
    run = train(
        tables.history(),
        tables.weekly_prices,
        registry,
        version or registry.new_version(),
        settings,
    )
    outputs.table("skipped_series").replace(run.skipped)
    write_report(run.report, outputs.path("reports"))
    return run.report.selectExpr(
        "series_id",
        "best_model",
        *SCORE_COLUMNS,
        "folds_used_xgb AS folds_used",
        "saved_version",
        "count(*) OVER (PARTITION BY series_id) AS models_saved",
    )


def fit_and_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TrainingSettings = WHOLE_ASSORTMENT,
    version: str | None = None,
) -> DataFrame:
    """Refit and register a model for each series in the past reports, with the scores from its latest report.

    The models are reloaded through the registry pointers and returned with their training error.
    Reported series without feature rows are listed in ``skipped_series``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    registry = ModelRegistry(spark, outputs.path("models"))
    result_struct = struct(
        "best_model", *SCORE_COLUMNS, "folds_used_naive", "folds_used_xgb"
    )
    evaluations = (
        tables.past_reports.groupBy(col("series_id").alias("id"))
        .agg(max_by(result_struct, "run_id").alias("result"))
        .select("id", "result.*")
    )
    history = tables.history().only(evaluations).with_prices(tables.weekly_prices)
    history = history.with_series(checkpoint(history.series))
    run = register_evaluated(
        history, evaluations, registry, version or registry.new_version(), settings
    )
    outputs.table("skipped_series").replace(run.skipped)

    models = registry.load_latest(run.report).withColumn("id", col("series_id"))
    predictions = predict(history.features(), models)
    train_errors = predictions.groupBy("id").agg(rmse("sales").alias("train_rmse"))
    return models.join(hint_merge_join(train_errors), "id").select(
        "series_id",
        series_key("series_id").alias("series_key"),
        "version",
        "best_model",
        col("note").isNotNull().alias("has_note"),
        *SCORE_COLUMNS,
        "horizon_days",
        "features",
        "train_rows",
        "train_rmse",
    )


def retrain_stale_series(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    settings: TrainingSettings = WHOLE_ASSORTMENT,
    saved_at: dt.datetime | None = None,
) -> DataFrame:
    """Retrain series with a missing or stale model, then report load statuses and which still need retraining.

    Restatements from the sales feed are applied first. The version is derived from ``saved_at``, a UTC timestamp
    that defaults to now. Returns one row per series with enough sales, with its ``reason`` and ``old_version``
    from before the run.
    """
    tables = Tables(spark, data_dir)
    saved_at = saved_at or utc_now().replace(microsecond=0)
    registry = ModelRegistry(spark, models_dir or Outputs(spark).path("models"))
    series = checkpoint(
        tables.history()
        .with_volume(settings.min_total_sales)
        .series.select("id", "total_sales")
    )

    def find_stale_series(snapshot: WorkingRegistry) -> DataFrame:
        return find_retrain_candidates(
            series,
            snapshot.files,
            tables.sales_feed,
            day_columns(tables.sales_wide.columns),
        )

    registry_before = WorkingRegistry(tables, registry.root, before=saved_at)
    stale_series = checkpoint(find_stale_series(registry_before).select("id", "reason"))
    sales, prices = filter_inputs_by_ids(
        tables.sales_wide, tables.weekly_prices, stale_series
    )
    history = apply_restatements(
        History.from_wide(sales, tables.calendar), tables.sales_feed
    ).with_prices(prices)
    train_selected_series(
        history, registry, saved_at.strftime(VERSION_FORMAT), settings, saved_at
    )

    registry_after = WorkingRegistry(tables, registry.root)
    status_columns = (
        "status",
        "version",
        "saved_series_id",
        "best_model",
        "naive_cv_mape",
        "xgb_cv_mape",
    )
    return (
        registry_after.load_statuses(series)
        .join(
            registry_before.load_statuses(series).selectExpr(
                "series_id", "version AS old_version"
            ),
            "series_id",
        )
        .withColumnRenamed("series_id", "id")
        .join(stale_series, "id", "left")
        .join(
            find_stale_series(registry_after).selectExpr("id", "true AS is_due"),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            "reason",
            "old_version",
            *status_columns,
            "is_due IS NOT NULL AS still_due",
        )
    )
