"""Jobs that run batch inference with saved models and evaluate past predictions.

Models are loaded from the training registry in ``models_dir``, falling back to the data directory's registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.config import WARMUP_DAYS, FoldSettings
from shelfcast.models.inference import predict, predict_ahead
from shelfcast.operators import prediction_log
from shelfcast.operators.features import add_model_features
from shelfcast.operators.feed import get_latest_series_attributes
from shelfcast.operators.history import History
from shelfcast.operators.merged import MergedHistory
from shelfcast.operators.outlook import build_forecast_features
from shelfcast.operators.partitioning import (
    broadcast_if_small,
    repartition_by_series,
    hint_merge_join,
)
from shelfcast.operators.registry import resolve_latest_models
from shelfcast.plans import ingest
from shelfcast.schemas import ID_COLUMNS, NAIVE, TREES
from shelfcast.sources.tables import Tables
from shelfcast.storage.model_registry import ModelRegistry
from shelfcast.storage.table import Outputs, Table
from shelfcast.storage.workspace import checkpoint, scratch_folder


def predict_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score every feature row with its series' latest model and write the ``predictions`` table.

    Series that cannot be scored are listed, with the reason, in ``series_without_model``.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    models = _load_usable_models(tables, outputs, models_dir)
    features = (
        tables.history().only(models).with_prices(tables.weekly_prices).features()
    )
    return outputs.table("predictions").replace(predict(features, models)).read()


def predict_next_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    horizon_days: int = FoldSettings.horizon_days,
) -> DataFrame:
    """Forecast ``horizon_days`` past the history with each series' latest model and write the ``next_days`` table.

    Calendar and prices are known in advance; sales features are computed recursively from earlier predictions.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    models = _load_usable_models(tables, outputs, models_dir)
    history = tables.history(last_days=WARMUP_DAYS)
    extended = (
        history.only(models).extended(horizon_days).with_prices(tables.weekly_prices)
    )
    features = add_model_features(
        extended.daily("day", "state_id", "sell_price"), extended.calendar_by_date()
    )
    predictions = predict_ahead(
        features.selectExpr("*", f"day + 1 - {len(history.days)} AS horizon"), models
    )
    return outputs.table("next_days").replace(predictions).read()


def publish_nightly_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    horizon_days: int = FoldSettings.horizon_days,
) -> DataFrame:
    """Ingest the sales feed and price uploads, then write a forecast for every series to ``nightly_predictions``.

    Series with no model or too little history for their features fall back to their last sales value, and are
    listed, with the reason, in ``baseline_series``. The job is idempotent.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    daily = ingest.merge_feed_into_history(spark, data_dir, outputs.folder)
    prices = ingest.upsert_weekly_prices(spark, data_dir, outputs.folder)
    known_series = tables.sales_wide.select(*ID_COLUMNS).distinct()
    series = checkpoint(
        known_series.union(
            get_latest_series_attributes(tables.sales_feed, "posting_id").join(
                known_series, "id", "left_anti"
            )
        )
    )
    with scratch_folder(spark, "outlook") as temp_dir:
        features = (
            Table(spark, temp_dir)
            .replace(
                build_forecast_features(
                    daily, series, prices, tables.calendar, horizon_days
                )
            )
            .read()
        )
        return _publish_predictions(
            repartition_by_series(features, features.count()),
            _resolve_latest_models(tables, series, models_dir),
            outputs,
        )


def score_issued_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window of the prediction log against actual sales to date, including the sales feed."""
    return prediction_log.score_windows(
        _load_predictions_with_actuals(Tables(spark, data_dir))
    )


def compare_issued_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per series whether the tree model beat the baseline in production, on windows that both cover."""
    tables = Tables(spark, data_dir)
    series = tables.prediction_log.select("id").distinct()
    return prediction_log.compare_issued_models(
        _load_predictions_with_actuals(tables), series
    )


def _publish_predictions(
    rows: DataFrame, models: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write predictions for the forecast horizon, and record which series fell back to the baseline."""
    future_rows = rows.filter("horizon >= 1")
    reason_sql = (
        f"coalesce(fault, if(n_days < {WARMUP_DAYS}, 'short_history', NULL)) AS reason"
    )
    fallback_reasons = (
        future_rows.filter("horizon = 1")
        .join(hint_merge_join(models.select("id", "fault")), "id")
        .selectExpr("id", reason_sql)
    )
    outputs.table("baseline_series").replace(
        fallback_reasons.filter("reason IS NOT NULL")
    )
    tree_predictions = predict_ahead(rows, models.filter("fault IS NULL")).drop("date")
    predictions = future_rows.join(
        hint_merge_join(tree_predictions), ["id", "horizon"], "left"
    ).selectExpr(
        "id",
        "last_date",
        "horizon",
        "date",
        "sell_price",
        f"if(version IS NULL, '{NAIVE}', '{TREES}') AS model",
        "version",
        "coalesce(y_pred, last_sales) AS y_pred",
    )
    return outputs.table("nightly_predictions").replace(predictions).read()


def _load_usable_models(
    tables: Tables, outputs: Outputs, models_dir: str | None
) -> DataFrame:
    models = _resolve_latest_models(tables, tables.sales_wide, models_dir)
    outputs.table("series_without_model").replace(
        models.filter("fault IS NOT NULL").select("id", "fault")
    )
    return models.filter("fault IS NULL")


def _resolve_latest_models(
    tables: Tables, series: DataFrame, models_dir: str | None
) -> DataFrame:
    """Return ``version``, ``base_score`` and ``trees`` per distinct ``id``, or a ``fault`` if no model is usable."""
    ids = series.select("id").distinct()
    if models_dir is None:
        return checkpoint(
            resolve_latest_models(ids, tables.registry_files, tables.saved_models)
        )
    trained_models = ModelRegistry(tables.spark, models_dir).load_latest(
        ids.selectExpr("id AS series_id")
    )
    trained_models = trained_models.selectExpr(
        "series_id AS id", "version", "base_score", "trees"
    )
    unmatched = ids.join(trained_models.select("id"), "id", "left_anti").withColumn(
        "fault", lit("no_pointer")
    )
    if tables.has("registry_files"):
        unmatched = resolve_latest_models(
            unmatched, tables.registry_files, tables.saved_models
        )
    return trained_models.unionByName(checkpoint(unmatched), allowMissingColumns=True)


def _load_predictions_with_actuals(tables: Tables) -> DataFrame:
    logged_ids = broadcast_if_small(
        checkpoint(tables.prediction_log.select("id").distinct())
    )
    sales, feed = (
        df.join(logged_ids, "id", "left_semi")
        for df in (tables.sales_wide, tables.sales_feed)
    )
    actuals = MergedHistory.of(History.from_wide(sales, tables.calendar), feed).daily()
    first_date = tables.prediction_log.agg(F.min("date")).first()[0]
    return prediction_log.join_actuals(
        tables.prediction_log, actuals.filter(col("date") >= first_date)
    )
