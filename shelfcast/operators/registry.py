"""Query, audit and repair a model registry of text files and saved tree models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from shelfcast.functions.arrays import constant_array
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.operators.running import RunningAggregate, with_running_aggregates
from shelfcast.schemas import NAIVE, SCORE_COLUMNS, TREES
from shelfcast.sources.registry_files import (
    parse_metadata_documents,
    folder_key,
    parse_metadata_files,
    model_dir,
    parse_pointers,
    series_key,
)

# Absolute tolerance for treating two finite scores as equal.
SCORE_TOLERANCE = 1e-9

_SCORE_FIELDS = {
    f"{model}_{score}": f"{score}.{model}"
    for score in ("cv_mape", "cv_rmse")
    for model in (NAIVE, TREES)
}


def parse_metadata(files: DataFrame) -> DataFrame:
    """Parse each metadata file into typed columns. A file that is not ``readable`` has only ``path``-derived fields."""
    pointers = parse_pointers(files).withColumn("is_latest", lit(True))
    return (
        parse_metadata_files(files)
        .join(pointers, ["series_key", "version"], "left")
        .selectExpr(
            "series_key",
            "version",
            "document IS NOT NULL AS readable",
            "coalesce(is_latest, false) AS is_latest",
            "document.series_id",
            "document.best_model",
            *[f"document.{field} AS {name}" for name, field in _SCORE_FIELDS.items()],
            "document.horizon_days",
            "array_size(document.features) AS n_features",
            "int(document.xgb_params.n_estimators) AS n_estimators",
            "document.xgb_params.learning_rate",
            "document.note",
            "path",
        )
    )


def resolve_latest_models(
    ids: DataFrame, files: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Resolve the pointer of each distinct ``id`` to ``base_score`` and ``trees``, even if newer versions exist.

    ``fault`` is null on success, and otherwise identifies the lookup step that failed.
    """
    return (
        ids.select("id")
        .filter("id IS NOT NULL")
        .distinct()
        .withColumn("series_key", series_key("id"))
        .join(
            parse_pointers(files).withColumn("has_pointer", lit(True)),
            "series_key",
            "left",
        )
        .withColumn("model_dir", model_dir())
        .join(hint_merge_join(saved_models), "model_dir", "left")
        .selectExpr(
            "id",
            "version",
            "model_dir",
            "base_score",
            "trees",
            """CASE
                WHEN has_pointer IS NULL THEN 'no_pointer'
                WHEN version IS NULL THEN 'bad_pointer'
                WHEN base_score IS NULL THEN 'no_model'
            END AS fault""",
        )
    )


def load_statuses(
    ids: DataFrame, files: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Report whether the latest model and metadata load for each distinct ``id``, with a summary if they do."""
    tree_sizes = saved_models.withColumn("trees", transform("trees", size))
    metadata = parse_metadata_documents(files).selectExpr(
        "model_dir", "struct(series_id, best_model, horizon_days, cv_mape) AS document"
    )
    summary_exprs = {
        "n_trees": "size(trees)",
        "saved_series_id": "document.series_id",
        "best_model": "document.best_model",
        "horizon_days": "document.horizon_days",
        "naive_cv_mape": "document.cv_mape.naive",
        "xgb_cv_mape": "document.cv_mape.xgb",
    }
    return (
        resolve_latest_models(ids, files, tree_sizes)
        .join(metadata, "model_dir", "left")
        .selectExpr(
            "*", "coalesce(fault, if(document IS NULL, 'bad_metadata', 'ok')) AS status"
        )
        .selectExpr(
            "id AS series_id",
            "status",
            "version",
            "model_dir",
            *[
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in summary_exprs.items()
            ],
        )
    )


def load_one_model(files: DataFrame, saved_models: DataFrame, series_id: str) -> Row:
    """Return one series' latest tree model together with its metadata fields."""
    requested_ids = files.sparkSession.range(1).select(lit(series_id).alias("id"))
    key = series_id.replace("/", "_")
    series_files = files.filter(folder_key("path") == key)
    model_row = (
        resolve_latest_models(
            requested_ids,
            series_files,
            saved_models.filter(folder_key("model_dir") == key),
        )
        .join(
            parse_metadata_documents(series_files).drop("version"), "model_dir", "left"
        )
        .withColumn(
            "fault",
            F.expr("coalesce(fault, if(series_key IS NULL, 'bad_metadata', NULL))"),
        )
        .first()
    )
    if model_row.fault:
        raise FileNotFoundError(
            f"Series {series_id!r} has no latest model to load: {model_row.fault}"
        )
    return model_row


def plan_pointer_repairs(
    files: DataFrame, saved_models: DataFrame, current_pointers: DataFrame
) -> DataFrame:
    """Compare ``current_pointers`` with each folder's latest version that has trees and metadata."""
    complete_versions = parse_metadata_documents(files).join(
        saved_models.select("model_dir"), "model_dir", "left_semi"
    )
    paths = files.select("path").union(saved_models.select("model_dir"))
    registry_entries = (
        paths.select(folder_key("path").alias("series_key"))
        .filter("series_key IS NOT NULL")
        .unionByName(
            complete_versions.selectExpr("series_key", "version AS complete"),
            allowMissingColumns=True,
        )
        .unionByName(
            current_pointers.selectExpr("series_key", "version AS pointed"),
            allowMissingColumns=True,
        )
    )
    action_expr = """CASE
        WHEN new_version IS NULL THEN if(old_version IS NULL, 'none', 'remove')
        WHEN old_version IS NULL THEN 'create'
        ELSE if(old_version = new_version, 'keep', 'move')
    END AS action"""
    return (
        registry_entries.groupBy("series_key")
        .agg(
            count("complete").alias("complete_versions"),
            F.max("pointed").alias("old_version"),
            F.max("complete").alias("new_version"),
        )
        .selectExpr("*", action_expr)
    )


def reconcile_reports(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile reported versions with the registry, and check that their scores match."""
    reported_versions = (
        reports.filter("saved_version IS NOT NULL")
        .groupBy("series_id", col("saved_version").alias("version"))
        .agg(F.max(struct("run_id", *SCORE_COLUMNS)).alias("report"))
    )
    scores_match = " AND ".join(
        f"(abs(report.{name} - {field}) <= {SCORE_TOLERANCE}"
        f" OR (report.{name} = double('inf') AND {field} = double('inf')))"
        for name, field in _SCORE_FIELDS.items()
    )
    status_expr = f"""CASE
        WHEN model_dir IS NULL THEN 'report_only'
        WHEN report IS NULL THEN 'registry_only'
        ELSE if({scores_match}, 'match', 'scores_differ')
    END AS status"""
    joined = reported_versions.join(
        parse_metadata_documents(files), ["series_id", "version"], "full"
    )
    return joined.selectExpr("series_id", "version", "report.run_id", status_expr)


def versions_as_of(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Find the latest version at the time of each request (an as-of join).

    Saves and requests are unioned into one timeline per folder, and the latest save is forward-filled.
    This avoids joining every request to every version, and a skewed folder's timeline is split across tasks.
    """
    save_events = parse_metadata_files(files).selectExpr(
        "series_key", "modified_at AS time", "struct(modified_at, version) AS save"
    )
    request_events = requests.selectExpr(
        "request_id", "series_id", "requested_at AS time"
    ).distinct()
    timeline = request_events.withColumn(
        "series_key", series_key("series_id")
    ).unionByName(save_events, allowMissingColumns=True)
    filled_timeline = with_running_aggregates(
        timeline,
        group=["series_key"],
        order=["time", asc_nulls_first("request_id"), "save"],
        newest=RunningAggregate(F.max, col("save")),
        versions_available=RunningAggregate(F.sum, F.expr("bigint(save IS NOT NULL)")),
    )
    return filled_timeline.filter("save IS NULL").selectExpr(
        "request_id",
        "series_id",
        "newest.version",
        "bigint(time - newest.modified_at) AS age_seconds",
        "versions_available",
    )


def score_drift(files: DataFrame) -> DataFrame:
    """Compare each saved version of a series with the previous readable version."""
    versions = parse_metadata_documents(files).selectExpr(
        "series_id", "version", "cv_mape.xgb AS xgb_cv_mape", "best_model", "features"
    )
    version_history = with_running_aggregates(
        versions,
        group=["series_id"],
        order=["version"],
        previous=RunningAggregate(
            F.max,
            struct("version", "xgb_cv_mape", "best_model", "features"),
            include_current=False,
        ),
        best_so_far=RunningAggregate(F.min, col("xgb_cv_mape")),
    )
    both_finite = is_finite("xgb_cv_mape") & is_finite("previous.xgb_cv_mape")
    return version_history.select(
        "series_id",
        "version",
        col("previous.version").alias("previous_version"),
        "xgb_cv_mape",
        when(both_finite, F.expr("xgb_cv_mape - previous.xgb_cv_mape")).alias(
            "mape_change"
        ),
        "best_so_far",
        F.expr("best_model <> previous.best_model AS winner_changed"),
        F.expr("features <> previous.features AS features_changed"),
    )


def feature_usage(saved_models: DataFrame) -> DataFrame:
    """Count the splits on each feature across the latest model in each folder."""
    series_dir = regexp_replace("model_dir", r"/[^/]*\z", "")
    latest_model_dirs = saved_models.groupBy(series_dir).agg(
        F.max("model_dir").alias("model_dir")
    )
    per_model = (
        saved_models.selectExpr(
            "model_dir", "transform(trees, tree -> tree.feature) AS trees"
        )
        .join(latest_model_dirs, "model_dir", "left_semi")
        .selectExpr(
            "model_dir", "size(array_compact(flatten(trees))) AS model_splits", "trees"
        )
        .selectExpr("model_dir", "model_splits", "explode(trees) AS tree")
        .selectExpr("model_dir", "model_splits", "posexplode(tree) AS (place, feature)")
        .filter("feature IS NOT NULL")
        .groupBy("model_dir", "model_splits", "feature")
        .agg(
            F.expr("count(*) AS n_splits"),
            F.expr("count_if(place = 0) AS n_root_splits"),
        )
    )
    per_feature = per_model.groupBy("feature").agg(
        F.expr("sum(n_splits) AS n_splits"),
        F.expr("sum(n_root_splits) AS n_root_splits"),
        F.expr("count(*) AS n_models"),
        F.expr("sum(n_splits / model_splits) AS model_shares"),
    )
    # An unpartitioned window is safe with one row per feature. Each model's shares sum to 1, so the total is the model count.
    global_window = Window.partitionBy()
    feature_group_expr = """CASE
        WHEN feature RLIKE '^(lag|roll)_' THEN 'sales'
        WHEN contains(feature, 'price') THEN 'price'
        ELSE 'calendar'
    END"""
    return per_feature.select(
        "feature",
        F.expr(feature_group_expr).alias("feature_group"),
        "n_splits",
        "n_root_splits",
        "n_models",
        (col("n_splits") / F.sum("n_splits").over(global_window)).alias("split_share"),
        (col("model_shares") / F.sum("model_shares").over(global_window)).alias(
            "mean_model_share"
        ),
    )


def find_retrain_candidates(
    totals: DataFrame, files: DataFrame, feed: DataFrame, trained_labels: Sequence[str]
) -> DataFrame:
    """Return the series in ``totals`` with no saved model, or with training days restated since the last save."""
    latest_saves = (
        parse_metadata_files(files)
        .groupBy("series_key")
        .agg(F.max("modified_at").alias("saved_at"))
    )
    series = totals.select(
        "id", "total_sales", series_key("id").alias("series_key")
    ).join(latest_saves, "series_key", "left")
    labels = feed.sparkSession.range(0, 1, 1, 1).select(
        explode(constant_array(trained_labels, "string")).alias("d")
    )
    latest_postings = (
        feed.join(broadcast(labels), "d")
        .groupBy("id", "d")
        .agg(F.max("posted_at").alias("posted_at"))
    )
    return (
        series.join(hint_merge_join(latest_postings), "id", "left")
        .groupBy("id", "total_sales", "saved_at")
        .agg(F.expr("count_if(posted_at > saved_at) AS restated_days"))
        .filter("saved_at IS NULL OR restated_days > 0")
        .withColumn("reason", F.expr("if(saved_at IS NULL, 'no_model', 'restated')"))
        .select("id", "reason", "total_sales", "saved_at", "restated_days")
    )
