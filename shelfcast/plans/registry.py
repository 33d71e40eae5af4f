"""Jobs that read and maintain the model registry.

The registry combines the models saved by earlier runs in the data directory with those in ``models_dir``,
where training runs save new models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import pruning, registry
from shelfcast.schemas import day_columns
from shelfcast.sources.registry_files import parse_pointers
from shelfcast.sources.tables import Tables
from shelfcast.sources.working_registry import WorkingRegistry
from shelfcast.storage.table import Outputs
from shelfcast.storage.workspace import checkpoint


def scan_model_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Parse all metadata documents into ``model_metadata``, and copy malformed ones to ``unreadable_metadata``."""
    files = WorkingRegistry(Tables(spark, data_dir), models_dir).files
    outputs = Outputs(spark, out_dir)
    metadata = (
        outputs.table("model_metadata").replace(registry.parse_metadata(files)).read()
    )
    outputs.table("unreadable_metadata").replace(
        files.join(metadata.filter("NOT readable"), "path", "left_semi")
    )
    return metadata.drop("path")


def load_latest_models(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Resolve each requested series' pointer to its model and metadata, reporting the reason for any load failure."""
    tables = Tables(spark, data_dir)
    return WorkingRegistry(tables, models_dir).load_statuses(
        tables.series_requests.selectExpr("series_id AS id")
    )


def repair_latest_pointers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each model directory's pointer to its latest loadable version, and return the actions taken.

    The ``pointers`` table is initialised from the pointer files. A null version means there is no pointer.
    """
    tables = Tables(spark, data_dir)
    pointers = Outputs(spark, out_dir).table("pointers", ["series_key"])
    if not pointers.exists():
        pointers.replace(parse_pointers(tables.registry_files))
    repairs = checkpoint(
        registry.plan_pointer_repairs(
            tables.registry_files, tables.saved_models, pointers.read()
        )
    )
    pointers.upsert(
        repairs.filter("action NOT IN ('keep', 'none')").selectExpr(
            "series_key", "new_version AS version"
        )
    )
    return repairs


def prune_model_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_recent: int = 3
) -> DataFrame:
    """Copy the registry without superseded or broken versions, and report why each version is retained or pruned.

    The copy is a standalone, newly numbered data directory under ``pruned_registry``. Its pointers are written last.
    """
    tables = Tables(spark, data_dir)
    pruned_dir = Outputs(spark, out_dir).numbered_folder("pruned_registry")
    versions = checkpoint(
        pruning.classify_versions(tables.registry_files, tables.saved_models, n_recent)
    )
    files, models = pruning.exclude_pruned_versions(
        tables.registry_files, tables.saved_models, versions
    )
    models.write.parquet(f"{pruned_dir}/saved_models.parquet")
    files.write.parquet(f"{pruned_dir}/registry_files.parquet")
    return versions.drop("model_dir")


def reconcile_reports_with_registry(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    report_csv: str | None = None,
) -> DataFrame:
    """Check that reported versions exist in the registry with matching scores, and find unreported versions."""
    tables = Tables(spark, data_dir)
    return registry.reconcile_reports(
        tables.reports(report_csv), WorkingRegistry(tables, models_dir).files
    )


def model_as_of_request(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the latest model version and its age as of each request's timestamp."""
    tables = Tables(spark, data_dir)
    return registry.versions_as_of(
        tables.series_requests, WorkingRegistry(tables, models_dir).files
    )


def model_score_drift(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Track changes in each series' error, best model and features between consecutive saved versions."""
    return registry.score_drift(
        WorkingRegistry(Tables(spark, data_dir), models_dir).files
    )


def saved_model_feature_usage(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Count tree splits per feature in the latest saved models, as a measure of feature importance."""
    return registry.feature_usage(
        WorkingRegistry(Tables(spark, data_dir), models_dir).saved_models
    )


def retrain_candidates(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """List the series that have no model, or whose sales were restated after their model was saved."""
    tables = Tables(spark, data_dir)
    series = tables.history().with_volume().series
    files = WorkingRegistry(tables, models_dir).files
    return registry.find_retrain_candidates(
        series, files, tables.sales_feed, day_columns(tables.sales_wide.columns)
    )
