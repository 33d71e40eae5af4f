"""Streaming job that maintains a table from incoming model registry metadata files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shelfcast.sources.registry_files import parse_metadata_documents
from shelfcast.storage.table import Outputs
from shelfcast.streaming.runner import StreamJob, start_upserts


def maintain_latest_models(
    files: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamJob:
    """Maintain the highest parseable version per series; a late-arriving older one only increments the count."""
    table = outputs.table(
        "newest_models",
        ["series_id"],
        "series_id string, version string, best_model string, xgb_cv_mape double, n_versions bigint",
    )
    latest_models_df = (
        parse_metadata_documents(files)
        .filter("series_id IS NOT NULL")
        .groupBy("series_id")
        .agg(
            expr(
                "max(struct(version, best_model, cv_mape.xgb AS xgb_cv_mape)) AS newest"
            ),
            count("*").alias("n_versions"),
        )
        .select("series_id", "newest.*", "n_versions")
    )
    return StreamJob(table, (start_upserts(latest_models_df, table, interval),))
