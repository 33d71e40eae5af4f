"""Retention policy for model versions in a file-based registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, desc, lit, row_number

from shelfcast.operators.partitioning import broadcast_if_small, salted_left_join
from shelfcast.sources.registry_files import (
    parse_metadata_documents,
    parse_pointers,
    version_folder,
    with_key_and_version,
)


def classify_versions(
    files: DataFrame, saved_models: DataFrame, n_recent: int = 3
) -> DataFrame:
    """Return the first matching ``reason``, the ``kept`` flag and ``n_files`` for each version folder.

    A version is complete if it has trees and readable metadata. It is retained if a pointer references it
    (``pointed``), if it is one of its series' ``recent`` complete versions, or if it is ``pending``: incomplete with
    no later complete version, so its save may still be in progress. All others are ``superseded`` or ``broken``.
    """
    entries = files.select(version_folder("path").alias("model_dir"), "path")
    entries = entries.unionByName(
        saved_models.select("model_dir"), allowMissingColumns=True
    )
    versions = with_key_and_version(
        entries.groupBy("model_dir").agg(count("path").alias("n_files"))
    )
    complete_versions = parse_metadata_documents(files).join(
        saved_models.select("model_dir"), "model_dir", "left_semi"
    )
    recency_rank = row_number().over(
        Window.partitionBy("series_key", "series_id").orderBy(desc("model_dir"))
    )
    recent_versions = complete_versions.select(
        "model_dir", recency_rank.alias("age")
    ).filter(col("age") <= n_recent)
    latest_complete = complete_versions.groupBy("series_key").agg(
        F.max("model_dir").alias("newest_complete")
    )
    reason_expr = """CASE
        WHEN is_pointed THEN 'pointed'
        WHEN age IS NOT NULL THEN 'recent'
        WHEN is_complete THEN 'superseded'
        WHEN model_dir < newest_complete THEN 'broken'
        ELSE 'pending'
    END AS reason"""
    return (
        salted_left_join(versions, latest_complete, "series_key", "model_dir")
        .join(
            parse_pointers(files).withColumn("is_pointed", lit(True)),
            ["series_key", "version"],
            "left",
        )
        .join(
            complete_versions.selectExpr("model_dir", "true AS is_complete"),
            "model_dir",
            "left",
        )
        .join(recent_versions, "model_dir", "left")
        .selectExpr("*", reason_expr)
        .withColumn("kept", ~col("reason").isin("superseded", "broken"))
        .select("model_dir", "series_key", "version", "reason", "kept", "n_files")
    )


def exclude_pruned_versions(
    files: DataFrame, saved_models: DataFrame, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter out the files and models of pruned versions, given the materialized output of ``classify_versions``."""
    pruned_dirs = broadcast_if_small(
        versions.filter("NOT kept").selectExpr("model_dir AS dropped")
    )
    # Files outside any version folder use their own path as the join key, to avoid skew on a null key.
    join_key = coalesce(version_folder("path"), concat("path", lit("/")))
    return (
        files.join(pruned_dirs, join_key == col("dropped"), "left_anti"),
        saved_models.join(pruned_dirs, col("model_dir") == col("dropped"), "left_anti"),
    )
