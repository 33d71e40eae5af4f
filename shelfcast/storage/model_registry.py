"""Versioned registry for the models produced by training runs.

Each version is a table with one row per series, holding its trees and metadata. A pointer table maps
each series to its latest version. Models are saved first and pointers are updated last, in a single write,
so an interrupted run leaves the previous models loadable. A runs table records each version's start time,
inputs and settings. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfcast.config import TreeSettings
from shelfcast.functions.arrays import constant_array
from shelfcast.operators.partitioning import broadcast_if_small
from shelfcast.schemas import (
    MODEL_FEATURES,
    NAIVE,
    SCORE_COLUMNS,
    TREES,
    TREES_AS_FALLBACK,
    TREES_TYPE,
    to_ddl,
)
from shelfcast.storage.table import Table
from shelfcast.storage.workspace import checkpoint, list_folder

VERSION_FORMAT = "%Y%m%d_%H%M%S"
FALLBACK_NOTE = "The baseline won the backtest. The trees are saved so that the series has a model to serve."

# The module that trains the trees. ``xgb`` in reports is only a label.
LEARNER = "shelfcast.models.boosting"

MODEL_TYPES = {
    "series_id": "string",
    "version": "string",
    "saved_at": "timestamp_ntz",
    "learner": "string",
    "best_model": "string",
    "note": "string",
    **dict.fromkeys(SCORE_COLUMNS, "double"),
    "folds_used_naive": "bigint",
    "folds_used_xgb": "bigint",
    "horizon_days": "int",
    "features": "array<string>",
    "tree_settings": "string",
    "train_rows": "bigint",
    "base_score": "double",
    "trees": TREES_TYPE,
}

_RUN = "version string, saved_at timestamp_ntz, settings string, inputs string, is_published boolean"

# A model with 800 deep trees takes megabytes. Use small row groups so that a read batch fits in memory.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as stored in the registry."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def serialise_settings(tree_settings: TreeSettings) -> str:
    """Serialise a model's tree settings to JSON for storage."""
    return json.dumps(asdict(tree_settings))


class ModelRegistry:
    """Model registry stored in the ``root`` directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointers = Table(
            spark,
            f"{self.root}/latest",
            ["series_id"],
            "series_id string, version string",
        )
        self._runs = Table(spark, f"{self.root}/runs", ["version"], _RUN)

    def versions(self) -> list[str]:
        """List all started versions, one per training run."""
        saved_versions = {
            name.removeprefix("v")
            for name in list_folder(self.spark, f"{self.root}/versions")
        }
        return sorted(
            saved_versions
            | {run.version for run in self._runs.read().select("version").collect()}
        )

    def new_version(self) -> str:
        """Generate a version name from the current UTC time, advancing by a second until it is unique."""
        existing_versions = set(self.versions())
        timestamp = utc_now()
        while timestamp.strftime(VERSION_FORMAT) in existing_versions:
            timestamp += dt.timedelta(seconds=1)
        return timestamp.strftime(VERSION_FORMAT)

    def path(self, version: str) -> str:
        """Return the path of a version's model table."""
        if not re.fullmatch(r"[\w.-]+", version):
            raise ValueError(
                f"A version may hold only letters, digits, '_', '.' and '-': {version!r}"
            )
        return f"{self.root}/versions/v{version}"

    def models(self, version: str) -> DataFrame:
        """Return the models saved under a version, whether or not a pointer references them."""
        return self._table(version).read()

    def published_models(self, before: dt.datetime | None = None) -> DataFrame:
        """Return the models of all published runs, optionally limited to those saved ``before`` a timestamp."""
        runs_df = self._runs.read().filter("is_published")
        return self._models_of(
            runs_df.filter(col("saved_at") < _timestamp_literal(before))
            if before
            else runs_df
        )

    def begin(
        self,
        version: str,
        settings: str,
        inputs: str,
        saved_at: dt.datetime | None = None,
    ) -> None:
        """Start or resume a version. A new version is timestamped with ``saved_at``, which defaults to now.

        ``settings`` and ``inputs`` identify the training configuration and data. Resuming with different
        values raises ``ValueError``, because it would mix stale models with new ones.
        """
        table = self._table(version)
        if run := self._run(version).first():
            if (run.settings, run.inputs) != (settings, inputs):
                mismatch = (
                    "inputs"
                    if run.settings == settings
                    else f"settings: {run.settings}"
                )
                raise ValueError(
                    f"Version {version} was begun with other {mismatch}. Save under a new version."
                )
        elif table.exists():
            raise ValueError(
                f"Version {version} has models from unknown inputs. Save under a new version."
            )
        else:
            run_columns = (
                lit(version),
                _timestamp_literal(saved_at or utc_now()),
                lit(settings),
                lit(inputs),
                lit(False),
            )
            self._runs.upsert(
                self.spark.range(1, numPartitions=1)
                .select(*run_columns)
                .toDF(*self._runs.read().columns)
            )

    def save(
        self,
        version: str,
        fitted_df: DataFrame,
        tree_settings: TreeSettings,
        horizon_days: int,
    ) -> None:
        """Atomically append series to a started version. ``fitted_df`` has their ``id``, backtest result and model.

        If the baseline won the backtest, the trees are still saved, with a fallback label and a note.
        """
        is_tree_model_best = col("best_model") == TREES
        models_df = fitted_df.withColumns(
            {
                "series_id": col("id"),
                "version": lit(version),
                "saved_at": _timestamp_literal(self._run(version).first().saved_at),
                "learner": lit(LEARNER),
                "best_model": when(is_tree_model_best, TREES).otherwise(
                    TREES_AS_FALLBACK
                ),
                "note": when(is_tree_model_best, None).otherwise(FALLBACK_NOTE),
                "horizon_days": lit(horizon_days),
                "features": constant_array(MODEL_FEATURES, "string"),
                "tree_settings": lit(serialise_settings(tree_settings)),
            }
        )
        self._table(version).append(models_df.select(*MODEL_TYPES), _WRITE_OPTIONS)

    def publish(self, version: str) -> None:
        """Publish a version and update its series' pointers, skipping those that reference a newer model."""
        run_df = self._run(version)
        newer_runs_df = self._runs.read().filter(
            col("saved_at") > _timestamp_literal(run_df.first().saved_at)
        )
        updates_df = self.models(version).select("series_id", "version")
        if not newer_runs_df.isEmpty():
            updates_df = updates_df.join(
                self._pointers.read().join(newer_runs_df, "version", "left_semi"),
                "series_id",
                "left_anti",
            )
        self._pointers.upsert(updates_df)
        self._runs.upsert(run_df.withColumn("is_published", lit(True)))

    def load_latest(self, series_ids_df: DataFrame | None = None) -> DataFrame:
        """Load the latest model for every series, or only for the given ``series_id`` values."""
        pointers_df = self._pointers.read()
        if series_ids_df is not None:
            pointers_df = checkpoint(
                pointers_df.join(
                    series_ids_df.select("series_id").distinct(),
                    "series_id",
                    "left_semi",
                )
            )
        return self._follow(pointers_df)

    def load_one(self, series_id: str) -> Row:
        """Load the latest model and metadata for a single series."""
        model = self._follow(
            self._pointers.read().filter(col("series_id") == series_id)
        ).first()
        if model is None:
            raise FileNotFoundError(
                f"Series {series_id!r} has no latest model in {self.root}"
            )
        return model

    def report(self, version: str) -> DataFrame:
        """Build a version's model comparison report from its saved metadata."""
        return self.models(version).select(
            "series_id",
            when(col("best_model") == TREES, TREES)
            .otherwise(NAIVE)
            .alias("best_model"),
            *SCORE_COLUMNS,
            col("version").alias("saved_version"),
            lit(self.path(version)).alias("saved_path"),
            "folds_used_naive",
            "folds_used_xgb",
        )

    def _follow(self, pointers_df: DataFrame) -> DataFrame:
        keys_df = broadcast_if_small(pointers_df)
        return self._models_of(pointers_df).join(
            keys_df, ["series_id", "version"], "left_semi"
        )

    def _models_of(self, versions_df: DataFrame) -> DataFrame:
        """Read only the given versions (one per training run) in a single scan."""
        versions = [
            row.version for row in versions_df.select("version").distinct().collect()
        ]
        paths = [
            path for version in versions for path in self._table(version).folders()
        ]
        return self.spark.read.schema(to_ddl(MODEL_TYPES)).parquet(*paths)

    def _run(self, version: str) -> DataFrame:
        return self._runs.read().filter(col("version") == version)

    def _table(self, version: str) -> Table:
        return Table(self.spark, self.path(version), ["series_id"], to_ddl(MODEL_TYPES))


def _timestamp_literal(timestamp: dt.datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
