"""A combined registry view of a data directory's models and those added by training runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get_json_object, lit, max_by, struct

from shelfcast.operators.registry import load_statuses
from shelfcast.sources.registry_files import (
    as_registry_files,
    as_saved_models,
    model_dir,
    series_key,
)
from shelfcast.sources.tables import Tables
from shelfcast.storage.model_registry import ModelRegistry


class WorkingRegistry:
    """Overlays the completed runs in ``models_dir`` on a data directory's base registry tables.

    The base registry is optional when ``models_dir`` is set. If ``before`` is set, only runs
    saved before that time are included.
    """

    def __init__(
        self,
        tables: Tables,
        models_dir: str | None = None,
        before: dt.datetime | None = None,
    ) -> None:
        self._tables = tables
        self._trained = (
            ModelRegistry(tables.spark, models_dir).published_models(before)
            if models_dir
            else None
        )

    @property
    def files(self) -> DataFrame:
        """The pointer and metadata files. Pointers from training runs override those in the base registry."""
        if self._trained is None:
            return self._given_files()
        trained_files = as_registry_files(self._trained)
        return (
            self._given_files()
            .join(trained_files, "path", "left_anti")
            .union(trained_files)
        )

    @property
    def saved_models(self) -> DataFrame:
        """The trees of all model versions."""
        base_models = self._given_models()
        return (
            base_models
            if self._trained is None
            else base_models.union(as_saved_models(self._trained))
        )

    def load_statuses(self, ids: DataFrame) -> DataFrame:
        """Return the model load status for each distinct ``id``.

        Trained ids resolve to their own latest model and all others use the base registry, even if their keys collide.
        """
        base_statuses = load_statuses(ids, self._given_files(), self._given_models())
        if self._trained is None:
            return base_statuses
        trained_statuses = self._trained.withColumn(
            "series_key", series_key("series_id")
        ).withColumns(
            {
                "status": lit("ok"),
                "model_dir": model_dir(),
                "n_trees": get_json_object("tree_settings", "$.n_estimators").cast(
                    "int"
                ),
                "saved_series_id": col("series_id"),
            }
        )
        latest = trained_statuses.groupBy("series_id").agg(
            max_by(struct(*base_statuses.columns), "saved_at").alias("trained")
        )
        joined = base_statuses.join(latest, "series_id", "left")
        return joined.select(
            coalesce("trained", struct(*base_statuses.columns)).alias("found")
        ).select("found.*")

    def _given_files(self) -> DataFrame:
        return (
            self._tables.registry_files
            if self._has_given()
            else as_registry_files(self._trained).limit(0)
        )

    def _given_models(self) -> DataFrame:
        return (
            self._tables.saved_models
            if self._has_given()
            else as_saved_models(self._trained).limit(0)
        )

    def _has_given(self) -> bool:
        return self._trained is None or self._tables.has("registry_files")
