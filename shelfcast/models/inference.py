"""Applying saved models, which are rows ``(id, version, base_score, trees)``, one per series.

A model is grouped with its series' rows, so it travels once and is neither broadcast nor repeated per
row. Series without a model give no predictions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.config import WARMUP_DAYS
from shelfcast.models.ensemble import Ensemble
from shelfcast.models.learners import predict_day_by_day
from shelfcast.operators.features import feature_vector
from shelfcast.schemas import MODEL_FEATURES


def predict(features: DataFrame, models: DataFrame) -> DataFrame:
    """Score each feature row, giving ``(id, date, version, sales, y_pred)``."""

    def score(model: Ensemble, rows: pa.Table) -> pa.Table:
        return rows.select(["id", "date", "sales"]).append_column(
            "y_pred", [model.predict(_to_feature_matrix(rows))]
        )

    rows = features.select("id", "date", col("sales").cast("bigint"), feature_vector())
    return _apply_models(
        rows,
        models,
        score,
        "id string, date date, version string, sales bigint, y_pred double",
    )


def predict_ahead(days: DataFrame, models: DataFrame) -> DataFrame:
    """Predict days whose sales are not known, giving ``(id, date, horizon, version, y_pred)``.

    ``days`` has the model features and ``horizon``, which numbers those days from 1 and is lower for the
    known days before them. A series with less than a full warm-up of known days gives no predictions.
    """

    def roll_forward(model: Ensemble, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("horizon")
        n_known = int(rows["horizon"].to_numpy().searchsorted(1))
        first = n_known if n_known >= WARMUP_DAYS else rows.num_rows
        ahead = _to_feature_matrix(rows)[first:]
        known = rows["sales"].to_numpy()[:first]
        predictions = (
            predict_day_by_day([model], [ahead], [known])[0]
            if len(ahead)
            else np.empty(0)
        )
        return (
            rows[first:]
            .select(["id", "date", "horizon"])
            .append_column("y_pred", [predictions])
        )

    rows = days.select("id", "date", "horizon", "sales", feature_vector())
    return _apply_models(
        rows,
        models,
        roll_forward,
        "id string, date date, horizon int, version string, y_pred double",
    )


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, len(MODEL_FEATURES))


def _apply_models(
    rows: DataFrame,
    models: DataFrame,
    use: Callable[[Ensemble, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def with_model(own_rows: pa.Table, saved: pa.Table) -> pa.Table:
        if own_rows.num_rows == 0 or saved.num_rows == 0:
            return pa.table({})
        model = Ensemble.from_arrow(
            saved["base_score"][0].as_py(), saved["trees"][0].values, MODEL_FEATURES
        )
        result = use(model, own_rows)
        return result.append_column(
            "version", pa.repeat(saved["version"][0], result.num_rows)
        )

    by_model = models.selectExpr(
        "id AS series_id", "version", "base_score", "trees"
    ).groupBy("series_id")
    return rows.groupBy("id").cogroup(by_model).applyInArrow(with_model, schema)
