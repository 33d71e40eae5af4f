"""Exponential smoothing and autocorrelation, computed on batches of series stored as arrays.

Smoothing is recursive, which window functions cannot express, and 28 correlations per series would
multiply the daily row count by 28. Both take only a few matrix operations before the arrays are exploded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.operators.history import History
from shelfcast.operators.partitioning import repartition_by_series

# Candidate smoothing parameters for the level and the weekly seasonal component, in tie-break order.
ALPHAS = (0.02, 0.05, 0.1, 0.2, 0.4)
GAMMAS = (0.0, 0.02, 0.05, 0.1)
# Sums of squared errors within this relative tolerance of the minimum count as ties.
TIE_TOLERANCE = 1e-9

# The computations copy the sales matrix several times, so it holds far fewer series than an Arrow batch.
_SERIES_PER_BATCH = 256


def fit_smoothing(
    history: History, alphas: Sequence[float] = ALPHAS, gammas: Sequence[float] = GAMMAS
) -> DataFrame:
    """Fit exponential smoothing with additive weekly seasonality, minimising one-day-ahead error by grid search."""
    alpha, gamma = np.array(list(product(alphas, gammas))).T
    weekdays = [day.date.weekday() for day in history.days[history.first_day :]]

    def fit(ids: pa.Array, sales: np.ndarray) -> dict:
        level = np.repeat(sales[:, :1], len(alpha), axis=1)
        seasonal = np.zeros((7, *level.shape))
        sse = np.zeros(level.shape)
        for day, weekday in enumerate(weekdays[1:], start=1):
            error = sales[:, day, None] - level - seasonal[weekday]
            level += alpha * error
            seasonal[weekday] += gamma * error
            sse += error * error
        best = (sse <= sse.min(axis=1, keepdims=True) * (1 + TIE_TOLERANCE)).argmax(
            axis=1
        )
        best_idx = np.arange(len(best)), best
        return {
            "id": ids,
            "alpha": alpha[best],
            "gamma": gamma[best],
            "rmse": np.sqrt(sse[best_idx] / (len(weekdays) - 1)),
            "next_week_sales": (7 * level + seasonal.sum(axis=0))[best_idx],
        }

    series = history.series if len(weekdays) >= 2 else history.series.limit(0)
    return _map_series(
        series,
        fit,
        "id string, alpha double, gamma double, rmse double, next_week_sales double",
    )


def autocorrelation(history: History, max_lag: int = 28) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1 to ``max_lag`` rows; null where either side is constant."""
    lags = np.arange(1, max_lag + 1)

    def correlate(ids: pa.Array, sales: np.ndarray) -> dict:
        n_pairs = np.maximum(sales.shape[1] - lags, 0)
        result = np.full((len(sales), max_lag), np.nan)
        for lag in lags[n_pairs >= 2]:
            current, lagged = (
                side - side.mean(axis=1, keepdims=True)
                for side in (sales[:, lag:], sales[:, :-lag])
            )
            scale = np.sqrt(
                _row_dot_products(current, current) * _row_dot_products(lagged, lagged)
            )
            np.divide(
                _row_dot_products(current, lagged),
                scale,
                out=result[:, lag - 1],
                where=scale > 0,
            )
        return {
            "id": ids.take(np.arange(len(ids)).repeat(max_lag)),
            "lag": np.tile(lags, len(ids)).astype(np.int32),
            "n_pairs": np.tile(n_pairs, len(ids)),
            "correlation": pa.array(result.clip(-1, 1).ravel(), from_pandas=True),
        }

    return _map_series(
        history.series,
        correlate,
        "id string, lag int, n_pairs bigint, correlation double",
    )


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _map_series(
    series: DataFrame, compute_fn: Callable[[pa.Array, np.ndarray], dict], schema: str
) -> DataFrame:
    """Call ``compute_fn`` on each batch of series, passing their ids and an ``(n_series, n_days)`` sales matrix."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SERIES_PER_BATCH):
                ids, cells, copies = batch.slice(start, _SERIES_PER_BATCH).columns
                matrix = cells.flatten().fill_null(0).to_numpy().reshape(len(ids), -1)
                yield pa.record_batch(
                    compute_fn(
                        ids, matrix * copies.to_numpy().astype(np.float64)[:, None]
                    )
                )

    return repartition_by_series(series.select("id", "cells", "copies")).mapInArrow(
        process_batches, schema
    )
