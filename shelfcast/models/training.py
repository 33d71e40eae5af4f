"""Training runs: select series, backtest, refit on the full history and register the models."""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelfcast.config import WARMUP_DAYS, TrainingSettings
from shelfcast.models.per_series import backtest_and_fit, fit_models
from shelfcast.operators.history import History
from shelfcast.operators.partitioning import hint_merge_join, task_count
from shelfcast.operators.running import running_row_number, with_running_aggregates
from shelfcast.operators.selection import select_for_training
from shelfcast.storage.model_registry import ModelRegistry
from shelfcast.storage.table import Table
from shelfcast.storage.workspace import checkpoint, scratch_folder

log = logging.getLogger(__name__)

# By default a run saves after every core has processed a few tasks of this many series.
_SERIES_PER_TASK = 96
_WAVES_PER_SAVE = 4
# Each save adds query planning overhead and waits for stragglers, so long runs use larger batches, not more of them.
_MAX_SAVES = 10
_IDS_IN_MESSAGE = 20


class TrainingRun(NamedTuple):
    """A run's comparison report, and the ``id`` of each series with no saved model."""

    report: DataFrame
    skipped: DataFrame


def train(
    history: History,
    prices: DataFrame,
    registry: ModelRegistry,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Run training under ``version``, or resume an interrupted run of that version."""
    selected = select_for_training(
        history, prices, settings.top_n_series, settings.min_total_sales
    )
    return train_selected_series(selected, registry, version, settings)


def train_selected_series(
    priced_history: History,
    registry: ModelRegistry,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
    saved_at: dt.datetime | None = None,
) -> TrainingRun:
    """Backtest, refit and register models for all the given series, regardless of sales volume."""

    def fit(batch: History) -> DataFrame:
        return backtest_and_fit(batch.features(), settings.trees, settings.folds)

    return _register(priced_history, fit, registry, version, settings, saved_at)


def register_evaluated(
    priced_history: History,
    evaluations: DataFrame,
    registry: ModelRegistry,
    version: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Refit and register models for previously backtested series. ``evaluations`` has one row per ``id``."""

    def fit(batch: History) -> DataFrame:
        return fit_models(
            batch.features("result"), settings.trees, keep=["result"]
        ).select("*", "result.*")

    results = evaluations.select(
        "id", struct(*evaluations.drop("id").columns).alias("result")
    )
    evaluated = priced_history.with_series(
        priced_history.series.join(hint_merge_join(results), "id")
    )
    report = _register(evaluated, fit, registry, version, settings).report
    return TrainingRun(
        report, _find_unsaved_series(evaluations.select("id"), registry, version)
    )


def _register(
    history: History,
    fit: Callable[[History], DataFrame],
    registry: ModelRegistry,
    version: str,
    settings: TrainingSettings,
    saved_at: dt.datetime | None = None,
) -> TrainingRun:
    history = history.with_series(checkpoint(history.series))
    if (
        len(history.days) <= WARMUP_DAYS
        and not settings.skip_short_series
        and not history.series.isEmpty()
    ):
        ids = ", ".join(
            row.id
            for row in history.series.select("id").orderBy("id").take(_IDS_IN_MESSAGE)
        )
        raise ValueError(
            f"{len(history.days)} days leave no feature rows after the warm-up, as for: {ids}"
        )
    settings_json = json.dumps(
        {"trees": asdict(settings.trees), "folds": asdict(settings.folds)}
    )
    registry.begin(version, settings_json, history.fingerprint(), saved_at)
    log.info("Saving under version %s; name it to go on after a stop", version)
    for batch in _iter_save_batches(
        history.with_series(_find_unsaved_series(history.series, registry, version)),
        settings.series_per_save,
    ):
        registry.save(version, fit(batch), settings.trees, settings.folds.horizon_days)
    registry.publish(version)
    return TrainingRun(
        registry.report(version),
        _find_unsaved_series(history.series.select("id"), registry, version),
    )


def _iter_save_batches(
    pending: History, series_per_save: int | None
) -> Iterator[History]:
    """Split the pending series into batches that are saved separately, so an interruption loses at most one."""
    spark = pending.series.sparkSession
    n_series = pending.series.count()
    cores = spark.sparkContext.defaultParallelism
    series_per_wave = cores * _SERIES_PER_TASK
    batch_size = series_per_save or max(
        _WAVES_PER_SAVE * series_per_wave, math.ceil(n_series / _MAX_SAVES)
    )
    n_batches = math.ceil(n_series / batch_size)
    with scratch_folder(spark, "pending") as scratch_path:
        batched = pending.series.withColumn("portion", lit(0))
        if n_batches > 1:
            numbered = with_running_aggregates(
                pending.series, [], ["id"], portion=running_row_number()
            )
            batched = numbered.withColumn("portion", col("portion") % n_batches).hint(
                "rebalance", "portion"
            )
            batched = (
                Table(spark, scratch_path)
                .replace(batched, partition_by=["portion"])
                .read()
            )
        for batch_idx in range(n_batches):
            log.info(
                "Training portion %d of %d, with %d series in all",
                batch_idx + 1,
                n_batches,
                n_series,
            )
            # Task startup costs as much as several small fits, so large batches use the largest safe task size.
            max_tasks = max(
                cores * _WAVES_PER_SAVE,
                task_count(spark, n_series * len(pending.days) // n_batches),
            )
            n_tasks = min(
                cores * math.ceil(n_series / n_batches / series_per_wave), max_tasks
            )
            yield pending.with_series(
                batched.filter(col("portion") == batch_idx)
            ).spread_evenly(n_tasks)


def _find_unsaved_series(
    series: DataFrame, registry: ModelRegistry, version: str
) -> DataFrame:
    return series.join(
        registry.models(version).selectExpr("series_id AS id"), "id", "left_anti"
    )
