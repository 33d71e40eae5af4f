"""Tests for training runs and the model registry they write to."""

import datetime as dt
import json
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.csv
import pytest

from shelfcast.config import TrainingSettings
from shelfcast.models import training
from shelfcast.models.inference import predict
from shelfcast.operators.registry import load_statuses
from shelfcast.plans import registry as registry_jobs
from shelfcast.plans import reports, sql
from shelfcast.plans.serving import predict_next_days
from shelfcast.plans.training import (
    WHOLE_ASSORTMENT,
    fit_and_register,
    retrain_stale_series,
    train_all_series,
    train_and_report,
)
from shelfcast.schemas import MODEL_FEATURES, REPORT_TYPES
from shelfcast.sources.csv_files import InputFiles
from shelfcast.sources.tables import REQUEST_TYPES
from shelfcast.storage.model_registry import LEARNER, ModelRegistry
from shelfcast.storage.table import Outputs
from tests import small_data as data
from tests.comparison import assert_same_rows, run_sql, values
from tests.small_data import FAST_TREE_SETTINGS

QUICK_SETTINGS = TrainingSettings(trees=FAST_TREE_SETTINGS)
QUICK_WHOLE_ASSORTMENT_SETTINGS = replace(WHOLE_ASSORTMENT, trees=FAST_TREE_SETTINGS)
WEEKLY_SEASONAL_SALES = [20 + 5 * (day % 7) for day in range(300)]


class SimulatedInterrupt(Exception):
    """Raised to simulate a training run being killed."""


def stop(*_):
    raise SimulatedInterrupt


def write_csv_inputs(folder, **sales) -> InputFiles:
    inputs = InputFiles.under(str(folder))
    pyarrow.csv.write_csv(
        data.sales_table(*[data.sales_row(*series) for series in sales.items()]),
        inputs.sales,
    )
    pyarrow.csv.write_csv(data.calendar_table(300), inputs.calendar)
    pyarrow.csv.write_csv(data.price_table(("weekly", 2, 1.5)), inputs.prices)
    return inputs


def write_input_tables(folder, *postings, tables=None, **sales) -> str:
    return data.write_tables(
        folder,
        sales_wide=data.sales_table(
            *[data.sales_row(*series) for series in sales.items()]
        ),
        day_calendar=data.calendar_table(330),
        weekly_prices=data.price_table(),
        sales_feed=data.feed_table(*postings),
        series_requests=data.table(
            REQUEST_TYPES,
            [(i, series_id, data.NOON) for i, series_id in enumerate(sales)],
        ),
        **tables or {},
    )


def read_latest_report(folder) -> pd.DataFrame:
    latest_dir = max(folder.glob("reports/model_comparison.csv/*"))
    return pd.concat(pd.read_csv(path) for path in sorted(latest_dir.glob("part-*")))


@pytest.fixture
def no_prices(spark):
    return spark.createDataFrame(data.price_table())


def test_training_from_csv_writes_registry_and_report(spark, tmp_path):
    inputs = write_csv_inputs(
        tmp_path,
        weekly=WEEKLY_SEASONAL_SALES,
        delisted=[9] * 200 + [0] * 100,
        slow=[1] * 300,
    )
    output_dirs = str(tmp_path / "models"), str(tmp_path / "reports")
    first = train_and_report(spark, inputs, *output_dirs).first()
    assert re.fullmatch(r"\d{8}_\d{6}", first.saved_version)
    report_pdf = read_latest_report(tmp_path)
    assert list(report_pdf) == list(REPORT_TYPES)
    assert report_pdf[["series_id", "best_model"]].values.tolist() == [
        ["weekly", "xgb"],
        ["delisted", "naive"],
    ]

    second = train_and_report(
        spark, inputs, *output_dirs, replace(QUICK_SETTINGS, top_n_series=1)
    ).first()
    assert read_latest_report(tmp_path)["series_id"].tolist() == ["weekly"]
    registry = ModelRegistry(spark, output_dirs[0])
    assert values(registry.load_latest(), "version", by="series_id") == [
        first.saved_version,
        second.saved_version,
    ]
    assert registry.models(first.saved_version).count() == 2
    fallback = registry.load_one("delisted")
    assert (fallback.best_model, len(fallback.trees), fallback.horizon_days) == (
        "xgb_fallback_from_naive",
        800,
        28,
    )
    assert (
        fallback.learner == LEARNER
        and fallback.note
        and fallback.features == list(MODEL_FEATURES)
    )
    assert json.loads(fallback.tree_settings)["max_depth"] == 8
    with pytest.raises(FileNotFoundError, match="'slow'"):
        registry.load_one("slow")


def test_no_report_is_written_when_no_series_qualifies(spark, tmp_path):
    inputs = write_csv_inputs(tmp_path, slow=[1] * 40)
    assert train_and_report(
        spark, inputs, str(tmp_path / "models"), str(tmp_path / "reports")
    ).isEmpty()
    assert not (tmp_path / "reports").exists()


def test_series_without_feature_rows_raises_unless_skipping_is_enabled(
    spark, no_prices, tmp_path
):
    history = data.make_history(spark, brief=[20] * 28)
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no feature rows.*brief"):
        training.train(history, no_prices, registry, "1", QUICK_SETTINGS)
    run = training.train(
        history,
        no_prices,
        registry,
        "1",
        replace(QUICK_SETTINGS, skip_short_series=True),
    )
    assert run.report.isEmpty() and values(run.skipped, "id", by="id") == ["brief"]


def test_interrupted_run_resumes_without_refitting_and_matches_uninterrupted_run(
    spark, sample_dir, tmp_path, monkeypatch
):
    expected = train_all_series(
        spark,
        sample_dir,
        str(tmp_path / "unbroken"),
        QUICK_WHOLE_ASSORTMENT_SETTINGS,
        "1",
    ).toArrow()
    baseline_pdf = run_sql(sql.load_statement("backtest_naive"), sample_dir).to_pandas()
    scores = expected.to_pandas().merge(
        baseline_pdf, left_on="series_id", right_on="id"
    )
    np.testing.assert_allclose(
        scores[["naive_cv_mape", "naive_cv_rmse"]], scores[["cv_mape", "cv_rmse"]]
    )
    assert (scores["xgb_cv_rmse"] < scores["naive_cv_rmse"]).mean() > 0.6

    saved_counts = []
    original_save = ModelRegistry.save

    def interrupt_after_first_save(registry, version, *args):
        original_save(registry, version, *args)
        saved_counts.append(registry.models(version).count())
        if len(saved_counts) == 1:
            raise SimulatedInterrupt

    monkeypatch.setattr(ModelRegistry, "save", interrupt_after_first_save)
    with pytest.raises(SimulatedInterrupt):
        train_all_series(
            spark,
            sample_dir,
            str(tmp_path),
            replace(QUICK_WHOLE_ASSORTMENT_SETTINGS, series_per_save=9),
            "1",
        )
    assert_same_rows(
        train_all_series(
            spark, sample_dir, str(tmp_path), QUICK_WHOLE_ASSORTMENT_SETTINGS, "1"
        ),
        expected,
        tolerance=0,
    )
    assert (
        0
        < saved_counts[0]
        <= 9
        < saved_counts[1]
        == expected.num_rows
        == len(read_latest_report(tmp_path))
    )


def test_trained_model_forecasts_weekly_seasonality(spark, tmp_path):
    sales = data.sales_table(
        data.sales_row("weekly", WEEKLY_SEASONAL_SALES[:140]),
        data.sales_row("slow", [1] * 140),
    )
    tables = {
        "sales_wide": sales,
        "day_calendar": data.calendar_table(150),
        "weekly_prices": data.price_table(),
    }
    input_dir = data.write_tables(tmp_path / "tables", **tables)
    train_all_series(spark, input_dir, str(tmp_path), QUICK_WHOLE_ASSORTMENT_SETTINGS)
    predictions_df = predict_next_days(
        spark, input_dir, str(tmp_path), models_dir=str(tmp_path / "models")
    )
    assert values(predictions_df, "y_pred") == pytest.approx(
        WEEKLY_SEASONAL_SALES[140:150], abs=1
    )
    assert Outputs(spark, str(tmp_path)).table(
        "series_without_model"
    ).read().collect() == [("slow", "no_pointer")]


def test_registry_rejects_path_traversal_in_version(spark, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        ModelRegistry(spark, str(tmp_path)).path("/../elsewhere")


def test_second_run_on_new_data_saves_new_models(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    for units, n_days in ((35, 100), (1100, 130)):
        input_dir = write_input_tables(tmp_path / str(units), tea=[units] * n_days)
        result = train_all_series(
            spark, input_dir, str(tmp_path), QUICK_WHOLE_ASSORTMENT_SETTINGS
        ).first()
        latest = registry.load_one("tea")
        assert (latest.version, latest.base_score, latest.train_rows) == (
            result.saved_version,
            units,
            n_days - 28,
        )
    assert len(registry.versions()) == 2


def test_rerunning_old_version_preserves_newer_pointer_and_rejects_changed_inputs(
    spark, no_prices, tmp_path
):
    history = data.make_history(spark, tea=WEEKLY_SEASONAL_SALES[:60])
    registry = ModelRegistry(spark, str(tmp_path))
    for version in ("old", "new", "old"):
        training.train(history, no_prices, registry, version, QUICK_SETTINGS)
    assert registry.load_one("tea").version == "new"
    prices = spark.createDataFrame(data.price_table(("tea", 1, 2.0)))
    for changed_inputs in (
        (data.make_history(spark, tea=WEEKLY_SEASONAL_SALES[1:61]), no_prices),
        (history, prices),
    ):
        with pytest.raises(ValueError, match="begun with other inputs"):
            training.train(*changed_inputs, registry, "old", QUICK_SETTINGS)


def test_registry_and_report_jobs_read_training_outputs(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "tables", tea=WEEKLY_SEASONAL_SALES)
    models_dir = str(tmp_path / "models")
    assert values(
        registry_jobs.retrain_candidates(spark, input_dir, models_dir),
        "reason",
        by="id",
    ) == ["no_model"]
    train_all_series(spark, input_dir, str(tmp_path), QUICK_WHOLE_ASSORTMENT_SETTINGS)
    loaded = registry_jobs.load_latest_models(spark, input_dir, models_dir).first()
    assert (loaded.status, loaded.n_trees) == ("ok", 30)
    assert registry_jobs.retrain_candidates(spark, input_dir, models_dir).isEmpty()
    assert (
        registry_jobs.scan_model_metadata(spark, input_dir, models_dir=models_dir)
        .first()
        .is_latest
    )
    assert (
        registry_jobs.saved_model_feature_usage(spark, input_dir, models_dir)
        .first()
        .n_models
        == 1
    )
    report_csv = str(tmp_path / "reports" / "model_comparison.csv")
    assert (
        registry_jobs.reconcile_reports_with_registry(
            spark, input_dir, models_dir, report_csv
        )
        .first()
        .status
        == "match"
    )
    assert reports.report_leaderboard(spark, input_dir, report_csv=report_csv).first()[
        1:3
    ] == (1, "tea")
    assert (
        reports.report_run_summary(spark, input_dir, report_csv).first().n_xgb_best == 1
    )


def test_retrains_only_stale_series_using_restated_sales(spark, tmp_path):
    tables = {
        "registry_files": data.registry_table(
            data.metadata_file("a_b", "1"), data.pointer_file("a_b", "1")
        ),
        "saved_models": data.model_table(("a_b", "1", 7.0, [])),
    }
    postings = [
        data.posting(1, "a/b", 60, 52, posted_at=data.NOON + dt.timedelta(days=1)),
        data.posting(2, "a/b", 61, 999),
        data.posting(3, "new", 1, 20, posted_at=dt.datetime(2030, 1, 1)),
    ]
    sales = {"a/b": [20] * 60, "a_b": [20] * 60, "new": [20] * 60, "slow": [1] * 60}
    input_dir = write_input_tables(
        tmp_path / "tables", *postings, tables=tables, **sales
    )
    models_dir = str(tmp_path / "models")
    unscored = "xgb_fallback_from_naive", np.inf, np.inf
    for _ in range(2):
        result_df = retrain_stale_series(
            spark,
            input_dir,
            models_dir,
            QUICK_WHOLE_ASSORTMENT_SETTINGS,
            dt.datetime(2020, 5, 4, 3, 2, 1),
        )
        assert sorted(result_df.collect()) == [
            ("a/b", "restated", "1", "ok", "20200504_030201", "a/b", *unscored, False),
            ("a_b", None, "1", "ok", "1", "a_b", "xgb", 0.5, 0.25, False),
            ("new", "no_model", None, "ok", "20200504_030201", "new", *unscored, True),
        ]
    retrained = ModelRegistry(spark, models_dir).load_one("a/b")
    assert (retrained.train_rows, retrained.base_score) == (32, 21)


def test_review_compares_report_with_loaded_models(spark, tmp_path):
    inputs = write_csv_inputs(
        tmp_path, **{"thé": WEEKLY_SEASONAL_SALES, "delisted": [9] * 200 + [0] * 100}
    )
    models_dir = str(tmp_path / "models")
    report_csv = str(tmp_path / "model_comparison.csv")
    with pytest.raises(FileNotFoundError, match="model_comparison.csv"):
        reports.review_training_report(spark, report_csv, models_dir)
    train_and_report(spark, inputs, models_dir, str(tmp_path), QUICK_SETTINGS)
    train_and_report(
        spark,
        inputs,
        models_dir,
        str(tmp_path / "later"),
        replace(QUICK_SETTINGS, top_n_series=1),
    )
    review_df = reports.review_training_report(spark, report_csv, models_dir)
    assert values(
        review_df,
        "series_id",
        "xgb_wins",
        "model_matches",
        "n_series",
        "n_scored",
        by="position",
    ) == [
        ("thé", True, False, 2, 1),
        ("delisted", False, True, 2, 1),
    ]
