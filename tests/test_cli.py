"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pyarrow.csv
import pytest

from shelfcast import cli
from shelfcast.config import TreeSettings
from shelfcast.sources.csv_files import InputFiles
from shelfcast.storage.model_registry import ModelRegistry
from shelfcast.storage.table import Table
from tests import small_data as data


def test_train_chart_review_and_evaluate_end_to_end(spark, tmp_path, capsys):
    inputs = InputFiles.under(str(tmp_path))
    pyarrow.csv.write_csv(
        data.sales_table(data.sales_row("tea", [5, 10, 15, 20, 25, 30, 35] * 12)),
        inputs.sales,
    )
    pyarrow.csv.write_csv(data.calendar_table(84), inputs.calendar)
    pyarrow.csv.write_csv(data.price_table(), inputs.prices)
    settings_args = [
        "--trees",
        '{"n_estimators": 50, "learning_rate": 0.3}',
        "--folds",
        '{"min_train_days": 20}',
    ]
    path_args = [
        "--csv",
        str(tmp_path),
        "--models",
        f"{tmp_path}/models",
        "--reports",
        f"{tmp_path}/reports",
    ]
    cli.main(["train", *path_args, *settings_args], spark)
    cli.main(
        [
            "chart",
            "--report",
            f"{tmp_path}/reports/model_comparison.csv",
            "--result",
            f"{tmp_path}/c",
        ],
        spark,
    )
    chart_row = Table(spark, f"{tmp_path}/c").read().first()
    assert chart_row.series_id == "tea" and chart_row.mape_reduction_pct > 90
    assert "xgb_wins" in capsys.readouterr().out
    cli.main(
        [
            "review",
            "--report",
            f"{tmp_path}/reports/model_comparison.csv",
            *path_args[2:4],
        ],
        spark,
    )
    assert "model_matches" in capsys.readouterr().out
    cli.main(
        [
            "evaluate",
            "tea",
            *path_args[:2],
            *settings_args,
            "--result",
            f"{tmp_path}/e",
        ],
        spark,
    )
    overall_metrics = Table(spark, f"{tmp_path}/e").read().filter("fold = 0").first()
    assert overall_metrics.xgb_mape == pytest.approx(chart_row.xgb_cv_mape)


def test_inspect_lists_versions_from_json_registry(spark, tmp_path):
    files = (
        data.metadata_file("tea", "1"),
        data.metadata_file("tea", "2"),
        data.pointer_file("tea", "1"),
    )
    for file in data.registry_table(*files).to_pylist():
        (tmp_path / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["path"]).write_text(file["content"], encoding="utf-8")
    cli.main(
        [
            "inspect",
            "--registry",
            f"{tmp_path}/models",
            "--result",
            f"{tmp_path}/versions",
        ],
        spark,
    )
    versions_df = (
        Table(spark, f"{tmp_path}/versions").read().select("version", "is_latest")
    )
    assert sorted(versions_df.collect()) == [("1", True), ("2", False)]


def test_batch_jobs_default_to_full_size_tree_settings():
    defaults = [
        param.default
        for job in cli.BATCH_JOBS.values()
        for param in inspect.signature(job).parameters.values()
    ]
    candidates = [getattr(default, "trees", default) for default in defaults]
    expected = TreeSettings(
        n_estimators=800, learning_rate=0.03, max_depth=8, max_bin=256
    )
    assert [default for default in candidates if isinstance(default, TreeSettings)] == [
        expected
    ] * 10


def test_batch_job_accepts_tree_and_fold_settings(spark, sample_dir, tmp_path):
    settings_args = ["--trees", '{"n_estimators": 2}', "--folds", '{"n_folds": 1}']
    cli.main(
        [
            "run",
            "train_all_series",
            "--data",
            sample_dir,
            "--out",
            str(tmp_path),
            *settings_args,
        ],
        spark,
    )
    model = ModelRegistry(spark, str(tmp_path / "models")).load_latest().first()
    assert (len(model.trees), model.folds_used_xgb) == (2, 1)


def test_batch_job_writes_tables_to_output_dir(spark, sample_dir, tmp_path):
    cli.main(
        ["run", "ingest_price_files", "--data", sample_dir, "--out", str(tmp_path)],
        spark,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "rejected_prices",
        "uploaded_prices",
    ]


def test_streaming_job_processes_available_data_and_exits(spark, tmp_path, capsys):
    landing_dir = data.write_tables(
        tmp_path / "landing", delivery=data.feed_table(data.posting(1, "tea", 1, 3))
    )
    prices = data.price_table(("tea", 1, 1.25))
    data_dir = data.write_tables(
        tmp_path, day_calendar=data.calendar_table(7), weekly_prices=prices
    )
    cli.main(
        [
            "stream",
            "store_revenue",
            "--landing",
            landing_dir,
            "--data",
            data_dir,
            "--out",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert "3.75" in capsys.readouterr().out


def test_unknown_setting_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "train",
                "--csv",
                "a",
                "--models",
                "b",
                "--reports",
                "c",
                "--trees",
                '{"depth": 3}',
            ]
        )
    assert "depth" in capsys.readouterr().err
