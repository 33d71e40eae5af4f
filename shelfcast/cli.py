"""Backtest, train and monitor per-series sales models on Spark."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import (
    MIN_TOTAL_SALES,
    TOP_N_SERIES,
    FoldSettings,
    TrainingSettings,
    TreeSettings,
)
from shelfcast.operators.registry import parse_metadata
from shelfcast.operators.reports import report_sort_order
from shelfcast.plans import (
    baselines,
    demand,
    experiments,
    features,
    ingest,
    panel,
    registry,
    reports,
    serving,
    training,
)
from shelfcast.session import session_builder
from shelfcast.sources.csv_files import InputFiles
from shelfcast.sources.registry_files import read_registry_folder
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs, Table
from shelfcast.streaming import postings, runner
from shelfcast.streaming.registry import maintain_latest_models

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        panel,
        features,
        baselines,
        training,
        experiments,
        serving,
        registry,
        reports,
        demand,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
}
POSTING_STREAMS = {
    "daily_sales": postings.maintain_daily_sales,
    "next_day_features": postings.maintain_next_day_features,
    "store_lateness": postings.maintain_store_lateness,
    "top_series": postings.maintain_top_series,
}
MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on the given session or a new one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in BATCH_JOBS.items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
        return
    spark = spark or session_builder().getOrCreate()
    result = options.run(spark, options)
    if options.result:
        result = Table(spark, options.result).replace(result).read()
    result.show(MAX_DISPLAY_ROWS, truncate=48)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = TrainingSettings(
        top_n_series=None if options.all else options.top,
        min_total_sales=options.min_sales,
        folds=options.folds,
        trees=options.trees,
        skip_short_series=options.skip_short,
    )
    inputs = InputFiles.under(options.csv)
    report = training.train_and_report(
        spark, inputs, options.models, options.reports, settings, options.version
    )
    return report.drop("saved_path").orderBy(report_sort_order())


def _run_panel(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return panel.build_panel(spark, InputFiles.under(options.csv), options.out)


def _run_chart(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return reports.comparison_chart_data(spark, options.report).orderBy(
        "run_id", "position"
    )


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = InputFiles.under(options.csv)
    return experiments.evaluate_named_series(
        spark, inputs, options.id, options.trees, options.folds
    ).orderBy("fold")


def _run_review(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return reports.review_training_report(
        spark, options.report, options.models
    ).orderBy("position")


def _run_inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        parse_metadata(read_registry_folder(spark, options.registry))
        .orderBy("path")
        .drop("path")
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = BATCH_JOBS[options.job]
    parameters = inspect.signature(job).parameters
    cli_values = {
        "out_dir": options.out,
        "models_dir": options.models,
        "report_csv": options.report,
    }
    cli_values |= {
        name: getattr(options, name)
        for name in ("version", "saved_at", "trees", "folds")
    }
    job_kwargs = {name: value for name, value in cli_values.items() if value}
    if "settings" in parameters:
        overrides = {
            name: job_kwargs.pop(name)
            for name in ("trees", "folds")
            if name in job_kwargs
        }
        job_kwargs["settings"] = dataclasses.replace(
            parameters["settings"].default, **overrides
        )
    unsupported = [name for name in job_kwargs if name not in parameters]
    if unsupported:
        raise SystemExit(
            f"{options.job} takes no {' and no '.join(unsupported)}. To keep its rows, use --result."
        )
    return job(spark, options.data, **job_kwargs)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    outputs = Outputs(spark, options.out)
    tables = Tables(spark, options.data)
    read_stream = (
        runner.read_registry_files
        if options.job == "newest_models"
        else runner.read_postings
    )
    stream_df = read_stream(spark, options.landing, options.files_per_batch)
    if options.job == "newest_models":
        job = maintain_latest_models(stream_df, outputs, options.interval)
    elif options.job == "store_revenue":
        job = postings.maintain_store_revenue(
            stream_df, tables.calendar, tables.weekly_prices, outputs, options.interval
        )
    else:
        job = POSTING_STREAMS[options.job](
            stream_df, tables.calendar, outputs, options.interval
        )
    return job.wait()


def _make_settings_parser(settings_cls: type) -> Callable[[str], object]:
    def parse(text: str) -> object:
        try:
            return settings_cls(**json.loads(text))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the batch jobs")

    def add_command(
        name: str, handler: Callable, summary: str, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="also store all result rows as a table there",
        )
        return subparser

    csv_help = "folder with the three CSV inputs"
    data_help = "folder with the Parquet tables"
    out_help = "output folder"
    version_help = "model version to save under, or to go on with after a stop"

    train = add_command(
        "train",
        _run_train,
        "backtest and save models",
        csv=csv_help,
        models="registry",
        reports="report folder",
    )
    selection_group = train.add_mutually_exclusive_group()
    selection_group.add_argument(
        "--top", type=int, default=TOP_N_SERIES, help="number of best sellers to train"
    )
    selection_group.add_argument(
        "--all", action="store_true", help="train every series with enough sales"
    )
    train.add_argument(
        "--min-sales",
        type=int,
        default=MIN_TOTAL_SALES,
        help="units that a series must have sold",
    )
    train.add_argument(
        "--skip-short",
        action="store_true",
        help="skip series without feature rows and do not fail",
    )
    train.add_argument("--version", help=version_help)

    evaluate = add_command(
        "evaluate",
        _run_evaluate,
        "compare baseline and trees on one series, fold by fold",
        csv=csv_help,
    )
    evaluate.add_argument("id", metavar="ID", help="the series")

    add_command(
        "panel", _run_panel, "build the daily panel", csv=csv_help, out=out_help
    )
    add_command(
        "chart",
        _run_chart,
        "derive the data of a comparison chart",
        report="report CSV",
    )
    add_command(
        "review",
        _run_review,
        "rank a report and check it against the models",
        report="report CSV",
        models="registry",
    )
    add_command(
        "inspect",
        _run_inspect,
        "list the versions in a registry of JSON files",
        registry="folder of series folders",
    )

    run = add_command("run", _run, "run a batch job", data=data_help)
    run.add_argument(
        "job", choices=BATCH_JOBS, metavar="JOB", help="see the command 'jobs'"
    )
    run.add_argument(
        "--out", metavar="PATH", help="output folder, for a job that stores tables"
    )
    run.add_argument(
        "--models", metavar="PATH", help="registry that training runs save into"
    )
    run.add_argument(
        "--report",
        metavar="PATH",
        help="report CSV, to read in place of the past reports",
    )
    run.add_argument("--version", help=version_help)
    run.add_argument(
        "--saved-at",
        type=dt.datetime.fromisoformat,
        help="UTC time of a retraining to go on with",
    )

    for subparser, default in ((train, "{}"), (evaluate, "{}"), (run, None)):
        subparser.add_argument(
            "--trees",
            type=_make_settings_parser(TreeSettings),
            default=default,
            help='like {"max_depth": 4}',
        )
        subparser.add_argument(
            "--folds",
            type=_make_settings_parser(FoldSettings),
            default=default,
            help='like {"n_folds": 5}',
        )

    stream = add_command(
        "stream",
        _run_stream,
        "keep a table current",
        landing="folder that files land in",
        data=data_help,
        out=out_help,
    )
    stream.add_argument(
        "job", choices=[*POSTING_STREAMS, "store_revenue", "newest_models"]
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, take what has landed and end",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    return parser
