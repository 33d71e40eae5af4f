"""Jobs that read the comparison reports of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reports
from shelfcast.sources.csv_files import read_reports
from shelfcast.sources.registry_files import as_registry_files
from shelfcast.sources.tables import Tables
from shelfcast.storage.model_registry import ModelRegistry


def comparison_chart_data(
    spark: SparkSession, report_csv: str, exact_text: bool = False
) -> DataFrame:
    """Build comparison chart data (labels, error reduction and best model) from report CSV files."""
    return reports.chart_data(read_reports(spark, report_csv, exact_text))


def report_leaderboard(
    spark: SparkSession, data_dir: str, n: int = 10, report_csv: str | None = None
) -> DataFrame:
    """List the series with the lowest tree-model error for each past run or for one report file."""
    return reports.leaderboard(Tables(spark, data_dir).reports(report_csv), n)


def report_run_summary(
    spark: SparkSession, data_dir: str, report_csv: str | None = None
) -> DataFrame:
    """Summarise how often and by how much the tree model beat the baseline, per past run or for one report file."""
    return reports.summarise_runs(Tables(spark, data_dir).reports(report_csv))


def review_training_report(
    spark: SparkSession, report_csv: str, models_dir: str
) -> DataFrame:
    """Rank and summarise a training report, and validate each row against its series' latest saved model."""
    report_df = read_reports(spark, report_csv, exact_text=True)
    return reports.review_report(
        report_df,
        as_registry_files(ModelRegistry(spark, models_dir).load_latest(report_df)),
    )
