"""Rankings and summaries of comparison reports, which have one row per ``run_id`` and ``series_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    expr,
    lit,
    replace,
    right,
    rint,
    row_number,
    when,
)

from shelfcast.functions.metrics import mape_reduction
from shelfcast.functions.numbers import nan_to_null
from shelfcast.operators.registry import reconcile_reports
from shelfcast.operators.running import running_row_number, with_running_aggregates
from shelfcast.schemas import SCORE_COLUMNS, TREES
from shelfcast.storage.workspace import checkpoint

# Chart labels use the last characters of the series id, after removing the suffix common to all ids.
ID_SUFFIX = "_validation"
LABEL_LENGTH = 12


def series_label(series_id: str = "series_id") -> Column:
    """Return a short chart label for a series. Labels are not guaranteed to be unique."""
    return right(replace(series_id, lit(ID_SUFFIX), lit("")), lit(LABEL_LENGTH))


def report_sort_order() -> list[Column]:
    """Return the report sort keys: XGBoost MAPE ascending (finite values, infinity, then nulls), then series id."""
    return [asc_nulls_last("xgb_cv_mape"), asc("series_id")]


def _deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Select the keys and the given columns, convert NaN scores to null, and drop duplicate rows."""
    cleaned_columns = [
        nan_to_null(name).alias(name) if name in SCORE_COLUMNS else name
        for name in columns
    ]
    return reports.select("run_id", "series_id", *cleaned_columns).distinct()


def leaderboard(reports: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` series with the lowest XGBoost MAPE per run. Spark also applies the limit before the shuffle."""
    columns = ("best_model", *SCORE_COLUMNS, "saved_version")
    position = row_number().over(
        Window.partitionBy("run_id").orderBy(report_sort_order())
    )
    ranked = _deduplicate_reports(reports, *columns).select(
        "run_id", position.alias("position"), "series_id", *columns
    )
    return ranked.filter(col("position") <= n)


def chart_data(reports: DataFrame) -> DataFrame:
    """Compute each series' rank, chart label and MAPE reduction, rounded half-even to one decimal place."""
    scores = _deduplicate_reports(reports, "naive_cv_mape", "xgb_cv_mape")
    return (
        with_running_aggregates(
            scores, ["run_id"], report_sort_order(), position=running_row_number()
        )
        .select(
            "run_id",
            "series_id",
            "position",
            series_label().alias("series_short"),
            "naive_cv_mape",
            "xgb_cv_mape",
            (rint(mape_reduction() * 10) / 10).alias("mape_reduction_pct"),
        )
        .selectExpr("*", "coalesce(mape_reduction_pct > 0, false) AS xgb_wins")
    )


def summarise_runs(reports: DataFrame) -> DataFrame:
    """Count XGBoost wins per run and summarise the MAPE reduction of the series where it is defined.

    The median is exact: it averages the middle rows of a distributed ranking of the reductions.
    """
    scores = _deduplicate_reports(
        reports, "best_model", "naive_cv_mape", "xgb_cv_mape"
    ).withColumn("reduction", when(col("naive_cv_mape") > 0, mape_reduction()))
    scored_filter = "FILTER (WHERE reduction IS NOT NULL)"
    run_stats = scores.groupBy("run_id").agg(
        expr("count(*) AS n_series"),
        expr(f"count_if(best_model = '{TREES}') AS n_xgb_best"),
        expr("count(reduction) AS n_scored"),
        expr(f"avg(naive_cv_mape) {scored_filter} AS mean_naive_mape"),
        expr(f"avg(xgb_cv_mape) {scored_filter} AS mean_xgb_mape"),
        expr("min(reduction) AS min_reduction"),
        expr("max(reduction) AS max_reduction"),
        expr(f"min(struct(xgb_cv_mape, series_id)) {scored_filter} AS best"),
        expr(f"min(struct(-xgb_cv_mape, series_id)) {scored_filter} AS hardest"),
    )
    reductions = scores.filter("reduction IS NOT NULL").select(
        "run_id", "series_id", "reduction"
    )
    ranked = with_running_aggregates(
        reductions,
        ["run_id"],
        ["reduction", "series_id"],
        position=running_row_number(),
    )
    median_ranks = run_stats.selectExpr(
        "*", "explode(array((n_scored + 1) div 2, n_scored div 2 + 1)) AS position"
    )
    return (
        median_ranks.join(ranked, ["run_id", "position"], "left")
        .groupBy(*run_stats.columns)
        .agg(avg("reduction").alias("median_reduction"))
        .selectExpr(
            "run_id",
            "n_series",
            "n_xgb_best",
            "n_scored",
            "mean_naive_mape",
            "mean_xgb_mape",
            "min_reduction",
            "median_reduction",
            "max_reduction",
            "best.series_id AS best_series",
            "hardest.series_id AS hardest_series",
        )
    )


def review_report(
    report: DataFrame, latest_files: DataFrame, top_n: int = 10
) -> DataFrame:
    """Join each row of a single report with its chart data and the report-level summary.

    ``latest_files`` holds the metadata of the currently loadable models. ``model_matches`` indicates whether
    a series' current model has the reported version and scores.
    """
    run_report = checkpoint(report.withColumn("run_id", lit(1)))
    summary_columns = (
        "n_series",
        "n_xgb_best",
        "n_scored",
        "mean_naive_mape",
        "mean_xgb_mape",
        "median_reduction",
    )
    matches = (
        reconcile_reports(run_report, latest_files)
        .filter("status = 'match'")
        .select("series_id", "status")
    )
    return (
        chart_data(run_report)
        .join(
            broadcast(summarise_runs(run_report).select("run_id", *summary_columns)),
            "run_id",
        )
        .join(run_report.select("series_id", "best_model").distinct(), "series_id")
        .join(matches, "series_id", "left")
        .selectExpr(
            "series_id",
            "int(position) AS position",
            f"position <= {top_n} AS on_leaderboard",
            "series_short",
            "best_model",
            "naive_cv_mape",
            "xgb_cv_mape",
            "mape_reduction_pct",
            "xgb_wins",
            "status IS NOT NULL AS model_matches",
            *summary_columns,
        )
    )
