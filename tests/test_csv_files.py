"""Tests for reading and writing CSV inputs and reports."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from shelfcast.operators import panel
from shelfcast.operators.wide import unpivot_sales
from shelfcast.plans.panel import build_panel
from shelfcast.plans.reports import comparison_chart_data
from shelfcast.schemas import REPORT_TYPES
from shelfcast.sources.csv_files import (
    InputFiles,
    read_prices,
    read_reports,
    read_sales,
    write_csv,
    write_report,
)
from shelfcast.sources.tables import Tables
from tests.comparison import assert_same_rows, values

ID_HEADER = "state_id,store_id,cat_id,dept_id,item_id,id"


def write_csv_file(folder, *lines: str) -> str:
    path = folder / "input.csv"
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_panel_from_csv_matches_panel_from_tables(spark, messy_dir, tmp_path):
    tables = Tables(spark, messy_dir)
    inputs = InputFiles.under(str(tmp_path), exact_text=True)
    write_csv(tables.sales_wide, inputs.sales)
    write_csv(tables.as_stored("day_calendar"), inputs.calendar)
    write_csv(tables.weekly_prices, inputs.prices)
    expected = panel.build_panel(
        tables.sales_wide, tables.calendar, tables.weekly_prices
    )
    assert_same_rows(build_panel(spark, inputs), expected)


def test_read_sales_maps_columns_by_header_and_parses_null_markers(spark, tmp_path):
    path = write_csv_file(
        tmp_path, f"\ufeffd_2,{ID_HEADER},note,d_1,d_3", '3.0,CA,S,NA,,"i,1",a,x,N/A,-2'
    )
    rows = values(
        unpivot_sales(read_sales(spark, path)),
        "item_id",
        "cat_id",
        "dept_id",
        "d",
        "sales",
        by="d",
    )
    assert rows == [
        ("i,1", None, None, "d_1", None),
        ("i,1", None, None, "d_2", 3),
        ("i,1", None, None, "d_3", -2),
    ]


def test_reads_five_years_of_day_columns(spark, tmp_path):
    days = range(1, 1914)
    header = ",".join(f"d_{day}" for day in days)
    line = ",".join(map(str, days))
    sales_df = unpivot_sales(
        read_sales(
            spark,
            write_csv_file(tmp_path, f"{ID_HEADER},{header}", f"CA,S,c,d,i,a,{line}"),
        )
    )
    assert values(sales_df, "d", "sales", by="sales") == [
        (f"d_{day}", day) for day in days
    ]


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales_train_validation.csv"):
        InputFiles.under(str(tmp_path)).read(spark)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns wm_yr_wk"):
        read_prices(
            spark, write_csv_file(tmp_path, "store_id,item_id,sell_price", "S,i,1")
        )


def test_invalid_integer_fails_job(spark, tmp_path):
    with pytest.raises(PySparkException, match="row a has a cell that is no int: 1.5"):
        unpivot_sales(
            read_sales(
                spark, write_csv_file(tmp_path, f"{ID_HEADER},d_1", "CA,S,c,d,i,a,1.5")
            )
        ).collect()


def test_builds_chart_data_from_single_report(spark, tmp_path):
    scores = {
        "TOYS_12_345_NV_6_validation": "0.4,0.1",
        "none": "inf,Infinity",
        "half": "16,15",
        "tiny": "1,0.9996",
    }
    lines = [
        f"{series_id},xgb,{mape_pair},1,1,v,p,3,3"
        for series_id, mape_pair in scores.items()
    ]
    chart_df = comparison_chart_data(
        spark, write_csv_file(tmp_path, ",".join(REPORT_TYPES), *lines)
    )
    assert values(
        chart_df,
        "series_short",
        "xgb_cv_mape",
        "mape_reduction_pct",
        "xgb_wins",
        by="position",
    ) == [
        ("_12_345_NV_6", 0.1, 75.0, True),
        ("tiny", 0.9996, 0.0, False),
        ("half", 15.0, 6.2, True),
        ("none", math.inf, None, False),
    ]


def test_write_report_is_atomic_and_retains_previous_versions(spark, tmp_path):
    lines = [f"{series_id},xgb,1,1,1,1,v,p,3,3" for series_id in ("first", "second")]
    report_df = read_reports(
        spark, write_csv_file(tmp_path, ",".join(REPORT_TYPES), *lines)
    )
    folder = str(tmp_path / "reports")
    path = write_report(report_df.filter("series_id = 'first'"), folder)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stopped"):
        write_report(
            report_df.withColumn("saved_path", raise_error("stopped").cast("string")),
            folder,
        )
    (tmp_path / "reports" / "model_comparison.csv" / "0000000007").mkdir()
    assert values(read_reports(spark, path), "series_id", by="series_id") == ["first"]
    assert write_report(report_df.filter("series_id = 'second'"), folder) == path
    assert values(read_reports(spark, path), "series_id", by="series_id") == ["second"]
    assert files_before < set(tmp_path.rglob("*"))


def test_uncommitted_first_report_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "0000000001").mkdir()
    with pytest.raises(FileNotFoundError, match=tmp_path.name):
        read_reports(spark, str(tmp_path))
