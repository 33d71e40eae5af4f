"""CSV readers and writers for the three training inputs and the comparison report.

A path may be one file or a directory of files with the same header. Columns are matched by name, in any
order. Missing files, missing columns and malformed numbers raise errors that include the path.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast import schemas
from shelfcast.functions.text import missing_to_null, parse_number
from shelfcast.operators.calendar import MAX_CALENDAR_DAYS, Calendar
from shelfcast.operators.reports import report_sort_order
from shelfcast.storage.table import (
    SUCCESS_MARKER_OPTIONS,
    Outputs,
    resolve_latest_committed_path,
)
from shelfcast.storage.workspace import path_exists

REPORT_NAME = "model_comparison.csv"


@dataclass(frozen=True)
class InputFiles:
    """Paths to the training inputs.

    With ``exact_text``, strings are read verbatim: ``NA`` is not treated as null, and a quoted
    field may be empty or span lines. This round-trips the output of ``write_csv``, but each file is then
    read by a single task, so large inputs must be split across many files.
    """

    sales: str
    calendar: str
    prices: str
    exact_text: bool = False

    @classmethod
    def under(cls, folder: str, exact_text: bool = False) -> InputFiles:
        """Build the three input paths from their default file names in ``folder``."""
        file_names = ("sales_train_validation.csv", "calendar.csv", "sell_prices.csv")
        return cls(*[f"{folder}/{name}" for name in file_names], exact_text)

    def read(self, spark: SparkSession) -> tuple[DataFrame, Calendar, DataFrame]:
        """Read the wide sales, the calendar and the weekly prices."""
        return (
            read_sales(spark, self.sales, self.exact_text),
            Calendar(read_calendar(spark, self.calendar, self.exact_text)),
            read_prices(spark, self.prices, self.exact_text),
        )


def read_sales(spark: SparkSession, path: str, exact_text: bool = False) -> DataFrame:
    """Read wide sales: the id columns and all day columns in the header.

    Day columns remain strings; downstream operators parse the ones they use.
    """
    raw_df = _read_cells(spark, path, schemas.ID_COLUMNS, exact_text)
    sales = raw_df.drop(
        *set(raw_df.columns)
        - {*schemas.ID_COLUMNS, *schemas.day_columns(raw_df.columns)}
    )
    return (
        sales
        if exact_text
        else sales.withColumns(
            {name: missing_to_null(col(name)) for name in schemas.ID_COLUMNS}
        )
    )


def read_calendar(
    spark: SparkSession, path: str, exact_text: bool = False
) -> DataFrame:
    """Read a calendar. The event and SNAP columns are optional."""
    return _read_typed(
        spark,
        path,
        schemas.CALENDAR_TYPES,
        (*schemas.EVENT_COLUMNS, *schemas.SNAP_COLUMNS),
        exact_text,
    )


def read_prices(spark: SparkSession, path: str, exact_text: bool = False) -> DataFrame:
    """Read weekly prices."""
    return _read_typed(spark, path, schemas.PRICE_TYPES, (), exact_text)


def read_reports(spark: SparkSession, path: str, exact_text: bool = False) -> DataFrame:
    """Read comparison reports, where ``inf`` or ``Infinity`` means no score. ``run_id`` defaults to 1 if absent.

    If ``write_report`` has written several reports under the path, the latest committed one is read.
    """
    path = resolve_latest_committed_path(spark, path)
    report_df = _read_typed(
        spark,
        path,
        {"run_id": "bigint", **schemas.REPORT_TYPES},
        ("run_id",),
        exact_text,
    )
    return (
        report_df
        if "run_id" in report_df.columns
        else report_df.selectExpr("1L AS run_id", "*")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Nulls become empty fields and strings are not trimmed."""
    writer = df.write.options(**SUCCESS_MARKER_OPTIONS)
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_report(report_df: DataFrame, reports_dir: str) -> str | None:
    """Write a new version of the comparison report, best series first, and return the path to read it from.

    Each version gets a numbered subdirectory and supersedes the previous one only once it is committed.
    Nothing is deleted, and an empty report or an interrupted write leaves the previous version current.
    """
    if report_df.isEmpty():
        return None
    outputs = Outputs(report_df.sparkSession, reports_dir)
    write_csv(
        report_df.orderBy(report_sort_order()), outputs.numbered_folder(REPORT_NAME)
    )
    return outputs.path(REPORT_NAME)


def _read_cells(
    spark: SparkSession, path: str, required_columns: Collection[str], exact_text: bool
) -> DataFrame:
    if not path_exists(spark, path):
        raise FileNotFoundError(f"Input file not found: {path}")
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=exact_text,
        # Spark maps an unquoted empty field to this sentinel and then to null; a quoted one stays an empty string.
        nullValue="\0",
        enforceSchema=False,
        mode="FAILFAST",
        maxColumns=MAX_CALENDAR_DAYS + len(required_columns),
    )
    missing_columns = [name for name in required_columns if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return raw_df


def _read_typed(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str],
    optional_columns: Collection[str],
    exact_text: bool,
) -> DataFrame:
    raw_df = _read_cells(
        spark,
        path,
        [name for name in column_types if name not in optional_columns],
        exact_text,
    )
    present_types = {
        name: dtype for name, dtype in column_types.items() if name in raw_df.columns
    }
    return raw_df.select(
        *[
            _cast_cell(col(name), dtype, path, exact_text).alias(name)
            for name, dtype in present_types.items()
        ]
    )


def _cast_cell(column: Column, dtype: str, path: str, exact_text: bool) -> Column:
    if dtype == "string":
        return column if exact_text else missing_to_null(column)
    return parse_number(column, dtype, lit(path))
