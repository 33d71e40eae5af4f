"""Line-level parsing and validation of uploaded CSV files, each with its own header.

The readers take rows ``(file_id, path, kind, content, uploaded_at)`` and return one row per non-empty
data line, with a ``status`` of ``ok`` or an error code, and typed values for valid lines.
``line_no`` counts all lines, starting at 1 for the header. An unreadable file yields one row with a
null ``line_no``. Lines are never shuffled, and all processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct, transform

from shelfcast.functions.calendar import try_parse_date
from shelfcast.functions.text import missing_to_null, split_cells, split_lines
from shelfcast.operators.partitioning import repartition_if_few_files
from shelfcast.schemas import (
    CALENDAR_TYPES,
    DATE_PARTS,
    DAY_PREFIX,
    ID_COLUMNS,
    PRICE_TYPES,
    SNAP_COLUMNS,
)

OK = "ok"
# Ordering columns for deduplication: the line that sorts last is the latest for its key.
UPLOAD_ORDER = ("uploaded_at", "file_id", "line_no")


def read_price_lines(uploads: DataFrame) -> DataFrame:
    """Judge the lines of price files; good ones have ``store_id, item_id, wm_yr_wk, sell_price``."""
    lines = _split_files(uploads, "prices", list(PRICE_TYPES))
    validated = _validate_lines(
        lines,
        no_key="store_id IS NULL OR item_id IS NULL OR wm_yr_wk IS NULL",
        bad_number=f"{_regex_mismatch_sql('wm_yr_wk', '[0-9]{1,18}')} OR {_regex_mismatch_sql('sell_price', '-?[0-9]+([.][0-9]+)?')}",
    )
    return _with_typed_values(
        validated,
        {name: f"CAST({name} AS {dtype})" for name, dtype in PRICE_TYPES.items()},
    )


def read_calendar_lines(uploads: DataFrame) -> DataFrame:
    """Parse and validate calendar files; valid lines have the calendar columns."""
    lines = _split_files(uploads, "calendar", list(CALENDAR_TYPES)).withColumn(
        "date", try_parse_date(col("date"))
    )
    numeric_columns = ("wm_yr_wk", *DATE_PARTS)
    validated = _validate_lines(
        lines,
        no_key="d IS NULL",
        bad_date="date IS NULL",
        bad_number=" OR ".join(
            f"{name} IS NULL OR {_regex_mismatch_sql(name, '[0-9]{1,9}')}"
            for name in numeric_columns
        ),
        bad_flag=" OR ".join(
            _regex_mismatch_sql(name, "[01]") for name in SNAP_COLUMNS
        ),
    )
    column_types = {**CALENDAR_TYPES, "date": "date"}
    return _with_typed_values(
        validated,
        {name: f"CAST({name} AS {dtype})" for name, dtype in column_types.items()},
    )


def read_sales_lines(uploads: DataFrame) -> DataFrame:
    """Parse and validate wide sales files; valid lines have the id columns and a ``days`` array of ``(d, sales)``."""
    lines = _split_files(uploads, "sales", ID_COLUMNS).selectExpr(
        "*",
        f"filter(arrays_zip(header, cells), day -> startswith(day.header, '{DAY_PREFIX}')) AS days",
    )
    validated = _validate_lines(
        lines,
        no_key="id IS NULL",
        bad_number=f"exists(days, day -> {_regex_mismatch_sql('day.cells', '-?[0-9]{1,9}([.]0)?')})",
    )
    days_sql = "transform(days, day -> struct(day.header AS d, int(substring_index(day.cells, '.', 1)) AS sales))"
    return _with_typed_values(
        validated, {**{name: name for name in ID_COLUMNS}, "days": days_sql}
    )


def filter_rejected(lines: DataFrame) -> DataFrame:
    """Return the lines and files to quarantine, with the ``reason`` and the raw line text."""
    return lines.filter(col("status") != OK).selectExpr(
        "file_id", "path", "line_no", "status AS reason", "line"
    )


def filter_accepted(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines.filter(col("status") == OK).drop("status", "line", "path")


def get_latest_per_key(lines: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest valid line per key. Partial aggregation reduces skewed keys before the shuffle."""
    valid_lines = filter_accepted(lines)
    value_columns = [
        name
        for name in valid_lines.columns
        if name not in (*key_columns, *UPLOAD_ORDER)
    ]
    return (
        valid_lines.groupBy(*key_columns)
        .agg(F.max(struct(*UPLOAD_ORDER, *value_columns)).alias("newest"))
        .select(*key_columns, "newest.*")
    )


def _split_files(
    uploads: DataFrame, kind: str, required_columns: Sequence[str]
) -> DataFrame:
    """Explode files into lines with ``header``, ``cells`` and each of ``required_columns`` as a string."""
    column_indices = F.expr(
        f"array({', '.join(f'int(array_position(header, {name!r})) - 1' for name in required_columns)})"
    )
    file_error_sql = """CASE
        WHEN header IS NULL OR lines = array('') THEN 'no_content'
        WHEN array_contains(places, -1) THEN 'missing_columns'
    END"""
    return (
        repartition_if_few_files(uploads.filter(col("kind") == kind))
        .withColumn("lines", split_lines(col("content")))
        .withColumn("header", split_cells(get("lines", 0)))
        .withColumn("places", column_indices)
        .withColumn("file_fault", F.expr(file_error_sql))
        .selectExpr(
            "*",
            "posexplode_outer(if(file_fault IS NULL, lines, NULL)) AS (place, line)",
        )
        .filter("place IS NULL OR (place > 0 AND line <> '')")
        .withColumns(
            {
                "line_no": col("place") + 1,
                "cells": transform(split_cells(col("line")), missing_to_null),
            }
        )
        .selectExpr(
            "*",
            *[
                f"get(cells, places[{index}]) AS {name}"
                for index, name in enumerate(required_columns)
            ],
        )
    )


def _validate_lines(lines: DataFrame, **error_conditions: str) -> DataFrame:
    """Set ``status`` to the first error code whose SQL condition is true, or ``ok`` if none is."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{code}'"
        for code, condition in error_conditions.items()
    )
    status_sql = f"CASE WHEN size(cells) <> size(header) THEN 'bad_shape' {when_clauses} ELSE '{OK}' END"
    return lines.selectExpr("*", f"coalesce(file_fault, {status_sql}) AS status")


def _with_typed_values(validated: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    typed_exprs = [
        f"if(status = '{OK}', {expr}, NULL) AS {name}"
        for name, expr in column_exprs.items()
    ]
    return validated.selectExpr(
        *UPLOAD_ORDER,
        "path",
        "status",
        f"if(status = '{OK}', NULL, line) AS line",
        *typed_exprs,
    )


def _regex_mismatch_sql(column: str, pattern: str) -> str:
    """Return a SQL predicate that is true when ``column`` is non-null and does not fully match ``pattern``."""
    return rf"NOT {column} RLIKE r'\A{pattern}\z'"
