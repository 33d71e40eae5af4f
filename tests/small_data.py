"""Builders for small test input tables. All stores, items, sales and prices are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import TreeSettings
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.history import History
from shelfcast.schemas import (
    CALENDAR_TYPES,
    ID_COLUMNS,
    POSTING_TYPES,
    PRICE_TYPES,
    REGISTRY_FILE_TYPES,
    REPORT_TYPES,
)
from shelfcast.sources.tables import SAVED_MODEL_TYPES, UPLOAD_TYPES

# A Saturday, so that day 1 starts week 1.
FIRST_DATE = dt.date(2011, 1, 29)
NOON = dt.datetime(2012, 1, 1, 12)

FAST_TREE_SETTINGS = TreeSettings(n_estimators=30, learning_rate=0.12, max_depth=3)

_NODE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "below": pa.int32(),
        "above": pa.int32(),
        "leaf": pa.float64(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SAVED_MODEL_TYPES["trees"]: pa.list_(pa.list_(_NODE)),
}


def date_for_day(day: int) -> dt.date:
    """Return the date for the label ``d_<day>``."""
    return FIRST_DATE + dt.timedelta(day - 1)


def table(column_types: dict[str, str], rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in column order. Omitted values are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ],
        schema,
    )


def write_tables(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``<folder>/<name>.parquet`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


def calendar_row(day: int, **overrides) -> dict:
    date = date_for_day(day)
    date_parts = {
        "wm_yr_wk": (day + 6) // 7,
        "wday": (day - 1) % 7 + 1,
        "month": date.month,
        "year": date.year,
    }
    return {
        "d": f"d_{day}",
        "date": date.isoformat(),
        **date_parts,
        "snap_CA": 0,
        "snap_TX": 0,
        "snap_WI": 0,
        **overrides,
    }


def calendar_table(n_days: int) -> pa.Table:
    return table(CALENDAR_TYPES, [calendar_row(day) for day in range(1, n_days + 1)])


def id_columns(series_id: str | None, **overrides) -> dict:
    """Return the ID column values for a series, defaulting the item to ``series_id`` and the store to ``S``."""
    return {
        **dict(zip(ID_COLUMNS, (series_id, series_id, "dept", "cat", "S", "CA"))),
        **overrides,
    }


def sales_row(series_id: str, sales: Sequence[int | None], **overrides) -> dict:
    return {
        **id_columns(series_id, **overrides),
        **{f"d_{day}": units for day, units in enumerate(sales, 1)},
    }


def sales_table(*rows: dict) -> pa.Table:
    return table(
        {name: "string" if name in ID_COLUMNS else "int" for name in rows[0]}, rows
    )


def price_table(*rows: tuple[str, int, float | None]) -> pa.Table:
    """Build a price table for store ``S`` from ``(item, week, price)`` tuples."""
    return table(PRICE_TYPES, [("S", *row) for row in rows])


def posting(
    record_id: int, series_id: str | None, day: int, sales: int | None, **overrides
) -> dict:
    posted_at = dt.datetime.combine(date_for_day(day), dt.time(22))
    row = {
        "posting_id": record_id,
        **id_columns(series_id),
        "d": f"d_{day}",
        "sales": sales,
        "posted_at": posted_at,
    }
    return {**row, **overrides}


def feed_table(*rows: dict) -> pa.Table:
    return table(POSTING_TYPES, rows)


def upload_table(kind: str, *contents: str | None, first_id: int = 1) -> pa.Table:
    """Build a table of CSV uploads that share the same upload timestamp."""
    return table(
        UPLOAD_TYPES,
        [
            (n, f"inbox/{n}.csv", kind, text, NOON)
            for n, text in enumerate(contents, first_id)
        ],
    )


def report_line(
    run_id: int,
    series_id: str,
    naive_mape: float | None,
    xgb_mape: float | None,
    **overrides,
) -> dict:
    metrics = {
        "naive_cv_mape": naive_mape,
        "xgb_cv_mape": xgb_mape,
        "naive_cv_rmse": 2.0,
        "xgb_cv_rmse": 1.0,
    }
    return {
        "run_id": run_id,
        "series_id": series_id,
        "best_model": "xgb",
        **metrics,
        **overrides,
    }


def report_table(*rows: dict) -> pa.Table:
    return table({"run_id": "bigint", **REPORT_TYPES}, rows)


def series_folder(series_id: str) -> str:
    return "models/daily/id=" + series_id.replace("/", "_")


def metadata_file(
    series_id: str, version: str, offset_minutes: int = 0, **overrides
) -> tuple:
    metadata = {
        "best_model": "xgb",
        "cv_mape": {"naive": 0.5, "xgb": 0.25},
        "cv_rmse": {"naive": 2.0, "xgb": 1.0},
        "horizon_days": 28,
        "features": ["wday", "lag_1"],
        "version": version,
        "series_id": series_id,
        **overrides,
    }
    path = f"{series_folder(series_id)}/v{version}/metadata.json"
    return (
        path,
        json.dumps(metadata, indent=2),
        NOON + dt.timedelta(minutes=offset_minutes),
    )


def pointer_file(series_id: str, version: object) -> tuple:
    return (
        f"{series_folder(series_id)}/latest.json",
        json.dumps({"version": version}),
        NOON,
    )


def registry_table(*files: tuple) -> pa.Table:
    return table(REGISTRY_FILE_TYPES, files)


def stump(feature: str, threshold: float, below: float, above: float) -> list[dict]:
    """Build a decision tree with a single split."""
    return [
        {"feature": feature, "threshold": threshold, "below": 2, "above": 1},
        {"leaf": above},
        {"leaf": below},
    ]


def model_table(*models: tuple[str, str, float, list]) -> pa.Table:
    """Build a table of saved models from ``(series_id, version, base_score, trees)`` tuples."""
    return table(
        SAVED_MODEL_TYPES,
        [
            (f"{series_folder(series_id)}/v{version}", *rest)
            for series_id, version, *rest in models
        ],
    )


def make_calendar(spark: SparkSession, n_days: int) -> Calendar:
    return Calendar(spark.createDataFrame(calendar_table(n_days)))


def make_history(spark: SparkSession, **sales: Sequence[int | None]) -> History:
    """Build a ``History`` from equal-length series, with a calendar extending 60 days past the last sales day."""
    wide = sales_table(
        *[sales_row(series_id, units) for series_id, units in sales.items()]
    )
    return History.from_wide(
        spark.createDataFrame(wide),
        make_calendar(spark, wide.num_columns - len(ID_COLUMNS) + 60),
    )


def make_panel(
    spark: SparkSession, column: str, **series: Sequence[float | None]
) -> DataFrame:
    """Build a long-format ``(id, date, <column>)`` DataFrame, latest date first to catch reliance on row order."""
    rows = [
        (series_id, date_for_day(day), value)
        for series_id, values in series.items()
        for day, value in enumerate(values, 1)
    ]
    return spark.createDataFrame(
        table({"id": "string", "date": "date", column: "double"}, rows[::-1])
    )
