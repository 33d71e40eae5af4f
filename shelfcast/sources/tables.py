"""The Parquet input tables in a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.history import History
from shelfcast.sources.csv_files import read_reports
from shelfcast.storage.workspace import path_exists

UPLOAD_TYPES = {
    "file_id": "bigint",
    "path": "string",
    "kind": "string",
    "content": "string",
    "uploaded_at": "timestamp_ntz",
}
PREDICTION_LOG_TABLE = "forecast_log"
PREDICTION_LOG_TYPES = {
    "log_id": "bigint",
    "id": "string",
    "model": "string",
    "train_end": "date",
    "date": "date",
    "y_pred": "double",
    "issued_at": "timestamp_ntz",
}
FOLD_PLAN_TYPES = {
    "plan_id": "bigint",
    "id": "string",
    "train_end": "date",
    "test_start": "date",
    "test_end": "date",
}
SAVED_MODEL_TYPES = {
    "model_dir": "string",
    "base_score": "double",
    "trees": schemas.TREES_TYPE,
}
REQUEST_TYPES = {
    "request_id": "bigint",
    "series_id": "string",
    "requested_at": "timestamp_ntz",
}


class Tables:
    """Lazily loads tables from ``<data_dir>/<table>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    @cached_property
    def sales_wide(self) -> DataFrame:
        """One row per series with one ``d_`` column per day; the schema is inferred from the files."""
        return self.as_stored("sales_wide")

    @cached_property
    def calendar(self) -> Calendar:
        """The validated, typed calendar; missing event and SNAP columns are null."""
        return Calendar(self._read("day_calendar", schemas.CALENDAR_TYPES))

    @cached_property
    def weekly_prices(self) -> DataFrame:
        """Shelf prices by store, item and week."""
        return self._read("weekly_prices", schemas.PRICE_TYPES)

    @cached_property
    def sales_feed(self) -> DataFrame:
        """Raw sales postings from the stores."""
        return self._read("sales_feed", schemas.POSTING_TYPES)

    @cached_property
    def csv_uploads(self) -> DataFrame:
        """Uploaded CSV files, one row per file."""
        return self._read("csv_uploads", UPLOAD_TYPES)

    @cached_property
    def prediction_log(self) -> DataFrame:
        """Predictions issued by earlier models."""
        return self._read(PREDICTION_LOG_TABLE, PREDICTION_LOG_TYPES)

    @cached_property
    def fold_plans(self) -> DataFrame:
        """Backtest windows entered manually by planners."""
        return self._read("fold_plans", FOLD_PLAN_TYPES)

    @cached_property
    def registry_files(self) -> DataFrame:
        """The pointer and metadata files of a model registry, one row per file."""
        return self._read("registry_files", schemas.REGISTRY_FILE_TYPES)

    @cached_property
    def saved_models(self) -> DataFrame:
        """The trees of each saved model version."""
        return self._read("saved_models", SAVED_MODEL_TYPES)

    @cached_property
    def past_reports(self) -> DataFrame:
        """Comparison report rows from earlier runs."""
        return self._read("past_reports", {"run_id": "bigint", **schemas.REPORT_TYPES})

    @cached_property
    def series_requests(self) -> DataFrame:
        """Logged requests for a single series' data or model."""
        return self._read("series_requests", REQUEST_TYPES)

    def reports(self, report_csv: str | None = None) -> DataFrame:
        """Return the training report at ``report_csv`` if given, otherwise ``past_reports``."""
        return (
            read_reports(self.spark, report_csv, exact_text=True)
            if report_csv
            else self.past_reports
        )

    def history(self, last_days: int | None = None) -> History:
        """Return the sales history of all series, optionally limited to the most recent ``last_days`` days."""
        return History.from_wide(self.sales_wide, self.calendar, last_days)

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return path_exists(self.spark, self._path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table using the schema stored in its files."""
        return self.spark.read.parquet(self._path(name))

    def _read(self, name: str, column_types: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(column_types)).parquet(
            self._path(name)
        )

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
