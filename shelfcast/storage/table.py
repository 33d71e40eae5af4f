"""Parquet tables with atomic commits, which stay readable after an interrupted write."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from shelfcast.operators.partitioning import MAX_BROADCAST_KEYS, flag_bloom_matches
from shelfcast.storage.workspace import unique_folder_path, list_folder, path_exists

log = logging.getLogger(__name__)

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_WRITE_FOLDER = re.compile(r"(\d+)-(snapshot|append|upsert)")


class Table:
    """A merge-on-read Parquet table with one numbered subdirectory per write.

    A write is committed once Spark creates its ``_SUCCESS`` marker, so readers never see partial
    writes. Files are never modified or deleted: an upsert writes only its own rows, which replace
    earlier rows with the same ``keys`` at read time. Assumes non-null keys and a single writer.
    If a ``schema`` is given, a table with no committed writes reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if schema else None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_writes())

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: dict[str, str] | None = None,
    ) -> Table:
        """Overwrite the table's contents with ``rows``."""
        return self._write(rows, "snapshot", partition_by, options)

    def append(self, rows: DataFrame, options: dict[str, str] | None = None) -> Table:
        """Append rows. Their keys must not already exist in the table."""
        return self._write(rows, "append", options=options)

    def upsert(self, rows: DataFrame, compact_after: int = 16) -> Table:
        """Insert or replace rows by key. Keys must be unique within ``rows``; the call is idempotent.

        After ``compact_after`` consecutive upserts, the table is compacted first to keep reads fast.
        """
        if not self.keys:
            raise ValueError(f"The table at {self.path} has no keys to upsert by.")
        recent_writes = self._started_writes()[-compact_after:]
        if (
            sum(name.endswith("upsert") for name in recent_writes) == compact_after
            and self.exists()
        ):
            self.compact()
        return self._write(rows, "upsert")

    def compact(self) -> Table:
        """Rewrite the current contents as a single snapshot that supersedes all earlier writes."""
        return self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current contents; later writes do not affect the returned DataFrame."""
        writes = self._current_writes()
        if not writes and self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        upserts = [name for name in writes if name.endswith("upsert")]
        base_writes = [name for name in writes if name not in upserts]
        if not upserts:
            return self._scan(base_writes)
        upserted_df = self._latest_rows(self._numbered_scan(upserts), len(upserts))
        if not base_writes:
            return upserted_df
        return upserted_df.unionByName(
            self._without_keys(self._scan(base_writes), self._scan(upserts))
        )

    def matching(self, changes_df: DataFrame) -> DataFrame:
        """Return the rows whose keys occur in ``changes_df``, which is read twice and so should be materialised.

        The key filter is applied during the scan, before writes are merged, so only matching rows are shuffled.
        """
        writes = self._current_writes()
        if not writes:
            return self.read()
        keys_df, candidates_df, _ = self._overlap(
            self._numbered_scan(writes), changes_df
        )
        return self._latest_rows(
            candidates_df.join(keys_df, self.keys, "left_semi"), len(writes)
        )

    def folders(self) -> list[str]:
        """List the directories of the committed writes that make up the current table."""
        return [f"{self.path}/{name}" for name in self._current_writes()]

    def last_write(self) -> DataFrame:
        """Return only the rows from the latest committed write."""
        return self._scan(self._current_writes()[-1:])

    def _without_keys(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys_df, candidates_df, unmatched_df = self._overlap(rows, changes_df)
        return unmatched_df.unionByName(
            candidates_df.join(keys_df, self.keys, "left_anti")
        )

    def _overlap(
        self, rows: DataFrame, changes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the changed keys that may occur in ``rows``, the rows that may match them, and the remaining rows.

        In a daily table, most changes are for new dates and most rows predate every change, so only the
        overlapping date range is joined. A small key set is broadcast, which avoids shuffling the table.
        The decision uses the key count, because these files compress too well for their size to be reliable.
        For a large key set, a Bloom filter is broadcast instead, and only the rows that pass it are shuffled.
        """
        keys_df = changes_df.select(self.keys)
        is_daily = "date" in self.keys
        if is_daily:
            keys_df = keys_df.filter(col("date") <= rows.agg(F.max("date")).first()[0])
        n_keys, min_date = keys_df.agg(
            count("*"), F.min("date") if is_daily else lit(None)
        ).first()
        is_in_range = col("date") >= min_date if min_date else lit(True)
        if n_keys <= MAX_BROADCAST_KEYS:
            return (
                keys_df.hint("broadcast"),
                rows.filter(is_in_range),
                rows.filter(~is_in_range),
            )
        flagged_df = flag_bloom_matches(rows, keys_df, "_passes")
        is_candidate = is_in_range & col("_passes")
        candidates_df, unmatched_df = (
            flagged_df.filter(condition).drop("_passes")
            for condition in (is_candidate, ~is_candidate)
        )
        return keys_df.hint("merge"), candidates_df, unmatched_df

    def _numbered_scan(self, names: list[str]) -> DataFrame:
        """Scan writes with their sequence number. It is null for a partitioned snapshot, which is the oldest anyway."""
        write_number = expr(
            "substring_index(substring_index(_metadata.file_path, '/', -2), '-', 1)"
        ).try_cast("bigint")
        return self._scan(names).withColumn("_write", write_number)

    def _latest_rows(self, df: DataFrame, n_writes: int) -> DataFrame:
        if not self.keys:
            raise ValueError(
                f"The table at {self.path} has upserts; name its keys to read it."
            )
        if n_writes == 1:
            return df.drop("_write")
        recency_window = Window.partitionBy(self.keys).orderBy(desc("_write"))
        return (
            df.withColumn("_age", row_number().over(recency_window))
            .filter("_age = 1")
            .drop("_write", "_age")
        )

    def _scan(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*[f"{self.path}/{name}" for name in names])
        self._schema = self._schema or df.schema
        return df if df.columns == self._schema.names else df.select(self._schema.names)

    def _started_writes(self) -> list[str]:
        return [
            name
            for name in list_folder(self.spark, self.path)
            if _WRITE_FOLDER.fullmatch(name)
        ]

    def _current_writes(self) -> list[str]:
        """List the committed writes from the latest snapshot onwards, oldest first."""
        committed_writes = []
        for name in reversed(self._started_writes()):
            if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                committed_writes.append(name)
                if name.endswith("snapshot"):
                    break
        return committed_writes[::-1]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        partition_by: Sequence[str] = (),
        options: dict[str, str] | None = None,
    ) -> Table:
        write_number = 1 + max(
            (int(name.split("-")[0]) for name in self._started_writes()), default=0
        )
        writer = rows.write.options(**SUCCESS_MARKER_OPTIONS, **(options or {}))
        writer.parquet(
            f"{self.path}/{write_number:010d}-{kind}",
            partitionBy=list(partition_by) or None,
        )
        self._schema = rows.schema
        return self


class Outputs:
    """A job's output directory: ``out_dir`` if given, otherwise a new one under the shared directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            out_dir.rstrip("/") if out_dir else unique_folder_path(spark, "shelfcast")
        )
        log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.folder}/{name}"

    def numbered_folder(self, name: str) -> str:
        """Return the next numbered run directory under a named output, so earlier runs are not overwritten."""
        run_numbers = [
            int(entry)
            for entry in list_folder(self.spark, self.path(name))
            if entry.isdecimal()
        ]
        run_dir = f"{self.path(name)}/{1 + max(run_numbers, default=0):010d}"
        log.info("Writing to %s", run_dir)
        return run_dir

    def table(
        self, name: str, keys: Sequence[str] = (), schema: str | None = None
    ) -> Table:
        """Open a named output table, which need not exist yet."""
        return Table(self.spark, self.path(name), keys, schema)


def resolve_latest_committed_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed run directory under ``path``, or ``path`` itself if it has no run directories."""
    run_dirs = [
        f"{path}/{name}"
        for name in list_folder(spark, path)
        if re.fullmatch(r"\d{10}", name)
    ]
    for run_dir in reversed(run_dirs):
        if path_exists(spark, f"{run_dir}/_SUCCESS"):
            return run_dir
    if run_dirs:
        raise FileNotFoundError(f"No write has finished at {path}")
    return path
