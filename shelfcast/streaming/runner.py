"""Helpers for streaming from a landing directory and running jobs that update tables incrementally."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.schemas import POSTING_TYPES, REGISTRY_FILE_TYPES, to_ddl
from shelfcast.storage.table import Table

# Late rows are never dropped, so state never expires. RocksDB lets it grow beyond the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Compaction rewrites the whole table, so run it rarely to keep a batch's cost proportional to its changes.
BATCHES_PER_COMPACTION = 500


def read_postings(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream store postings from the Parquet files in a landing directory."""
    return _read_landing_folder(spark, folder, POSTING_TYPES, files_per_batch)


def read_registry_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream registry file records from the Parquet files in a landing directory."""
    return _read_landing_folder(spark, folder, REGISTRY_FILE_TYPES, files_per_batch)


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries and their target table. ``bookkeeping`` lists internal columns excluded from results."""

    table: Table
    queries: tuple[StreamingQuery, ...]
    bookkeeping: tuple[str, ...] = ()

    def current(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read().drop(*self.bookkeeping)

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its result. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.current()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same output directory resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def start(
    df: DataFrame,
    table: Table,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch and checkpoints under ``table.path``.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query processes the available data and stops. On
    restart, Spark replays an uncommitted batch with the same rows and ID, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    # The state partition count is fixed on the first start. Default to the core count unless it is configured.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    with _temporary_conf_defaults(
        df.sparkSession,
        {**_ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_cores)},
    ):
        return writer.start(checkpointLocation=f"{table.path}/_progress")


def start_upserts(
    changes_df: DataFrame, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation. They hold running totals, so replays are idempotent."""
    return start(
        changes_df,
        table,
        "update",
        lambda batch, _: table.upsert(batch, BATCHES_PER_COMPACTION),
        interval,
    )


def join_stored_rows(
    increments_df: DataFrame, table: Table, batch_id: int
) -> DataFrame:
    """Add ``batch_id`` and the matching table row, as a ``stored`` struct, to a batch's materialised increments.

    Only rows affected by the batch are shuffled. Each records the ID of the last batch applied to it,
    so already applied increments are filtered out when a batch is replayed.
    """
    existing_df = table.matching(increments_df).select(
        *table.keys, struct("*").alias("stored")
    )
    return (
        increments_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        .join(hint_merge_join(existing_df), table.keys, "left")
        .filter("stored IS NULL OR stored.batch_id < batch_id")
    )


def _read_landing_folder(
    spark: SparkSession,
    folder: str,
    column_types: dict[str, str],
    files_per_batch: int | None,
) -> DataFrame:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(column_types)).options(**options).parquet(folder)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
