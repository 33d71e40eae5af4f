"""Helpers for partition sizing, join hints and skew handling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# Maximum number of key rows to broadcast.
MAX_BROADCAST_KEYS = 300_000

# Bloom filter size in 64-bit words, independent of the number of keys.
_FILTER_WORDS = 1 << 19

# Spark automatically splits larger files into partitions of at most about this size.
_BYTES_PER_TASK = 128 << 20

# Number of daily rows a task can sort in memory, even with all features and one copy per fold.
ROWS_PER_TASK = 400_000

# Number of days in a packed series that use about as much memory as one such daily row.
_PACKED_DAYS_PER_ROW = 80


def series_task_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the task count for a stage that explodes packed series into ``n_rows`` daily rows.

    Adaptive query execution sizes tasks by input bytes, and would coalesce these few small rows into a
    single task even though each explodes into hundreds. An explicit count preserves parallelism; it is
    based on the cluster's cores and, if set, ``spark.sql.shuffle.partitions``. Beyond that, the task
    count grows with the row count, keeping tasks small enough that sorts and aggregations do not spill.
    """
    return max(2 * _parallelism(spark), task_count(spark, n_rows))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a multiple of the parallelism large enough to average at most ``ROWS_PER_TASK`` rows per task."""
    parallelism = _parallelism(spark)
    return parallelism * max(math.ceil(n_rows / ROWS_PER_TASK / parallelism), 1)


def first_shuffle_task_count(packed: DataFrame, n_series: int, n_days: int) -> int:
    """Return the task count for the first shuffle after scanning ``n_series`` rows of ``n_days`` days each.

    Spark streams shuffle output to disk only up to the bypass merge threshold. With more reducers, each map task
    first buffers its partition in memory, and that can be the whole table, since a Parquet row group is never split.
    Partitions too large to buffer are therefore streamed to fewer tasks; a later shuffle can redistribute the series.
    """
    spark = packed.sparkSession
    target_tasks = series_task_count(spark, n_series * n_days)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    max_buffered_days = ROWS_PER_TASK * _PACKED_DAYS_PER_ROW
    if target_tasks <= bypass_threshold or n_series * n_days <= max_buffered_days:
        return target_tasks
    _, max_partition_rows = measure_key_skew(
        packed.select(spark_partition_id().alias("partition")), "partition"
    )
    reduces_partition_size = max_partition_rows * bypass_threshold > n_series
    return (
        bypass_threshold
        if max_partition_rows * n_days > max_buffered_days and reduces_partition_size
        else target_tasks
    )


def repartition_by_series(rows: DataFrame, n_rows: int = 0) -> DataFrame:
    """Repartition by ``id`` so that per-series windows, aggregations and joins need no further shuffle.

    ``n_rows`` is the estimated number of daily rows across all series.
    """
    return rows.repartition(series_task_count(rows.sparkSession, n_rows), "id")


def measure_key_skew(rows: DataFrame, *keys: str) -> tuple[int, int]:
    """Return the total row count and the row count of the most frequent key. Only the key columns are read."""
    total_rows, max_key_rows = (
        rows.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return total_rows or 0, max_key_rows or 0


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to process if their input files are too few and small to use all cores."""
    spark = rows.sparkSession
    n_bytes = int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    has_enough_splits = (
        max(len(rows.inputFiles()), n_bytes // _BYTES_PER_TASK)
        >= spark.sparkContext.defaultParallelism
    )
    return rows if has_enough_splits else rows.repartition(_parallelism(spark))


def hint_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates sizes from compressed files and ignores explodes, so millions of daily rows can look small.
    """
    return rows.hint("merge")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count the materialized ``keys`` and hint a broadcast join if there are few, otherwise a sort-merge join."""
    return keys.hint("broadcast" if keys.count() <= MAX_BROADCAST_KEYS else "merge")


def flag_bloom_matches(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, which is true for all rows whose key is in ``keys`` and for a few false positives.

    The keys are broadcast as a Bloom filter, so only the flagged rows need a shuffle to be matched exactly.
    """
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in keys.columns]
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_digest", key_hash).withColumn(
            "_word", pmod("_digest", lit(_FILTER_WORDS))
        )

    bloom_filter = (
        with_hash_columns(keys)
        .groupBy("_word")
        .agg(expr(f"bit_or({bit_mask}) AS _bits"))
    )
    is_candidate = expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) = 0").alias(flag_column)
    return (
        with_hash_columns(rows)
        .join(broadcast(bloom_filter), "_word", "left")
        .select(*rows.columns, is_candidate)
    )


def salted_left_join(
    many: DataFrame, one: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join ``many``, which may be heavily skewed on ``key``, with ``one``, which is unique on ``key``.

    ``many`` is salted by a hash of ``row_id``, and each row of ``one`` is replicated only for the salts its key uses.
    """
    salted = many.withColumn(
        "_salt", pmod(xxhash64(row_id), series_task_count(many.sparkSession))
    )
    replicated = one.join(hint_merge_join(salted.select(key, "_salt").distinct()), key)
    return salted.join(hint_merge_join(replicated), [key, "_salt"], "left").drop(
        "_salt"
    )


def _parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
