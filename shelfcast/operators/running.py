"""Distributed ranks and running aggregates over groups of any size.

A window function sorts each group in a single task. That works for one series, whose length is bounded by
the calendar, but does not scale to all series in a run or all requests for one product. This module
range-partitions the rows evenly and seeds each partition with a one-row aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, spark_partition_id

from shelfcast.storage.workspace import checkpoint


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` of ``value``, with or without the current row."""

    aggregate: Callable[[str], Column]
    value: Column
    include_current: bool = True


def running_row_number() -> RunningAggregate:
    """Return a running aggregate that numbers the rows of each group, starting at 1."""
    return RunningAggregate(F.sum, lit(1).cast("bigint"))


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per keyword, computed per ``group`` in ``order``, which must have no ties."""
    partitioned = checkpoint(
        df.withColumns({name: spec.value for name, spec in aggregates.items()})
        .repartitionByRange(*group, *order)
        .withColumn("_slice", spark_partition_id())
    )
    preceding_partitions = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        partitioned.groupBy(*group, "_slice")
        .agg(*[spec.aggregate(name).alias(name) for name, spec in aggregates.items()])
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_partitions)
                for name, spec in aggregates.items()
            }
        )
        .withColumn("_opening", lit(True))
    )
    partition_window = Window.partitionBy(*group, "_slice").orderBy(
        asc_nulls_last("_opening"), *order
    )

    def build_running_column(name: str, spec: RunningAggregate) -> Column:
        frame_end = Window.currentRow if spec.include_current else -1
        return spec.aggregate(name).over(
            partition_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: build_running_column(name, spec)
                for name, spec in aggregates.items()
            }
        )
        .filter("_opening IS NULL")
        .drop("_slice", "_opening")
    )
