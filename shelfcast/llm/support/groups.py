"""Skew-resistant group aggregates that can be joined back to the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from shelfcast.operators.partitioning import series_task_count, hint_merge_join
from shelfcast.storage.workspace import stored


class SaltedGroups:
    """Groups salted by ``row_id`` to avoid skew. Only one partial aggregate per salt reaches a group's final merge."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], row_id: str) -> None:
        self._keys = list(keys)
        self._n_salts = series_task_count(rows.sparkSession)
        self._rows = rows.withColumn("_salt", self._salt(row_id))

    def totals(self, **min_columns: Column) -> DataFrame:
        """Return ``group_size`` and the group-wide minimum of each of ``min_columns``, one row per group and salt."""
        window = Window.partitionBy(*self._keys)
        partial_aggs = self._rows.groupBy(*self._keys, "_salt").agg(
            count("*").alias("group_size"),
            *[F.min(column).alias(name) for name, column in min_columns.items()],
        )
        group_mins = {name: F.min(name).over(window) for name in min_columns}
        return partial_aggs.withColumns(
            {"group_size": F.sum("group_size").over(window), **group_mins}
        )

    def is_part_of(self, row_id: str) -> Column:
        """Return a predicate matching the ``totals`` rows whose salt equals the salt of ``row_id``."""
        return col("_salt") == self._salt(row_id)

    def rows_with(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``totals``, including any added columns, back to the input rows on the group keys and salt."""
        return self._rows.join(
            hint_merge_join(totals), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _salt(self, row_id: str) -> Column:
        return pmod(xxhash64(row_id), self._n_salts)


def filter_duplicate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    folder: str | None,
    **min_columns: Column,
) -> DataFrame:
    """Keep rows with duplicate keys, adding ``group_size`` and the group minimum of each of ``min_columns``.

    The aggregates are materialized in ``folder``, which frees their shuffle files before the join shuffles the rows.
    """
    groups = SaltedGroups(rows, keys, row_id)
    return groups.rows_with(
        stored(groups.totals(**min_columns).filter("group_size > 1"), folder)
    )
