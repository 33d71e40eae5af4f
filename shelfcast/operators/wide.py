"""Wide-format sales: the id columns followed by one ``d_`` column per day, as integers or raw CSV strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, transform
from pyspark.sql.types import StringType

from shelfcast.functions.arrays import array_of, constant_array, explode_parallel_arrays
from shelfcast.functions.text import parse_number
from shelfcast.operators.partitioning import series_task_count
from shelfcast.schemas import ID_COLUMNS, day_columns


def pack_cells(
    wide_sales: DataFrame, labels: Sequence[str], text_as: str = "int"
) -> DataFrame:
    """Select the id columns and pack the given day columns into the integer array ``cells``.

    Strings are parsed to ``text_as`` after packing, which takes one expression instead of thousands (one per column).
    """
    packed = wide_sales.select(*ID_COLUMNS, array_of(labels).alias("cells"))
    if not isinstance(packed.schema["cells"].dataType.elementType, StringType):
        return packed
    error_context = expr("concat_ws(' ', 'The sales row', id)")
    return packed.withColumn(
        "cells",
        transform("cells", lambda cell: parse_number(cell, text_as, error_context)),
    )


def deduplicate_with_counts(packed: DataFrame) -> DataFrame:
    """Deduplicate identical rows, recording the number of occurrences in ``copies``."""
    return packed.groupBy(*packed.columns).agg(count("*").alias("copies"))


def unpivot_sales(wide_sales: DataFrame) -> DataFrame:
    """Unpivot the day columns into long-format ``(id columns, d, sales)`` rows, keeping null values."""
    labels = day_columns(wide_sales.columns)
    packed = pack_cells(wide_sales, labels).repartition(
        series_task_count(wide_sales.sparkSession)
    )
    return packed.select(
        *ID_COLUMNS,
        explode_parallel_arrays(d=constant_array(labels, "string"), sales=col("cells")),
    )
