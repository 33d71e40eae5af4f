"""Expressions for arrays that hold one value per day of a series."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    transform,
    when,
    zip_with,
)

from shelfcast.schemas import quote_identifier


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single literal, so the query plan does not grow with the array length."""
    json_text = json.dumps([None if value is None else str(value) for value in values])
    return from_json(lit(json_text), "array<string>").cast(f"array<{element_type}>")


def array_of(columns: Sequence[str]) -> Column:
    """Combine any number of columns into an array in one call. Return an empty integer array if there are none."""
    return expr(
        f"array({', '.join(map(quote_identifier, columns))})"
        if columns
        else "CAST(array() AS array<int>)"
    )


def merge_spans(spans: Column) -> Column:
    """Merge sorted ``(start, end, value)`` spans that are contiguous and have the same value."""

    def is_run_boundary(left: Column, right: Column) -> Column:
        return ~(
            left["end"].eqNullSafe(right["start"])
            & left["value"].eqNullSafe(right["value"])
        )

    first_spans = F.filter(
        spans, lambda span, index: is_run_boundary(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: is_run_boundary(span, get(spans, index + 1))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def spans_to_array(spans: Column) -> Column:
    """Expand sorted ``(start, end, value)`` spans into a dense array, filling gaps with null.

    ``end`` is exclusive, and the array ends with the last span.
    """

    def expand_with_leading_gap(span: Column, index: Column) -> Column:
        previous_end = coalesce(get(spans, index - 1)["end"], lit(0))
        gap = array_repeat(lit(None), span["start"] - previous_end)
        return concat(gap, array_repeat(span["value"], span["end"] - span["start"]))

    return flatten(transform(spans, expand_with_leading_gap))


def spans_to_filled_array(spans: Column, length: int) -> Column:
    """Expand sorted spans into an array of ``length`` elements, forward-filling each value up to the next span.

    Positions before the first span are backfilled with its value.
    """

    def fill_to_next_span(span: Column, index: Column) -> Column:
        start = when(index == 0, 0).otherwise(span["start"])
        end = coalesce(get(spans, index + 1)["start"], lit(length))
        return array_repeat(span["value"], end - start)

    return flatten(transform(spans, fill_to_next_span))


def explode_parallel_arrays(**arrays: Column) -> Column:
    """Explode parallel arrays into one row per position, with one named column per array."""
    return inline(arrays_zip(*[array.alias(name) for name, array in arrays.items()]))
