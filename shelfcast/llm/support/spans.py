"""Remove duplicate spans from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.llm.support.arrays import list_array, offsets
from shelfcast.llm.support.text import iter_text_blocks
from shelfcast.operators.partitioning import hint_merge_join


def collect_duplicate_spans() -> Column:
    """Aggregate a document's duplicate spans into the sorted list ``removed``, excluding retained occurrences.

    Expects ``doc_id``, ``start``, ``end`` and ``kept``, a struct of the retained occurrence's ``doc_id`` and ``start``.
    """
    span = struct(
        "start",
        "end",
        col("kept.doc_id").alias("kept_doc_id"),
        col("kept.start").alias("kept_start"),
    )
    return sort_array(collect_list(when(is_duplicate_span(), span))).alias("removed")


def is_duplicate_span() -> Column:
    """Return whether a span is a duplicate rather than the retained occurrence in ``kept``."""
    return (col("doc_id") != col("kept.doc_id")) | (col("start") != col("kept.start"))


def remove_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Remove the spans listed in the ``removed`` column of ``duplicate_spans`` from each document's ``text``.

    Overlapping spans are merged and reference the retained occurrence of the first span. Adds the columns of
    ``duplicate_spans``, plus ``n_removed`` and ``removed_chars``.
    """
    joined = docs.join(hint_merge_join(duplicate_spans), "doc_id", "left").withColumn(
        "removed", coalesce("removed", array())
    )
    n_chars = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return joined.mapInArrow(
        _remove_spans_from_batches, joined.schema.simpleString()
    ).withColumns(
        {"n_removed": size("removed").cast("bigint"), "removed_chars": n_chars}
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 1 << 22):
        removed = _merge_overlaps(block["removed"])
        starts, ends = (
            removed.values.field(name).to_numpy().tolist() for name in ("start", "end")
        )
        texts, bounds = block["text"].to_pylist(), removed.offsets.to_numpy()
        for row in np.flatnonzero(np.diff(bounds)):
            span_slice = slice(bounds[row], bounds[row + 1])
            texts[row] = "".join(
                texts[row][start:stop]
                for start, stop in zip(
                    [0, *ends[span_slice]], [*starts[span_slice], None]
                )
            )
        columns = dict(zip(block.schema.names, block.columns))
        yield pa.record_batch(
            columns | {"text": pa.array(texts, pa.string()), "removed": removed}
        )


def _merge_overlaps(span_lists: pa.ListArray) -> pa.ListArray:
    spans = span_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().to_numpy()
    )
    # Pack the row index into the high bits so a single running maximum works across all documents.
    starts, ends = (
        row_indices << 32 | spans.field(name).to_numpy() for name in ("start", "end")
    )
    running_max_end = np.maximum.accumulate(np.append(0, ends))
    group_starts = np.flatnonzero(starts >= running_max_end[:-1])
    fields = {
        field.name: spans.field(field.name).take(group_starts) for field in spans.type
    }
    group_ends = offsets(np.diff(group_starts, append=len(spans)))[1:]
    fields["end"] = pa.array(
        running_max_end[group_ends] & 0xFFFFFFFF, fields["end"].type
    )
    merged = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(
        merged, np.bincount(row_indices[group_starts], minlength=len(span_lists))
    )
