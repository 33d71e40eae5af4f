"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Each text unit is normalised and hashed. Units are grouped by digest across the corpus; the first occurrence
is kept and the rest are removed from their documents. Document text is shuffled only to join it with the
per-document results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_list, lit, size, struct

from shelfcast.llm.support.arrays import offsets, concat_ranges, run_starts, hash_rows
from shelfcast.llm.support.corpus import deduplicate_by_id, texts
from shelfcast.llm.support.groups import filter_duplicate_groups
from shelfcast.llm.support.spans import (
    remove_spans,
    is_duplicate_span,
    collect_duplicate_spans,
)
from shelfcast.llm.support.text import (
    compute_digests,
    normalize_texts,
    substring_hashes,
    iter_text_blocks,
)
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.storage.workspace import scratch_folder, stored

# Unit delimiters. Each delimiter is part of the unit it terminates.
LINE_BREAK = r"\n"
PARAGRAPH_BREAK = r"\n(?:[^\S\n]*\n)+"

_UNIT_SCHEMA = "doc_id bigint, rank double, start int, end int, digest_high bigint, digest_low bigint"


def remove_repeated_text(
    docs: DataFrame,
    unit_break: str = LINE_BREAK,
    min_words: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate lines (or paragraphs) and long passages, keeping the first occurrence of each.

    Units are compared by their words, which are case-insensitive runs of letters and digits. Every unit with at
    least one word is considered, however short or rare; raise ``min_words`` to skip shorter ones. Units with no
    words, such as blank lines, are preserved as formatting. To catch passages pasted into the middle of a line,
    every window of ``passage_words`` words is also a unit, unless all its words are in removed lines. The first
    occurrence is determined by ascending numeric ``rank`` (nulls last), then ``doc_id`` and position. Duplicates
    within a single document are removed too.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_removed``, ``removed_chars`` and
    ``removed``, the spans removed from the original text, each with the ``kept_doc_id`` and ``kept_start`` of the
    first occurrence. Input rows are deduplicated by id, keeping the greatest text in sort order.
    """
    if min_words < 1 or (passage_words is not None and passage_words < 2):
        raise ValueError("min_words must be at least 1 and passage_words at least 2")
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    ranked = deduplicate_by_id(texts(docs, rank.alias("rank")))
    with scratch_folder(docs.sparkSession, "repeated-text") as scratch:
        spans = _find_duplicate_units(
            ranked.mapInArrow(
                partial(_extract_line_units, unit_break, min_words), _UNIT_SCHEMA
            ),
            scratch,
        )
        if passage_words:
            spans = spans.union(
                _find_duplicate_units(
                    _find_candidate_passages(ranked, spans, passage_words, scratch),
                    scratch,
                )
            )
        spans_by_doc = stored(spans.groupBy("doc_id").agg(collect_duplicate_spans()))
    return remove_spans(ranked.drop("rank"), spans_by_doc).select(
        "doc_id", "text", "n_removed", "removed_chars", "removed"
    )


def _find_duplicate_units(units: DataFrame, folder: str) -> DataFrame:
    with scratch_folder(units.sparkSession, "units") as scratch:
        group_keys = ["digest_high", "digest_low"]
        sort_key = struct("rank", "doc_id", "start")
        duplicates = filter_duplicate_groups(
            stored(units, scratch), group_keys, "doc_id", scratch, kept=sort_key
        )
        return stored(
            duplicates.filter(is_duplicate_span()).select(
                "doc_id", "start", "end", "kept"
            ),
            folder,
        )


def _find_candidate_passages(
    docs: DataFrame, removed_lines: DataFrame, n_words: int, folder: str
) -> DataFrame:
    """Return only the passages that may have a duplicate, to avoid grouping one digest per word of the corpus.

    A passage's anchor is its word n-gram with the minimum hash, as in winnowing (Schleimer et al., 2003).
    Identical passages have identical anchors, and adjacent passages usually share an anchor.
    """
    with scratch_folder(docs.sparkSession, "anchors") as scratch:
        anchors = docs.drop("rank").mapInArrow(
            partial(_extract_anchors, n_words), "anchor bigint, doc_id bigint, word int"
        )
        duplicates = filter_duplicate_groups(
            stored(anchors, scratch), ["anchor"], "doc_id", scratch
        )
        positions = duplicates.select("doc_id", "word").unionByName(
            removed_lines.drop("kept"), allowMissingColumns=True
        )
        positions = positions.groupBy("doc_id").agg(
            *[collect_list(name).alias(name) for name in ("word", "start", "end")]
        )
        positions = stored(positions.filter(size("word") > 0), folder)
    return docs.join(hint_merge_join(positions), "doc_id").mapInArrow(
        partial(_extract_passages, n_words), _UNIT_SCHEMA
    )


class _BlockWords:
    """The normalised words of a block of documents, indexed consecutively across the block."""

    def __init__(self, block: pa.RecordBatch) -> None:
        self.block = block
        self.texts = block["text"].to_pylist()
        self.folded = normalize_texts(self.texts)
        self.starts, self.ends = self.folded.word_spans()
        self.bounds = self.starts.searchsorted(self.folded.bounds)

    def before(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the block's words that start before each position in the corresponding row's original text."""
        original_offsets = self.folded.origins
        return original_offsets[self.starts].searchsorted(
            original_offsets[self.folded.bounds[rows]] + 1 + positions
        )

    def anchors(self, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's first word index, along with its anchor's first word index and hash."""
        ngram_size = max(2 * n_words // 5, 1)
        ends = self.ends[ngram_size - 1 :]
        hashes = hash_rows(
            substring_hashes(self.folded.codes, self.starts[: len(ends)], ends)
        )
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes))
        width = 1
        n_ngrams = n_words - ngram_size + 1
        while width < n_ngrams:
            step = min(width, n_ngrams - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        passage_starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - n_words + 1, 0)
        )
        anchors = rolling_min[passage_starts] & 0xFFFFFFFF
        return passage_starts, anchors, hashes[anchors]

    def units(
        self, first: np.ndarray, stop: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        """Build unit records from word ranges ``[first, stop)`` and their original text spans ``[start, end)``."""
        codes = memoryview(self.folded.codes)
        contents = (
            codes[a:b]
            for a, b in zip(self.starts[first].tolist(), self.ends[stop - 1].tolist())
        )
        rows = self.folded.text_of(self.starts[first])
        doc_cols = {name: self.block[name].take(rows) for name in ("doc_id", "rank")}
        return pa.record_batch(
            doc_cols
            | {"start": start.astype("i4"), "end": end.astype("i4")}
            | compute_digests(contents)
        )


def _extract_line_units(
    unit_break: str, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    delimiter = re.compile(unit_break)
    for block in iter_text_blocks(batches):
        words, spans = _BlockWords(block), []
        for row, text in enumerate(words.texts):
            boundaries = [
                0,
                *(match.end() for match in delimiter.finditer(text)),
                len(text),
            ]
            spans += [
                (row, start, end) for start, end in zip(boundaries, boundaries[1:])
            ]
        rows, start, end = np.array(spans).T
        first = words.before(rows, start)
        stop = words.before(rows, end)
        has_min_words = stop - first >= min_words
        yield words.units(
            first[has_min_words],
            stop[has_min_words],
            start[has_min_words],
            end[has_min_words],
        )


def _extract_anchors(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = _BlockWords(block)
        _, anchors, hashes = words.anchors(n_words)
        is_new = run_starts(anchors)
        rows = words.folded.text_of(words.starts[anchors[is_new]])
        word_offsets = (anchors[is_new] - words.bounds[rows]).astype(np.int32)
        yield pa.record_batch(
            {
                "anchor": hashes[is_new],
                "doc_id": block["doc_id"].take(rows),
                "word": word_offsets,
            }
        )


def _extract_passages(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
            lists.flatten().to_numpy(),
        )

    for block in iter_text_blocks(batches):
        words = _BlockWords(block)
        rows, word_offsets = explode_lists(block["word"])
        is_duplicate = np.zeros(len(words.starts), bool)
        is_duplicate[words.bounds[rows] + word_offsets] = True
        start_counts, end_counts = (
            np.bincount(
                words.before(*explode_lists(block[name])),
                minlength=len(words.starts) + 1,
            )
            for name in ("start", "end")
        )
        n_removed = offsets(np.cumsum(start_counts - end_counts))
        first, anchors, _ = words.anchors(n_words)
        first = first[
            is_duplicate[anchors]
            & (n_removed[first + n_words] - n_removed[first] < n_words)
        ]
        start = words.folded.original(words.starts[first])
        end = words.folded.original(words.ends[first + n_words - 1])
        yield words.units(first, first + n_words, start, end)
