"""Benchmark contamination detection using approximate string matching.

If an item with at most k edits is split into k + 1 segments, at least one segment is unchanged. A single pass
over the corpus finds exact segment matches, and only the words around each match are compared with the item.
Document texts are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.edit_distance import find_best_match
from shelfcast.llm.support.broadcasting import broadcast_object
from shelfcast.llm.support.corpus import count_partitions, texts
from shelfcast.llm.support.text import (
    SPACE,
    NormalizedTexts,
    normalize_texts,
    iter_text_blocks,
)
from shelfcast.operators.partitioning import broadcast_if_small
from shelfcast.storage.workspace import stored

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "start", "end")

# Alternating start and end code points of scripts written without spaces between words.
_UNSPACED_SCRIPT_BOUNDS = (
    *(0x0E00, 0x0F00, 0x1000, 0x10A0, 0x1780, 0x1800),  # Thai and Lao, Burmese, Khmer
    *(
        0x3005,
        0x3130,
        0x31F0,
        0x3200,
        0x3400,
        0xA000,
        0xF900,
        0xFB00,
        0xFF66,
        0xFFA0,
        0x20000,
        0x40000,
    ),  # Han and kana
)
# Approximate number of characters in these scripts that is equivalent to one word.
_UNSPACED_CHARS_PER_WORD = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    min_words: int = 5,
    chars_per_pass: int = 4_000_000,
    inline_bytes: int = 12,
) -> DataFrame:
    """Return ``(doc_id, item_id, distance, start, end)`` for each ``benchmark`` item found in a document.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces.
    An item matches a span of consecutive words if their word-level edit distance is at most
    ``floor(error_rate * item word count)``. The best span is returned, with ties going to the earliest. Every
    item with an id and at least one word is searched for. Duplicate document rows produce duplicate matches,
    while benchmark items are deduplicated.

    Items with fewer than ``min_words`` words, or three times as many unspaced characters, must match exactly.
    If their words also total fewer than ``inline_bytes`` UTF-8 bytes, like "the", they could occur in any
    sentence by chance, so a match counts only if there are no other words on its line.

    Items are broadcast in batches of about ``chars_per_pass`` characters. A larger benchmark requires multiple
    passes over the corpus.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words at least 1"
        )
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna().distinct()
    n_passes = count_partitions(
        items.agg(F.sum(length("text"))).first()[0], chars_per_pass
    )
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    match_dfs = []
    for pass_index in range(n_passes):
        pass_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_passes) == pass_index
        ).collect()
        index = broadcast_object(
            docs.sparkSession,
            _BenchmarkIndex(pass_items, error_rate, min_words, inline_bytes),
        )
        match_dfs.append(stored(texts(docs).mapInArrow(partial(_scan, index), schema)))
        index.destroy()
    return reduce(DataFrame.union, match_dfs)


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate ``find_contamination`` output per ``doc_id``: ``contaminated``, ``n_items`` and ``leaks`` in text order."""
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end", "item_id", "distance"))).alias(
            "leaks"
        )
    )
    report = (
        texts(docs).select("doc_id").distinct().join(matches_by_doc, "doc_id", "left")
    )
    doc_matches = coalesce("leaks", array())
    return report.select(
        "doc_id",
        (size(doc_matches) > 0).alias("contaminated"),
        size(array_distinct(doc_matches["item_id"])).cast("bigint").alias("n_items"),
        doc_matches.alias("leaks"),
    )


def remove_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``matches``. The anti join broadcasts ``matches`` if it is small."""
    return docs.filter(col("doc_id").isNotNull()).join(
        broadcast_if_small(matches.select("doc_id")), "doc_id", "left_anti"
    )


class _BenchmarkIndex:
    """Tokenized benchmark items, their edit distance limits, and an Aho-Corasick automaton over their segments."""

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        error_rate: float,
        min_words: int,
        inline_bytes: int,
    ) -> None:
        self.items: list[tuple[int, list[str], int, bool]] = []
        self.pieces = ahocorasick.Automaton()
        normalized = normalize_texts([text for _, text in items])
        segment_index = defaultdict(list)
        for (item_id, _), unsegmented_words, words in zip(
            items,
            _iter_word_lists(normalized),
            _iter_word_lists(_segment_unspaced_scripts(normalized)),
        ):
            if words:
                is_short = (
                    len(unsegmented_words) < min_words
                    and len(words) < _UNSPACED_CHARS_PER_WORD * min_words
                )
                max_edits = 0 if is_short else int(error_rate * len(words))
                split_points = [
                    i * len(words) // (max_edits + 1) for i in range(max_edits + 2)
                ]
                for start, end in zip(split_points, split_points[1:]):
                    segment_index[f" {' '.join(words[start:end])} "].append(
                        (len(self.items), end)
                    )
                self.items.append(
                    (
                        item_id,
                        words,
                        max_edits,
                        is_short and len("".join(words).encode()) < inline_bytes,
                    )
                )
        for segment, occurrences in segment_index.items():
            self.pieces.add_word(segment, occurrences)
        self.pieces.make_automaton()

    def leaks(
        self, raw_texts: Sequence[str]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(row index, item_id, distance, start, end)`` for each benchmark item found in a text."""
        normalized = _segment_unspaced_scripts(normalize_texts(raw_texts))
        text = normalized.as_string()
        starts, ends = normalized.word_spans()
        word_offsets = np.searchsorted(starts, normalized.bounds).tolist()

        def is_line_boundary(row: int, word_index: int) -> bool:
            if word_index in word_offsets[row : row + 2]:
                return True
            return (
                "\n"
                in raw_texts[row][
                    slice(
                        *normalized.original(
                            np.array([ends[word_index - 1], starts[word_index]])
                        )
                    )
                ]
            )

        alignments = defaultdict(set)
        for position, occurrences in self.pieces.iter(text) if self.items else ():
            row, end_word_index = int(normalized.text_of(position)), int(
                starts.searchsorted(position)
            )
            for item_index, segment_end in occurrences:
                alignments[row, item_index].add(end_word_index - segment_end)
        for (row, item_index), item_starts in alignments.items():
            item_id, words, max_edits, needs_own_line = self.items[item_index]
            if needs_own_line:
                exact_spans = ([start, start + len(words)] for start in item_starts)
                candidate_ranges = [
                    span
                    for span in exact_spans
                    if all(is_line_boundary(row, word_index) for word_index in span)
                ]
            else:
                candidate_ranges = _merge_candidate_ranges(
                    sorted(item_starts), len(words), max_edits
                )
            matches = []
            for range_start, range_end in candidate_ranges:
                range_start = max(range_start, word_offsets[row])
                range_end = min(range_end, word_offsets[row + 1])
                distance, start, end = find_best_match(
                    words, text[starts[range_start] : ends[range_end - 1]].split()
                )
                matches.append((distance, range_start + start, range_start + end))
            distance, start, end = min(matches, default=(max_edits + 1, 0, 0))
            if distance <= max_edits:
                yield row, item_id, distance, *normalized.original(
                    np.array([starts[start], ends[end - 1]])
                )


def _segment_unspaced_scripts(normalized: NormalizedTexts) -> NormalizedTexts:
    """Split unspaced scripts into one word per character, so that matches inside a clause are also found."""
    if normalized.codes.max(initial=0) < _UNSPACED_SCRIPT_BOUNDS[0]:
        return normalized
    is_unspaced = (
        np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, normalized.codes, "right") % 2 == 1
    )
    in_word = normalized.codes != SPACE
    splits = (
        np.flatnonzero(
            (is_unspaced[:-1] | is_unspaced[1:]) & in_word[:-1] & in_word[1:]
        )
        + 1
    )
    bounds = normalized.bounds + splits.searchsorted(normalized.bounds)
    return NormalizedTexts(
        np.insert(normalized.codes, splits, SPACE),
        bounds,
        np.insert(normalized.origins, splits, normalized.origins[splits]),
    )


def _iter_word_lists(normalized: NormalizedTexts) -> Iterator[list[str]]:
    text = normalized.as_string()
    return (
        text[start:end].split()
        for start, end in zip(normalized.bounds, normalized.bounds[1:])
    )


def _merge_candidate_ranges(
    item_starts: list[int], n_words: int, max_edits: int
) -> list[list[int]]:
    """Build a word range at each sorted start position, pad it by ``max_edits`` on both sides, and merge overlaps."""
    ranges: list[list[int]] = []
    for start in item_starts:
        if not ranges or start - max_edits > ranges[-1][1]:
            ranges.append([start - max_edits, 0])
        ranges[-1][1] = start + n_words + max_edits
    return ranges


def _scan(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        matches = list(index.value.leaks(block["text"].to_pylist()))
        if matches:
            row_indices, *match_columns = np.array(matches, np.int64).T.copy()
            yield pa.record_batch(
                [block["doc_id"].take(row_indices), *match_columns],
                names=_MATCH_COLUMNS,
            )
