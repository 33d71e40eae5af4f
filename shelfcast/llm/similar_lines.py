"""Near-duplicate line removal using a partition-based edit-distance join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Each line
is therefore indexed by its length and segments, and probes the index with the few substrings that could be a
segment of a line of equal or slightly shorter length. Lines that share a key are verified by banded edit distance.

Most keys have no match. They are pruned using hashes alone, before any text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.edit_distance import banded_distance
from shelfcast.llm.support.arrays import (
    list_array,
    offsets,
    concat_ranges,
    run_starts,
    hash_rows,
    sort_order,
)
from shelfcast.llm.support.components import connected_components
from shelfcast.llm.support.corpus import deduplicate_by_id, count_partitions, texts
from shelfcast.llm.support.groups import SaltedGroups, filter_duplicate_groups
from shelfcast.llm.support.messages import (
    MESSAGE_SCHEMA,
    Columns,
    Shards,
    deduplicate_entries,
    sort_by_address,
    build_message_batch,
)
from shelfcast.llm.support.spans import remove_spans, collect_duplicate_spans
from shelfcast.llm.support.text import (
    code_points,
    compute_digests,
    substring_hashes,
    iter_text_blocks,
)
from shelfcast.operators.partitioning import hint_merge_join
from shelfcast.storage.workspace import scratch_folder, stored

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_LINE_SCHEMA = (
    "doc_id bigint, start int, end int, digest_high bigint, digest_low bigint"
)
_POSITION_TYPE = "struct<doc_id: bigint, start: int>"
_CANDIDATE_SCHEMA = f"first {_POSITION_TYPE}, entries array<struct<key: bigint, is_segment: boolean>>, line string"
_TILE_ENTRY_TYPE = "struct<tile: bigint, stored: boolean, probes: boolean>"
# An index entry is a key and a tag. The tag packs 60 bits of the line's digest followed by these three flags.
_IS_SEGMENT, _IS_CROWDED, _IS_SPREAD = 1, 2, 4
# A key is hot if more than this many lines in a block share it. Hot keys skip pruning, so their excess entries
# are sharded by line instead of by key.
_HOT_KEY_THRESHOLD = 4
_HISTOGRAM_BINS = 32
_PAIRS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class LineSettings:
    """Match thresholds and task sizes for line deduplication.

    Two lines are linked if they are within ``max_edits`` character edits and their similarity, relative to the
    longer line, is at least ``min_similarity``. ``entries_per_shard`` and ``lines_per_tile`` bound the work per
    task and do not affect the result.
    """

    max_edits: int = 3
    min_similarity: float = 0.8
    entries_per_shard: int = 1_000_000
    lines_per_tile: int = 1_000

    def __post_init__(self) -> None:
        if self.max_edits < 0 or not 0 <= self.min_similarity <= 1:
            raise ValueError(
                "max_edits must not be negative, and min_similarity must be between 0 and 1"
            )

    @property
    def probes(self) -> list[tuple[int, int, int]]:
        """Return the (length difference, segment index, position shift) combinations to probe.

        At least one unchanged segment has no more edits on each side than there are segments on that side.
        """
        max_edits = self.max_edits
        return [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(
                max(-segment, length_diff - max_edits + segment),
                min(segment, length_diff + max_edits - segment) + 1,
            )
        ]


class _TileEntry(NamedTuple):
    """A line in one tile of a key, on the build side (``stored``), the probe side (``probes``), or both."""

    key: int
    tile: int
    doc_id: int
    start: int
    line: str
    stored: bool
    probes: bool


def remove_similar_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Keep only the first line, by ``doc_id`` and position, in each cluster of exact or near duplicates.

    Returns one row per document: ``doc_id``, the cleaned ``text``, ``n_lines``, ``n_links`` (from its lines to other,
    distinct lines), ``n_removed``, ``removed_chars`` and ``removed``. ``removed`` lists the spans removed from the
    original text, each with the ``kept_doc_id`` and ``kept_start`` that identify its cluster.
    """
    docs = deduplicate_by_id(texts(docs))
    with scratch_folder(docs.sparkSession, "similar-lines") as scratch:
        lines, _ = _cluster_lines(docs, settings, scratch)
        counts = count("*").alias("n_lines"), F.sum("n_links").alias("n_links")
        duplicate_spans = stored(
            lines.groupBy("doc_id").agg(*counts, collect_duplicate_spans())
        )
    cleaned = remove_spans(docs, duplicate_spans).fillna({"n_lines": 0, "n_links": 0})
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_links", "n_removed", "removed_chars", "removed"
    )


def similar_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return every line with its cluster, and every link between two distinct lines.

    Lines are split on line feeds and stripped of surrounding whitespace before comparison; blank lines are ignored.
    Each line has ``doc_id``, ``start``, ``end``, ``n_links``, and the positions of its ``first`` exact occurrence and
    its cluster's ``kept`` line. Each link has the first positions ``a < b`` of its lines and their edit ``distance``.
    Rows with duplicate ids are resolved by keeping the greatest text.
    """
    return _cluster_lines(deduplicate_by_id(texts(docs)), settings, None)


def _cluster_lines(
    docs: DataFrame, settings: LineSettings, folder: str | None
) -> tuple[DataFrame, DataFrame]:
    line_digests = stored(docs.mapInArrow(_digest_lines, _LINE_SCHEMA), folder)
    digest_groups = SaltedGroups(line_digests, _DIGEST_COLUMNS, "doc_id")
    totals = stored(digest_groups.totals(first=struct("doc_id", "start")), folder)
    shared_keys = stored(
        _find_shared_keys(docs, line_digests.count(), settings), folder
    )
    candidates = stored(
        _candidates(
            docs, totals.filter(digest_groups.is_part_of("first.doc_id")), shared_keys
        ),
        folder,
    )
    links = stored(
        _verify(_assign_buckets(candidates, settings, folder), settings), folder
    )
    endpoints = links.select(
        explode(array("a", "b")).alias("first"), lit(1).alias("link")
    )
    clusters = (
        endpoints.unionByName(
            connected_components(links, folder).toDF("first", "kept"),
            allowMissingColumns=True,
        )
        .groupBy("first")
        .agg(count("link").alias("n_links"), F.min("kept").alias("kept"))
    )
    duplicates = totals.join(hint_merge_join(clusters), "first", "left").filter(
        "group_size > 1 OR n_links > 0"
    )
    lines = digest_groups.rows_with(duplicates, "left").withColumn(
        "first", coalesce("first", struct("doc_id", "start"))
    )
    cluster_exprs = (
        "coalesce(n_links, 0) AS n_links",
        "first",
        "coalesce(kept, first) AS kept",
    )
    return lines.selectExpr("doc_id", "start", "end", *cluster_exprs), links


def _find_shared_keys(
    docs: DataFrame, n_lines: int, settings: LineSettings
) -> DataFrame:
    """Return the join keys on which a ``line``, identified by its digest prefix, may match another line."""
    n_shards = count_partitions(
        n_lines * len(settings.probes), settings.entries_per_shard
    )
    shards = Shards(n_shards, partial(_shard_of, n_shards))
    messages = docs.select("text").mapInArrow(
        partial(_build_index_entries, settings, shards), MESSAGE_SCHEMA
    )
    return shards.apply(
        messages,
        deduplicate_entries,
        _filter_candidate_entries,
        "key bigint, line bigint, is_segment boolean",
    )


def _candidates(
    docs: DataFrame, distinct_lines: DataFrame, shared_keys: DataFrame
) -> DataFrame:
    """Return the ``first`` position, shared index ``entries`` and text of each distinct line with a shared key."""
    by_line = shared_keys.groupBy("line").agg(
        collect_set(struct("key", "is_segment")).alias("entries")
    )
    candidates = distinct_lines.join(
        hint_merge_join(by_line), shiftrightunsigned("digest_high", 4) == col("line")
    )
    by_doc = candidates.groupBy("first.doc_id").agg(
        collect_list(struct("first", "entries")).alias("lines")
    )
    return docs.join(hint_merge_join(by_doc), "doc_id").mapInArrow(
        _fetch_lines, _CANDIDATE_SCHEMA
    )


def _assign_buckets(
    candidates: DataFrame, settings: LineSettings, folder: str | None
) -> DataFrame:
    """Return one row per line and shared ``key``, with the key's ``group_size``.

    Templated lines share a segment even if the rest differs, so oversized groups are split on a secondary key: the
    hash of the line's subsequence in each character class. There is one more class than the edits can affect, so
    linked lines have an identical subsequence in at least one class.
    """

    def hash_subsequences(lines: pa.Array) -> pa.Array:
        line_codes = map(code_points, lines.to_pylist())
        subsequences = (
            codes[codes % n_classes == class_id].tobytes()
            for codes in line_codes
            for class_id in range(n_classes)
        )
        return list_array(
            compute_digests(subsequences)["digest_high"], [n_classes] * len(lines)
        )

    n_classes = 2 * settings.max_edits + 1
    groups = SaltedGroups(
        candidates.select("first", "line", inline("entries")), ["key"], "first"
    )
    sizes = stored(groups.totals(), folder)
    is_large = col("group_size") > n_classes * settings.lines_per_tile
    small_groups = groups.rows_with(sizes.filter(~is_large))
    if sizes.filter(is_large).isEmpty():
        return small_groups
    large_groups = groups.rows_with(sizes.filter(is_large)).withColumn(
        "parts", arrow_udf(hash_subsequences, "array<bigint>")("line")
    )
    keys = transform(
        "parts", lambda digest, class_id: xxhash64("key", class_id, digest)
    )
    rekeyed = stored(large_groups, folder).select(
        explode(keys).alias("key"), "first", "line", "is_segment"
    )
    return small_groups.unionByName(
        filter_duplicate_groups(rekeyed, ["key"], "first", folder)
    )


def _verify(buckets: DataFrame, settings: LineSettings) -> DataFrame:
    """Compare the lines that share each key and return the links ``(a, b, distance)``.

    The lines of a hot key are hash-partitioned into slices, with one tile per (segment slice, probe slice) pair.
    This covers every pair while bounding task size, and tasks emit only verified links.
    """
    n_slices = ceil(col("group_size") / settings.lines_per_tile)
    line_slice = pmod(xxhash64("first"), n_slices)

    def build_tile_entries(other_slice: Column) -> Column:
        as_probe = struct(
            other_slice * n_slices + line_slice,
            col("is_segment") & (other_slice == line_slice),
            lit(True),
        )
        as_segment = struct(
            line_slice * n_slices + other_slice,
            col("is_segment") & (other_slice != line_slice),
            lit(False),
        )
        return array(as_probe.cast(_TILE_ENTRY_TYPE), as_segment.cast(_TILE_ENTRY_TYPE))

    all_entries = flatten(transform(sequence(lit(0), n_slices - 1), build_tile_entries))
    active_entries = F.filter(
        all_entries, lambda entry: entry["stored"] | entry["probes"]
    )
    exploded = buckets.select("key", "first.*", "line", inline(active_entries))
    tiles = exploded.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return tiles.mapInArrow(
        partial(_compare_tiles, settings),
        f"a {_POSITION_TYPE}, b {_POSITION_TYPE}, distance int",
    ).distinct()


def _split_lines(
    block: pa.RecordBatch,
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the stripped, non-blank lines with their row indices and spans. Spans include the line feed."""
    raw_lines = [text.split("\n") for text in block["text"].to_pylist()]
    line_counts = np.array([len(doc_lines) for doc_lines in raw_lines])
    raw_lines = [line for doc_lines in raw_lines for line in doc_lines]
    rows = np.repeat(np.arange(len(block)), line_counts)
    bounds = offsets([len(line) + 1 for line in raw_lines])
    text_bounds = bounds[offsets(line_counts)]
    start = bounds[:-1] - text_bounds[rows]
    end = np.minimum(bounds[1:], text_bounds[rows + 1] - 1) - text_bounds[rows]
    lines = list(map(str.strip, raw_lines))
    non_blank = np.fromiter(map(bool, lines), bool)
    return (
        list(filter(None, lines)),
        rows[non_blank],
        start[non_blank].astype(np.int32),
        end[non_blank].astype(np.int32),
    )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        lines, rows, start, end = _split_lines(block)
        positions = {"doc_id": block["doc_id"].take(rows), "start": start, "end": end}
        yield pa.record_batch(positions | compute_digests(map(str.encode, lines)))


def _keys(lines: list[str], settings: LineSettings) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and tags for all probes of ``lines``. A line's probes include its own segments."""
    length_diff, segment, shift = np.array(settings.probes).T
    lengths = np.array([len(line) for line in lines], np.int64)
    target_length = lengths[:, None] - length_diff
    line_start = offsets(lengths)[:-1, None]
    start, end = (
        target_length * boundary // (settings.max_edits + 1) + shift
        for boundary in (segment, segment + 1)
    )
    in_bounds = (target_length > 0) & (start >= 0) & (end <= lengths[:, None])
    hashes = substring_hashes(
        code_points("".join(lines)),
        (line_start + start)[in_bounds],
        (line_start + end)[in_bounds],
    )
    line_bits = (
        compute_digests(map(str.encode, lines))["digest_high"].view(np.uint64) >> 4 << 3
    ).view(np.int64)
    tags = line_bits[:, None] | _IS_SEGMENT * ((length_diff == 0) & (shift == 0))
    return (
        hash_rows(
            hashes, (target_length * (settings.max_edits + 1) + segment)[in_bounds]
        ),
        tags[in_bounds],
    )


def _build_index_entries(
    settings: LineSettings, shards: Shards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 1 << 22):
        lines = list(dict.fromkeys(_split_lines(block)[0]))
        chunks = [
            _keys(lines[start : start + 512], settings)
            for start in range(0, len(lines) + 1, 512)
        ]
        keys, tags = map(np.concatenate, zip(*chunks))
        # Sorting on the high bits is enough to group equal keys, and is much faster.
        order = sort_order(keys >> 24)
        keys, tags = keys.take(order), tags.take(order)
        sizes = np.diff(np.flatnonzero(run_starts(keys)), append=len(keys))
        tags |= _IS_CROWDED * np.repeat(
            sizes > _HOT_KEY_THRESHOLD, sizes
        ) | _IS_SPREAD * (concat_ranges(0, sizes) >= _HOT_KEY_THRESHOLD)
        yield build_message_batch(
            0, *sort_by_address(shards.addresses([keys, tags]), [keys, tags])
        )


def _shard_of(n_shards: int, entries: Columns) -> np.ndarray:
    keys, tags = entries
    return (np.where(tags & _IS_SPREAD, tags, keys) >> 32) * n_shards >> 31


def _filter_candidate_entries(shard: int, entries: Columns) -> pa.Table:
    """Keep the entries of hot keys and of segment keys shared by multiple lines."""
    keys, tags = entries or np.zeros((2, 0), np.int64)
    order = np.argsort(keys)
    keys, tags = keys[order], tags[order]
    is_first = run_starts(keys)
    group = np.cumsum(is_first) - 1

    def any_per_key(mask: np.ndarray) -> np.ndarray:
        return np.bincount(group[mask], minlength=len(group)) > 0

    is_segment = tags & _IS_SEGMENT > 0
    is_shared = any_per_key(tags & _IS_CROWDED > 0) | any_per_key(
        is_segment
    ) & any_per_key(run_starts(tags >> 3) & ~is_first)
    candidates = pa.table(
        {"key": keys, "line": tags >> 3, "is_segment": is_segment}
    ).filter(is_shared[group])
    return candidates.group_by(candidates.column_names, use_threads=False).aggregate([])


def _fetch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_pattern = re.compile(r"[^\n]*")
    for block in iter_text_blocks(batches):
        doc_texts, candidates = block["text"].to_pylist(), block["lines"].flatten()
        rows = np.repeat(
            np.arange(len(block)), block["lines"].value_lengths().to_numpy()
        )
        positions = zip(
            rows.tolist(), candidates.field("first").field("start").to_pylist()
        )
        lines = [
            line_pattern.match(doc_texts[row], start)[0].strip()
            for row, start in positions
        ]
        yield pa.record_batch(
            {
                "first": candidates.field("first"),
                "entries": candidates.field("entries"),
                "line": lines,
            }
        )


def _compare_tiles(
    settings: LineSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_entries(batch: pa.RecordBatch) -> Iterator[_TileEntry]:
        return map(
            _TileEntry,
            *[
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in _TileEntry._fields
            ],
        )

    position_type = pa.struct({"doc_id": pa.int64(), "start": pa.int32()})
    tiles = groupby(
        chain.from_iterable(map(iter_entries, batches)),
        lambda entry: (entry.key, entry.tile),
    )
    links = (
        link for _, tile in tiles for link in _find_tile_links(settings, sorted(tile))
    )
    while chunk := set(islice(links, _PAIRS_PER_STEP)):
        yield pa.record_batch(
            list(zip(*chunk)),
            schema=pa.schema(
                {"a": position_type, "b": position_type, "distance": pa.int32()}
            ),
        )


def _find_tile_links(
    settings: LineSettings, tile: list[_TileEntry]
) -> Iterator[tuple[tuple, tuple, int]]:
    """Compare a tile's probe lines with its build-side lines. Entries must be sorted by line position.

    An edit removes at most one character and adds at most one, so comparing character histograms prunes most
    pairs before their edit distance is computed.
    """
    line_codes = [code_points(entry.line) for entry in tile]
    positions = [(entry.doc_id, entry.start) for entry in tile]
    histograms = np.array(
        [
            np.bincount(codes % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS)
            for codes in line_codes
        ],
        np.int32,
    )
    lengths = histograms.sum(axis=1)
    build_idx = np.flatnonzero([entry.stored for entry in tile])
    probe_idx = np.flatnonzero([entry.probes for entry in tile])
    for probes in np.array_split(
        probe_idx, 1 + len(probe_idx) * len(build_idx) // _PAIRS_PER_STEP
    ):
        length_diff = lengths[probes, None] - lengths[build_idx]
        # Lines of equal length match in both directions, so checking one is enough.
        is_candidate = (length_diff > 0) | (probes[:, None] > build_idx)
        is_candidate &= (
            np.abs(histograms[probes, None] - histograms[build_idx]).sum(axis=2)
            + length_diff
            <= 2 * settings.max_edits
        )
        rows, columns = is_candidate.nonzero()
        for probe, target in zip(probes[rows].tolist(), build_idx[columns].tolist()):
            limit = min(
                settings.max_edits,
                int((1 - settings.min_similarity) * len(line_codes[probe]) + 1e-9),
            )
            distance = banded_distance(line_codes[probe], line_codes[target], limit)
            if distance <= limit:
                yield *sorted((positions[probe], positions[target])), distance
