"""Near-duplicate document detection using SimHash and vantage-point trees (VP-trees).

A top-level tree, built from a sample, partitions the distinct fingerprints into shards. A fingerprint near a
boundary is also replicated to neighboring shards as a query-only row (``is_visitor``). Each shard indexes its
own points in a local tree and queries it with those points and the replicas, so every close pair is found
exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from shelfcast.llm.support.arrays import (
    list_array,
    offsets,
    concat_ranges,
    iter_runs,
    sort_order,
)
from shelfcast.llm.support.components import connected_components
from shelfcast.llm.support.corpus import deduplicate_by_id, count_partitions, texts
from shelfcast.llm.support.text import split_words, iter_text_blocks
from shelfcast.operators.partitioning import (
    broadcast_if_small,
    salted_left_join,
    hint_merge_join,
)
from shelfcast.storage.workspace import scratch_folder, stored

SEED = 42

# Sample size for the partitioning tree: fingerprints per shard, and a cap on the total.
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 1 << 21

# The mask widths are odd because Hamming distances over an odd number of random bits split evenly at the median.
_QUARTER_MASKS = np.array(
    [(1 << stop) - (1 << start) for start, stop in pairwise((0, 15, 32, 47, 64))],
    np.uint64,
)
_N_RADII = int(np.bitwise_count(_QUARTER_MASKS).max()) + 1
# Each node evaluates one candidate vantage point per entry. Entries are offsets from the level's default quarter.
_CANDIDATE_QUARTERS = np.array([0, 0, 0, 0, 1, 2, 3])

_ROUTED_SCHEMA = (
    "node bigint, fingerprint bigint, shard bigint, gaps int, is_visitor boolean"
)
_LEAF_SIZE = 16
_QUERIES_PER_STEP = 256
_PAIRS_PER_STEP = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Fingerprints are
    deduplicated before the search. Null texts and texts without words have fingerprint 0, so they form one
    group. Rows with duplicate ids are resolved by keeping the greatest text.
    """
    with scratch_folder(docs.sparkSession, "simhash") as scratch:
        fingerprints = stored(
            compute_fingerprints(deduplicate_by_id(texts(docs)), shingle_words), scratch
        )
        distinct = stored(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
            scratch,
        )
        components = connected_components(
            find_close_pairs(distinct, max_distance), scratch
        )
        labels = distinct.join(hint_merge_join(components), "node", "left").select(
            "fingerprint", coalesce("component", "node").alias("component_id")
        )
        labelled = salted_left_join(fingerprints, labels, "fingerprint", "doc_id")
        return stored(labelled.select("doc_id", "fingerprint", "component_id"))


def remove_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group. The anti join broadcasts the duplicate ids if they are few."""
    duplicate_ids = stored(groups.filter("doc_id != component_id").select("doc_id"))
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit ``fingerprint``, the bitwise majority of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts, and a text
    with fewer than ``shingle_words`` words is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return texts(docs).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_close_pairs(
    points: DataFrame, max_distance: int, points_per_shard: int = 500_000
) -> DataFrame:
    """Return ``(a, b, distance)``, with ``a < b``, for pairs in ``points(node, fingerprint)`` within ``max_distance``.

    The fingerprints must be distinct. ``points`` is scanned three times, so it should be materialized first.
    """
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    depth = (
        max(count_partitions(points.count(), points_per_shard), n_cores) - 1
    ).bit_length()
    sample = points.orderBy(xxhash64("fingerprint")).limit(
        min(SAMPLE_PER_SHARD << depth, MAX_SAMPLE)
    )
    shards = VantageTree(
        _unsigned_fingerprints(sample.select("fingerprint").toArrow()), depth
    )
    routed = points.select("node", "fingerprint").mapInArrow(
        partial(_route_to_shards, shards, max_distance), _ROUTED_SCHEMA
    )
    return (
        routed.repartitionById(1 << depth, col("shard").cast("int"))
        .sortWithinPartitions("shard", "is_visitor")
        .mapInArrow(
            partial(_search_shards, max_distance), "a bigint, b bigint, distance int"
        )
    )


class VantageTree:
    """A complete binary VP-tree whose nodes split points at the median Hamming distance from a vantage point.

    Each node measures distance on one quarter of the bits. The triangle-inequality bounds of different quarters
    are additive, so a search path can cross only a few split boundaries. Bounds on all 64 bits would allow a
    crossing at every level, and the number of leaves to search would grow exponentially with depth.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.levels: list[_Splits] = []
        node = np.zeros(len(points), np.int64)
        rng = np.random.default_rng(SEED)
        for level in range(depth):
            sizes = np.bincount(node, minlength=1 << level)
            sample_idx = offsets(sizes)[:-1] + rng.integers(
                np.maximum(sizes, 1), size=(len(_CANDIDATE_QUARTERS), len(sizes))
            )
            # The sentinel point keeps the indices of trailing empty nodes in bounds.
            candidates = np.append(points[sort_order(node)], np.uint64(0))[sample_idx]
            self.levels.append(_Splits.at_medians(candidates, points, node, level))
            node = 2 * node + (self.levels[-1].margin(points, node) > 0)

    def leaves(
        self, points: np.ndarray, reach: int, gaps: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, leaf and gaps for every leaf that may hold a neighbor within distance ``reach``.

        A gap packs four one-byte lower bounds, one per quarter, on the distance from the point to any point in a
        subtree. To continue a search from a leaf of another tree, pass the ``gaps`` to that leaf.
        """
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        gaps = np.zeros_like(node) if gaps is None else gaps.astype(np.int64)
        for splits in self.levels:
            margin = splits.margin(points[point_idx], node)
            shift = 8 * splits.quarter[node]
            sibling_gaps = gaps + (
                np.maximum(np.maximum(margin, 1 - margin) - (gaps >> shift & 255), 0)
                << shift
            )
            # An integer is congruent to the sum of its bytes modulo 255.
            crossing = np.flatnonzero(sibling_gaps % 255 <= reach)
            node = 2 * node + (margin > 0)
            point_idx = np.append(point_idx, point_idx[crossing])
            node = np.append(node, node[crossing] ^ 1)
            gaps = np.append(gaps, sibling_gaps[crossing])
        return point_idx, node, gaps

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        node = np.zeros(len(points), np.int64)
        for splits in self.levels:
            node = 2 * node + (splits.margin(points, node) > 0)
        return node


class _Splits(NamedTuple):
    """Split parameters for all nodes at one tree level."""

    vantage: np.ndarray
    quarter: np.ndarray
    radius: np.ndarray

    @classmethod
    def at_medians(
        cls, candidates: np.ndarray, points: np.ndarray, node: np.ndarray, level: int
    ) -> _Splits:
        """Choose each node's most balanced split. Each row of ``candidates`` holds one vantage point per node.

        The default quarter rotates by level. Another quarter is used only if it gives a much more balanced split.
        """
        quarters = (level + _CANDIDATE_QUARTERS) % len(_QUARTER_MASKS)
        nodes = np.arange(candidates.shape[1])
        imbalance = []
        for vantage, quarter in zip(candidates, quarters):
            bins = node * _N_RADII + np.bitwise_count(
                (points ^ vantage[node]) & _QUARTER_MASKS[quarter]
            )
            cum_counts = (
                np.bincount(bins, minlength=len(nodes) * _N_RADII)
                .reshape(-1, _N_RADII)
                .cumsum(axis=1)
            )
            sizes = cum_counts[:, -1:]
            imbalance.append(
                (
                    np.abs(2 * cum_counts - sizes)
                    + (quarter != quarters[0]) * sizes // 2
                ).astype(np.int32)
            )
        best, radius = np.divmod(np.hstack(imbalance).argmin(axis=1), _N_RADII)
        return cls(candidates[best, nodes], quarters[best], radius)

    def margin(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return each point's distance to its node's vantage point minus the radius; 0 or less is inside."""
        return (
            np.bitwise_count(
                (points ^ self.vantage[node]) & _QUARTER_MASKS[self.quarter[node]]
            )
            - self.radius[node]
        )


class _Shard:
    """A local VP-tree index over one shard's own points, sorted by leaf."""

    def __init__(self, table: pa.Table) -> None:
        points = _unsigned_fingerprints(table)
        depth = (len(points) // _LEAF_SIZE).bit_length()
        self.tree = VantageTree(points, depth)
        leaf_ids = self.tree.homes(points)
        order = np.argsort(leaf_ids)
        self.points = points[order]
        self.nodes = table["node"].to_numpy()[order]
        self.bounds = offsets(np.bincount(leaf_ids, minlength=1 << depth))

    def pairs(self, queries: pa.RecordBatch, reach: int) -> Iterator[pa.RecordBatch]:
        points = _unsigned_fingerprints(queries)
        nodes = queries["node"].to_numpy()
        is_replica = queries["is_visitor"].to_numpy(zero_copy_only=False)
        for query_idx, candidate_idx in self._candidates(
            points, queries["gaps"].to_numpy(), reach
        ):
            distance = np.bitwise_count(points[query_idx] ^ self.points[candidate_idx])
            matches = np.flatnonzero(distance <= reach)
            src = nodes[query_idx[matches]]
            dst = self.nodes[candidate_idx[matches]]
            links = {
                "a": np.minimum(src, dst),
                "b": np.maximum(src, dst),
                "distance": distance[matches].astype("i4"),
            }
            # Indexed points match in both directions, so keep one. Replicas are not indexed and match only once.
            yield pa.record_batch(links).filter(
                is_replica[query_idx[matches]] | (src < dst)
            )

    def _candidates(
        self, points: np.ndarray, gaps: np.ndarray, reach: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, candidate) indices for the leaves within distance ``reach``, in chunks of bounded size."""
        for chunk in np.array_split(
            np.arange(len(points)), count_partitions(len(points), _QUERIES_PER_STEP)
        ):
            point_idx, leaf, _ = self.tree.leaves(points[chunk], reach, gaps[chunk])
            sizes = self.bounds[leaf + 1] - self.bounds[leaf]
            for rows in iter_runs(np.cumsum(sizes) // _PAIRS_PER_STEP):
                yield np.repeat(chunk[point_idx[rows]], sizes[rows]), concat_ranges(
                    self.bounds[leaf[rows]], sizes[rows]
                )


def _unsigned_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    for block in iter_text_blocks(batches):
        hashes, n_shingles = _hash_shingles(block["text"], shingle_words)
        bin_offsets = np.repeat(np.arange(len(block)) * 256, n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(block) * 256).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _hash_shingles(
    block: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, n_words = split_words(pc.ascii_lower(block))
    joined = pc.binary_join(list_array(words.cast(pa.binary()), [len(words)]), b" ")[
        0
    ].as_py()
    word_starts = offsets(pc.binary_length(words).to_numpy() + 1)
    width = np.minimum(n_words, shingle_words)
    n_shingles = n_words - width + (n_words > 0)
    first_word = concat_ranges(offsets(n_words)[:-1], n_shingles)
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + np.repeat(width, n_shingles)] - 1).tolist(),
    )
    digest = xxhash.xxh64_intdigest
    return (
        np.array([digest(joined[start:end], SEED) for start, end in spans], "<u8"),
        n_shingles,
    )


def _route_to_shards(
    shards: VantageTree, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each point to its primary shard and replicate it to higher-numbered shards within ``reach``.

    Pairs with lower-numbered shards are covered by the replicas from those shards.
    """
    for batch in batches:
        point_idx, shard, gaps = shards.leaves(_unsigned_fingerprints(batch), reach)
        primary_shard = shards.homes(_unsigned_fingerprints(batch))[point_idx]
        routed = batch.take(point_idx).append_column("shard", pa.array(shard))
        routed = routed.append_column("gaps", pa.array(gaps, pa.int32()))
        yield routed.append_column(
            "is_visitor", pa.array(shard != primary_shard)
        ).filter(shard >= primary_shard)


def _search_shards(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one shard at a time, keeping its own points in memory and streaming the replicas sorted after them."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_runs(
            batch["shard"].to_numpy(),
            batch["is_visitor"].to_numpy(zero_copy_only=False),
        )
    )
    for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        shard = None
        for is_replica, queries in groupby(
            shard_chunks, lambda chunk: chunk["is_visitor"][0].as_py()
        ):
            if not is_replica:
                queries = list(queries)
                shard = _Shard(pa.Table.from_batches(queries))
            if shard:
                yield from chain.from_iterable(
                    shard.pairs(chunk, reach) for chunk in queries
                )
