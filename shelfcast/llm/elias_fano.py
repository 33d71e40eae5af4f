"""Elias-Fano encoded sequences and an n-gram trie built on them (Pibiri and Venturini, 2017)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from shelfcast.llm.support.arrays import offsets, run_starts


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence in about ``2 + log2(last / n)`` bits per value.

    The low bits of the values are packed contiguously. The high bits are unary coded: each possible
    high part (bucket) is a 0 followed by a 1 for each value in that bucket.
    """
    values, index = values.astype(np.uint64), np.arange(len(values), dtype=np.uint64)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    n_buckets = (int(values[-1]) >> width) + 1
    bits = np.zeros(((len(values) + n_buckets + 2) // 64 + 1) * 64, bool)
    bits[((values >> width) + index + 1).view(np.int64)] = True
    upper = np.packbits(bits, bitorder="little").view("<u8")
    low_bits = values & (1 << width) - 1
    word_index = (index * width >> 6).view(np.int64)
    shift = index * width & 63
    lower = np.zeros(int(word_index[-1]) + 3, "<u8")
    np.add.at(lower, word_index, low_bits << shift)
    np.add.at(lower, word_index + 1, low_bits >> 64 - shift)
    return np.concatenate(
        [np.array([width, n_buckets, len(upper)], "<u8"), upper, lower]
    )


class EliasFano:
    """In-place reader for an encoded sequence, optimized for batched lookups of nearby positions or values."""

    def __init__(self, words: np.ndarray) -> None:
        self._width, self._n_buckets, n_upper = words[:3].tolist()
        self._upper = words[3 : 3 + n_upper]
        self._lower = words[3 + n_upper :]
        self._ones_before = offsets(np.bitwise_count(self._upper))
        self._zeros_before = 64 * np.arange(n_upper + 1) - self._ones_before

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, ones=True) - positions - 1
        ) << self._width | self._low_bits(positions)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the position of the first value >= the target and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, self._n_buckets)
        target_bits = targets & (1 << self._width) - 1
        bucket_bounds = np.stack([bucket, bucket + 1])
        start, end = self._select(bucket_bounds, ones=False) - bucket_bounds
        # Binary search each bucket for the first value >= the target, falling back to its last value.
        active = np.flatnonzero(end - start > 1)
        low, size, active_targets = (
            start.take(active),
            (end - start).take(active),
            target_bits.take(active),
        )
        while len(active):
            for _ in range(2):
                half = size >> 1
                low += half * (self._low_bits(low + half - 1) < active_targets)
                size -= half
            start[active] = low
            unresolved = np.flatnonzero(size > 1)
            active, low, size, active_targets = (
                values.take(unresolved)
                for values in (active, low, size, active_targets)
            )
        found_bits = self._low_bits(start)
        has_values = start < end
        return start + (has_values & (found_bits < target_bits)), has_values & (
            found_bits == target_bits
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray | int:
        if not self._width:
            return 0
        bit_offset = positions * self._width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        window = (
            self._lower.take(word_index) >> shift
            | self._lower[1:].take(word_index) << 64 - shift
        )
        return window.view(np.int64) & (1 << self._width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the 1 or 0 bits with the given ranks, unpacking only the words they span."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        first, last = (
            prefix_counts.searchsorted([ranks.min(), ranks.max()], "right") - 1
        )
        words = self._upper[first : last + 1]
        bits = np.unpackbits(
            (words if ones else ~words).view(np.uint8), bitorder="little"
        )
        return 64 * first + np.flatnonzero(bits.view(bool)).take(
            ranks - prefix_counts[first]
        )


def build_trie_levels(
    paths: Sequence[np.ndarray],
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Build a trie over sorted paths of positive word ids, given as one column per level.

    For each level, yield its encoded sequences and each node's first path index and parent index. Siblings
    are stored as their id plus the value preceding the first sibling, which makes the whole level monotonic.
    Stored nodes are numbered from 1: node 0 of each level is a sentinel for paths not in the trie.
    """
    is_new_parent = np.arange(len(paths[0])) == 0
    for level, word_ids in enumerate(paths):
        is_new_node = is_new_parent | run_starts(word_ids)
        node_rows = np.flatnonzero(is_new_node)
        is_first_child = is_new_parent[node_rows]
        ids = word_ids[node_rows]
        values = offsets(np.where(is_first_child, ids, np.diff(ids, prepend=0)))
        pointers = np.concatenate(
            [[0], np.flatnonzero(is_first_child), [len(node_rows), len(node_rows)]]
        )
        sequences = {
            f"words_{level}": encode(values),
            f"pointers_{level}": encode(pointers),
        }
        yield sequences, node_rows, np.cumsum(is_first_child) - 1
        is_new_parent = is_new_node


class Trie:
    """Read-only trie over the levels produced by ``build_trie_levels``."""

    def __init__(self, arrays: Mapping[str, np.ndarray], depth: int) -> None:
        self._levels = [
            [EliasFano(arrays[f"{part}_{level}"]) for part in ("pointers", "words")]
            for level in range(depth)
        ]

    def walk(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Return the node that each of the sorted paths reaches at each level.

        A child is found by a successor query for its id plus the value preceding its context's children.
        Paths with a common prefix share lookups, and a path's traversal stops once it has no matching child.
        """
        nodes = np.zeros((len(paths), len(paths[0])), np.int64)
        active = np.arange(len(paths[0]))
        context = np.ones_like(active)
        for level_nodes, (pointers, values), word_ids in zip(
            nodes, self._levels, paths
        ):
            if not len(active):
                break
            word_ids = word_ids.take(active)
            is_new_context = run_starts(context)
            is_new_child = is_new_context | run_starts(word_ids)
            child_offset, last_child = pointers[
                context.compress(is_new_context) + np.array([[0], [1]])
            ]
            parent = np.cumsum(is_new_context.compress(is_new_child)) - 1
            position, is_equal = values.successor(
                values[child_offset].take(parent) + word_ids.compress(is_new_child)
            )
            position *= (
                is_equal
                & (position > child_offset.take(parent))
                & (position <= last_child.take(parent))
            )
            level_nodes[active] = context = position.take(np.cumsum(is_new_child) - 1)
            active = active.compress(context > 0)
            context = context.compress(context > 0)
        return nodes
