"""Bit-parallel edit distance (Myers, 1999; Hyyrö, 2003).

Each column of the distance matrix is stored as two bit vectors of vertical deltas: ``v_pos`` and ``v_neg``
mark the cells that are one more, or one less, than the cell above.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

import numpy as np


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the span of ``text`` with the lowest edit distance to a non-empty pattern.

    Ties are broken by earliest end position, then by shortest length.
    """
    distances = list(_iter_match_distances(pattern, text))
    end = distances.index(min(distances))
    length = list(
        _iter_match_distances(
            pattern[::-1], text[max(end - 2 * len(pattern), 0) : end][::-1]
        )
    ).index(distances[end])
    return distances[end], end - length, end


def _iter_match_distances(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> Iterator[int]:
    """For each position from 0, yield the minimum edit distance between the pattern and any span ending there."""
    symbol_masks: dict[Hashable, int] = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    yield distance
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        yield distance


def banded_distance(first: np.ndarray, second: np.ndarray, limit: int) -> int:
    """Return the edit distance between two arrays of code points, or ``limit + 1`` if it exceeds ``limit``.

    Only a band of ``2 * limit + 1`` diagonals around the main diagonal is computed, after stripping the common
    prefix and suffix. Values on the diagonal ending at the result never decrease, which allows an early exit.
    """
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    distance = length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return limit + 1
    for _ in range(2):
        n_common = (longer[: len(shorter)] != shorter).tobytes().find(1)
        if n_common < 0:
            return length_diff
        longer = longer[n_common:][::-1]
        shorter = shorter[n_common:][::-1]
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    result_bit = 1 << limit + length_diff
    v_neg = (1 << limit) - 1
    v_pos = band_mask ^ v_neg
    row_symbols = [None] * limit + longer.tolist()
    for column, symbol in enumerate(shorter.tolist()):
        match_mask = sum(
            [
                1 << bit
                for bit, other in enumerate(row_symbols[column : column + width])
                if other == symbol
            ]
        )
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        distance += not diag_zero & result_bit
        if distance > limit:
            break
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        v_pos = (h_neg | ~(diag_zero >> 1 | h_pos)) & band_mask
        v_neg = diag_zero >> 1 & h_pos
    return distance
