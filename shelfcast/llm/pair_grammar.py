"""Re-Pair grammars (Larsson and Moffat, 1999) over token ids, with random access."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.support.arrays import offsets, run_starts

# Storing a rule costs up to four symbols, so it must save more than that.
MIN_USES = 5
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.03

_SAMPLE_STRIDE = 256
_TABLE_BITS = 19
_MAX_RULES_PER_PASS = (1 << 16) - 1


class PairGrammar(NamedTuple):
    """A grammar-compressed sequence of symbols that expands to token ids.

    The lowest symbols map to the ids in ``terminals``. Every other symbol is a rule that expands to the
    earlier symbols ``left`` and ``right``. ``lengths`` holds the expanded length of each symbol, and
    ``samples`` holds the uncompressed offset of every 256th symbol in ``sequence``.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    samples: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> PairGrammar:
        """Repeatedly replace frequent adjacent pairs with rules, until a pass gains less than ``MIN_GAIN``.

        Each pass replaces many pairs at once; where they overlap, the more frequent one has priority. Symbols
        take two bytes, unless there are too many distinct ids to leave a quarter of that range for rules.
        """
        is_used = np.zeros(int(ids.max(initial=0)) + 1, bool)
        is_used[ids] = True
        terminals = np.flatnonzero(is_used).astype(np.uint32)
        symbol_dtype = np.dtype("<u2" if len(terminals) <= 3 << 14 else "<u4")
        sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype).take(ids)
        rules = np.zeros((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > MIN_USES:
            prev_length = len(sequence)
            max_rules = min(
                (np.iinfo(symbol_dtype).max - len(lengths)) // 2, _MAX_RULES_PER_PASS
            )
            sequence, new_rules = _replace_pairs(sequence, len(lengths), max_rules)
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            if len(sequence) > (1 - MIN_GAIN) * prev_length:
                break
        samples = offsets(lengths.take(sequence))[:-1:_SAMPLE_STRIDE].copy()
        lengths = lengths.astype(np.min_scalar_type(lengths.max(initial=1)))
        return cls(
            terminals,
            rules[:, 0].copy(),
            rules[:, 1].copy(),
            lengths,
            sequence,
            samples,
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in the range ``[start, stop)``, expanding only the symbols that cover it."""
        if start >= stop:
            return np.zeros(0, "<u4")
        first = self.samples.searchsorted(start, "right") - 1
        last = self.samples.searchsorted(stop)
        symbols = self.sequence[first * _SAMPLE_STRIDE : last * _SAMPLE_STRIDE]
        bounds = self.samples[first] + offsets(self.lengths.take(symbols))
        first = bounds.searchsorted(start, "right") - 1
        last = bounds.searchsorted(stop)
        symbols = symbols[first:last]
        positions = bounds[first:last] - bounds[first]
        expanded = np.empty(bounds[last] - bounds[first], symbols.dtype)
        while len(symbols):
            # A rule symbol is overwritten by its left child in the next iteration.
            expanded[positions] = symbols
            rule_idx = np.flatnonzero(symbols >= len(self.terminals))
            rules = symbols.take(rule_idx).astype(np.intp) - len(self.terminals)
            positions = positions.take(rule_idx)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
        return self.terminals.take(
            expanded[start - bounds[first] : stop - bounds[first]]
        )


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the pairs that became rules."""
    pairs = np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.itemsize,
    ).copy()
    candidates = _find_frequent_pairs(pairs, max_rules)
    rank = _lookup_ranks(pairs, candidates, salt=next_symbol)
    positions = _select_non_overlapping(rank)
    candidate_idx = rank.take(positions).astype(np.intp) - 1
    has_min_uses = np.bincount(candidate_idx, minlength=len(candidates)) >= MIN_USES
    accepted_idx = np.flatnonzero(has_min_uses.take(candidate_idx))
    positions = positions.take(accepted_idx)
    candidate_idx = candidate_idx.take(accepted_idx)
    sequence[positions] = (
        (next_symbol - 1 + np.cumsum(has_min_uses))
        .astype(sequence.dtype)
        .take(candidate_idx)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.compress(keep_mask), candidates[has_min_uses].view(
        sequence.dtype
    ).reshape(-1, 2)


def _find_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` pairs that occur at least ``MIN_USES`` times, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs[MIN_USES - 1 :][
        sorted_pairs[MIN_USES - 1 :] == sorted_pairs[: 1 - MIN_USES]
    ]
    starts = np.flatnonzero(run_starts(repeats))
    count_order = np.argsort(np.diff(starts, append=len(repeats)), kind="stable")
    return repeats[starts[count_order[max(len(starts) - limit, 0) :]]]


def _lookup_ranks(pairs: np.ndarray, candidates: np.ndarray, salt: int) -> np.ndarray:
    """Return the 1-based index of each pair in ``candidates``, or 0 if it is not found.

    Lookups use a hash table without chaining. On a collision, the more frequent candidate keeps the slot
    and the other is deferred to the next pass, where a different ``salt`` changes the slot assignment.
    """
    n_bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(
        (0x9E3779B97F4A7C15 * (2 * salt + 1) % (1 << 64)) >> 64 - n_bits | 1
    )
    table = np.zeros(1 << _TABLE_BITS, np.uint16)
    table[candidates * multiplier >> n_bits - _TABLE_BITS] = np.arange(
        1, len(candidates) + 1
    )
    rank = table.take((pairs * multiplier >> n_bits - _TABLE_BITS).astype(np.intp))
    return rank * (np.insert(candidates, 0, 0).take(rank) == pairs)


def _select_non_overlapping(rank: np.ndarray) -> np.ndarray:
    """Select the positions whose rank is a local maximum, then repeat once among those that do not overlap them."""
    rank = np.pad(rank, 1)
    # Pairs overlap within a run of identical symbols, so drop every second one.
    ties = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] > 0)) + 1
    run_start = np.maximum.accumulate(ties * (np.diff(ties, prepend=-1) > 1))
    rank[ties[(ties - run_start) % 2 == 0]] = 0
    is_selected = np.zeros(len(rank), bool)
    for _ in range(2):
        rank[1:-1] *= ~(is_selected[:-2] | is_selected[2:])
        is_selected[1:-1] = (rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:])
    return np.flatnonzero(is_selected[1:])
