"""Squared-error gradient boosting on the few hundred rows of one series.

Runs inside a task after Spark has grouped the rows by series. It follows Chen and Guestrin (2016) using
histograms of binned features: start from the mean, grow each tree level by level on a sample of rows
and columns, and set each leaf value to sum(residuals) / (row count + L2 penalty).

On inputs this small, NumPy's per-call overhead outweighs its per-row cost, so several training sets are
stacked and fitted together. They stay independent: each model is identical to one fitted on its set alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfcast.config import TreeSettings
from shelfcast.models.ensemble import LEAF, Ensemble

# For split finding, residuals are quantised to integers of this many bits, which makes all sums exact.
_RESIDUAL_BITS = 20
# The row count is packed into the low bits. At this width the packed sums still fit in 64 bits.
_COUNT_BITS = 21
_COUNT_MASK = (1 << _COUNT_BITS) - 1

# Larger stacks no longer fit in the CPU cache.
_SETS_PER_STACK = 36
# Approximate node limit per stack, so that large models are fitted in smaller stacks.
_NODES_PER_STACK = 5_000_000

_MIN_SPLIT_GAIN = 1e-6
# Avoids division by zero for an empty node or a perfect fit.
_EPSILON = 1e-30
# Inputs are rounded to this many decimals so that values differing only by floating-point noise share a bin.
_INPUT_DECIMALS = 9


class _Nodes(NamedTuple):
    """Tree nodes for a stack of training sets. A row goes to the second of ``children`` if its bin exceeds ``cut``."""

    owner: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray


class _Bins(NamedTuple):
    """Bin indices by feature and row. Indices are global to a stack and start at ``first[set, feature]``.

    ``narrow`` holds the same indices in the smallest dtype, which keeps random row lookups within the cache.
    """

    of_row: np.ndarray
    narrow: np.ndarray
    first: np.ndarray
    per_set: np.ndarray


class _Histograms(NamedTuple):
    """Sparse histograms for one tree level. The non-empty bins of each begin at ``starts[node, feature]``.

    ``tallies`` packs a quantised residual sum (high bits) and a row count (low bits), so one addition updates both.
    """

    bins: np.ndarray
    tallies: np.ndarray
    starts: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of non-empty bins per node."""
        return (
            np.concatenate([self.starts[1:, 0], [len(self.bins)]]) - self.starts[:, 0]
        )


def stack_size(settings: TreeSettings) -> int:
    """Return the number of training sets fitted together. Smaller stacks cost more per set."""
    return min(
        _SETS_PER_STACK,
        _NODES_PER_STACK // (settings.n_estimators << (settings.max_depth + 1)) or 1,
    )


def fit_ensembles(
    datasets: Sequence[tuple[np.ndarray, np.ndarray]], settings: TreeSettings
) -> list[Ensemble]:
    """Fit one model to each non-empty ``(inputs, labels)`` pair."""
    size = stack_size(settings)
    stacks = [datasets[start : start + size] for start in range(0, len(datasets), size)]
    return [model for stack in stacks for model in _fit_stack(stack, settings)]


def _fit_stack(
    datasets: Sequence[tuple[np.ndarray, np.ndarray]], settings: TreeSettings
) -> list[Ensemble]:
    sizes = np.array([len(labels) for _, labels in datasets])
    if sizes.max() > _COUNT_MASK:
        raise ValueError(f"A training set may have at most {_COUNT_MASK} rows.")
    local_bins, n_bins, thresholds = zip(
        *[_bin_inputs(inputs, settings.max_bin) for inputs, _ in datasets]
    )
    n_bins = np.array(n_bins)
    bin_offsets = n_bins.cumsum().reshape(n_bins.shape) - n_bins
    row_bins = np.hstack(local_bins) + bin_offsets.T.repeat(sizes, axis=1)
    bins = _Bins(
        row_bins,
        row_bins.astype(np.min_scalar_type(n_bins.sum())),
        bin_offsets,
        n_bins.sum(axis=1),
    )
    base_scores = [float(labels.mean()) for _, labels in datasets]
    residual = np.concatenate([labels for _, labels in datasets]) - np.repeat(
        base_scores, sizes
    )

    row_rng, column_rng = np.random.default_rng(settings.random_state).spawn(2)
    is_sampled = (
        row_rng.random((sizes.max(), settings.n_estimators)) < settings.subsample
    )
    row_samples = np.vstack([is_sampled[:size] for size in sizes]).T.copy()
    n_columns = max(1, int(settings.colsample_bytree * len(bins.of_row)))
    column_samples = column_rng.random(
        (settings.n_estimators, len(bins.of_row))
    ).argsort()[:, :n_columns]

    # Histogram buffer sized for the widest level. Each level reuses it and resets it to zero.
    sums = np.zeros(
        min(1 << (settings.max_depth - 1), int(sizes.max())) * n_bins.sum(), np.int64
    )
    trees = []
    for in_sample, columns in zip(row_samples, np.sort(column_samples)):
        nodes, leaf_indices = _grow(
            bins, columns, residual, in_sample, sizes, sums, settings
        )
        residual -= _gather(nodes.leaf, leaf_indices)
        trees.append(nodes)
    return _unstack_ensembles(trees, base_scores, np.concatenate(thresholds))


def _bin_inputs(
    inputs: np.ndarray, max_bin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin each feature by its distinct values, or by quantiles if there are more than ``max_bin``.

    Returns the bin indices by feature and row, the number of bins per feature, and the flattened upper bin edges.
    """
    columns = np.ascontiguousarray(inputs.T)
    ordered = np.sort(columns.round(_INPUT_DECIMALS))
    is_cut = ordered[:, 1:] != ordered[:, :-1]
    quantile_rows = np.arange(1, max_bin) * len(inputs) // max_bin
    for feature in (is_cut.sum(axis=1) >= max_bin).nonzero()[0]:
        cut_idx = is_cut[feature].nonzero()[0]
        is_cut[feature] = False
        is_cut[
            feature, cut_idx.take(cut_idx.searchsorted(quantile_rows - 1), mode="clip")
        ] = True
    features, cut_idx = np.unravel_index(np.flatnonzero(is_cut), is_cut.shape)
    n_bins = np.diff(features.searchsorted(np.arange(len(columns) + 1))) + 1
    # Each feature has one more bin than it has cut points.
    thresholds = np.zeros(n_bins.sum())
    thresholds[np.arange(len(cut_idx)) + features] = (
        ordered[features, cut_idx] + ordered[features, cut_idx + 1]
    ) / 2
    cuts = [
        thresholds[start : end - 1]
        for start, end in pairwise([0, *n_bins.cumsum().tolist()])
    ]
    return (
        np.array(
            [
                edges.searchsorted(column, "right")
                for edges, column in zip(cuts, columns)
            ]
        ),
        n_bins,
        thresholds,
    )


def _grow(
    bins: _Bins,
    columns: np.ndarray,
    residual: np.ndarray,
    in_sample: np.ndarray,
    sizes: np.ndarray,
    sums: np.ndarray,
    settings: TreeSettings,
) -> tuple[_Nodes, np.ndarray]:
    """Grow one tree on ``columns`` for each training set, and return the nodes and each row's leaf index."""
    penalty = settings.reg_lambda + _EPSILON
    node = np.arange(len(sizes)).repeat(sizes)
    all_rows = np.arange(len(residual))
    first_rows = sizes.cumsum() - sizes
    scale = (
        np.maximum.reduceat(np.abs(residual), first_rows) + _EPSILON
    ) / 2**_RESIDUAL_BITS
    sampled_residual = residual * in_sample
    scaled = scale.repeat(sizes)
    stats = np.rint(np.divide(sampled_residual, scaled, out=scaled), out=scaled).astype(
        np.int64
    )
    stats <<= _COUNT_BITS
    stats |= in_sample

    # Nodes are numbered in level order. Each is a self-referencing leaf until it is split.
    capacity, end = min(2 * len(node), len(sizes) << (settings.max_depth + 1)), len(
        sizes
    )
    owner = np.arange(capacity)
    children = np.arange(capacity).repeat(2).reshape(-1, 2)
    feature = np.zeros(capacity, np.intp)
    cut = np.zeros(capacity, bins.narrow.dtype)
    gain = np.zeros(capacity)
    node_stats = np.zeros(capacity, np.int64)
    node_stats[:end] = np.add.reduceat(stats, first_rows)
    level = node_stats[:end].nonzero()[0]
    histograms = _build_root_histograms(bins, columns, stats, level)
    for levels_left in reversed(range(settings.max_depth if len(level) else 0)):
        best_column, best_cut, child_stats, best_gain = _best_splits(
            histograms, node_stats[level], penalty
        )
        best_gain *= scale[owner[level]] ** 2
        is_split = best_gain > _MIN_SPLIT_GAIN
        parents = level[is_split]
        if len(parents) == 0:
            break
        children[np.sort(parents)] = (
            np.arange(end, end := end + 2 * len(parents)).reshape(2, -1).T
        )
        owner[children[parents]] = owner[parents, None]
        feature[parents], cut[parents] = (
            columns[best_column[is_split]],
            best_cut[is_split],
        )
        gain[parents], node_stats[children[parents]] = (
            best_gain[is_split],
            child_stats.T[is_split],
        )
        flat_indices = _gather(feature[:end] * len(node), node)
        flat_indices += all_rows
        is_right = _gather(bins.narrow, flat_indices) > _gather(cut, node)
        node += node
        node += is_right
        node = _gather(children, node)
        if levels_left:
            # Histogram subtraction: scan only the smaller child's rows and derive its sibling from the parent.
            is_right_smaller = np.greater(*(child_stats & _COUNT_MASK))
            smaller, larger = (
                _gather(children, 2 * level + side)
                for side in (is_right_smaller, ~is_right_smaller)
            )
            n_bins = bins.per_set[owner[level]]
            level_offsets = n_bins.cumsum() - n_bins - bins.first[owner[level], 0]
            needs_scan = np.zeros(end, bool)
            node_offsets = np.zeros(end, np.intp)
            needs_scan[smaller], node_offsets[smaller] = is_split, level_offsets
            rows = (_gather(needs_scan, node) & in_sample).nonzero()[0]
            row_offsets = _gather(node_offsets, _gather(node, rows))
            row_stats = _gather(stats, rows)
            for column in columns:
                np.add.at(
                    sums, _gather(bins.narrow[column], rows) + row_offsets, row_stats
                )
            used_bins = histograms.bins + level_offsets.repeat(histograms.lengths())
            histograms = _build_child_histograms(
                histograms, _gather(sums, used_bins), is_split
            )
            sums[used_bins] = 0
            level = np.concatenate([smaller[is_split], larger[is_split]])

    leaf = np.bincount(node, sampled_residual, end) / (
        (node_stats[:end] & _COUNT_MASK) + penalty
    )
    return (
        _Nodes(
            *[arr[:end] for arr in (owner, feature, cut, children, gain)],
            settings.learning_rate * leaf,
        ),
        node,
    )


def _build_root_histograms(
    bins: _Bins, columns: np.ndarray, stats: np.ndarray, roots: np.ndarray
) -> _Histograms:
    sums = np.zeros(bins.per_set.sum(), np.int64)
    for column in columns:
        np.add.at(sums, bins.of_row[column], stats)
    non_empty = (sums != 0).nonzero()[0]
    return _Histograms(
        non_empty,
        _gather(sums, non_empty),
        non_empty.searchsorted(bins.first[roots[:, None], columns]),
    )


def _build_child_histograms(
    parents: _Histograms, child_stats: np.ndarray, is_split: np.ndarray
) -> _Histograms:
    """Build histograms for the children in ``child_stats``, then for their siblings by subtraction from ``parents``."""
    sibling_stats = parents.tallies - child_stats
    if not is_split.all():
        sibling_stats[~is_split.repeat(parents.lengths())] = 0
    stats = np.concatenate([child_stats, sibling_stats])
    starts = parents.starts[is_split]
    non_empty = (stats != 0).nonzero()[0]
    starts = non_empty.searchsorted(
        np.concatenate([starts, starts + len(sibling_stats)])
    )
    return _Histograms(
        parents.bins.take(non_empty, mode="wrap"), _gather(stats, non_empty), starts
    )


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the flattened values. Indices are always in range; ``wrap`` is used only as NumPy's fastest mode."""
    return values.take(indices, mode="wrap")


def _best_splits(
    histograms: _Histograms, whole: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split: the feature, the last left bin, both children's packed statistics and the gain.

    ``whole`` holds each node's packed statistics. With residual sums ``L`` and ``R`` and penalised counts ``l``
    and ``r``, a split scores ``L*L/l + R*R/r``, which within a node increases with ``(L - l * mean)**2 / (l * r)``.
    Ties go to the fewest left rows, then to the first feature. This hot path uses float32 and in-place arithmetic.
    """
    bins, stats, starts = histograms
    lengths = histograms.lengths()
    n_features = starts.shape[1]
    totals = whole >> _COUNT_BITS
    counts = whole & _COUNT_MASK
    penalised_counts = counts + 2 * penalty
    # Subtract the previous histogram's total from each histogram's first bin to reset the cumulative sum.
    sums = stats.copy()
    sums[starts.ravel()[1:]] -= whole.repeat(n_features)[:-1]
    sums.cumsum(out=sums)
    left_counts = (sums & _COUNT_MASK).astype(np.float64)
    left_counts += penalty
    expected = (totals / penalised_counts).repeat(lengths)
    denominator = penalised_counts.repeat(lengths)
    expected *= left_counts
    numerator = (sums >> _COUNT_BITS).astype(np.float32)
    numerator -= expected.astype(np.float32)
    numerator *= numerator
    # Splitting at a histogram's last bin would leave the right child empty.
    numerator[starts.ravel() - 1] = 0
    denominator -= left_counts
    denominator *= left_counts
    score = np.divide(
        numerator, np.maximum(denominator, 1, out=denominator), out=denominator
    )
    max_score = np.maximum.reduceat(score, starts[:, 0])
    candidates = (score == max_score.repeat(lengths)).nonzero()[0]
    tie_breaker = (sums[candidates] & _COUNT_MASK) * len(sums) + candidates
    n_left, best_idx = np.divmod(
        np.minimum.reduceat(tie_breaker, candidates.searchsorted(starts[:, 0])),
        len(sums),
    )
    feature = (starts.ravel().searchsorted(best_idx, side="right") - 1) % n_features
    left_sum = (sums[best_idx] >> _COUNT_BITS).astype(np.float64)
    split_score = left_sum**2 / (n_left + penalty) + (totals - left_sum) ** 2 / (
        counts - n_left + penalty
    )
    gain = (split_score - totals.astype(np.float64) ** 2 / (counts + penalty)) * (
        max_score > 0
    )
    return (
        feature,
        bins[best_idx],
        np.array([sums[best_idx], whole - sums[best_idx]]),
        gain,
    )


def _unstack_ensembles(
    trees: list[_Nodes], base_scores: list[float], thresholds: np.ndarray
) -> list[Ensemble]:
    """Split the stacked nodes into one model per training set."""
    sizes = np.array([len(tree.owner) for tree in trees])
    starts = sizes.cumsum() - sizes
    nodes = _Nodes(*[np.concatenate(field) for field in zip(*trees)])
    children = nodes.children + starts.repeat(sizes)[:, None]
    models = []
    local_idx = np.empty(len(children), np.intp)
    for owner, base_score in enumerate(base_scores):
        node_idx = (nodes.owner == owner).nonzero()[0]
        local_idx[node_idx] = np.arange(len(node_idx))
        below, above = local_idx[children[node_idx].T]
        models.append(
            Ensemble(
                base_score=base_score,
                roots=local_idx[starts + owner],
                feature=np.where(below == above, LEAF, nodes.feature[node_idx]),
                threshold=thresholds[nodes.cut[node_idx]],
                below=below,
                above=above,
                leaf=nodes.leaf[node_idx],
                gain=nodes.gain[node_idx],
            )
        )
    return models
