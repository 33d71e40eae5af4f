"""A fitted tree ensemble stored as flat arrays, with serialisation to and from Arrow."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1


@dataclass(frozen=True)
class Ensemble:
    """The concatenated nodes of all trees; ``roots`` holds each tree's start index.

    ``feature`` is a column index into the input matrix, or ``LEAF``. ``below`` and ``above`` are child node
    indices, and a leaf points to itself. ``gain`` is available only on a freshly fitted model.
    """

    base_score: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray | None = None

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the base score plus the sum of leaf values for each row, vectorised over rows and trees."""
        node = np.repeat(self.roots[:, None], len(inputs), axis=1)
        return self.base_score + self.descend(node, inputs, np.arange(len(inputs))).sum(
            axis=0
        )

    def descend(
        self, node: np.ndarray, inputs: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Traverse the trees from ``node`` for the inputs at ``row_indices``, and return the leaf values."""
        flat_inputs = inputs.ravel()
        row_offsets = row_indices * inputs.shape[1]
        children = np.stack([self.above, self.below], axis=1).ravel()
        while ((feature := self.feature.take(node)) != LEAF).any():
            is_below = flat_inputs.take(row_offsets + feature) < self.threshold.take(
                node
            )
            node = children.take(node + node + is_below)
        return self.leaf.take(node)

    @classmethod
    def joined(cls, models: Sequence[Ensemble]) -> Ensemble:
        """Concatenate the trees of several models, dropping their base scores."""
        offsets = np.cumsum([0, *[len(model.feature) for model in models]])
        indices = {
            name: np.concatenate(
                [
                    getattr(model, name) + offset
                    for model, offset in zip(models, offsets)
                ]
            )
            for name in ("roots", "below", "above")
        }
        values = {
            name: np.concatenate([getattr(model, name) for model in models])
            for name in ("feature", "threshold", "leaf")
        }
        return cls(base_score=0.0, **indices, **values)

    def to_arrow(self, feature_names: Sequence[str]) -> pa.ListArray:
        """Serialise to a single-row ``trees`` column. It is plain data, so loading it executes no code."""
        offsets = np.append(self.roots, len(self.feature))
        node_roots = np.repeat(self.roots, np.diff(offsets))
        is_leaf = self.feature == LEAF
        fields = {
            "feature": pa.array(feature_names).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold, mask=is_leaf),
            "below": pa.array(self.below - node_roots, pa.int32(), mask=is_leaf),
            "above": pa.array(self.above - node_roots, pa.int32(), mask=is_leaf),
            "leaf": pa.array(self.leaf, mask=~is_leaf),
        }
        nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        trees = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nodes)
        return pa.ListArray.from_arrays([0, len(trees)], trees)

    @classmethod
    def from_arrow(
        cls, base_score: float, trees: pa.ListArray, feature_names: Sequence[str]
    ) -> Ensemble:
        """Deserialise one ``trees`` value, for an input matrix whose columns are ``feature_names``."""
        sizes = pc.list_value_length(trees).to_numpy().astype(np.int64)
        roots = np.cumsum(sizes) - sizes
        nodes = pa.Table.from_struct_array(trees.flatten())
        feature = pc.index_in(nodes["feature"], pa.array(feature_names))
        if feature.null_count != nodes["feature"].null_count:
            raise ValueError(
                "The model splits on a feature that the feature table lacks."
            )
        is_leaf = feature.is_null().to_numpy()

        def get_child_indices(side: str) -> np.ndarray:
            indices = nodes[side].fill_null(0).to_numpy() + np.repeat(roots, sizes)
            return np.where(is_leaf, np.arange(len(indices)), indices)

        return cls(
            base_score=base_score,
            roots=roots,
            feature=feature.fill_null(LEAF).to_numpy(),
            threshold=nodes["threshold"].fill_null(0.0).to_numpy(),
            below=get_child_indices("below"),
            above=get_child_indices("above"),
            leaf=nodes["leaf"].fill_null(0.0).to_numpy(),
        )
