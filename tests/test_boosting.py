"""The tree learner that runs inside tasks."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.config import TreeSettings
from shelfcast.models.boosting import fit_ensembles
from shelfcast.models.ensemble import Ensemble

SMALL_TREE_SETTINGS = TreeSettings(n_estimators=20, learning_rate=0.3, max_depth=4)
FEATURE_NAMES = ["a", "b", "c"]


def make_training_set(seed: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    dice = np.random.default_rng(seed)
    inputs = dice.integers(0, [2, 7, 30], (n_rows, 3)).astype(float)
    return inputs, inputs[:, 0] * inputs[:, 1] + dice.normal(size=n_rows)


def fit_exhaustive_tree(
    inputs: np.ndarray, residual: np.ndarray, depth: int, penalty: float
) -> np.ndarray:
    """Try every split of every node, and return each row's leaf value."""

    def worth(rows: np.ndarray) -> float:
        return residual[rows].sum() ** 2 / (rows.sum() + penalty)

    sides = (
        [column < value for column in inputs.T for value in np.unique(column)[1:]]
        if depth
        else []
    )
    below = max(sides, key=lambda side: worth(side) + worth(~side), default=None)
    leaves = np.full(len(residual), residual.sum() / (len(residual) + penalty))
    if (
        below is not None
        and worth(below) + worth(~below) - worth(below | ~below) > 1e-6
    ):
        for side in (below, ~below):
            leaves[side] = fit_exhaustive_tree(
                inputs[side], residual[side], depth - 1, penalty
            )
    return leaves


@pytest.mark.parametrize("penalty", [0.0, 0.3, 1.0, 5.0])
@pytest.mark.parametrize("seed", range(3))
def test_without_sampling_the_trees_are_those_of_an_exhaustive_search(seed, penalty):
    inputs, labels = make_training_set(seed, 90)
    expected = np.full(len(labels), labels.mean())
    for _ in range(5):
        expected += 0.3 * fit_exhaustive_tree(inputs, labels - expected, 4, penalty)
    whole = replace(
        SMALL_TREE_SETTINGS,
        n_estimators=5,
        subsample=1,
        colsample_bytree=1,
        reg_lambda=penalty,
    )
    np.testing.assert_allclose(
        fit_ensembles([(inputs, labels)], whole)[0].predict(inputs), expected, atol=1e-9
    )


@settings(max_examples=15, deadline=None, database=None)
@given(sizes=st.lists(st.integers(1, 120), min_size=2, max_size=15))
def test_a_model_does_not_depend_on_the_sets_fitted_beside_it(sizes):
    sets = [make_training_set(seed, size) for seed, size in enumerate(sizes)]
    for (inputs, labels), together in zip(
        sets, fit_ensembles(sets, SMALL_TREE_SETTINGS), strict=True
    ):
        (alone,) = fit_ensembles([(inputs, labels)], SMALL_TREE_SETTINGS)
        assert together.to_arrow(FEATURE_NAMES).equals(alone.to_arrow(FEATURE_NAMES))
        assert np.isfinite(together.predict(inputs)).all()


def test_the_seed_decides_the_samples():
    inputs, labels = make_training_set(0, 200)
    first, again, other = (
        fit_ensembles(
            [(inputs, labels)], replace(SMALL_TREE_SETTINGS, random_state=seed)
        )[0].predict(inputs)
        for seed in (1, 1, 2)
    )
    assert (first == again).all() and (first != other).any()


def test_a_constant_is_predicted_exactly():
    inputs, _ = make_training_set(0, 50)
    assert (
        fit_ensembles([(inputs, np.full(50, 7.0))], SMALL_TREE_SETTINGS)[0].predict(
            inputs
        )
        == 7
    ).all()


def test_a_feature_with_more_values_than_bins_is_cut_at_quantiles():
    inputs = np.arange(1000.0)[:, None] ** 2
    (model,) = fit_ensembles(
        [(inputs, np.arange(1000.0))], replace(SMALL_TREE_SETTINGS, max_bin=4)
    )
    assert np.unique(model.predict(inputs), return_counts=True)[1].tolist() == [250] * 4


def test_counts_stay_right_beyond_sixteen_bits():
    inputs = (np.arange(70_000.0) % 200)[:, None]
    labels = np.where(inputs[:, 0] < 195, 1.0, 11.0)
    (model,) = fit_ensembles(
        [(inputs, labels)], replace(SMALL_TREE_SETTINGS, n_estimators=40, subsample=1)
    )
    np.testing.assert_allclose(model.predict(inputs), labels, atol=1e-3)


def test_a_stored_model_predicts_the_same():
    inputs, labels = make_training_set(0, 200)
    (model,) = fit_ensembles([(inputs, labels)], SMALL_TREE_SETTINGS)
    trees = model.to_arrow(FEATURE_NAMES)[0].values
    loaded = Ensemble.from_arrow(model.base_score, trees, FEATURE_NAMES[::-1])
    assert (loaded.predict(inputs[:, ::-1]) == model.predict(inputs)).all()
    with pytest.raises(ValueError, match="feature table lacks"):
        Ensemble.from_arrow(model.base_score, trees, FEATURE_NAMES[:1])


def test_unknown_and_impossible_settings_are_refused():
    with pytest.raises(TypeError):
        TreeSettings(depth=3)
    with pytest.raises(ValueError, match="subsample"):
        TreeSettings(subsample=0)
