"""Tests for rescoring, which runs for every feature of every row and so must avoid redundant computation."""

import tracemalloc

import numpy as np
import pytest
from plumecast.models.estimators import BoostedTrees, find_leaves

# Whether each method applies a row's feature perturbations cumulatively.
KEEPS_CHANGES = {
    "permutation": False,
    "shapley": True,
}


def random_forest(n_features, depth, rng):
    shape = (2, 5, 2**depth - 1)
    thresholds = np.where(
        rng.random(shape) < 0.15, np.inf, rng.normal(size=shape).round(1)
    )
    features = rng.integers(0, n_features, shape)
    return BoostedTrees(
        rng.normal(size=2), features, thresholds, rng.normal(size=(2, 5, 2**depth))
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 9])
def test_columnar_evaluation_of_top_levels_finds_same_leaves(depth):
    rng = np.random.default_rng(depth)
    model = random_forest(6, depth, rng)
    x = rng.normal(size=(200, 6)).round(1)
    x[0, :3] = np.nan, np.inf, -np.inf
    trees = model.feature, model.threshold
    np.testing.assert_array_equal(
        find_leaves(x, *trees, columns=x.T.copy()), find_leaves(x, *trees)
    )
