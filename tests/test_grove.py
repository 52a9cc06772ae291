"""Test histograms derived by subtraction against histograms aggregated directly from the rows."""

import numpy as np
import pytest

from comeback.models.grove import Forest, SplitRule

N_TREES, N_BINS, N_ROWS = 3, 16, 2000


@pytest.mark.parametrize("rule", [SplitRule(1, 1, 0.5, 2), SplitRule(0, 0, 0, np.inf)])
def test_histogram_subtraction_recovers_heavier_siblings_at_every_depth(rule):
    rng = np.random.default_rng(1)
    bins = rng.binomial(N_BINS - 1, 0.3, (4, N_ROWS)).astype(np.int8)
    histogram_args = (
        bins,
        N_BINS,
        rng.normal(size=(N_TREES, N_ROWS)),
        rng.random((N_TREES, N_ROWS)),
    )
    forest = Forest.of_roots(N_TREES)
    derived = forest.histograms(np.arange(N_TREES), *histogram_args)
    for depth in range(6):
        splits = rule.best_splits(derived, at_root=depth == 0)
        forest = forest.deepened(np.zeros(forest.n_open), splits)
        derived = splits.child_histograms(
            derived, forest.histograms(splits.lighter_child, *histogram_args)
        )
        expected = forest.histograms(np.arange(forest.n_open), *histogram_args)
        np.testing.assert_allclose(derived, expected, atol=1e-9)
        weights = expected[1, 0].sum(axis=1)
        assert (
            weights[splits.lighter_child] <= weights[splits.lighter_child ^ 1]
        ).all()
    assert forest.depth == 6
