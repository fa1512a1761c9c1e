"""Test that distances computed with matrix products match those from elementwise differences."""

import numpy as np
import pytest

from studytide.functions import kernels


@pytest.mark.parametrize("shift, count", [(0, 300), (1e6, 300), (0, 1)])
def test_matrix_products_preserve_ties_and_zero_distances(shift, count):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 6, (1000, 5)) / 3 + shift
    reference_points = np.unique(points[:count], axis=0)
    squared_distances = kernels.squared_distances(points, reference_points)
    assert list(kernels.find_nearest_index(points, reference_points)) == list(
        squared_distances.argmin(axis=1)
    )
    weights = rng.random(len(reference_points))
    offsets = rng.integers(0, 2, len(reference_points)) / 10
    expected = np.sqrt(squared_distances + offsets) @ weights
    assert kernels.weighted_distance_sums(
        points, reference_points, weights, offsets
    ) == pytest.approx(expected, rel=1e-12, abs=0)
