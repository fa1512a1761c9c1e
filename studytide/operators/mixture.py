"""Gaussian mixture models for weighted points, fitting several component counts in the same passes.

Count data puts many points on the same plane, where an unregularised component collapses. MLlib's
estimator has no variance floor, so the expectation step runs here as a partial aggregation instead.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from studytide.columns import WEIGHT
from studytide.functions import kernels
from studytide.operators.kmeans import ConvergenceError, init_centres
from studytide.operators.points import WeightedSample, importance_sample, sum_vectors
from studytide.sources.frames import create_local_df

VARIANCE_FLOOR = 1e-6
TOLERANCE = 1e-3  # gain in log-likelihood per point below which a fit has converged
MAX_ITERATIONS = 100

_INIT_SAMPLE_SIZE = 2048


class Mixture(NamedTuple):
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def _m_step(outer_products: np.ndarray) -> Mixture:
    """Estimate the mixture parameters from each component's weighted outer products of (1, point)."""
    sizes = outer_products[:, 0, 0]
    moments = outer_products / sizes[:, None, None]
    means = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    symmetric = (covariances + covariances.transpose(0, 2, 1)) / 2
    return Mixture(
        sizes / sizes.sum(), means, symmetric + VARIANCE_FLOOR * np.eye(means.shape[1])
    )


def _unpack_outer_products(sums: np.ndarray, mixture: Mixture) -> np.ndarray:
    num_components, num_dimensions = mixture.means.shape
    return sums[1:].reshape(num_components, num_dimensions + 1, num_dimensions + 1)


def _init_mixture(sample: WeightedSample, k: int) -> Mixture:
    """Fit a mixture to the sample, initialised with k-means. Components share clusters if there are too few points."""
    labels = kernels.find_k_nearest(sample.points, init_centres(sample, k))[0][:, 0]
    membership = np.resize(np.unique(labels), k)[:, None] == labels
    augmented = np.column_stack([np.ones(len(labels)), sample.points])
    mixture = _m_step(
        (
            augmented.T[None]
            * (membership / membership.sum(axis=0) * sample.weights)[:, None, :]
        )
        @ augmented
    )
    prev_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        sums = kernels.gmm_partial_sums(*sample, *mixture)
        if sums[0] - prev_log_likelihood < TOLERANCE * sample.weights.sum():
            break
        mixture = _m_step(_unpack_outer_products(sums, mixture))
        prev_log_likelihood = sums[0]
    return mixture


def _e_step(
    points: DataFrame, coordinates: list[str], mixtures: Mapping[int, Mixture]
) -> dict[int, np.ndarray]:
    """Aggregate ``gmm_partial_sums`` over all points for each mixture."""
    parameters = {k: tuple(mixture) for k, mixture in mixtures.items()}

    def compute_partial_sums(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        positions = batch[coordinates].to_numpy()
        weights = batch[WEIGHT].to_numpy(float)
        for k, mixture in parameters.items():
            yield k, kernels.gmm_partial_sums(positions, weights, *mixture)

    return sum_vectors(points.select(*coordinates, WEIGHT), compute_partial_sums)


def mixture_sweep(
    points: DataFrame,
    coordinates: Sequence[str],
    component_counts: Sequence[int],
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a full-covariance mixture per component count ``k``, reporting its log-likelihood over all points and BIC."""
    coordinates = list(coordinates)
    sample = importance_sample(points, (), coordinates, _INIT_SAMPLE_SIZE).get(())
    unconverged = (
        {k: _init_mixture(sample, k) for k in component_counts} if sample else {}
    )
    best_fits: dict[int, tuple[float, Mixture]] = {}
    for _ in range(max_rounds):
        if not unconverged:
            break
        for k, sums in _e_step(points, coordinates, unconverged).items():
            mixture = unconverged.pop(k)
            prev_log_likelihood = best_fits.get(k, (-np.inf,))[0]
            outer_products = _unpack_outer_products(sums, mixture)
            num_points = round(outer_products[:, 0, 0].sum())
            if sums[0] > prev_log_likelihood:
                best_fits[k] = sums[0], mixture
            if sums[0] - prev_log_likelihood > TOLERANCE * num_points:
                unconverged[k] = _m_step(outer_products)
    if unconverged:
        raise ConvergenceError(
            f"the mixtures of sizes {sorted(unconverged)} had not settled after {max_rounds} rounds"
        )

    num_dimensions, records = len(coordinates), []
    for k, (log_likelihood, mixture) in best_fits.items():
        free_parameters = (
            k * (1 + num_dimensions + num_dimensions * (num_dimensions + 1) // 2) - 1
        )
        records.append(
            {
                "k": k,
                "points": num_points,
                "free_parameters": free_parameters,
                "weights": mixture.shares.tolist(),
                "means": mixture.means.tolist(),
                "covariances": mixture.covariances.reshape(k, -1).tolist(),
                "log_likelihood": log_likelihood,
                "bic": free_parameters * np.log(num_points) - 2 * log_likelihood,
            }
        )
    schema = """
        k int, points bigint, free_parameters int, weights array<double>, means array<array<double>>,
        covariances array<array<double>>, log_likelihood double, bic double
    """
    return create_local_df(points.sparkSession, records, schema)
