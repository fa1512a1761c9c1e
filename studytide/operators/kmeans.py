"""Weighted k-means that fits the models of all groups in the same passes over the data.

MLlib's estimator fits one model per run, ignores weights during initialisation and does not accept
initial centres. Here each Lloyd iteration is a single aggregation for all models, producing
one row per centre.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions import kernels
from studytide.functions.geometry import centre_distances
from studytide.operators.joins import attach_summary
from studytide.operators.points import WeightedSample, importance_sample, sum_vectors
from studytide.sources.frames import create_keyed_df

INIT_SAMPLE_SIZE = 4096
TOLERANCE = 2e-3  # maximum centre shift at convergence, as a fraction of a typical feature's standard deviation
MAX_ITERATIONS = 300

_INIT_TRIALS = 3
_RESOLUTION = 1e-9  # points closer than this are treated as identical

Centres = Mapping[tuple, np.ndarray]


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


class Clustering(NamedTuple):
    """Cluster centres and aggregate statistics of the points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray  # weighted sums of squared distances to the centre
    means: np.ndarray  # an empty cluster uses its centre as the mean

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> "Clustering":
        sums = sums.reshape(len(centres), -1)
        means = np.divide(
            sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
        )
        return cls(centres, sums[:, 0], sums[:, 1], means)

    @property
    def shift(self) -> float:
        return float(np.linalg.norm(self.means - self.centres, axis=1).max())

    @property
    def deviation(self) -> float:
        """The square root of the points' mean variance per coordinate."""
        overall_mean = np.average(self.means, axis=0, weights=self.sizes)
        between_cluster_ss = self.sizes @ np.square(self.means - overall_mean).sum(
            axis=1
        )
        return float(
            np.sqrt(
                (self.costs.sum() + between_cluster_ss)
                / self.sizes.sum()
                / len(overall_mean)
            )
        )


def with_nearest_centre(df: DataFrame, coordinates: Sequence[str]) -> DataFrame:
    """Replace ``centres`` with the nearest centre's index (``cluster``) and ``distance``. Ties use the lowest index."""
    passthrough_cols = [name for name in df.columns if name != "centres"]
    return df.select(
        *passthrough_cols, centre_distances(coordinates, "centres").alias("_distances")
    ).selectExpr(
        *passthrough_cols,
        "int(array_position(_distances, array_min(_distances))) - 1 as cluster",
        "array_min(_distances) as distance",
    )


def build_centre_table(
    template_df: DataFrame, groups: Sequence[str], centres: Centres
) -> DataFrame:
    """Return one row per group with its ``centres``, taking the group column types from ``template_df``."""
    records = {
        key: {"centres": group_centres.tolist()}
        for key, group_centres in centres.items()
    }
    return create_keyed_df(template_df, groups, records, "centres array<array<double>>")


def assign(
    df: DataFrame, groups: Sequence[str], coordinates: Sequence[str], centres: Centres
) -> DataFrame:
    """Add each row's nearest ``cluster`` within its group and the ``distance``, or nulls if the group has no centres."""
    return with_nearest_centre(
        attach_summary(df, build_centre_table(df, groups, centres), groups), coordinates
    )


def run_lloyd_iteration(
    points: DataFrame,
    groups: Sequence[str],
    coordinates: Sequence[str],
    centres: Centres,
) -> dict[tuple, Clustering]:
    """Assign points to their nearest centres and aggregate cluster statistics for all models in one pass.

    A model key starts with the group key; any remaining elements distinguish models fitted to the same points.
    """
    groups, coordinates, models = list(groups), list(coordinates), list(centres.items())

    def compute_partial_sums(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        for group_key, group_pdf in kernels.iter_groups(batch, groups):
            positions = group_pdf[coordinates].to_numpy()
            weights = group_pdf[WEIGHT].to_numpy(float)
            for model_index, (model_key, model_centres) in enumerate(models):
                if model_key[: len(groups)] == group_key:
                    yield model_index, kernels.kmeans_partial_sums(
                        positions, weights, model_centres
                    )

    totals = sum_vectors(
        points.select(*groups, *coordinates, WEIGHT), compute_partial_sums
    )
    return {
        models[index][0]: Clustering.from_sums(models[index][1], sums)
        for index, sums in totals.items()
    }


def run_until_converged(
    points: DataFrame,
    groups: Sequence[str],
    coordinates: Sequence[str],
    initial_centres: Centres,
    max_rounds: int = MAX_ITERATIONS,
) -> dict[tuple, Clustering]:
    """Run Lloyd iterations until all models converge, or raise ``ConvergenceError``. No returned cluster is empty."""
    unconverged, fitted = dict(initial_centres), {}
    for _ in range(max_rounds):
        if not unconverged:
            break
        clusterings = run_lloyd_iteration(points, groups, coordinates, unconverged)
        unconverged = {}
        for key, fit in clusterings.items():
            non_empty = fit.sizes > 0
            fitted[key] = Clustering(*(values[non_empty] for values in fit))
            if (
                not non_empty.all()
                and fit.costs.sum() > _RESOLUTION**2 * fit.sizes.sum()
            ):
                unconverged[key] = fit.means
                unconverged[key][non_empty.argmin()] = _find_farthest_point(
                    points, groups, coordinates, key, fit.means[non_empty]
                )
            elif fit.shift > TOLERANCE * fit.deviation + _RESOLUTION:
                unconverged[key] = fit.means
    if unconverged:
        raise ConvergenceError(
            f"the centres of {sorted(unconverged)} had not settled after {max_rounds} rounds"
        )
    return fitted


def _find_farthest_point(
    points: DataFrame,
    groups: Sequence[str],
    coordinates: Sequence[str],
    key: tuple,
    centres: np.ndarray,
) -> list[float]:
    """Return the point farthest from its nearest centre, used to reinitialise an empty cluster."""
    assigned = assign(points, groups, coordinates, {key[: len(groups)]: centres})
    return list(
        assigned.orderBy(F.desc("distance"), *coordinates).select(*coordinates).first()
    )


def init_centres(sample: WeightedSample, k: int, seed: int = 42) -> np.ndarray:
    """Return k initial centres from the best of several k-means++ runs, or fewer if the sample has too few points."""
    rng = np.random.default_rng(seed)
    trials = (
        _fit_local_kmeans(sample, _kmeans_plus_plus(sample, k, rng))
        for _ in range(_INIT_TRIALS)
    )
    return min(trials, key=lambda trial: trial.costs.sum()).means


def _kmeans_plus_plus(
    sample: WeightedSample, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres = []
    sampling_weights = sample.weights
    min_sq_distances = np.inf
    while len(centres) < k and sampling_weights.any():
        centres.append(
            rng.choice(sample.points, p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(sample.points - centres[-1]).sum(axis=1)
        )
        sampling_weights = sample.weights * np.where(
            min_sq_distances > _RESOLUTION**2, min_sq_distances, 0
        )
    return np.array(centres)


def _fit_local_kmeans(sample: WeightedSample, centres: np.ndarray) -> Clustering:
    for _ in range(MAX_ITERATIONS):
        fit = Clustering.from_sums(
            centres, kernels.kmeans_partial_sums(*sample, centres)
        )
        if fit.shift <= TOLERANCE * fit.deviation / 10:
            break
        centres = fit.means
    return fit


def fit_kmeans(
    points: DataFrame,
    groups: Sequence[str],
    coordinates: Sequence[str],
    k: int,
    seed: int = 42,
) -> dict[tuple, Clustering]:
    """Fit k centres to each group of weighted points, or fewer if the group has fewer than k distinct points.

    ``points`` is scanned repeatedly, so it should be materialized.
    """
    samples = importance_sample(points, groups, coordinates, INIT_SAMPLE_SIZE, seed)
    initial_centres = {
        key: init_centres(sample, k, seed) for key, sample in samples.items()
    }
    return run_until_converged(points, groups, coordinates, initial_centres)
