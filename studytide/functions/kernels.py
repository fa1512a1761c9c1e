"""Array arithmetic that runs inside tasks, on one batch or cell of points at a time."""

import sys
from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

_BLOCK_CELLS = (
    2**18
)  # size of one distance matrix, small enough to stay in the processor's cache
_PRODUCT_CELLS = 2**15
_ROUNDING_TOLERANCE = 1e-12  # bounds the error of a squared distance from a matrix product, as a share of the squared lengths


def iter_groups(
    batch: pd.DataFrame, groups: Sequence[str]
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    if groups:
        yield from batch.groupby(list(groups), sort=False)
    elif len(batch):
        yield (), batch


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Summed from plain differences, so equal distances between whole-numbered points tie exactly."""
    total = np.zeros((len(points), len(others)))
    for mine, theirs in zip(points.T, np.ascontiguousarray(others.T)):
        step = mine[:, None] - theirs
        total += np.square(step, out=step)
    return total


def iter_distance_blocks(
    points: np.ndarray, others: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """``squared_distances`` for a few ``points`` at a time."""
    step = max(1, _BLOCK_CELLS // len(others))
    for start in range(0, len(points), step):
        block = slice(start, start + step)
        yield block, squared_distances(points[block], others)


def find_k_nearest(
    points: np.ndarray, others: np.ndarray, count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of each point's ``count`` nearest ``others``, ties to the earlier, and their squared distances."""
    indexes = np.empty((len(points), min(count, len(others))), dtype=np.int64)
    squares = np.empty(indexes.shape)
    for block, matrix in iter_distance_blocks(points, others):
        rows = np.arange(len(matrix))
        for place in range(indexes.shape[1]):
            best = matrix.argmin(axis=1)
            indexes[block, place], squares[block, place] = best, matrix[rows, best]
            matrix[rows, best] = np.inf
    return indexes, squares


def _iter_matmul_distance_blocks(
    points: np.ndarray, others: np.ndarray, added: np.ndarray | float = 0.0
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Squared distances plus ``added`` from one matrix product per block, and a bound on each row's error.

    Every block overwrites the one before.
    """
    middle = others.mean(axis=0)
    points, others = points - middle, others - middle
    mine = np.square(points).sum(axis=1)
    theirs = np.square(others).sum(axis=1) + added
    left = np.ascontiguousarray(np.column_stack([points, mine, np.ones(len(points))]))
    right = np.vstack([-2 * others.T, np.ones(len(others)), theirs])
    step = max(1, _PRODUCT_CELLS // len(others))
    errors = _ROUNDING_TOLERANCE * (mine + theirs.max())
    matrix = np.empty((min(step, len(points)), len(others)))
    for start in range(0, len(points), step):
        block = slice(start, start + step)
        yield block, np.matmul(
            left[block], right, out=matrix[: len(points) - start]
        ), errors[block]


def find_nearest_index(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The index of each point's ``nearest`` other. Plain differences are taken only where two come close to a tie."""
    indexes = np.empty(len(points), dtype=np.int64)
    clear = np.empty(len(points), dtype=bool)
    for block, matrix, errors in _iter_matmul_distance_blocks(points, others):
        rows = np.arange(len(matrix))
        best = matrix.argmin(axis=1)
        least = matrix[rows, best]
        matrix[rows, best] = np.inf
        indexes[block], clear[block] = best, matrix.min(axis=1) - least > 2 * errors
    indexes[~clear] = find_k_nearest(points[~clear], others)[0][:, 0]
    return indexes


def weighted_distance_sums(
    points: np.ndarray, others: np.ndarray, weights: np.ndarray, added: np.ndarray
) -> np.ndarray:
    """Each point's weighted sum of distances to the ``others``, whose squares are lengthened by ``added``."""
    sums = np.empty(len(points))
    for block, matrix, _ in _iter_matmul_distance_blocks(points, others, added):
        # The root magnifies the error of a square near zero, so the smallest comes from plain differences.
        best = matrix.argmin(axis=1)
        matrix[np.arange(len(matrix)), best] = (
            np.square(points[block] - others[best]).sum(axis=1) + added[best]
        )
        sums[block] = np.sqrt(np.abs(matrix, out=matrix), out=matrix) @ weights
    return sums


def kmeans_partial_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """The assignment step of k-means, as one vector that adds up across batches.

    Per centre it holds the weight, the cost and the coordinate sums of the points nearest to it. Distances
    are compared to nine decimals, and ties go to the earlier centre.
    """
    squares = squared_distances(centres, points)
    cluster = np.rint(np.sqrt(squares) * 1e9).argmin(axis=0)
    amounts = (1.0, squares[cluster, np.arange(len(points))], *points.T)
    return np.column_stack(
        [np.bincount(cluster, weights * amount, len(centres)) for amount in amounts]
    ).ravel()


def gmm_partial_sums(
    points: np.ndarray, weights: np.ndarray, shares, means, covariances
) -> np.ndarray:
    """The expectation step of a Gaussian mixture, as one vector that adds up across batches.

    It holds the log-likelihood and then, per component, the weighted outer products of (1, point).
    """
    factors = np.linalg.cholesky(covariances)
    whitened = np.linalg.inv(factors) @ (points.T[None] - means[:, :, None])
    log_volumes = (
        np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        + points.shape[1] * np.log(2 * np.pi) / 2
    )
    log_joint = (np.log(shares) - log_volumes)[:, None] - np.square(whitened).sum(
        axis=1
    ) / 2
    peak = log_joint.max(axis=0)
    joint = np.exp(np.maximum(log_joint - peak, -700))
    density = joint.sum(axis=0)
    extended = np.column_stack([np.ones(len(points)), points])
    products = (extended.T[None] * (joint * (weights / density))[:, None, :]) @ extended
    return np.concatenate([[weights @ (peak + np.log(density))], products.ravel()])


def predict_forest(
    points: np.ndarray,
    forest: Mapping[str, np.ndarray],
    sizes: Collection[tuple[int, int]],
) -> dict[tuple[int, int], np.ndarray]:
    """Per (trees, depth), the class with the largest summed share in the nodes that each point reaches.

    One walk down each tree serves all the sizes.
    """
    values = points.ravel()
    starts = np.arange(len(points)) * points.shape[1]
    shares = {
        depth: np.zeros((len(points), forest["shares"].shape[1])) for _, depth in sizes
    }
    votes = {}
    for walked, root in enumerate(forest["roots"][: max(sizes)[0]], 1):
        node = np.full(len(points), root)
        for depth in range(1, max(shares) + 1):
            goes_right = (
                values[starts + forest["features"][node]] > forest["thresholds"][node]
            )
            node = forest["children"][2 * node + goes_right]
            if depth in shares:
                shares[depth] += forest["shares"][node]
        votes |= {
            (trees, depth): shares[depth].argmax(axis=1)
            for trees, depth in sizes
            if trees == walked
        }
    return votes


# Tasks receive these functions with their closures, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
