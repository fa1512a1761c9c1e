"""Histogram-based random forest training for large inputs, using counts of binned instances.

Splits depend only on a feature's bin, and the bootstrap samples each instance a Poisson(1) number of times.
The n instances with the same bins, class and weight are therefore equivalent to one cell sampled Poisson(n)
times. MLlib cannot exploit this and scans every instance for every tree and level. Here Spark counts the cells
once, then trains each level of all trees with one histogram aggregation. Splits follow the same rules as MLlib's.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions.features import finite_or_null
from studytide.operators.points import uniform
from studytide.session import map_concurrently
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small

MAX_BINS = 32

_THRESHOLD_SAMPLE_SIZE = 10_000  # as in MLlib, bin thresholds come from a sample; all instances are then binned
_CELLS_PER_TASK = 50_000
_HISTOGRAM_VALUES = (
    2**20
)  # histograms of a wide tree level are aggregated in chunks of this size


class _Level(NamedTuple):
    """A tree's nodes at one depth. The n-th split node has children 2n and 2n + 1 in the next level."""

    weights: np.ndarray  # per node and class
    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray  # highest bin routed to the left child

    @classmethod
    def of_leaves(cls, weights: np.ndarray) -> "_Level":
        return cls(
            weights,
            np.full(len(weights), -1, np.int32),
            np.zeros(len(weights), np.int8),
        )


class _Frontier(NamedTuple):
    """The state of a partially trained tree that is broadcast to tasks."""

    splits: list[
        tuple[np.ndarray, np.ndarray]
    ]  # ``feature`` and ``cut`` of each completed level
    is_open: np.ndarray  # whether each node of the deepest level can still be split
    tried: np.ndarray  # candidate split features per open node


def train_forests(
    instances: DataFrame,
    label_index: Column,
    classes: int,
    features: Sequence[str],
    *,
    trees: int,
    depth: int,
    leaf_sizes: Sequence[int],
    features_per_node: int,
    seed: int,
    bootstrap: bool = True,
) -> dict[int, DataFrame]:
    """Train one forest per minimum leaf size on the weighted instances, in the schema of ``extract_tree_nodes``.

    ``label_index`` is the zero-based class index, and features must be finite. Sampling is independent of the
    input partitioning.
    """
    spark = instances.sparkSession
    thresholds = _compute_bin_thresholds(instances, features, seed)
    cells = _bin_and_partition(
        instances, label_index, features, thresholds, trees
    ).persist()
    tree_levels = {
        key: [_Level.of_leaves(np.zeros((1, classes)))]
        for key in product(leaf_sizes, range(trees))
    }

    def build_frontier(tree: int, levels: list[_Level]) -> _Frontier:
        is_open = np.count_nonzero(levels[-1].weights, axis=1) != 1
        feature_order = (
            np.random.default_rng([seed, 0, tree, len(levels)])
            .random((is_open.sum(), len(features)))
            .argsort()
        )
        return _Frontier(
            [level[1:] for level in levels[:-1]],
            is_open,
            np.sort(feature_order[:, :features_per_node]),
        )

    try:
        for num_levels in range(1, depth + 1):
            frontiers = {
                key: build_frontier(key[1], levels)
                for key, levels in tree_levels.items()
                if len(levels) == num_levels
            }
            if not frontiers:
                break
            for key, nodes, feature, cut, child_weights in _find_best_splits(
                cells, frontiers, classes, seed if bootstrap else None
            ):
                level = tree_levels[key][-1]
                level.weights[nodes], level.feature[nodes], level.cut[nodes] = (
                    child_weights.sum(axis=1),
                    feature,
                    cut,
                )
                if (feature >= 0).any():
                    tree_levels[key].append(
                        _Level.of_leaves(
                            child_weights[feature >= 0].reshape(-1, classes)
                        )
                    )
    finally:
        cells.unpersist()

    def materialize_forest(leaf_size: int) -> DataFrame:
        nodes = pa.concat_tables(
            _build_node_table(tree, tree_levels.pop((leaf_size, tree)), thresholds)
            for tree in range(trees)
        )
        return materialize(spark.createDataFrame(nodes.combine_chunks()), "trees")

    return dict(
        zip(leaf_sizes, map_concurrently(spark, materialize_forest, leaf_sizes))
    )


def _compute_bin_thresholds(
    instances: DataFrame, features: Sequence[str], seed: int
) -> np.ndarray:
    """Compute each feature's ascending thresholds for bins of roughly equal weight, padded with infinity."""
    points = instances.groupBy(*features).agg(F.sum(WEIGHT).alias(WEIGHT))
    count, total_weight = instances.select(F.count("*"), F.sum(WEIGHT)).first()
    probability = F.least(
        F.lit(1.0),
        _THRESHOLD_SAMPLE_SIZE
        * F.greatest(F.lit(1 / count), F.col(WEIGHT) / total_weight),
    )
    # Cast to single precision so that floating-point noise in a scaled feature does not change the sample.
    sampled = points.filter(
        uniform(F.lit(seed), *(F.col(name).cast("float") for name in features))
        < probability
    )
    rows = collect_small(
        sampled.select(*features, F.col(WEIGHT) / probability),
        "sampled points",
        3 * _THRESHOLD_SAMPLE_SIZE,
    )
    sample = np.array(rows, dtype=float)
    thresholds = np.full((len(features), MAX_BINS - 1), np.inf)
    *columns, weights = sample[np.lexsort(sample.T)].T
    for feature_thresholds, column in zip(thresholds, columns):
        values, inverse = np.unique(column, return_inverse=True)
        cum_weights = np.bincount(inverse, weights).cumsum()
        splits = np.arange(MAX_BINS - 1)
        if len(values) > MAX_BINS:
            nearest = np.searchsorted(
                (cum_weights[:-1] + cum_weights[1:]) / 2,
                (splits + 1) * cum_weights[-1] / MAX_BINS,
                "right",
            )
            splits += np.maximum.accumulate(nearest - splits)
        splits = splits[splits < len(values) - 1]
        feature_thresholds[: len(splits)] = (values[splits] + values[splits + 1]) / 2
    return thresholds


def _bin_and_partition(
    instances: DataFrame,
    label_index: Column,
    features: Sequence[str],
    thresholds: np.ndarray,
    trees: int,
) -> DataFrame:
    """Count binned instances per cell, with one partition for each ``slice`` of cells and ``block`` of trees."""

    def bucketize(name: str, edges: np.ndarray) -> Column:
        bin_sql = " + ".join(
            [
                "0",
                *(
                    f"int({name} > {edge!r}d)"
                    for edge in edges[np.isfinite(edges)].tolist()
                ),
            ]
        )
        return F.when(
            finite_or_null(name).isNull(),
            F.raise_error(f"{name} must be a finite number"),
        ).otherwise(F.expr(bin_sql))

    binned = instances.select(
        F.array(*map(bucketize, features, thresholds)).alias("bins"),
        label_index.alias("code"),
        WEIGHT,
    )
    cells = materialize(
        binned.groupBy(binned.columns).agg(F.count("*").alias("instances")), "cells"
    )
    num_slices = math.ceil(cells.count() / _CELLS_PER_TASK)
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        math.lcm(num_slices, num_cores) // num_slices,
        math.ceil(4 * num_cores / num_slices),
        trees,
    )
    return (
        cells.withColumns(
            {
                "slice": F.pmod(F.hash(*binned.columns), num_slices),
                "blocks": F.lit(num_blocks),
            }
        )
        .withColumn("block", F.expr(f"explode(sequence(0, {num_blocks - 1}))"))
        .repartitionById(num_slices * num_blocks, F.expr("slice * blocks + block"))
        .sortWithinPartitions(binned.columns)
    )


def _find_best_splits(
    cells: DataFrame,
    frontiers: dict[tuple[int, int], _Frontier],
    classes: int,
    seed: int | None,
) -> Iterator[tuple]:
    """Yield each (leaf size, tree) with its open nodes, their best ``feature`` and ``cut``, and child class weights."""
    sc = cells.sparkSession.sparkContext
    # Broadcast plain tuples, because broadcast variables pickle classes by reference.
    frontiers_bc = sc.broadcast(
        {key: tuple(frontier) for key, frontier in frontiers.items()}
    )
    # Per candidate feature and bin, a node's histogram holds each class's weight followed by the sample count.
    histogram_shape = (
        next(iter(frontiers.values())).tried.shape[1],
        MAX_BINS,
        classes + 1,
    )
    chunk_size = max(1, _HISTOGRAM_VALUES // math.prod(histogram_shape))

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        partition = pa.concat_batches(buffered)
        slice_id, block_id, num_blocks = (
            partition[name][0].as_py() for name in ("slice", "block", "blocks")
        )
        labels, weights, counts = (
            partition[name].to_numpy() for name in ("code", WEIGHT, "instances")
        )
        bins = (
            partition["bins"]
            .flatten()
            .to_numpy()
            .astype(np.int8)
            .reshape(len(partition), -1)
        )
        for leaf_size, tree in (
            key for key in frontiers_bc.value if key[1] % num_blocks == block_id
        ):
            frontier = _Frontier(*frontiers_bc.value[leaf_size, tree])
            draws = (
                counts
                if seed is None
                else np.random.default_rng([seed, 1, tree, slice_id]).poisson(counts)
            )
            rows, nodes = _route_to_open_nodes(bins, np.flatnonzero(draws), frontier)
            for start in range(0, len(frontier.tried), chunk_size):
                candidates = frontier.tried[start : start + chunk_size]
                in_chunk = (nodes >= start) & (nodes < start + chunk_size)
                idx = rows[in_chunk]
                sums = _build_histograms(
                    bins[idx],
                    labels[idx],
                    weights[idx],
                    draws[idx],
                    nodes[in_chunk] - start,
                    candidates,
                    classes,
                )
                nonzero_indices = np.flatnonzero(sums != 0).astype(np.int32)
                values = (
                    [leaf_size],
                    [tree],
                    [start],
                    [nonzero_indices.tobytes()],
                    [sums[nonzero_indices].tobytes()],
                )
                yield pa.record_batch(
                    list(values), ["leaf_size", "tree", "first", "places", "sums"]
                )

    def select_splits(partials: pa.Table) -> pa.Table:
        leaf_size, tree, start = (partials[name][0].as_py() for name in group_cols)
        frontier = _Frontier(*frontiers_bc.value[leaf_size, tree])
        candidates, nodes = (
            values[start : start + chunk_size]
            for values in (frontier.tried, np.flatnonzero(frontier.is_open))
        )
        totals = np.zeros(len(candidates) * math.prod(histogram_shape))
        for indices, sums in zip(partials["places"], partials["sums"]):
            totals[np.frombuffer(indices.as_buffer(), np.int32)] += np.frombuffer(
                sums.as_buffer()
            )
        feature, cut, child_weights = _select_splits_by_gini(
            totals.reshape(-1, *histogram_shape), candidates, leaf_size
        )
        tree_key = {
            "leaf_size": np.full(len(nodes), leaf_size),
            "tree": np.full(len(nodes), tree),
        }
        return pa.table(
            {
                **tree_key,
                "node": nodes,
                "feature": feature,
                "cut": cut,
                "sides": _to_list_array(child_weights),
            }
        )

    group_cols = ["leaf_size", "tree", "first"]
    best_splits = (
        cells.mapInArrow(
            compute_partial_histograms,
            "leaf_size long, tree long, first long, places binary, sums binary",
        )
        .repartition(sc.defaultParallelism, *group_cols)
        .groupBy(group_cols)
        .applyInArrow(
            select_splits,
            "leaf_size long, tree long, node long, feature long, cut long, sides array<double>",
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("leaf_size", "tree", "node")])
    )
    frontiers_bc.destroy()
    leaf_size, tree, *columns = (
        column.to_numpy() for column in best_splits.columns[:-1]
    )
    columns.append(
        best_splits["sides"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, classes)
    )
    starts = np.flatnonzero(np.diff(leaf_size, prepend=-1) | np.diff(tree, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(tree)]):
        yield (leaf_size[start], tree[start]), *(
            column[start:end] for column in columns
        )


def _route_to_open_nodes(
    bins: np.ndarray, row_indices: np.ndarray, frontier: _Frontier
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``row_indices`` that reach an open node, and that node's index among the open nodes."""
    flat_bins = bins.ravel()
    offsets = row_indices * bins.shape[1]
    node = np.zeros(len(row_indices), np.intp)
    for feature, cut in frontier.splits:
        is_split = feature >= 0
        if not is_split.all():
            is_active = is_split[node]
            offsets = offsets[is_active]
            node = node[is_active]
        node = (2 * is_split.cumsum() - 2)[node] + (
            flat_bins[offsets + feature[node]] > cut[node]
        )
    in_open_node = frontier.is_open[node]
    return (
        offsets[in_open_node] // bins.shape[1],
        (frontier.is_open.cumsum() - 1)[node[in_open_node]],
    )


def _build_histograms(
    bins, labels, weights, draws, nodes, candidates: np.ndarray, classes: int
) -> np.ndarray:
    """Build flat histograms by node, candidate feature and bin: each class's sampled weight, then the sample count."""
    num_candidates = candidates.shape[1]
    sums = np.zeros(candidates.size * MAX_BINS * (classes + 1))
    for position, feature in enumerate(candidates.T):
        offsets = (
            (nodes * num_candidates + position) * MAX_BINS
            + bins[np.arange(len(bins)), feature[nodes]]
        ) * (classes + 1)
        np.add.at(sums, offsets + labels, draws * weights.astype(float))
        np.add.at(sums, offsets + classes, draws.astype(float))
    return sums


def _select_splits_by_gini(
    histograms: np.ndarray, candidates: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, ...]:
    """Select each node's first split with the highest Gini gain and at least ``leaf_size`` instances per child."""

    def compute_purity(sums: np.ndarray) -> np.ndarray:
        weights = sums[..., :-1]
        return np.einsum("...i,...i", weights, weights) / np.einsum(
            "...i->...", weights
        ).clip(min=1e-300)

    left = histograms.cumsum(axis=2)
    nodes = np.arange(len(histograms))
    right = left[:, :, -1:] - left
    is_valid = np.minimum(left[..., -1], right[..., -1]) >= leaf_size
    scores = np.where(
        is_valid, compute_purity(left) + compute_purity(right), 0
    ).reshape(len(nodes), -1)
    best_candidate, cut = np.divmod(scores.argmax(axis=1), MAX_BINS)
    has_gain = scores.max(axis=1) > compute_purity(left[:, 0, -1])
    child_weights = np.stack(
        [child[nodes, best_candidate, cut, :-1] for child in (left, right)], axis=1
    )
    return np.where(has_gain, candidates[nodes, best_candidate], -1), cut, child_weights


def _build_node_table(
    tree: int, levels: list[_Level], thresholds: np.ndarray
) -> pa.Table:
    """Build a tree's node table, pruning sibling leaves that predict the same class."""
    weights, feature, cut = map(np.concatenate, zip(*levels))
    parents = np.flatnonzero(feature >= 0)
    predictions = weights.argmax(axis=1)
    for _ in levels:
        feature[
            parents[
                (feature[1::2] < 0)
                & (feature[2::2] < 0)
                & (predictions[1::2] == predictions[2::2])
            ]
        ] = -1
    is_reachable = np.concatenate([[True], np.repeat(feature[parents] >= 0, 2)])
    weights = weights[is_reachable]
    feature = feature[is_reachable]
    cut = cut[is_reachable]
    is_leaf = feature < 0
    right = 2 * np.cumsum(feature >= 0, dtype=np.int32)
    return pa.table(
        {
            "tree": np.full(len(feature), tree, np.int32),
            "node": np.arange(len(feature), dtype=np.int32),
            "feature": feature,
            "threshold": pa.array(thresholds[feature, cut], mask=is_leaf),
            "left": np.where(is_leaf, -1, right - 1),
            "right": np.where(is_leaf, -1, right),
            "class_weights": _to_list_array(weights),
        }
    )


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values[0].size, values.ravel()
    )


# Pickle these functions by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
