"""Random forests tuned by grid search on a validation set.

Trees are independent and trained top-down, so the first trees of a forest, truncated at a given depth, are
themselves a forest of that size and depth. Only the largest forest per leaf size is therefore trained,
and a single pass over the validation set scores every parameter combination. MLlib is used when the instances
fit in one task; otherwise ``binned_forest`` trains from their binned counts using the same split rules.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions import kernels
from studytide.operators.binned_forest import train_forests
from studytide.operators.evaluation import encode_label, decode_label, get_classes
from studytide.operators.points import collapse, sum_vectors
from studytide.operators.trees import to_mllib_instances, extract_tree_nodes
from studytide.session import (
    map_concurrently,
    run_concurrently,
    get_fanout_partition_count,
)
from studytide.sources.files import materialize

SEED = 42
INSTANCES_PER_POINT = 32
MAX_NODES = (
    10_000_000  # across all forests in one broadcast; a node takes about 60 bytes
)

_TREES_PER_FIT = (
    25  # a forest is trained in blocks of trees that are fitted concurrently
)
_MAX_FITS = 12
_POINTS_PER_TASK = 200_000  # MLlib scans every point for every tree and level


class ForestParams(NamedTuple):
    trees: int
    max_depth: int
    min_leaf_rows: int


PARAM_GRID = tuple(
    ForestParams(*values) for values in product((50, 100), (5, 10, 15), (5, 10, 15))
)


class Forest(NamedTuple):
    """A fitted forest in the schema of ``extract_tree_nodes``, traversed no deeper than ``setting.max_depth``."""

    nodes: DataFrame
    setting: ForestParams
    features: Sequence[str]
    classes: Sequence[str]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``, the class with the highest mean probability across the leaves that a row reaches."""
        trees_bc = rows.sparkSession.sparkContext.broadcast(_flatten_trees(self.nodes))
        size = self.setting[:2]

        @F.pandas_udf("int")
        def predict_batch(points: pd.DataFrame) -> pd.Series:
            unique_points, inverse = np.unique(
                points.to_numpy(float), axis=0, return_inverse=True
            )
            return pd.Series(
                kernels.predict_forest(unique_points, trees_bc.value, [size])[size][
                    inverse
                ]
            )

        predictions = rows.withColumn("_vote", predict_batch(F.struct(*self.features)))
        return predictions.select(
            *rows.columns, decode_label("_vote", self.classes).alias("predicted")
        )


class GridSearchResult(NamedTuple):
    accuracies: dict[ForestParams, float | None]
    training_rows: int
    validation_rows: int
    best: Forest


def grid_search_forests(
    training: DataFrame,
    validation: DataFrame,
    label_col: str,
    features: Sequence[str],
    grid: Sequence[ForestParams] = PARAM_GRID,
    instances_per_point: int | None = INSTANCES_PER_POINT,
) -> GridSearchResult:
    """Fit every parameter combination and select the best by validation accuracy; ties go to the smallest parameters.

    Every row contributes its full weight, but duplicate rows are merged into at most ``instances_per_point``
    weighted instances, each of which the bootstrap samples as a unit. None uses one instance per row, so cost scales
    with the total row count rather than the distinct count. Each forest is independent of the rest of the grid.
    """
    spark = training.sparkSession
    training, validation = run_concurrently(
        spark,
        partial(
            _to_weighted_instances,
            training.select(label_col, *features),
            instances_per_point,
        ),
        partial(collapse, validation, [label_col, *features]),
    )
    classes = get_classes(training, label_col)
    if not classes:
        raise ValueError("there are no labelled rows to train on")
    num_points, training_rows = training.select(F.count("*"), F.sum(WEIGHT)).first()

    nodes = _fit_forests(training, num_points, label_col, classes, features, grid)
    validation_rows, correct = _score(
        validation.withColumn("code", encode_label(label_col, classes)),
        features,
        nodes,
        grid,
    )
    accuracies = {
        params: correct[params] / validation_rows if validation_rows else None
        for params in sorted(grid)
    }
    best_params = max(sorted(grid), key=correct.get)
    best_model = Forest(
        nodes[best_params.min_leaf_rows].where(F.col("tree") < best_params.trees),
        best_params,
        features,
        classes,
    )
    return GridSearchResult(accuracies, training_rows, validation_rows, best_model)


def _to_weighted_instances(
    rows: DataFrame, instances_per_point: int | None
) -> DataFrame:
    if instances_per_point is None:
        return materialize(rows.withColumn(WEIGHT, F.lit(1)), "instances")
    count_sql = f"least({WEIGHT}, {instances_per_point})"
    weights = F.expr(
        f"explode(transform(sequence(0, {count_sql} - 1), part -> ({WEIGHT} + part) div {count_sql}))"
    )
    return collapse(rows, rows.columns).withColumn(WEIGHT, weights)


def _fit_forests(
    points: DataFrame,
    num_points: int,
    label_col: str,
    classes: Sequence[str],
    features: Sequence[str],
    grid: Sequence[ForestParams],
) -> dict[int, DataFrame]:
    """Fit one forest per leaf size with the grid's maximum tree count and depth, and return their nodes.

    MLlib holds trees on the driver during training, so concurrent fits are limited to what keeps the cores busy.
    """
    spark = points.sparkSession
    num_trees, depth, _ = map(max, zip(*grid))
    leaf_sizes = sorted({params.min_leaf_rows for params in grid})
    features_per_node = math.isqrt(len(features))
    if num_points > _POINTS_PER_TASK:
        forest_kwargs = {
            "trees": num_trees,
            "depth": depth,
            "leaf_sizes": leaf_sizes,
            "features_per_node": features_per_node,
        }
        return train_forests(
            points,
            encode_label(label_col, classes),
            len(classes),
            features,
            **forest_kwargs,
            seed=SEED,
        )
    instances = to_mllib_instances(points.coalesce(1), label_col, classes, features)
    parallelism = min(spark.sparkContext.defaultParallelism + 1, _MAX_FITS)

    def fit_block(block: tuple[int, int]) -> DataFrame:
        leaf_size, first_tree = block
        estimator = RandomForestClassifier(
            numTrees=_TREES_PER_FIT,
            maxDepth=depth,
            minInstancesPerNode=leaf_size,
            featureSubsetStrategy=str(features_per_node),
            weightCol=WEIGHT,
            cacheNodeIds=True,
            checkpointInterval=-1,  # tree depth already bounds the lineage
            seed=SEED
            + first_tree
            * 1_000_003,  # MLlib adds the partition index to the seed, so space seeds far apart
        )
        return extract_tree_nodes(spark, estimator.fit(instances)).withColumn(
            "tree", F.col("tree") + first_tree
        )

    blocks = list(product(leaf_sizes, range(0, num_trees, _TREES_PER_FIT)))
    nodes_by_leaf_size: dict[int, list[DataFrame]] = {}
    for (leaf_size, _), nodes in zip(
        blocks, map_concurrently(spark, fit_block, blocks, parallelism)
    ):
        nodes_by_leaf_size.setdefault(leaf_size, []).append(nodes)
    return {
        leaf_size: reduce(DataFrame.unionByName, nodes)
        for leaf_size, nodes in nodes_by_leaf_size.items()
    }


def _score(
    points: DataFrame,
    features: Sequence[str],
    nodes: Mapping[int, DataFrame],
    grid: Sequence[ForestParams],
) -> tuple[int, dict[ForestParams, int]]:
    """Return the points' total weight and, per parameter combination, the weight with a correctly predicted ``code``.

    Forests that are too large to broadcast together are evaluated in separate passes.
    """
    spark, features, param_tuples = (
        points.sparkSession,
        list(features),
        [tuple(params) for params in grid],
    )
    if len(nodes) > 1 and reduce(DataFrame.union, nodes.values()).count() > MAX_NODES:
        results = [
            _score(
                points,
                features,
                {leaf_size: forest},
                [params for params in grid if params.min_leaf_rows == leaf_size],
            )
            for leaf_size, forest in nodes.items()
        ]
        return results[0][0], {
            params: weight
            for _, correct in results
            for params, weight in correct.items()
        }
    forests_bc = spark.sparkContext.broadcast(
        dict(zip(nodes, map_concurrently(spark, _flatten_trees, nodes.values())))
    )

    def score_batch(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        vectors = batch[features].to_numpy(float)
        labels = batch["code"].to_numpy()
        weights = batch[WEIGHT].to_numpy()
        sizes = {params[:2] for params in param_tuples}
        predictions = {
            leaf_size: kernels.predict_forest(vectors, forest, sizes)
            for leaf_size, forest in forests_bc.value.items()
        }
        correct = (
            weights[predictions[leaf_size][num_trees, depth] == labels].sum()
            for num_trees, depth, leaf_size in param_tuples
        )
        yield 0, np.array([weights.sum(), *correct], dtype=float)

    repartitioned = points.select(*features, "code", WEIGHT).repartition(
        get_fanout_partition_count(spark), *features
    )
    total_weight, *correct = (
        sum_vectors(repartitioned, score_batch)
        .get(0, np.zeros(len(grid) + 1))
        .astype(int)
        .tolist()
    )
    forests_bc.destroy()
    return total_weight, dict(zip(grid, correct))


def _flatten_trees(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Flatten all trees into the arrays that ``kernels.predict_forest`` traverses; leaves point to themselves."""
    if nodes.count() > MAX_NODES:
        raise ValueError(
            f"a forest of over {MAX_NODES} nodes is too large to send to tasks; choose larger leaves"
        )
    table = nodes.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    node, left, right = (table[name].to_numpy() for name in ("node", "left", "right"))
    root = np.arange(len(node)) - node
    weights = (
        table["class_weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(node), -1)
    )
    return {
        "roots": np.unique(root),
        "features": table["feature"].to_numpy().clip(min=0),
        "thresholds": table["threshold"].fill_null(np.inf).to_numpy(),
        "children": np.column_stack(
            [root + np.where(child < 0, node, child) for child in (left, right)]
        ).ravel(),
        "shares": weights / weights.sum(axis=1, keepdims=True).clip(min=1e-300),
    }
