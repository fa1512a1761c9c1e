"""Test that forests trained on binned counts follow the same rules as MLlib forests trained on individual rows."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.operators.binned_forest import train_forests
from studytide.operators.forest import ForestParams, grid_search_forests
from studytide.operators.trees import to_mllib_instances, extract_tree_nodes

AXES, CLASSES = ["x", "y"], ["0", "1", "2"]


@pytest.fixture
def rows(spark) -> DataFrame:
    label_expr = "string(int(x * 9 > y - 4) + int(id % 7 = 0)) as name"
    return spark.range(900).selectExpr(
        "sin(id % 300) as x",
        "double(id * id % 17) as y",
        label_expr,
        "1 + id % 13 as weight",
    )


def train_test_forests(df: DataFrame, **options) -> dict[int, DataFrame]:
    return train_forests(
        df, F.col("name").cast("int"), len(CLASSES), AXES, seed=1, **options
    )


def build_nested_trees(nodes: DataFrame) -> list[tuple]:
    nodes_by_id = {(row.tree, row.node): row for row in nodes.collect()}

    def build_subtree(tree: int, node: int) -> tuple:
        row = nodes_by_id[tree, node]
        split = (
            ()
            if row.left < 0
            else (
                row.feature,
                row.threshold,
                build_subtree(tree, row.left),
                build_subtree(tree, row.right),
            )
        )
        return row.class_weights, *split

    return [
        build_subtree(tree, node) for tree, node in sorted(nodes_by_id) if node == 0
    ]


def test_tree_without_sampling_matches_mllib_with_partitioned_aggregation(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("studytide.operators.binned_forest._CELLS_PER_TASK", 300)
    monkeypatch.setattr("studytide.operators.binned_forest._HISTOGRAM_VALUES", 600)
    forests = train_test_forests(
        rows, trees=1, depth=5, leaf_sizes=[5, 40], features_per_node=2, bootstrap=False
    )
    mllib_params = {
        "numTrees": 1,
        "maxDepth": 5,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
        "weightCol": "weight",
    }
    for leaf_size, nodes in forests.items():
        estimator = RandomForestClassifier(
            minInstancesPerNode=leaf_size, **mllib_params
        )
        assert build_nested_trees(nodes) == build_nested_trees(
            extract_tree_nodes(
                spark, estimator.fit(to_mllib_instances(rows, "name", CLASSES, AXES))
            )
        )
    assert forests[5].count() > forests[40].count() > 3


def test_bootstrap_samples_instances_in_same_bin_independently(spark):
    identical_df = spark.range(400).selectExpr(
        "1d as x", "2d as y", "'1' as name", "3 as weight"
    )
    roots = build_nested_trees(
        train_test_forests(
            identical_df, trees=300, depth=2, leaf_sizes=[1], features_per_node=1
        )[1]
    )
    sample_sizes = np.array([weights[1] / 3 for (weights,) in roots])
    assert sample_sizes.mean() == pytest.approx(
        400, abs=4
    ) and sample_sizes.std() == pytest.approx(20, abs=3)


def test_tree_is_independent_of_partitioning_and_other_trees(rows):
    small_forest = train_test_forests(
        rows.repartition(5), trees=2, depth=3, leaf_sizes=[5], features_per_node=1
    )[5]
    large_forest = train_test_forests(
        rows, trees=7, depth=3, leaf_sizes=[2, 5], features_per_node=1
    )[5]
    first, second = build_nested_trees(small_forest)
    assert [first, second] == build_nested_trees(large_forest)[:2] and first != second


def test_rejects_non_finite_feature(rows):
    with pytest.raises(Exception, match="y must be a finite number"):
        train_test_forests(
            rows.withColumn("y", F.expr("nullif(y, 4)")),
            trees=1,
            depth=1,
            leaf_sizes=[1],
            features_per_node=1,
        )


def test_large_input_uses_binned_training_with_comparable_accuracy(rows, monkeypatch):
    grid = [ForestParams(25, 3, 5), ForestParams(25, 6, 5)]
    expected = grid_search_forests(rows, rows, "name", AXES, grid)
    monkeypatch.setattr("studytide.operators.forest._POINTS_PER_TASK", 100)
    with patch.object(RandomForestClassifier, "fit", side_effect=AssertionError):
        actual = grid_search_forests(rows, rows, "name", AXES, grid)
    assert actual.training_rows == expected.training_rows == 900
    assert actual.accuracies == pytest.approx(expected.accuracies, abs=0.03)
    assert actual.best.predict(rows).filter("predicted = name").count() / 900 == max(
        actual.accuracies.values()
    )
