"""Human-readable threshold rules that explain class labels, extracted from a shallow decision tree."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, Row

from studytide.columns import WEIGHT
from studytide.operators.evaluation import get_classes
from studytide.operators.trees import to_mllib_instances, extract_tree_nodes
from studytide.sources.frames import collect_small, create_local_df

DEFAULT_MAX_DEPTH = 3

_MAX_BINS = 512  # candidate splits per feature
_RULES_SCHEMA = """
    leaf int, lower_bounds array<double>, upper_bounds array<double>, rule_text string,
    predicted string, leaf_rows bigint, correct_rows bigint
"""

Bounds = dict[int, float]  # keyed by feature index


def extract_decision_rules(
    points_df: DataFrame,
    label_col: str,
    features: Sequence[str],
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Fit a Gini tree on weighted points and return each leaf's bounds, rule, majority class and row counts.

    Lower bounds are exclusive and upper bounds are inclusive; null means unbounded.
    """
    spark = points_df.sparkSession
    classes = get_classes(points_df, label_col)
    if not classes:
        return create_local_df(spark, [], _RULES_SCHEMA)
    classifier = RandomForestClassifier(
        numTrees=1,
        bootstrap=False,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        maxBins=_MAX_BINS,
        weightCol=WEIGHT,
        seed=42,
    )
    model = classifier.fit(to_mllib_instances(points_df, label_col, classes, features))
    nodes = {
        row.node: row
        for row in collect_small(extract_tree_nodes(spark, model), "tree nodes")
    }
    records = (
        {
            "leaf": leaf_id,
            "lower_bounds": [lower.get(index) for index in range(len(features))],
            "upper_bounds": [upper.get(index) for index in range(len(features))],
            "rule_text": _format_rule(features, lower, upper),
            "predicted": classes[np.argmax(leaf.class_weights)],
            "leaf_rows": round(sum(leaf.class_weights)),
            "correct_rows": round(max(leaf.class_weights)),
        }
        for leaf_id, (leaf, lower, upper) in enumerate(
            _iter_leaves(nodes, nodes[0], {}, {}), 1
        )
    )
    return create_local_df(spark, records, _RULES_SCHEMA)


def _iter_leaves(
    nodes: Mapping[int, Row], node: Row, lower: Bounds, upper: Bounds
) -> Iterator[tuple[Row, Bounds, Bounds]]:
    """Yield the leaves under ``node`` from left to right, each with the bounds of its decision path."""
    if node.threshold is None:
        yield node, lower, upper
    else:
        split = {node.feature: node.threshold}
        yield from _iter_leaves(nodes, nodes[node.left], lower, upper | split)
        yield from _iter_leaves(nodes, nodes[node.right], lower | split, upper)


def _format_rule(features: Sequence[str], lower: Bounds, upper: Bounds) -> str:
    conditions = []
    for index, name in enumerate(features):
        if index in lower:
            conditions.append(f"{name} > {lower[index]!r}")
        if index in upper:
            conditions.append(f"{name} <= {upper[index]!r}")
    return " and ".join(conditions) or "all rows"
