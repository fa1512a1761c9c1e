"""Distributed connected components.

Each task contracts its partition of the edges into star graphs, and pointer jumping then merges the stars across
partitions. This is the alternating algorithm of Kiveris et al. (2014) with union-find replacing the small-star step.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.operators.joins import spread_join
from studytide.sources.files import materialize, materialize_with_count

EDGE_SCHEMA = "child long, parent long"


def _build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    is_child = nodes != nodes[root]
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_partitions(edges: DataFrame, max_buffered_edges: int) -> DataFrame:
    """Contract each partition into star graphs, buffering up to roughly ``max_buffered_edges`` edges in memory."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            if num_edges >= max_buffered_edges:
                yield _build_star_edges(
                    *(column.to_numpy() for column in pa.Table.from_batches(buffer))
                )
                buffer, num_edges = [], 0
            buffer.append(batch)
            num_edges += len(batch)
        if buffer:
            yield _build_star_edges(
                *(column.to_numpy() for column in pa.Table.from_batches(buffer))
            )

    return edges.select("child", "parent").mapInArrow(contract, EDGE_SCHEMA)


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each node (``child``) to its component's smallest id (``parent``), given two non-null id columns.

    The smallest id of a component has no row of its own. Duplicate edges and self-loops do not affect the result.
    """
    pairs = edges.toDF("one", "other").filter("one != other")
    pairs = pairs.selectExpr(
        "greatest(one, other) as child", "least(one, other) as parent"
    )
    edges, num_edges = materialize_with_count(pairs, "links")
    while num_edges > links_per_task:
        # Contract before the shuffle so that even a high-degree child has only a few edges per task.
        by_child = _contract_partitions(edges, links_per_task).repartition(
            math.ceil(num_edges / links_per_task), "child"
        )
        stars, num_edges = materialize_with_count(
            _contract_partitions(by_child, 2 * links_per_task), "stars"
        )
        min_parents, num_children = materialize_with_count(
            stars.groupBy("child").agg(F.min("parent").alias("parent")), "lowest"
        )
        updated_edges = spread_join(
            stars, min_parents.toDF("parent", "above"), ["parent"], "left"
        )
        updated_edges = updated_edges.selectExpr(
            "child", "coalesce(above, parent) as parent", "above is not null as moved"
        )
        edges, num_updated = materialize_with_count(updated_edges, "links", "moved")
        if num_children == num_edges and not num_updated:
            return min_parents
    return materialize(_contract_partitions(edges.coalesce(1), links_per_task), "stars")
