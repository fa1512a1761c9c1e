"""Exact k-nearest-neighbour joins.

Points are partitioned into the Voronoi cells of sampled pivots. Each query first searches its own cell,
which gives an upper bound on the distance to its neighbours. It then probes only the other cells
within that bound (Lu, Shen, Chen and Ooi, 2012). The choice of pivots affects only the partitioning,
never the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytide.functions import kernels
from studytide.operators.joins import attach_summary, salt_hot_keys
from studytide.operators.points import uniform
from studytide.session import get_fanout_partition_count
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small

CELL_POINTS = 1024  # target distinct points per cell, or the square root of the group's count if larger

_MAX_PIVOTS = 1_000_000
_EPSILON = (
    1e-9  # prevents rounding errors from pruning a cell that contains a tied neighbour
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    groups: Sequence[str],
    coordinates: Sequence[str],
    k: int,
    points_per_cell: int = CELL_POINTS,
) -> DataFrame:
    """Return one row per distinct query point with its ``k`` nearest candidates in the same group.

    Coordinates must be non-null doubles. Candidates need an ``id`` to break ties; any extra columns are passed
    through. ``neighbours`` lists them in ascending order of squared distance (``square``).
    """
    point_cols = [*groups, *coordinates]
    coordinates = list(coordinates)
    payload_cols = [
        "id",
        *(name for name in candidates.columns if name not in (*point_cols, "id")),
    ]
    # Among duplicate points, only the k lowest ids can be selected. Spark drops the rest before the shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy(point_cols).orderBy("id"))
    candidates = materialize(
        candidates.withColumn("copy", duplicate_rank).where(F.col("copy") <= k),
        "candidates",
    )
    pivots = _sample_pivots(
        candidates.where("copy = 1"), groups, coordinates, points_per_cell
    )

    candidates = _assign_cells(
        candidates.select(*point_cols, *payload_cols), groups, coordinates, pivots
    )
    queries = _assign_cells(
        queries.select(point_cols).distinct(), groups, coordinates, pivots
    )
    if pivots:
        candidates, queries = materialize(candidates, "cells"), materialize(
            queries, "queries"
        )
    matches = _search_within_cells(
        queries, candidates, groups, coordinates, payload_cols, k
    )
    if pivots:
        matches = materialize(matches, "home")
        probes = materialize(
            _find_cells_to_probe(
                matches.where("is_last"), groups, coordinates, pivots, k
            ),
            "visits",
        )
        matches = matches.unionByName(
            _search_within_cells(
                probes, candidates, groups, coordinates, payload_cols, k
            )
        )
    top_k = F.slice(
        F.sort_array(F.collect_list(F.struct("square", *payload_cols))), 1, k
    )
    return matches.groupBy(point_cols).agg(top_k.alias("neighbours"))


def _sample_pivots(
    distinct_points: DataFrame,
    groups: Sequence[str],
    coordinates: list[str],
    points_per_cell: int,
) -> Broadcast | None:
    """Sample and broadcast pivots for each group that needs multiple cells, or return None if no group does."""
    group_sizes = distinct_points.groupBy(*groups).agg(F.count("*").alias("_points"))
    is_sampled = (
        uniform(*coordinates) * F.greatest(F.lit(points_per_cell), F.sqrt("_points"))
        < 1
    )
    sampled = attach_summary(distinct_points, group_sizes, groups).where(
        (F.col("_points") > points_per_cell) & is_sampled
    )
    pivots = {}
    for row in sorted(
        collect_small(sampled.select(*groups, *coordinates), "pivots", _MAX_PIVOTS)
    ):
        pivots.setdefault(tuple(row[: len(groups)]), []).append(row[len(groups) :])
    multi_cell_pivots = {
        key: np.array(points) for key, points in pivots.items() if len(points) > 1
    }
    return (
        distinct_points.sparkSession.sparkContext.broadcast(multi_cell_pivots)
        if multi_cell_pivots
        else None
    )


def _assign_cells(
    df: DataFrame,
    groups: Sequence[str],
    coordinates: list[str],
    pivots: Broadcast | None,
) -> DataFrame:
    if not pivots:
        return df.withColumn("cell", F.lit(0).cast("long"))

    def assign_nearest_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group_pdf in kernels.iter_groups(batch, groups):
                points = group_pdf[coordinates].to_numpy()
                centres = pivots.value.get(key)
                yield group_pdf.assign(
                    cell=(
                        0
                        if centres is None
                        else kernels.find_k_nearest(points, centres)[0][:, 0]
                    )
                )

    return df.mapInPandas(
        assign_nearest_pivot, StructType(list(df.schema)).add("cell", "long")
    )


def _search_within_cells(
    queries: DataFrame,
    candidates: DataFrame,
    groups: Sequence[str],
    coordinates: list[str],
    payload_cols: list[str],
    k: int,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates within its assigned cell."""
    query_cols = [*groups, *coordinates, "cell"]

    def search_cell(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.sort_values("id")
        indexes, sq_distances = kernels.find_k_nearest(
            query_pdf[coordinates].to_numpy(), candidate_pdf[coordinates].to_numpy(), k
        )
        query_indexes, ranks = np.indices(indexes.shape).reshape(2, -1)
        sides = [
            query_pdf[query_cols].iloc[query_indexes],
            candidate_pdf[payload_cols].iloc[indexes.ravel()],
        ]
        matches = pd.concat([side.reset_index(drop=True) for side in sides], axis=1)
        return matches.assign(
            square=sq_distances.ravel(),
            found=indexes.shape[1],
            is_last=ranks == indexes.shape[1] - 1,
        )

    schema = StructType(
        [*queries.select(query_cols).schema, *candidates.select(payload_cols).schema]
    )
    schema.add("square", "double").add("found", "long").add("is_last", "boolean")
    queries, candidates, key_cols = salt_hot_keys(
        queries, candidates, [*groups, "cell"]
    )
    # The search is expensive relative to its input size, so adaptive execution must not coalesce these partitions.
    query_df, candidate_df = (
        side.repartition(get_fanout_partition_count(side.sparkSession), *key_cols)
        for side in (queries, candidates)
    )
    return (
        query_df.groupBy(key_cols)
        .cogroup(candidate_df.groupBy(key_cols))
        .applyInPandas(search_cell, schema)
    )


def _find_cells_to_probe(
    farthest_matches: DataFrame,
    groups: Sequence[str],
    coordinates: list[str],
    pivots: Broadcast,
    k: int,
) -> DataFrame:
    """Find the other cells whose boundary is no farther from a query than its farthest match in its own cell."""
    query_cols = [*groups, *coordinates, "cell"]

    def find_cells_within_bound(
        queries: pd.DataFrame, centres: np.ndarray, sq_distances: np.ndarray
    ) -> pd.DataFrame:
        row_indexes = np.arange(len(queries))
        own_cells = queries["cell"].to_numpy()
        sq_bound = np.where(
            queries["found"] == k, queries["square"], np.finfo(float).max
        )
        if len(centres) >= k:  # pivots are candidates too
            sq_bound = np.minimum(
                sq_bound, np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
            )
        # The query is `sq_diffs / (2 * pivot_distances)` from the hyperplane separating its pivot from another.
        pivot_distances = np.sqrt(
            kernels.squared_distances(centres[own_cells], centres)
        )
        sq_diffs = (
            sq_distances * (1 - _EPSILON)
            - sq_distances[row_indexes, own_cells][:, None]
        )
        should_probe = sq_diffs <= 2 * pivot_distances * (
            np.sqrt(sq_bound)[:, None] * (1 + _EPSILON)
        )
        should_probe[row_indexes, own_cells] = False
        query_indexes, cells = should_probe.nonzero()
        return queries[query_cols].iloc[query_indexes].assign(cell=cells)

    def generate_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group_pdf in kernels.iter_groups(batch, groups):
                if (centres := pivots.value.get(key)) is not None:
                    for block, sq_distances in kernels.iter_distance_blocks(
                        group_pdf[coordinates].to_numpy(), centres
                    ):
                        yield find_cells_within_bound(
                            group_pdf.iloc[block], centres, sq_distances
                        )

    return farthest_matches.mapInPandas(
        generate_probes, farthest_matches.select(query_cols).schema
    )
