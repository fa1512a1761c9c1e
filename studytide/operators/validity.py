"""Cluster validity metrics (compactness and separation) for weighted points."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytide.columns import WEIGHT
from studytide.functions import kernels
from studytide.functions.geometry import squared_distance
from studytide.operators.joins import attach_summary
from studytide.operators.points import importance_sample, weighted_mean
from studytide.session import get_fanout_partition_count

_EPSILON = 1e-12
_SILHOUETTE_PIVOTS = 192
_MAX_CELLS = 1_000_000


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _squared_distance(point: Column, other: Column) -> Column:
    return _array_sum(F.zip_with(point, other, lambda x, y: (x - y) * (x - y)))


def _davies_bouldin_ratio(cluster: Column, other: Column) -> Column:
    """Divide two clusters' total scatter by their centroid distance. Zero distance gives NaN, which sorts highest."""
    centroid_distance = F.sqrt(_squared_distance(cluster.centre, other.centre))
    return (
        F.when(cluster.id == other.id, 0.0)
        .when(centroid_distance < _EPSILON, float("nan"))
        .otherwise((cluster.scatter + other.scatter) / centroid_distance)
    )


def compute_dispersion_indices(
    points_df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Compute the within-cluster sum of squares and the Calinski-Harabasz and Davies-Bouldin indices per group.

    An index is null where it is undefined: for a single cluster, zero dispersion, or coincident centroids.
    """
    key_cols = [*group_cols, cluster_col]
    centroids_df = points_df.groupBy(key_cols).agg(
        weighted_mean(features).alias("centre")
    )
    clusters_df = (
        attach_summary(points_df, centroids_df, key_cols)
        .withColumn("square", squared_distance(features, "centre"))
        .groupBy(*key_cols, "centre")
        .agg(
            F.expr(f"sum({WEIGHT}) as {WEIGHT}"),
            F.expr(f"sum({WEIGHT} * square) as within"),
            F.expr(f"sum({WEIGHT} * sqrt(square)) / sum({WEIGHT}) as scatter"),
        )
    )
    totals_df = clusters_df.groupBy(*group_cols).agg(
        F.expr(f"sum({WEIGHT}) as points"),
        F.expr("int(count(*)) as clusters"),
        F.expr("sum(within) as wcss"),
        F.expr(
            f"collect_list(struct({cluster_col} as id, {WEIGHT}, centre, scatter)) as parts"
        ),
        weighted_mean([f"centre[{index}]" for index in range(len(features))]).alias(
            "mean"
        ),
    )
    n = F.col("points")
    k = F.col("clusters")
    wcss = F.col("wcss")
    bcss = _array_sum(
        F.transform(
            "parts",
            lambda cluster: cluster[WEIGHT]
            * _squared_distance(cluster.centre, F.col("mean")),
        )
    )
    max_ratios = F.transform(
        "parts",
        lambda cluster: F.array_max(
            F.transform("parts", lambda other: _davies_bouldin_ratio(cluster, other))
        ),
    )
    indices = {
        "calinski_harabasz": F.when(
            (k > 1) & (wcss >= _EPSILON), bcss / (k - 1) * (n - k) / wcss
        ),
        "davies_bouldin": F.when(
            k > 1, F.nanvl(_array_sum(max_ratios) / k, F.lit(None))
        ),
    }
    return totals_df.withColumns(indices).drop("parts", "mean")


def compute_silhouette_scores(
    points_df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    features: Sequence[str],
) -> DataFrame:
    """Compute each cluster's size (``points``) and mean Euclidean ``silhouette`` (null in single-cluster groups).

    The exact score requires all pairwise distances. Instead, each cluster is split into a few hundred Voronoi
    cells, and every point is scored against the cells' exact sizes, means and variances. The error is second
    order in the cell width and vanishes for clusters with few distinct points. The cells are broadcast,
    so too many clusters raise a ``ValueError``.
    """
    key_cols, features = [*group_cols, cluster_col], list(features)
    points_df = points_df.select(*key_cols, *features, WEIGHT)
    repartitioned_df = points_df.repartition(
        get_fanout_partition_count(points_df.sparkSession), *key_cols, *features
    ).sortWithinPartitions(*key_cols)
    samples = importance_sample(points_df, key_cols, features, _SILHOUETTE_PIVOTS)
    pivots = {cluster_key: sample.points for cluster_key, sample in samples.items()}
    if sum(map(len, pivots.values())) > _MAX_CELLS:
        raise ValueError("too many clusters to score in one run")
    broadcast = points_df.sparkSession.sparkContext.broadcast
    cell_stats = broadcast(
        _summarize_pivot_cells(repartitioned_df, key_cols, features, broadcast(pivots))
    )

    def estimate_mean_distance(points: np.ndarray, target_key: tuple) -> np.ndarray:
        sizes, means, variances = cell_stats.value[target_key]
        # Only variance orthogonal to the point-to-cell direction increases the mean distance to a cell.
        orthogonal_variances = variances * (1 - 1 / len(features))
        return (
            kernels.weighted_distance_sums(points, means, sizes, orthogonal_variances)
            / sizes.sum()
        )

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cluster_key, cluster_pdf in kernels.iter_groups(batch, key_cols):
                points, cluster_size = (
                    cluster_pdf[features].to_numpy(),
                    cell_stats.value[cluster_key][0].sum(),
                )
                other_keys = (
                    key
                    for key in cell_stats.value
                    if key != cluster_key and key[:-1] == cluster_key[:-1]
                )
                inter_distances = [
                    estimate_mean_distance(points, key) for key in other_keys
                ]
                scores = np.full(len(cluster_pdf), 0.0 if inter_distances else np.nan)
                if inter_distances and cluster_size > 1:
                    intra_distance = (
                        estimate_mean_distance(points, cluster_key)
                        * cluster_size
                        / (cluster_size - 1)
                    )
                    nearest_distance = np.min(inter_distances, axis=0)
                    denominator = np.maximum(intra_distance, nearest_distance)
                    np.divide(
                        nearest_distance - intra_distance,
                        denominator,
                        out=scores,
                        where=denominator > _EPSILON,
                    )
                yield cluster_pdf[[*key_cols, WEIGHT]].assign(score=scores)

    scored_df = repartitioned_df.mapInPandas(
        score_batches,
        StructType(points_df.select(*key_cols, WEIGHT).schema.fields).add(
            "score", "double"
        ),
    )
    return scored_df.groupBy(key_cols).agg(
        F.expr(f"sum({WEIGHT}) as points"),
        F.expr(f"sum({WEIGHT} * score) / sum({WEIGHT}) as silhouette"),
    )


def _summarize_pivot_cells(
    points_df: DataFrame, key_cols: list[str], features: list[str], pivots: Broadcast
) -> dict[tuple, tuple]:
    """Return the size, mean and total variance of each pivot's Voronoi cell, keyed by cluster."""

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cluster_key, cluster_pdf in kernels.iter_groups(batch, key_cols):
                points = cluster_pdf[features].to_numpy()
                cluster_pivots = pivots.value[cluster_key]
                cell_ids = kernels.find_nearest_index(points, cluster_pivots)
                yield cluster_pdf.assign(
                    cell=cell_ids,
                    square=np.square(points - cluster_pivots[cell_ids]).sum(axis=1),
                )

    assigned_df = points_df.mapInPandas(
        assign_cells,
        StructType(list(points_df.schema)).add("cell", "long").add("square", "double"),
    )
    summary_df = assigned_df.groupBy(*key_cols, "cell").agg(
        F.sum(WEIGHT).alias("size"),
        weighted_mean([*features, "square"]).alias("moments"),
    )
    cell_stats = {}
    for cluster_key, cells_pdf in kernels.iter_groups(
        summary_df.toArrow().to_pandas(), key_cols
    ):
        moments = np.stack(cells_pdf["moments"])
        means = moments[:, :-1]
        pivot_offsets = moments[:, :-1] - pivots.value[cluster_key][cells_pdf["cell"]]
        variances = (moments[:, -1] - np.square(pivot_offsets).sum(axis=1)).clip(min=0)
        cell_stats[cluster_key] = cells_pdf["size"].to_numpy(float), means, variances
    return cell_stats
