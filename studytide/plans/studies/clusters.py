"""Cluster count selection and k-means models initialised from existing categories."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import CATEGORY, FEATURES, METRICS, WEIGHT
from studytide.operators import kmeans
from studytide.operators import models as cluster_models
from studytide.operators.points import collapse, importance_sample, weighted_mean
from studytide.operators.validity import (
    compute_dispersion_indices,
    compute_silhouette_scores,
)
from studytide.session import run_concurrently, get_fanout_partition_count
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small, create_keyed_df, create_local_df

CLUSTER_COUNTS = range(2, 11)

_COORDINATES = cluster_models.coordinate_columns(METRICS)


def run_kmeans_sweep(
    points_df: DataFrame,
    group_cols: Sequence[str] = (),
    feature_cols: Sequence[str] = FEATURES,
    k_values: Sequence[int] = CLUSTER_COUNTS,
) -> DataFrame:
    """Fit k-means per group for each k in ``k_values`` with enough points, and compute four quality metrics."""
    points_df, model_key_cols = materialize(
        points_df.select(*group_cols, *feature_cols, WEIGHT), "points"
    ), [*group_cols, "k"]
    initial_centres = {
        (*group, k): centres
        for group, sample in importance_sample(
            points_df, group_cols, feature_cols, kmeans.INIT_SAMPLE_SIZE
        ).items()
        for k in k_values
        if len(centres := kmeans.init_centres(sample, k)) == k
    }
    fits = kmeans.run_until_converged(
        points_df, group_cols, feature_cols, initial_centres
    )

    repartitioned_df = points_df.repartition(
        get_fanout_partition_count(points_df.sparkSession), *feature_cols
    )
    per_k_df = repartitioned_df.withColumn("k", F.explode(F.lit(list(k_values))))
    assigned_df = kmeans.assign(
        per_k_df,
        model_key_cols,
        feature_cols,
        {key: fit.centres for key, fit in fits.items()},
    )
    assigned_df = materialize(assigned_df.filter("cluster is not null"), "assigned")
    dispersion_df, silhouette_df = run_concurrently(
        points_df.sparkSession,
        lambda: compute_dispersion_indices(
            assigned_df, model_key_cols, "cluster", feature_cols
        ).drop("wcss"),
        lambda: compute_silhouette_scores(
            assigned_df, model_key_cols, "cluster", feature_cols
        ),
    )
    records = {
        key: {"centres": fit.centres.tolist(), "wcss": fit.costs.sum()}
        for key, fit in fits.items()
    }
    return (
        create_keyed_df(
            per_k_df,
            model_key_cols,
            records,
            "centres array<array<double>>, wcss double",
        )
        .join(dispersion_df, model_key_cols)
        .join(
            silhouette_df.groupBy(model_key_cols).agg(
                F.expr("sum(points * silhouette) / sum(points) as silhouette")
            ),
            model_key_cols,
        )
        .select(
            *model_key_cols,
            "points",
            "centres",
            "wcss",
            "calinski_harabasz",
            "davies_bouldin",
            "silhouette",
        )
    )


class CategoryCentres(NamedTuple):
    points: DataFrame  # Weighted, standardised points
    statistics: DataFrame  # Statistics used to standardise the points
    names: dict[tuple, list[str]]  # Category names per group, in code point order
    centres: dict[tuple, np.ndarray]  # Category centroids per group, in the same order


def compute_category_centres(
    df: DataFrame, group_cols: Sequence[str]
) -> CategoryCentres:
    """Compute each stored category's centroid over its group's log-transformed, standardised metrics."""
    raw_df = collapse(df, [*group_cols, CATEGORY, *METRICS])
    statistics_df = cluster_models.feature_statistics(raw_df, group_cols, METRICS)
    points_df = cluster_models.standardise_features(
        raw_df, statistics_df, group_cols, METRICS
    )
    means_df = (
        points_df.filter(F.col(CATEGORY).isNotNull())
        .groupBy(*group_cols, CATEGORY)
        .agg(weighted_mean(_COORDINATES))
    )
    names, centres = {}, {}
    for *key, category, mean in sorted(collect_small(means_df, "categories")):
        names.setdefault(tuple(key), []).append(category)
        centres.setdefault(tuple(key), []).append(mean)
    return CategoryCentres(
        points_df,
        statistics_df,
        names,
        {key: np.array(group_centres) for key, group_centres in centres.items()},
    )


def refine_categories(
    df: DataFrame, group_cols: Sequence[str], max_iterations: int = 10
) -> DataFrame:
    """Run k-means initialised from the category means, so that each centroid keeps its category name.

    Returns each final centroid in standardised coordinates, the number of rows assigned to it in the last
    iteration, and how many of those already had its category (``kept_rows``).
    """
    points_df, _, names, centres = compute_category_centres(df, group_cols)
    points_df = materialize(
        points_df.select(*group_cols, CATEGORY, *_COORDINATES, WEIGHT), "points"
    )
    for _ in range(max_iterations):
        fits, previous_centres = (
            kmeans.run_lloyd_iteration(points_df, group_cols, _COORDINATES, centres),
            centres,
        )
        centres = {key: fit.means for key, fit in fits.items()}
        if all(np.array_equal(centres[key], previous_centres[key]) for key in centres):
            break

    records = [
        {
            **dict(zip(group_cols, key)),
            "cluster": index,
            "name": name,
            **dict(zip(METRICS, centres[key][index].tolist())),
        }
        for key in names
        for index, name in enumerate(names[key])
    ]
    schema_fields = [
        f"{name} {dtype}" for name, dtype in points_df.select(*group_cols).dtypes
    ]
    schema_fields += [
        "cluster int",
        "name string",
        *(f"{name} double" for name in METRICS),
    ]
    counts_df = (
        kmeans.assign(points_df, group_cols, _COORDINATES, previous_centres)
        .groupBy(*group_cols, "cluster", CATEGORY)
        .sum(WEIGHT)
    )
    return (
        create_local_df(df.sparkSession, records, ", ".join(schema_fields))
        .join(
            counts_df.toDF(*group_cols, "cluster", "stored", WEIGHT),
            [*group_cols, "cluster"],
            "left",
        )
        .groupBy(*group_cols, F.col("name").alias(CATEGORY), *METRICS)
        .agg(
            F.expr(f"coalesce(sum({WEIGHT}), 0) as cluster_rows"),
            F.expr(f"sum(if(stored = name, {WEIGHT}, 0)) as kept_rows"),
        )
    )
