"""Clustering models on log-transformed, standardised features.

A set of models is a DataFrame with one row per group: its ``features``, the mean (``offsets``) and sample
standard deviation (``spreads``) of their logarithms, the ``fills`` for missing values, and the ``centres`` in
standardised coordinates. Training and prediction share the same preprocessing, so they cannot drift apart.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions.features import damped, add_suffix, inverse_log_transform
from studytide.operators.joins import attach_summary
from studytide.operators.kmeans import fit_kmeans, with_nearest_centre
from studytide.operators.scaling import fit_standard, scale
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small, create_keyed_df, collect_to_local_df

MODEL_COLUMNS = """
    features array<string>, training_rows bigint, imputed_rows array<bigint>, fills array<double>,
    offsets array<double>, spreads array<double>, centres array<array<double>>, cluster_rows array<bigint>
"""


def coordinate_columns(features: Sequence[str]) -> list[str]:
    return add_suffix(features, "z")


def feature_statistics(
    points: DataFrame, groups: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute weighted standardisation statistics for each group's log-transformed features."""
    log_points = points.withColumns({name: damped(name) for name in features})
    return collect_to_local_df(fit_standard(log_points, groups, features), "models")


def standardise_features(
    df: DataFrame,
    statistics: DataFrame,
    groups: Sequence[str],
    features: Sequence[str],
    damp: bool = True,
) -> DataFrame:
    """Add the standardised features as ``coordinate_columns``, imputing missing values with the mean (0 once scaled)."""
    coordinates = coordinate_columns(features)
    transform = damped if damp else F.col
    transformed = df.withColumns(
        {name: transform(feature) for name, feature in zip(coordinates, features)}
    )
    return scale(transformed, statistics, groups, coordinates).fillna(0.0, coordinates)


def build_models(
    statistics: DataFrame,
    groups: Sequence[str],
    features: Sequence[str],
    centres: Mapping[tuple, Sequence[Sequence[float]]],
    cluster_sizes: Mapping[tuple, Sequence[int]] | None = None,
) -> DataFrame:
    """Build models from feature statistics and standardised centres, skipping groups without centres."""
    records = {
        key: {
            **row.asDict(),
            "features": list(features),
            "fills": row.offsets,
            "centres": np.asarray(centres[key], dtype=float).tolist(),
            "cluster_rows": cluster_sizes and cluster_sizes[key],
        }
        for row in collect_small(statistics, "models")
        if (key := tuple(row[name] for name in groups)) in centres
    }
    return create_keyed_df(statistics, groups, records, MODEL_COLUMNS)


def train(
    points: DataFrame, groups: Sequence[str], features: Sequence[str], k: int
) -> DataFrame:
    """Train one k-means model per group of weighted points."""
    statistics = feature_statistics(points, groups, features)
    standardised = standardise_features(points, statistics, groups, features).select(
        *groups, *coordinate_columns(features), WEIGHT
    )
    fitted = fit_kmeans(
        materialize(standardised, "points"), groups, coordinate_columns(features), k
    )
    centres = {key: fit.centres for key, fit in fitted.items()}
    cluster_sizes = {key: fit.sizes.astype(int).tolist() for key, fit in fitted.items()}
    return build_models(statistics, groups, features, centres, cluster_sizes)


def predict(
    df: DataFrame,
    models: DataFrame,
    groups: Sequence[str],
    features: Sequence[str],
    damp: bool = True,
) -> DataFrame:
    """Add the 1-based ``centroid_id`` of the nearest centre in each row's model, and the ``distance`` to it.

    Pass ``damp=False`` to skip the log transform before standardising the features.
    """
    standardised = standardise_features(df, models, groups, features, damp)
    with_centres = attach_summary(
        standardised, models.select(*groups, "centres"), groups
    )
    assigned = with_nearest_centre(with_centres, coordinate_columns(features))
    return assigned.selectExpr(*df.columns, "cluster + 1 as centroid_id", "distance")


def centre_coordinates(models: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return one row per model, centre and feature, with the coordinate in standardised and original units."""
    return (
        models.selectExpr("*", "posexplode(centres) as (place, centre)")
        .selectExpr("*", "posexplode(centre) as (axis, numerical_value)")
        .selectExpr(
            *groups,
            "place + 1 as centroid_id",
            "features[axis] as feature",
            "training_rows",
            "imputed_rows[axis] as imputed_rows",
            "offsets[axis] as feature_mean",
            "spreads[axis] as feature_stddev",
            "numerical_value",
            "numerical_value * coalesce(spreads[axis], 0) + offsets[axis] as original_value",
            "cluster_rows[place] as cluster_rows",
        )
        .withColumn("original_value", inverse_log_transform(F.col("original_value")))
    )


def centre_profiles(
    models: DataFrame, groups: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return one row per model and centre, with a column per feature in original units."""
    pivot_exprs = (
        F.expr(f"max(if(feature = '{name}', original_value, null)) as {name}")
        for name in features
    )
    centres = centre_coordinates(models, groups).groupBy(
        *groups, "training_rows", "centroid_id", "cluster_rows"
    )
    return centres.agg(*pivot_exprs)
