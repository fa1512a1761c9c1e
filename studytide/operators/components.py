"""Weighted principal component analysis (PCA), fitted for all groups in one pass."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions.geometry import project_onto
from studytide.functions.literals import collection_literal
from studytide.operators.joins import attach_summary
from studytide.operators.points import weighted_mean
from studytide.sources.frames import collect_small, create_keyed_df

SCORE_COLUMNS = ("pc1", "pc2")


def fit_pca(
    points: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute each group's ``mean``, top two principal ``components`` and explained ``variance_ratios``.

    Signs are normalized so that each component's largest-magnitude entry is positive. Groups with a single
    distinct point are omitted.
    """
    products_sql = ", ".join(
        f"sum({WEIGHT} * ({x} * {y})) / sum({WEIGHT})"
        for x in features
        for y in features
    )
    moments = points.groupBy(*group_cols).agg(
        weighted_mean(features).alias("mean"),
        F.expr(f"array({products_sql}) as products"),
        F.expr(
            f"array({', '.join(f'min({x}) < max({x})' for x in features)}) as varies"
        ),
    )
    records = {}
    for row in collect_small(moments, "groups"):
        if not any(row.varies):
            continue
        covariance = np.reshape(row.products, (len(features),) * 2) - np.outer(
            row.mean, row.mean
        )
        variances, eigenvectors = np.linalg.eigh(
            covariance * np.outer(row.varies, row.varies)
        )
        variances, components = (
            variances[::-1].clip(min=0),
            eigenvectors.T[::-1][: len(SCORE_COLUMNS)],
        )
        signs = [
            np.sign(component[np.abs(component).round(12).argmax()])
            for component in components
        ]
        records[tuple(row[: len(group_cols)])] = {
            "mean": row.mean,
            "components": (components * np.array(signs)[:, None] + 0.0).tolist(),
            "variance_ratios": (
                variances[: len(SCORE_COLUMNS)] / (variances.sum() or 1.0)
            ).tolist(),
        }
    schema = "mean array<double>, components array<array<double>>, variance_ratios array<double>"
    return create_keyed_df(points, group_cols, records, schema)


def with_pca_scores(
    df: DataFrame,
    components: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Add each centred row's projections as ``pc1`` and ``pc2``; both are 0 for groups without components."""
    scores = {
        name: F.coalesce(
            project_onto(features, "mean", f"get(components, {index})"), F.lit(0.0)
        )
        for index, name in enumerate(SCORE_COLUMNS)
    }
    return (
        attach_summary(df, components, group_cols)
        .withColumns(scores)
        .select(*df.columns, *SCORE_COLUMNS)
    )


def get_pca_loadings(
    components: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the PCA loadings, with one row per group, component and feature."""
    return (
        components.selectExpr("*", "posexplode(components) as (place, direction)")
        .selectExpr("*", "posexplode(direction) as (axis, loading)")
        .withColumn(
            "feature",
            F.get(collection_literal(list(features), "array<string>"), "axis"),
        )
        .withColumn("explained_variance_ratio", F.get("variance_ratios", "place"))
        .selectExpr(
            *group_cols,
            "place + 1 as component",
            "feature",
            "loading",
            "explained_variance_ratio",
        )
    )
