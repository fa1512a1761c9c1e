"""Segmentation pipeline: imputation, scaling, PCA, clustering and rule-based cluster labelling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import (
    CATEGORY,
    CONTEXT_IDS,
    COUNTERS,
    FEATURES,
    LEVEL,
    RATE,
    TENANT,
)
from studytide.functions.features import damped_or_zero, add_suffix
from studytide.operators import components, kmeans, naming
from studytide.operators.imputation import fill_from_neighbours
from studytide.operators.joins import attach_summary
from studytide.operators.mixture import mixture_sweep
from studytide.operators.points import collapse
from studytide.operators.profiling import min_max_scale_across_classes
from studytide.operators.rules import extract_decision_rules
from studytide.operators.scaling import fit_min_max, scale
from studytide.plans.activity.hierarchy import learners_only, nullify_names
from studytide.plans.activity.metrics import (
    MetricRequest,
    engagement_series,
    explode_series,
)
from studytide.plans.studies.clusters import CLUSTER_COUNTS, run_kmeans_sweep
from studytide.session import map_concurrently, run_concurrently
from studytide.sources.files import materialize
from studytide.sources.frames import collect_to_local_df
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Workspace

FILLED_RATE = "filled_rate"
ROW_KEY = (TENANT, LEVEL, "user_id", *CONTEXT_IDS, "period_start_date")

_LEVEL_KEY = (LEVEL,)
_INPUT_COLUMNS = (*COUNTERS, FILLED_RATE)
_SCALED_COLUMNS = add_suffix(FEATURES, "scaled")


@dataclass(frozen=True)
class Study:
    """Segmentation config. Each requested level is imputed, scaled and clustered independently."""

    request: MetricRequest
    name_clusters: Callable[..., DataFrame] = naming.name_by_extremes
    learners_only: bool = True  # also weights each row by the user's learner roles
    damp: bool = False  # apply log1p before scaling
    on_components: bool = True  # cluster on the first two principal components
    clusters: int = 4

    @property
    def coordinates(self) -> Sequence[str]:
        """The feature columns used for clustering."""
        return components.SCORE_COLUMNS if self.on_components else _SCALED_COLUMNS


class _Projection(NamedTuple):
    """Fitted preprocessing parameters for each level: min-max scaling bounds and principal components."""

    study: Study
    extremes: DataFrame
    axes: DataFrame

    @classmethod
    def fit(cls, points: DataFrame, study: Study) -> "_Projection":
        unscaled = _with_unscaled_features(points, study)
        bounds = collect_to_local_df(
            fit_min_max(unscaled, _LEVEL_KEY, _SCALED_COLUMNS), "levels"
        )
        scaled = scale(unscaled, bounds, _LEVEL_KEY, _SCALED_COLUMNS)
        return cls(
            study, bounds, components.fit_pca(scaled, _LEVEL_KEY, _SCALED_COLUMNS)
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the scaled features and the two PCA scores."""
        scaled = scale(
            _with_unscaled_features(df, self.study),
            self.extremes,
            _LEVEL_KEY,
            _SCALED_COLUMNS,
        )
        return components.with_pca_scores(
            scaled, self.axes, _LEVEL_KEY, _SCALED_COLUMNS
        )


def run_segmentation(
    replicas: Replicas, study: Study, workspace: Workspace, run_date: date
) -> DataFrame:
    """Run a segmentation study and return the labelled rows saved to ``segments``.

    Also saves the fitted ``segment_models`` and the tables used to interpret the clusters: ``segment_profiles``,
    ``segment_centres``, ``segment_loadings`` and ``segment_rules``.
    """
    imputed = _build_imputed_rows(replicas, study)
    points = collapse(imputed, [LEVEL, *_INPUT_COLUMNS], "copies")
    projection = _Projection.fit(points, study)
    points = materialize(projection.locate(points), "points")

    feature_columns = study.coordinates
    centres = {
        key: model.centres
        for key, model in kmeans.fit_kmeans(
            points, _LEVEL_KEY, feature_columns, study.clusters
        ).items()
    }
    clustered = kmeans.assign(points, _LEVEL_KEY, feature_columns, centres).fillna(
        0.0, [FILLED_RATE]
    )

    def save_segments() -> DataFrame:
        profiles = collect_to_local_df(
            _build_labelled_profiles(clustered, study).withColumnRenamed(
                "cluster", "cluster_id"
            ),
            "clusters",
        )
        workspace.save("segment_profiles", profiles.drop(*_SCALED_COLUMNS).coalesce(1))
        workspace.save("segment_centres", _compare_centres(profiles.coalesce(1)))
        assigned = kmeans.assign(
            projection.locate(imputed), _LEVEL_KEY, feature_columns, centres
        )
        assigned = assigned.selectExpr(
            *imputed.columns, *components.SCORE_COLUMNS, "cluster as cluster_id"
        )
        labelled = attach_summary(
            assigned,
            profiles.select(LEVEL, "cluster_id", CATEGORY),
            [LEVEL, "cluster_id"],
        )
        return workspace.save(
            "segments", labelled.withColumn("data_classificacao", F.lit(run_date))
        )

    def save_models() -> None:
        models = projection.extremes.join(projection.axes, LEVEL, "left")
        workspace.save(
            "segment_models",
            models.join(
                kmeans.build_centre_table(points, _LEVEL_KEY, centres), LEVEL
            ).coalesce(1),
        )
        workspace.save(
            "segment_loadings",
            components.get_pca_loadings(projection.axes, _LEVEL_KEY, FEATURES).coalesce(
                1
            ),
        )

    def save_rules() -> None:
        workspace.save(
            "segment_rules", _extract_segment_rules(clustered, study).coalesce(1)
        )

    return run_concurrently(workspace.spark, save_segments, save_models, save_rules)[0]


def sweep_cluster_counts(replicas: Replicas, study: Study) -> DataFrame:
    """Compute clustering quality metrics per level for k = 2 to 10, to help choose ``Study.clusters``."""
    points = collapse(
        _build_imputed_rows(replicas, study), [LEVEL, *_INPUT_COLUMNS], "copies"
    )
    points, spark = (
        materialize(_Projection.fit(points, study).locate(points), "points"),
        points.sparkSession,
    )

    def compute_mixture_bic(level: str) -> DataFrame:
        mixtures = mixture_sweep(
            points.filter(F.col(LEVEL) == level), study.coordinates, CLUSTER_COUNTS
        )
        return mixtures.select(F.lit(level).alias(LEVEL), "k", "bic")

    kmeans_metrics, bic_dfs = run_concurrently(
        spark,
        lambda: run_kmeans_sweep(points, _LEVEL_KEY, study.coordinates),
        lambda: map_concurrently(spark, compute_mixture_bic, study.request.levels),
    )
    return kmeans_metrics.join(reduce(DataFrame.union, bic_dfs), [LEVEL, "k"])


def _build_imputed_rows(replicas: Replicas, study: Study) -> DataFrame:
    """Build the study's weighted input rows, imputing missing rates from their nearest neighbours."""
    if study.learners_only:
        series = engagement_series(
            learners_only(nullify_names(replicas)), study.request
        )
    else:
        series = engagement_series(nullify_names(replicas), study.request).selectExpr(
            "*", "1L as copies"
        )
    features_df = materialize(
        explode_series(series, study.request.calendar).select(
            *ROW_KEY, "copies", *FEATURES
        ),
        "rows",
    )
    imputed = fill_from_neighbours(
        features_df, _LEVEL_KEY, COUNTERS, RATE, F.xxhash64(*ROW_KEY), copies="copies"
    )
    return imputed.withColumnRenamed("filled", FILLED_RATE).drop("donors")


def _with_unscaled_features(df: DataFrame, study: Study) -> DataFrame:
    transform = (
        damped_or_zero
        if study.damp
        else lambda name: F.expr(f"coalesce(double({name}), 0)")
    )
    return df.withColumns(
        {
            scaled_name: transform(name)
            for scaled_name, name in zip(_SCALED_COLUMNS, _INPUT_COLUMNS)
        }
    )


def _build_labelled_profiles(clustered: DataFrame, study: Study) -> DataFrame:
    """Return each cluster's size, feature means (in original units and scaled) and label."""
    means = naming.cluster_means(
        clustered, _LEVEL_KEY, "cluster", [*_INPUT_COLUMNS, *_SCALED_COLUMNS]
    )
    labelled = study.name_clusters(
        means.withColumnRenamed(FILLED_RATE, RATE), _LEVEL_KEY, "cluster"
    )
    return labelled.select(
        LEVEL,
        "cluster",
        "cluster_rows",
        *FEATURES,
        *_SCALED_COLUMNS,
        F.col("label").alias(CATEGORY),
    )


def _compare_centres(profiles: DataFrame) -> DataFrame:
    """Unpivot to one row per cluster and feature, adding the centre min-max scaled across the level's clusters."""
    stack_args = ", ".join(
        f"'{feature}', {feature}, {scaled_name}"
        for feature, scaled_name in zip(FEATURES, _SCALED_COLUMNS)
    )
    return (
        profiles.withColumn(
            "level_rows", F.sum("cluster_rows").over(Window.partitionBy(LEVEL))
        )
        .selectExpr(
            "*",
            f"stack({len(FEATURES)}, {stack_args}) as (feature, mean_value, centre_value)",
        )
        .select(
            LEVEL,
            "cluster_id",
            "feature",
            CATEGORY,
            "level_rows",
            "cluster_rows",
            "mean_value",
            "centre_value",
        )
        .withColumn(
            "scaled_mean", min_max_scale_across_classes("centre_value", _LEVEL_KEY)
        )
    )


def _extract_segment_rules(clustered: DataFrame, study: Study) -> DataFrame:
    def extract_level_rules(level: str) -> DataFrame:
        points = clustered.filter(F.col(LEVEL) == level).withColumn(
            "cluster", F.col("cluster").cast("string")
        )
        return extract_decision_rules(points, "cluster", _INPUT_COLUMNS).select(
            F.lit(level).alias(LEVEL), "*"
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(
            clustered.sparkSession, extract_level_rules, study.request.levels
        ),
    )
