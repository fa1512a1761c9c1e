"""Entry points that run each study with its default settings on a folder of source tables.

A study's additional outputs are saved to a new workspace in the cluster's shared folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import (
    CATEGORY,
    CONTEXT_IDS,
    COUNTERS,
    FEATURES,
    GRAIN,
    LEVEL,
    RATE,
    TENANT,
    UNDEFINED_CATEGORY,
    WEIGHT,
)
from studytide.functions.features import add_suffix
from studytide.functions.periods import WHOLE_RANGE
from studytide.operators import (
    components,
    imputation,
    naming,
    profiling,
    sampling,
    validity,
)
from studytide.operators.evaluation import classification_report
from studytide.operators.joins import attach_summary
from studytide.operators.mixture import mixture_sweep
from studytide.operators.points import collapse
from studytide.operators.ranking import with_random_row_number
from studytide.operators.rules import extract_decision_rules
from studytide.operators.scaling import fit_min_max, scale
from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.cube.queries import RUN_DATE
from studytide.plans.studies import classifier, clusters, preparation
from studytide.plans.studies.segments import (
    FILLED_RATE,
    ROW_KEY,
    Study,
    run_segmentation,
    sweep_cluster_counts,
)
from studytide.sources.files import materialize
from studytide.sources.frames import collect_to_local_df
from studytide.sources.replicas import Replicas, read_history
from studytide.sources.tables import Workspace

# Periods starting before these dates are used for training; later periods are held out.
FOREST_CUTOFF = date(2018, 7, 1)
BASELINE_CUTOFF = date(2018, 1, 1)

YEARLY_SPACES = Study(
    MetricRequest(level="SPA", grain="YEAR"),
    partial(naming.name_by_extremes, names=naming.ALERT_LABELS),
    learners_only=False,
)
ENVIRONMENTS = Study(
    MetricRequest(date(2020, 1, 1), date(2024, 12, 31), level="ENV", grain=WHOLE_RANGE)
)
QUARTERLY_SPACES = Study(MetricRequest(level="SPA", grain="QUARTER"))
UPPER_LEVELS = Study(
    MetricRequest(level=("ENV", "CRS", "SPA"), grain="QUARTER"),
    naming.name_by_rank_sum,
    damp=True,
    on_components=False,
)

_BY_MODEL = (LEVEL, GRAIN)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir).filter(F.col(CATEGORY).isNotNull())


def _suffix_feature_aliases(suffix: str) -> list[str]:
    return [
        f"{name} as {alias}"
        for name, alias in zip(FEATURES, add_suffix(FEATURES, suffix))
    ]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, non-null values and distinct values for every history column, per level."""
    return profiling.profile_columns(read_history(spark, data_dir), LEVEL)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each feature per level and grain."""
    return profiling.compute_summary_statistics(
        read_history(spark, data_dir), _BY_MODEL, FEATURES
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each feature per level."""
    return profiling.compute_histograms(
        read_history(spark, data_dir), [LEVEL], FEATURES
    )


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for each feature per level."""
    return profiling.compute_box_plot_statistics(
        read_history(spark, data_dir), [LEVEL], FEATURES
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of each feature per tenant and level."""
    return profiling.compute_approx_percentiles(
        read_history(spark, data_dir), [TENANT, LEVEL], FEATURES, (25, 50, 75, 99)
    )


def category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and feature means of each category."""
    return profiling.compute_class_profiles(
        read_history(spark, data_dir), _BY_MODEL, CATEGORY, FEATURES
    )


def feature_category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the category code, per level."""
    return profiling.compute_class_correlations(
        read_history(spark, data_dir), [LEVEL], CATEGORY, FEATURES
    )


def log_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the features and impute missing rates with the mean for their level and grain."""
    imputed_df = imputation.fill_with_mean(
        preparation.log_transform_features(read_history(spark, data_dir)),
        _BY_MODEL,
        RATE,
    )
    return imputed_df.selectExpr("row_id", *_suffix_feature_aliases("log"), "imputed")


def neighbour_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing rate from its five nearest neighbours by counter values, within its level and grain."""
    features_df = preparation.with_finite_rate(read_history(spark, data_dir)).select(
        "row_id", *_BY_MODEL, *FEATURES
    )
    imputed_df = imputation.fill_from_neighbours(
        features_df, _BY_MODEL, COUNTERS, RATE, F.col("row_id")
    )
    return imputed_df.selectExpr("row_id", f"filled as {FILLED_RATE}", "donors")


def log_minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the features and scale them to 0..1 per level.

    ``preparation.restore_features`` inverts this using the saved ``extremes`` table.
    """
    log_df = preparation.log_transform_features(read_history(spark, data_dir))
    min_max_df = Workspace.scratch(spark, "scaling").save(
        "extremes", fit_min_max(log_df, [LEVEL], FEATURES)
    )
    return scale(log_df, min_max_df, [LEVEL], FEATURES).selectExpr(
        "row_id", LEVEL, *_suffix_feature_aliases("scaled")
    )


def median_impute_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise all rows using statistics fitted on the training set only."""
    history_df = read_history(spark, data_dir).withColumn(
        "is_training", F.col("data_inicio") < FOREST_CUTOFF
    )
    scaled_df = preparation.Standardiser.fit(
        history_df.filter("is_training")
    ).transform(history_df)
    return scaled_df.selectExpr("row_id", "is_training", *_suffix_feature_aliases("z"))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with two to ten clusters and return the metrics for selecting k."""
    return clusters.run_kmeans_sweep(
        preparation.build_min_max_points(read_history(spark, data_dir))[0]
    )


def mixture_bic_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian mixtures with two to ten components and report the BIC of each."""
    return mixture_sweep(
        preparation.build_min_max_points(read_history(spark, data_dir))[0],
        FEATURES,
        clusters.CLUSTER_COUNTS,
    )


def cluster_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the compactness and separation of the stored categories, per level and grain."""
    points_df, _ = preparation.build_min_max_points(
        read_history(spark, data_dir), [*_BY_MODEL, CATEGORY]
    )
    return validity.compute_dispersion_indices(
        points_df.dropna(subset=CATEGORY), _BY_MODEL, CATEGORY, FEATURES
    )


def category_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each stored category, per level."""
    points_df, _ = preparation.build_min_max_points(
        read_history(spark, data_dir), [LEVEL, CATEGORY]
    )
    return validity.compute_silhouette_scores(
        points_df.dropna(subset=CATEGORY), [LEVEL], CATEGORY, FEATURES
    )


def principal_component_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's loadings on the first two principal components, per level."""
    points_df, _ = preparation.build_min_max_points(
        read_history(spark, data_dir), [LEVEL]
    )
    return components.get_pca_loadings(
        components.fit_pca(points_df, [LEVEL], FEATURES), [LEVEL], FEATURES
    )


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every row onto the first two principal components of its level."""
    history_df = read_history(spark, data_dir)
    points_df, min_max_df = preparation.build_min_max_points(history_df, [LEVEL])
    scaled_df = scale(
        preparation.log_transform_features(history_df, fill=True),
        min_max_df,
        (),
        FEATURES,
    )
    scores_df = components.with_pca_scores(
        scaled_df, components.fit_pca(points_df, [LEVEL], FEATURES), [LEVEL], FEATURES
    )
    return scores_df.select("row_id", LEVEL, CATEGORY, *components.SCORE_COLUMNS)


def category_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to eight decision tree rules that explain the stored categories."""
    labelled_df = preparation.with_finite_rate(_labelled(spark, data_dir)).fillna(
        0.0, [RATE]
    )
    return extract_decision_rules(
        collapse(labelled_df, [CATEGORY, *FEATURES]), CATEGORY, FEATURES
    )


def _compute_category_means(df: DataFrame) -> DataFrame:
    points_df = (
        preparation.with_finite_rate(df)
        .fillna(0.0, [RATE])
        .withColumn(WEIGHT, F.lit(1))
    )
    return naming.cluster_means(points_df, _BY_MODEL, CATEGORY, ["posts_amount", RATE])


def _relabel(df: DataFrame, clusters_df: DataFrame, labels: list[str]) -> DataFrame:
    """Save the rows with their new cluster labels, and return the cluster summary."""
    clusters_df = collect_to_local_df(clusters_df, "clusters")
    join_keys = [*_BY_MODEL, CATEGORY]
    relabelled_df = attach_summary(
        df, clusters_df.select(*join_keys, *labels), join_keys
    )
    Workspace.scratch(df.sparkSession, "labels").save("relabelled", relabelled_df)
    return clusters_df.withColumnsRenamed(
        {"posts_amount": "mean_posts", RATE: "mean_rate"}
    )


def rule_labels_by_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the stored categories by highest mean post count and lowest completion rate, using both label sets."""
    labelled_df = _labelled(spark, data_dir)
    clusters_df = naming.name_by_extremes(
        _compute_category_means(labelled_df), _BY_MODEL, CATEGORY
    )
    alert_label_map = dict(zip(naming.EXTREME_LABELS, naming.ALERT_LABELS))
    clusters_df = clusters_df.withColumn("alert_label", F.col("label")).replace(
        alert_label_map, subset=["alert_label"]
    )
    return _relabel(labelled_df, clusters_df, ["label", "alert_label"])


def rule_labels_by_rank_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the stored categories by the sum of their post count and completion rate ranks."""
    labelled_df = _labelled(spark, data_dir)
    return _relabel(
        labelled_df,
        naming.name_by_rank_sum(
            _compute_category_means(labelled_df), _BY_MODEL, CATEGORY
        ),
        ["label"],
    )


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each level's category centroids with up to ten k-means iterations."""
    return clusters.refine_categories(read_history(spark, data_dir), [LEVEL])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows 60/20/20, stratified by category, and save them partitioned by ``split``."""
    history_df = read_history(spark, data_dir).select("row_id", CATEGORY, *FEATURES)
    split_df = sampling.stratified_split(history_df, CATEGORY, "row_id")
    return (
        Workspace.scratch(spark, "split")
        .save("sets", split_df, partition_by=["split"])
        .drop(*FEATURES)
    )


def minority_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample minority categories, save the balanced dataset, and return the synthetic rows."""
    balanced_df = sampling.balance_classes(
        preparation.impute_median_rate(_labelled(spark, data_dir)),
        CATEGORY,
        "row_id",
        FEATURES,
    )
    return (
        Workspace.scratch(spark, "balance")
        .save("balanced", balanced_df)
        .filter("synthetic")
        .drop("synthetic", "row_id")
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 18 random forests, training on earlier periods and validating on later ones."""
    labelled_df = _labelled(spark, data_dir)
    is_training = F.col("data_inicio") < FOREST_CUTOFF
    train_df, validation_df = (
        labelled_df.filter(condition).select("row_id", CATEGORY, *FEATURES)
        for condition in (is_training, ~is_training)
    )
    return classifier.tune_forest(
        train_df, validation_df, Workspace.scratch(spark, "forest")
    )


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and evaluate a classifier of the stored categories, and score every history row."""
    history_df = read_history(spark, data_dir).select("row_id", CATEGORY, *FEATURES)
    predictions_df = classifier.train_classifier(
        history_df, "row_id", Workspace.scratch(spark, "classifier")
    )
    return predictions_df.select("row_id", CATEGORY, "split", "predicted")


def category_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a nearest-centroid baseline on the first year and return its classification report on later rows."""
    labelled_df = _labelled(spark, data_dir)
    is_training = F.col("data_inicio") < BASELINE_CUTOFF
    confusion_df = classifier.evaluate_nearest_mean_baseline(
        labelled_df.filter(is_training), labelled_df.filter(~is_training)
    )
    return classification_report(
        Workspace.scratch(spark, "baseline").save("confusion_matrix", confusion_df),
        CATEGORY,
    )


def _build_segment_report(
    spark: SparkSession,
    data_dir: str,
    study: Study,
    keys: list[str],
    scores: tuple[str, ...],
) -> DataFrame:
    segments_df = run_segmentation(
        Replicas.from_folder(spark, data_dir),
        study,
        Workspace.scratch(spark, "segments"),
        RUN_DATE,
    )
    return segments_df.select(
        TENANT, *keys, *FEATURES, FILLED_RATE, *scores, "cluster_id", CATEGORY
    )


def yearly_space_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all enrolled users per space and year, using the alert labels."""
    return _build_segment_report(
        spark,
        data_dir,
        YEARLY_SPACES,
        ["user_id", "space_id", "period_start_date"],
        components.SCORE_COLUMNS,
    )


def environment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment learners per environment over their full history."""
    return _build_segment_report(
        spark,
        data_dir,
        ENVIRONMENTS,
        ["user_id", "environment_id", "copies"],
        components.SCORE_COLUMNS,
    )


def per_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment learners per quarter at each of the three upper levels, using log-transformed features."""
    keys = [LEVEL, "user_id", *CONTEXT_IDS[:3], "period_start_date", "copies"]
    return _build_segment_report(spark, data_dir, UPPER_LEVELS, keys, scores=())


def per_level_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size and feature means at the three upper levels, with scaled means for comparison."""
    workspace = Workspace.scratch(spark, "segments")
    run_segmentation(
        Replicas.from_folder(spark, data_dir), UPPER_LEVELS, workspace, RUN_DATE
    )
    return workspace.table("segment_centres").read()


def per_level_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate cluster counts on current activity at each of the three upper levels."""
    return sweep_cluster_counts(Replicas.from_folder(spark, data_dir), UPPER_LEVELS)


def segment_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment learners per space and quarter, then train a random forest to predict segment labels for new rows.

    The forest uses only the raw features, so prediction needs no nearest-neighbour search. Returns every
    segmented row with its label, its ``split`` and the forest's ``predicted`` label.
    """
    workspace = Workspace.scratch(spark, "segments")
    segments_df = run_segmentation(
        Replicas.from_folder(spark, data_dir), QUARTERLY_SPACES, workspace, RUN_DATE
    )
    output_cols = [
        TENANT,
        "user_id",
        "space_id",
        "period_start_date",
        *FEATURES,
        "cluster_id",
        CATEGORY,
    ]
    numbered_df = with_random_row_number(
        segments_df.fillna(UNDEFINED_CATEGORY, [CATEGORY]), (), ROW_KEY
    )
    labelled_df = materialize(
        numbered_df.selectExpr("_position as row_id", *output_cols), "numbered"
    )
    return classifier.train_classifier(labelled_df, "row_id", workspace).select(
        *output_cols, "split", "predicted"
    )
