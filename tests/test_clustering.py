"""Compare k-means, Gaussian mixtures, PCA and cluster validity metrics with NumPy on the full dataset."""

import numpy as np
import pandas as pd
import pytest

from studytide.columns import CATEGORY, FEATURES, LEVEL, METRICS
from studytide.operators import kmeans
from studytide.operators.points import sum_vectors
from studytide.operators.validity import compute_silhouette_scores
from studytide.plans.studies import queries, sql
from tests.layouts import run_report
from tests.support import (
    to_pandas,
    damp,
    compute_pairwise_distances,
    compute_exact_silhouettes,
    compute_group_means,
    run_sql,
    standardise,
)

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def unit_rows(awkward_dir) -> pd.DataFrame:
    return to_pandas(run_sql(awkward_dir, f"from {sql.UNIT_POINTS}"))


def test_kmeans_finds_low_weight_clusters_in_skewed_input_larger_than_sample(spark):
    blob_centres = np.array([[0, 10], [10, 0], [10, 10]])
    blob_points = blob_centres.repeat(6000, axis=0) + np.random.default_rng(0).normal(
        scale=0.5, size=(18_000, 2)
    )
    extra_rows = [
        ("blobs", 0.0, 0.0, 10**9),
        ("pair", 1.0, 1.0, 5),
        ("pair", 2.0, 1.0, 1),
    ]
    points = pd.DataFrame(
        [("blobs", x, y, 1) for x, y in blob_points] + extra_rows,
        columns=["name", "x", "y", "weight"],
    )
    fitted = kmeans.fit_kmeans(spark.createDataFrame(points), ["name"], ["x", "y"], 4)
    assert sorted(fitted["blobs",].sizes) == [6000, 6000, 6000, 10**9]
    assert (
        compute_pairwise_distances([*blob_centres, [0, 0]], fitted["blobs",].centres)
        .min(axis=1)
        .max()
        < 0.05
    )
    assert sorted(fitted["pair",].sizes) == [1, 5]


def test_empty_cluster_centroid_is_reinitialised(spark):
    points = spark.createDataFrame(
        [(0.0, 1), (1.0, 1), (9.0, 1)], "x double, weight long"
    )
    fit = kmeans.run_until_converged(
        points, (), ["x"], {(): np.array([[1.0], [500.0]])}
    )[()]
    assert fit.centres.ravel().tolist() == [0.5, 9.0]


def test_exceeding_sum_or_cell_limit_raises(spark, monkeypatch):
    monkeypatch.setattr("studytide.operators.points._MAX_SUMS", 3)
    monkeypatch.setattr("studytide.operators.validity._MAX_CELLS", 3)
    points = spark.range(4).selectExpr(
        "id as cluster", "double(id) as x", "1L as weight"
    )
    with pytest.raises(ValueError, match="model sums"):
        sum_vectors(points, lambda batch: [(0, np.ones(4))])
    with pytest.raises(ValueError, match="too many clusters"):
        compute_silhouette_scores(points, (), "cluster", ["x"])


def test_cluster_count_sweep_metrics_match_numpy(spark, awkward_dir, unit_rows):
    points = unit_rows[FEATURE_COLUMNS].to_numpy()
    sweep = sorted(
        run_report(queries.cluster_count_sweep, spark, awkward_dir).collect()
    )
    assert [row.k for row in sweep] == list(range(2, 11))
    for row in sweep:
        distances = compute_pairwise_distances(points, row.centres)
        cluster_ids = distances.argmin(axis=1)
        means = compute_group_means(points, cluster_ids)
        sizes = np.bincount(cluster_ids)
        distances_to_mean = np.linalg.norm(points - means[cluster_ids], axis=1)
        between_sum_squares = sizes @ np.square(means - points.mean(axis=0)).sum(axis=1)
        scatter = np.bincount(cluster_ids, distances_to_mean) / sizes
        similarity = (scatter[:, None] + scatter) / (
            compute_pairwise_distances(means, means) + np.diag([np.inf] * row.k)
        )

        assert np.linalg.norm(means - row.centres, axis=1).max() < 0.01
        assert (row.points, row.wcss) == (
            len(points),
            pytest.approx(np.square(distances.min(axis=1)).sum()),
        )
        within_variance = np.square(distances_to_mean).sum() / (len(points) - row.k)
        assert row.calinski_harabasz == pytest.approx(
            between_sum_squares / (row.k - 1) / within_variance
        )
        assert row.davies_bouldin == pytest.approx(similarity.max(axis=1).mean())
        assert row.silhouette == pytest.approx(
            compute_exact_silhouettes(points, cluster_ids).mean(), abs=0.005
        )
        assert all(row.wcss <= 1.2 * other.wcss for other in sweep if other.k < row.k)


def log_likelihood(points: np.ndarray, weights, means, covariances) -> float:
    terms = []
    for weight, mean, flat_covariance in zip(weights, means, covariances):
        covariance = np.reshape(flat_covariance, (5, 5))
        centred = points - mean
        squared_mahalanobis = (centred @ np.linalg.inv(covariance) * centred).sum(
            axis=1
        )
        terms.append(
            np.log(weight)
            - (squared_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.logaddexp.reduce(terms).sum()


def test_mixture_log_likelihood_matches_numpy_and_exceeds_single_gaussian(
    spark, awkward_dir, unit_rows
):
    points = unit_rows[FEATURE_COLUMNS].to_numpy()
    baseline = log_likelihood(
        points,
        [1],
        [points.mean(axis=0)],
        [np.cov(points.T, bias=True) + 1e-6 * np.eye(5)],
    )
    sweep = sorted(run_report(queries.mixture_bic_sweep, spark, awkward_dir).collect())
    assert [(row.k, row.free_parameters) for row in sweep] == [
        (k, 21 * k - 1) for k in range(2, 11)
    ]
    for row in sweep:
        assert (len(row.weights), sum(row.weights)) == (row.k, pytest.approx(1))
        assert row.log_likelihood == pytest.approx(
            log_likelihood(points, row.weights, row.means, row.covariances)
        )
        assert row.log_likelihood > baseline
        assert row.bic == pytest.approx(
            row.free_parameters * np.log(len(points)) - 2 * row.log_likelihood
        )


@pytest.mark.parametrize(
    "sweep", [queries.cluster_count_sweep, queries.mixture_bic_sweep]
)
def test_sweep_returns_no_rows_for_empty_input(spark, empty_dir, sweep):
    assert sweep(spark, empty_dir).isEmpty()


def test_category_silhouettes(spark, awkward_dir, unit_rows):
    actual = {
        row[:2]: row[2:]
        for row in run_report(queries.category_silhouette, spark, awkward_dir).collect()
    }
    expected = {}
    for level, rows in unit_rows.dropna(subset=CATEGORY).groupby(LEVEL):
        categories = rows[CATEGORY].to_numpy()
        scores = (
            compute_exact_silhouettes(rows[FEATURE_COLUMNS].to_numpy(), categories)
            if len(set(categories)) > 1
            else None
        )
        for category in set(categories):
            mean = (
                None
                if scores is None
                else pytest.approx(scores[categories == category].mean(), abs=1e-6)
            )
            expected[level, category] = (categories == category).sum(), mean
    assert actual == expected


def test_approximate_silhouettes_are_within_tolerance_for_dense_cells(spark):
    cluster_ids = np.arange(3000) % 2
    points = (
        np.random.default_rng(2).exponential(size=(3000, 5))
        + cluster_ids[:, None] * 0.7
    )
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=FEATURE_COLUMNS).assign(
            cluster=cluster_ids, weight=1
        )
    )
    exact_scores = compute_exact_silhouettes(points, cluster_ids)
    actual = dict(
        compute_silhouette_scores(df, (), "cluster", FEATURE_COLUMNS)
        .select("cluster", "silhouette")
        .collect()
    )
    assert actual == pytest.approx(
        {
            cluster_id: exact_scores[cluster_ids == cluster_id].mean()
            for cluster_id in (0, 1)
        },
        abs=0.005,
    )


def test_pca_loadings_and_scores_match_eigendecomposition(
    spark, awkward_dir, unit_rows
):
    loadings = to_pandas(
        run_report(queries.principal_component_loadings, spark, awkward_dir)
    )
    scores = to_pandas(
        run_report(queries.principal_component_scores, spark, awkward_dir)
    ).set_index("row_id")
    assert len(scores) == len(unit_rows)
    for level, rows in unit_rows.groupby(LEVEL):
        points = rows[FEATURE_COLUMNS].to_numpy()
        level_loadings = loadings[loadings[LEVEL] == level]
        projected = scores.loc[rows.row_id, ["pc1", "pc2"]].to_numpy()
        if len(np.unique(points, axis=0)) < 2:
            assert level_loadings.empty and not projected.any()
            continue
        variances, eigenvectors = np.linalg.eigh(np.cov(points.T))
        components = np.array(
            [
                vector * np.sign(vector[np.abs(vector).argmax()])
                for vector in eigenvectors.T[:-3:-1]
            ]
        )
        assert level_loadings.pivot(
            index="component", columns="feature", values="loading"
        )[FEATURE_COLUMNS].to_numpy() == pytest.approx(components)
        ratios = level_loadings.groupby("component").explained_variance_ratio.first()
        assert list(ratios) == pytest.approx(variances[:-3:-1] / variances.sum())
        assert projected == pytest.approx(
            (points - points.mean(axis=0)) @ components.T, abs=1e-9
        )


def test_refined_centroids_match_ten_lloyd_iterations(spark, awkward_dir):
    actual = {
        row[:2]: list(row[2:])
        for row in run_report(queries.refine_centroids, spark, awkward_dir).collect()
    }
    expected = {}
    for level, rows in to_pandas(
        run_sql(awkward_dir, "from engagement_history")
    ).groupby(LEVEL):
        points, categories = standardise(damp(rows[list(METRICS)])), sorted(
            set(rows[CATEGORY].dropna())
        )
        category_masks = [
            (rows[CATEGORY] == category).to_numpy() for category in categories
        ]
        centroids = np.array([points[mask].mean(axis=0) for mask in category_masks])
        for _ in range(10):
            cluster_ids = (
                compute_pairwise_distances(points, centroids).round(9).argmin(axis=1)
            )
            centroids[np.unique(cluster_ids)] = compute_group_means(points, cluster_ids)
        for index, category in enumerate(categories):
            counts = (cluster_ids == index).sum(), category_masks[index][
                cluster_ids == index
            ].sum()
            expected[level, category] = pytest.approx(
                [*centroids[index], *counts], abs=1e-9
            )
    assert actual == expected
