"""Test each step of the segmentation studies against a NumPy reference implementation."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from studytide.columns import CATEGORY, COUNTERS, FEATURES, LEVEL, RATE
from studytide.operators import naming
from studytide.plans.activity.sql import learner_rows_sql, metric_rows_sql
from studytide.plans.studies import queries
from studytide.plans.studies.segments import FILLED_RATE, ROW_KEY, run_segmentation
from tests.support import (
    to_pandas,
    assert_same_rows_on_expected_columns,
    damp,
    compute_pairwise_distances,
    compute_exact_silhouettes,
    compute_group_means,
    run_sql,
    compute_nearest_centroid_agreement,
)


def assert_imputed_from_nearest_neighbours(df: pd.DataFrame) -> None:
    """Assert that each imputed rate lies between the lowest and highest k-NN means that tie-breaking allows."""
    observed = df[df[RATE].notna()]
    missing = df[df[RATE].isna()]
    assert observed[FILLED_RATE].equals(observed[RATE])
    rates = observed[RATE].to_numpy()
    for distances, imputed in zip(
        compute_pairwise_distances(missing[list(COUNTERS)], observed[list(COUNTERS)]),
        missing[FILLED_RATE],
    ):
        lower_bound, upper_bound = (
            rates[np.lexsort((sign * rates, distances))[:5]].mean() for sign in (1, -1)
        )
        assert lower_bound - 1e-9 <= imputed <= upper_bound + 1e-9


def by_extremes(means: pd.DataFrame, lowest_rate: str, weaker: str) -> list[str]:
    """Return labels for clusters 0 to 3 using the most-posts/lowest-rate rule, with "" for unlabelled clusters."""
    labels = {
        means.posts_amount.idxmax(): "Engajamento consistente",
        means[FILLED_RATE].idxmin(): lowest_rate,
    }
    first, second = [cluster for cluster in means.index if cluster not in labels][:2]
    pair = (
        (first, second)
        if means[FILLED_RATE][first] > means[FILLED_RATE][second]
        else (second, first)
    )
    labels |= dict(zip(pair, ("Engajamento excelente", weaker)))
    return [labels.get(cluster, "") for cluster in means.index]


def by_rank_sum(means: pd.DataFrame) -> list[str]:
    posts_rank, rate_rank = (
        means[name].rank(method="first", ascending=False)
        for name in ("posts_amount", FILLED_RATE)
    )
    labels = {
        (posts_rank + rate_rank).idxmin(): "Engajamento excelente",
        (posts_rank + rate_rank).idxmax(): "Não interagem",
    }
    first, second = [cluster for cluster in means.index if cluster not in labels][:2]
    pair = (first, second) if rate_rank[first] < posts_rank[first] else (second, first)
    labels |= dict(zip(pair, ("Engajamento consistente", "Desempenho crítico")))
    return [labels.get(cluster, "") for cluster in means.index]


@pytest.mark.parametrize(
    "study, source, rule",
    [
        (
            queries.YEARLY_SPACES,
            f"(select *, 1::bigint as copies from {metric_rows_sql('YEAR', ['SPA'])})",
            partial(
                by_extremes,
                lowest_rate="Desempenho Crítico",
                weaker="Alerta de Desengajamento",
            ),
        ),
        (
            queries.ENVIRONMENTS,
            learner_rows_sql("RANGE", ["ENV"], end="2024-12-31"),
            partial(
                by_extremes, lowest_rate="não interagem", weaker="Desempenho crítico"
            ),
        ),
        (
            queries.UPPER_LEVELS,
            learner_rows_sql("QUARTER", ["ENV", "CRS", "SPA"]),
            by_rank_sum,
        ),
    ],
    ids=["spaces", "environments", "upper levels"],
)
def test_segmentation_matches_numpy_reference(
    replicas, awkward_dir, workspace, study, source, rule
):
    result = run_segmentation(replicas, study, workspace, queries.RUN_DATE).toArrow()
    assert_same_rows_on_expected_columns(
        result,
        run_sql(
            awkward_dir, f"select {', '.join(ROW_KEY + FEATURES)}, copies from {source}"
        ),
    )
    table_names = "segment_profiles", "segment_rules", "segment_centres"
    profiles, rules, centres = (
        to_pandas(workspace.table(name).read()) for name in table_names
    )
    for level, df in to_pandas(result).groupby(LEVEL):
        df = df.loc[df.index.repeat(df.copies)].reset_index()
        assert_imputed_from_nearest_neighbours(df)

        values = df[[*COUNTERS, FILLED_RATE]].to_numpy()
        values = damp(values) if study.damp else values
        scaled = (values - values.min(axis=0)) / np.ptp(values, axis=0)
        pca_scores = (scaled - scaled.mean(axis=0)) @ np.linalg.eigh(np.cov(scaled.T))[
            1
        ][:, :-3:-1]
        assert df[["pc1", "pc2"]].abs().to_numpy() == pytest.approx(
            np.abs(pca_scores), abs=1e-9
        )
        points = pca_scores if study.on_components else scaled
        assert (
            compute_nearest_centroid_agreement(points, df.cluster_id, np.ones(len(df)))
            >= 0.99
        )

        clusters = df.groupby("cluster_id")
        level_profiles = profiles[profiles[LEVEL] == level].sort_values("cluster_id")
        assert list(level_profiles.cluster_id) == [0, 1, 2, 3]
        assert list(level_profiles.cluster_rows) == list(clusters.size())
        assert level_profiles[list(FEATURES)].to_numpy() == pytest.approx(
            clusters[[*COUNTERS, FILLED_RATE]].mean().to_numpy()
        )
        assert list(level_profiles[CATEGORY].fillna("")) == list(
            clusters[CATEGORY].first().fillna("")
        )
        assert list(level_profiles[CATEGORY].fillna("")) == rule(
            clusters[["posts_amount", FILLED_RATE]].mean().round(9)
        )
        assert rules[rules[LEVEL] == level].leaf_rows.sum() == len(df)

        level_centres = centres[centres[LEVEL] == level].pivot(
            index="cluster_id", columns="feature"
        )
        means = compute_group_means(scaled, df.cluster_id.to_numpy())
        scaled_means = (means - means.min(axis=0)) / np.ptp(means, axis=0)
        assert set(level_centres.level_rows.to_numpy().flat) == {len(df)}
        expected = {
            "mean_value": level_profiles[list(FEATURES)].to_numpy(),
            "centre_value": means,
            "scaled_mean": scaled_means,
        }
        for column, values in expected.items():
            assert level_centres[column][list(FEATURES)].to_numpy() == pytest.approx(
                values
            )
    assert workspace.table("segment_models").read().count() == len(study.request.levels)
    assert workspace.table("segment_loadings").read().count() == 10 * len(
        study.request.levels
    )


def test_cluster_sweep_computes_metrics_per_level(
    spark, replicas, awkward_dir, workspace
):
    df = to_pandas(
        run_segmentation(replicas, queries.UPPER_LEVELS, workspace, queries.RUN_DATE)
    )
    df = df.loc[df.index.repeat(df.copies)]
    sweep = queries.per_level_cluster_sweep(spark, awkward_dir).collect()
    assert sorted(fit[:2] for fit in sweep) == [
        (level, k) for level in ("CRS", "ENV", "SPA") for k in range(2, 11)
    ]
    for fit in sweep:
        values = damp(df.loc[df[LEVEL] == fit[LEVEL], [*COUNTERS, FILLED_RATE]])
        points = (values - values.min(axis=0)) / np.ptp(values, axis=0)
        distances = compute_pairwise_distances(points, fit.centres)
        assert (fit.points, fit.wcss) == (
            len(points),
            pytest.approx(np.square(distances.min(axis=1)).sum()),
        )
        assert np.isfinite(fit.bic)
        assert fit.silhouette == pytest.approx(
            compute_exact_silhouettes(points, distances.argmin(axis=1)).mean(),
            abs=0.005,
        )


def test_one_cluster_is_unlabelled_when_another_has_most_posts_and_lowest_rate(spark):
    clusters = [(0, 9.0, 0.1), (1, 1.0, 0.4), (2, 2.0, 0.8), (3, 3.0, 0.9)]
    means = spark.createDataFrame(clusters, ["cluster", "posts_amount", RATE])
    labels = [
        row.label
        for row in sorted(naming.name_by_extremes(means, (), "cluster").collect())
    ]
    assert labels == [
        "não interagem",
        "Desempenho crítico",
        "Engajamento excelente",
        None,
    ]


def test_random_forest_predicts_segments_on_held_out_rows(spark, sample_dir):
    predictions = to_pandas(queries.segment_then_classify(spark, sample_dir))
    assert (
        len(predictions)
        == run_sql(sample_dir, f"from {learner_rows_sql('QUARTER', ['SPA'])}").num_rows
    )
    held_out = predictions[predictions.split == "test"]
    majority_baseline = held_out[CATEGORY].value_counts(normalize=True).max()
    assert (held_out.predicted == held_out[CATEGORY]).mean() > max(
        0.9, majority_baseline
    )
