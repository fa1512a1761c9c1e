"""Tests for cube model training, labelling, classification and lookups."""

from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from studytide.columns import (
    CATEGORY,
    COUNTERS,
    FEATURES,
    GRAIN,
    LEVEL,
    LEVELS,
    METRICS,
    UNDEFINED_CATEGORY,
)
from studytide.operators import models as cluster_models
from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.activity.sql import (
    ENGAGEMENT_COUNTED_ONCE,
    IDS,
    LEARNER_ROLES,
    METRIC_LIST,
    learner_rows_sql,
    metric_rows_sql,
)
from studytide.plans.cube import adhoc, queries, sql, store
from studytide.plans.cube.classification import MODEL_KEY
from studytide.plans.cube.config import (
    DEFAULT_LABELS,
    START,
    Configuration,
    ConfigurationError,
    Job,
    build_jobs,
)
from studytide.plans.cube.jobs import JOB_TOTALS, CubeJobs
from studytide.plans.cube.store import LoadCheckError, Lookup
from studytide.plans.discussions.sql import BUILD_COMMENT_COUNTERS
from studytide.sources.replicas import Replicas
from studytide.sources.schemas import CUBE_SCHEMA, SchemaError
from studytide.sources.tables import Workspace
from tests.awkward import write_tables
from tests.layouts import run_report
from tests.support import (
    to_pandas,
    assert_same_rows_on_expected_columns,
    assert_same_rows,
    damp,
    compute_pairwise_distances,
    compute_group_means,
    get_query_plan,
    run_sql,
    compute_nearest_centroid_agreement,
    sorted_rows,
    standardise,
    stopped_at_commit,
)

TODAY = date(2022, 4, 1)
TOMORROW = date(2022, 4, 2)


@pytest.fixture(scope="module")
def daily(spark, replicas, tmp_path_factory) -> CubeJobs:
    """Return the default jobs after training and a cube refresh. Tests must treat this as read-only."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("daily")))
    Configuration(workspace).create()
    jobs = CubeJobs(workspace, replicas)
    jobs.classify_cube(TODAY)
    return jobs


def assert_kmeans_converged(model, log_values: np.ndarray, features) -> None:
    """Assert that the model's statistics match ``log_values`` and its centroids have converged on that data."""
    statistics = model.groupby("feature").first().loc[list(features)]
    assert set(model.training_rows) == {len(log_values)}
    assert list(statistics.feature_mean) == pytest.approx(log_values.mean(axis=0))
    assert list(statistics.feature_stddev) == pytest.approx(
        log_values.std(axis=0, ddof=1)
    )
    centroids = model.pivot(
        index="centroid_id", columns="feature", values="numerical_value"
    )[list(features)]
    points = standardise(log_values)
    cluster_ids = compute_pairwise_distances(points, centroids).argmin(axis=1)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert list(np.bincount(cluster_ids)) == list(
        model.groupby("centroid_id").cluster_rows.first()
    )
    assert (
        np.linalg.norm(
            compute_group_means(points, cluster_ids) - centroids, axis=1
        ).max()
        < 0.01
    )


def test_every_model_converges_on_its_training_data(daily, awkward_dir):
    models = to_pandas(
        cluster_models.centre_coordinates(daily.active_models(), MODEL_KEY)
    ).groupby(list(MODEL_KEY))
    assert len(models) == 10
    for (level, grain), model in models:
        rows = run_sql(
            awkward_dir,
            f"select {METRIC_LIST} from {sql.cube_input_sql(grain, [level])}",
        )
        assert_kmeans_converged(model, damp(to_pandas(rows)), METRICS)


def test_rate_model_imputes_missing_rates_with_mean(spark, awkward_dir):
    model = to_pandas(run_report(queries.mean_imputed_space_model, spark, awkward_dir))
    log_values = damp(
        to_pandas(
            run_sql(awkward_dir, f"from {sql.cube_input_sql('QUARTER', ['SPA'])}")
        )[list(FEATURES)]
    )
    missing_mask = np.isnan(log_values)
    assert missing_mask.any()
    assert list(model.groupby("feature").imputed_rows.first()[list(FEATURES)]) == list(
        missing_mask.sum(axis=0)
    )
    assert_kmeans_converged(
        model,
        np.where(missing_mask, np.nanmean(log_values, axis=0), log_values),
        FEATURES,
    )


def test_cube_rows_are_labelled_by_score_rank_of_nearest_centroid(daily):
    rows = to_pandas(daily.cube.read())
    assert list(rows.columns) == CUBE_SCHEMA.names
    for model in daily.active_models().collect():
        model_rows = rows[(rows[LEVEL] == model[LEVEL]) & (rows[GRAIN] == model[GRAIN])]
        unscaled_centroids = np.expm1(
            (np.array(model.centres) * model.spreads + model.offsets).clip(min=0)
        )
        ranks = np.argsort(
            np.argsort(
                -(unscaled_centroids @ [1, 1, 1, 1, 0, 1.5]).round(9), kind="stable"
            )
        )
        cluster_ids = compute_pairwise_distances(
            (damp(model_rows[list(METRICS)]) - model.offsets) / model.spreads,
            model.centres,
        ).argmin(axis=1)
        assert len(model_rows) == model.training_rows
        assert list(model_rows[CATEGORY]) == [
            DEFAULT_LABELS[rank] for rank in ranks[cluster_ids]
        ]


def test_daily_summary_counts_every_learner_row(spark, sample_dir):
    summary = run_report(queries.classify_engagement_cube, spark, sample_dir).toArrow()
    assert_same_rows_on_expected_columns(
        summary, run_sql(sample_dir, sql.CUBE_PERIOD_TOTALS)
    )
    totals = to_pandas(summary)
    assert totals.filter(like="rank").sum(axis=1).equals(totals.cube_rows)


def test_lookup_returns_complete_periods_and_prunes_partitions(
    daily, spark, awkward_dir
):
    request = Lookup(
        "norte",
        "CRS",
        "WEEK",
        environment_id=-1,
        start=date(2020, 4, 1),
        end=date(2020, 6, 30),
    )
    expected_sql = f"""
        from stored where cliente = 'norte' and {LEVEL} = 'CRS' and {GRAIN} = 'WEEK' and environment_id = -1
            and data_inicio between '2020-04-05' and '2020-06-21'
    """
    expected = run_sql(awkward_dir, expected_sql, stored=daily.cube.read())
    daily.cube.register_lookup("engagement_cube")
    arguments = (
        "p_environment_id => -1, p_start => date'2020-04-01', p_end => date'2020-06-30'"
    )
    sql_lookup_df = spark.sql(
        f"select * from engagement_cube('norte', 'CRS', 'WEEK', {arguments})"
    )
    assert expected.num_rows > 0
    for actual in (daily.cube.lookup(request), sql_lookup_df):
        assert_same_rows(actual, expected)
        partition_filters = next(
            line
            for line in get_query_plan(actual).splitlines()
            if line.startswith("PartitionFilters")
        )
        assert all(
            predicate in partition_filters
            for predicate in ("= CRS", "= WEEK", ">= 2020-04-01", "<= 2020-06-30")
        )


@pytest.mark.parametrize(
    "keys", [(None, "CRS", "WEEK"), ("norte", None, "WEEK"), ("norte", "CRS", None)]
)
def test_lookup_without_tenant_level_or_grain_returns_no_rows(daily, keys):
    assert daily.cube.lookup(Lookup(*keys)).isEmpty()


def test_append_is_validated_and_idempotent(daily, workspace):
    cube = adhoc.get_default_cube(workspace)
    initial_df = daily.cube.lookup(Lookup("Sul", "ENV", "MONTH", end=date(2020, 3, 31)))
    cube.replace(initial_df)
    with pytest.raises(SchemaError, match="user_name is missing"):
        cube.append(initial_df.drop("user_name"))
    with pytest.raises(LoadCheckError):
        cube.append_run(initial_df, TOMORROW)
    assert_same_rows(cube.read(), initial_df)
    next_run_df = initial_df.withColumn(store.RUN_DATE, F.lit(TOMORROW))
    for _ in range(2):
        cube.append_run(next_run_df, TOMORROW)
    assert_same_rows(cube.read(), initial_df.union(next_run_df))
    with pytest.raises(LoadCheckError):
        cube.append_run(next_run_df.union(next_run_df), TOMORROW)

    cube.replace(initial_df)
    cube.append_run(next_run_df, TOMORROW)
    assert_same_rows(cube.read(), initial_df.union(next_run_df))


def test_lookup_matches_sql_when_requests_exceed_broadcast_limit(spark, awkward_dir):
    with patch.object(store, "broadcast_if_small", return_value=None):
        actual = queries.cube_lookup_course(spark, awkward_dir)
    assert_same_rows(actual, run_sql(awkward_dir, sql.CUBE_LOOKUP_COURSE))


def test_daily_job_trains_only_missing_models(workspace, replicas):
    configuration = Configuration(workspace).create(
        build_jobs(["ENV", "CRS"], ["YEAR"])
    )
    CubeJobs(workspace, replicas).train_models()
    existing_models_df = workspace.table("models").read()
    configuration.switch_level("CRS", active=False)
    CubeJobs(workspace, replicas).generate_labels()
    configuration.switch_level("CRS", active=True)
    configuration.set_range(date(2020, 1, 1), date(2020, 12, 31))
    configuration.add_job(Job.of("SPA", "YEAR"))

    jobs = CubeJobs(workspace, replicas)
    jobs.classify_cube(TODAY)
    assert_same_rows(
        jobs.models.read().where(F.col(LEVEL) != "SPA"), existing_models_df
    )
    cube = to_pandas(jobs.cube.read())
    assert set(cube[LEVEL]) == {"ENV", "CRS", "SPA"} and UNDEFINED_CATEGORY not in set(
        cube[CATEGORY]
    )


def test_each_job_is_trained_and_classified_on_its_own_source(spark, awkward_dir):
    sources = {
        "feed": metric_rows_sql("WEEK", ["ENV"]),
        "posts": metric_rows_sql("MONTH", ["CRS"], feed=f"({BUILD_COMMENT_COUNTERS})"),
        "counted_once": f"({ENGAGEMENT_COUNTED_ONCE})",
    }
    actual = to_pandas(
        run_report(queries.cube_from_job_sources, spark, awkward_dir)
    ).sort_values("ranking")
    for source, source_sql in sources.items():
        learner_metrics_sql = f"select {METRIC_LIST} from {source_sql} join {LEARNER_ROLES} using (cliente, user_id)"
        metrics = to_pandas(run_sql(awkward_dir, learner_metrics_sql))
        job_summary = actual[actual.source_name == source]
        assert (
            job_summary[["job_rows", *JOB_TOTALS]].to_numpy().tolist()
            == [[len(metrics), *metrics.sum()]] * 4
        )
        cluster_ids = compute_pairwise_distances(
            standardise(damp(metrics)), job_summary.centre.tolist()
        ).argmin(axis=1)
        assert (tuple(job_summary[CATEGORY]), list(job_summary.label_rows)) == (
            DEFAULT_LABELS,
            list(np.bincount(cluster_ids)),
        )


@pytest.mark.parametrize("source", ["unknown", "counted_once"])
def test_unsupported_source_for_active_job_raises(workspace, source):
    configuration = Configuration(workspace).create()
    configuration.change_source("LEC", source)
    with pytest.raises(ConfigurationError, match="no source"):
        configuration.load()
    configuration.switch_level("LEC", active=False)
    assert len(configuration.load().jobs) == 8


def test_retraining_impact_matches_current_and_candidate_assignments(
    spark, awkward_dir
):
    impact = to_pandas(run_report(queries.retraining_impact, spark, awkward_dir))
    impact = impact.sort_values(["current_label", "candidate_label"])
    assert len(impact) == 10 * 16 and impact.changed.equals(
        impact.current_label != impact.candidate_label
    )
    for (level, grain), label_pairs in impact.groupby(list(MODEL_KEY)):
        old_features, new_features = (
            damp(
                to_pandas(
                    run_sql(
                        awkward_dir,
                        f"from {sql.cube_input_sql(grain, [level], end=end)}",
                    )
                )[list(METRICS)]
            )
            for end in ("2020-12-31", "2021-12-31")
        )
        scaled_with_old_stats = (
            new_features - old_features.mean(axis=0)
        ) / old_features.std(axis=0, ddof=1)
        current_ids = compute_pairwise_distances(
            scaled_with_old_stats, label_pairs.current_centre.tolist()[::4]
        ).argmin(axis=1)
        candidate_ids = compute_pairwise_distances(
            standardise(new_features), label_pairs.candidate_centre.tolist()[:4]
        ).argmin(axis=1)
        assert set(zip(label_pairs.current_training_rows, label_pairs.scored_rows)) == {
            (len(old_features), len(new_features))
        }
        assert list(label_pairs.pair_rows) == list(
            np.bincount(4 * current_ids + candidate_ids, minlength=16)
        )


def test_interrupted_runs_keep_committed_models_and_cube_and_restart_skips_completed_levels(
    workspace, replicas
):
    configuration = Configuration(workspace).create(
        build_jobs(["ENV", "SPA"], ["YEAR"])
    )
    jobs = CubeJobs(workspace, replicas)
    jobs.classify_cube(TODAY)
    initial_df = jobs.cube.read()

    configuration.add_label(5, "fifth")
    with stopped_at_commit(f"{jobs.settings.mapping_table}@main"):
        CubeJobs(workspace, replicas).retrain()
    assert {len(model.centres) for model in jobs.active_models().collect()} == {5}
    with stopped_at_commit("-SPA"):
        CubeJobs(workspace, replicas).classify_cube(TOMORROW)
    assert_same_rows(jobs.cube.read(), initial_df)

    with patch.object(
        store.Cube, "replace", autospec=True, side_effect=store.Cube.replace
    ) as replace_spy:
        assert CubeJobs(workspace, replicas).classify_cube(TOMORROW)
    assert [call.args[0].table.branch[-3:] for call in replace_spy.call_args_list] == [
        "SPA"
    ]
    assert_same_rows(
        jobs.cube.read(), initial_df.withColumn(store.RUN_DATE, F.lit(TOMORROW))
    )


def test_adhoc_run_classifies_every_learner_row(spark, awkward_dir):
    result = run_report(
        queries.quarterly_train_and_classify, spark, awkward_dir
    ).toArrow()
    columns = f"cliente, user_id, {IDS}, {LEVEL}, period_start_date as data_inicio, {METRIC_LIST}, copies"
    assert_same_rows_on_expected_columns(
        result,
        run_sql(awkward_dir, f"select {columns} from {learner_rows_sql('QUARTER')}"),
    )
    for _, rows in to_pandas(result).groupby(LEVEL):
        rows = rows.loc[rows.index.repeat(rows.copies)]
        points = standardise(damp(rows[list(METRICS)]))
        assert (
            compute_nearest_centroid_agreement(
                points, rows.centroid_id, np.ones(len(rows))
            )
            >= 0.99
        )
        sorted_by_score = rows.sort_values(
            ["engagement_score", "centroid_id"], ascending=[False, True]
        )
        assert tuple(sorted_by_score[CATEGORY].unique()) == DEFAULT_LABELS


def test_failed_level_is_reported_and_unlabelled_cluster_rows_are_retained(
    workspace, replicas
):
    original_train = cluster_models.train

    def fail_on_courses(points, *args):
        if points.first()[LEVEL] == "CRS":
            raise ValueError("made-up failure")
        return original_train(points, *args)

    request = MetricRequest(level=["ENV", "CRS"], grain="YEAR")
    with patch.object(cluster_models, "train", fail_on_courses):
        classified_df = adhoc.train_and_classify(
            replicas, request, workspace, TODAY, labels=DEFAULT_LABELS[:3]
        )
    report = sorted_rows(workspace.table("level_report").read())
    assert report == [("CRS", "ValueError('made-up failure')"), ("ENV", None)]
    cube = to_pandas(adhoc.get_default_cube(workspace).read())
    assert (set(cube[LEVEL]), set(cube[CATEGORY])) == (
        {"ENV"},
        {*DEFAULT_LABELS[:3], UNDEFINED_CATEGORY},
    )
    assert len(cube) == to_pandas(classified_df).copies.sum()
    assert set(COUNTERS) < set(workspace.table("centres").read().columns)


def test_sum_overflow_at_one_level_does_not_affect_other_levels(
    spark, workspace, tmp_path
):
    # Synthetic data: one learner whose post count across two courses overflows a 64-bit integer.
    comment = {
        "user_id": 1,
        "environment_id": 1,
        "interaction_date": date(2020, 5, 1),
        "posts_amount": 2**62,
    }
    tables = {
        "environments": [{"id": 1}],
        "courses": [{"id": course, "environment_id": 1} for course in (1, 2)],
        "spaces": [{"id": space, "course_id": space} for space in (1, 2)],
        "users": [{"id": 1}],
        "user_space_associations": [
            {"user_id": 1, "space_id": space} for space in (1, 2)
        ],
        "user_environment_associations": [
            {"user_id": 1, "environment_id": 1, "role": "member"}
        ],
        "cubo_comentarios": [
            {**comment, "course_id": node_id, "space_id": node_id} for node_id in (1, 2)
        ],
    }
    tenant_tables = {
        name: [{"cliente": "t", "client": "t", **row} for row in rows]
        for name, rows in tables.items()
    }
    replicas = Replicas.from_folder(spark, write_tables(tmp_path, tenant_tables))
    adhoc.train_and_classify(
        replicas, MetricRequest(level=["ENV", "CRS"], grain="YEAR"), workspace, TODAY
    )
    report = dict(sorted_rows(workspace.table("level_report").read()))
    assert report["CRS"] is None and "ArithmeticException" in report["ENV"]
    assert (
        list(to_pandas(adhoc.get_default_cube(workspace).read())[LEVEL]) == ["CRS"] * 4
    )


def test_rerun_uses_updated_configuration(spark, awkward_dir):
    label_usage = to_pandas(
        run_report(queries.config_edit_and_rerun, spark, awkward_dir)
    )
    assert len(label_usage) == 4 * 2 * 5
    for (level, grain), job_summary in label_usage.sort_values("ranking").groupby(
        list(MODEL_KEY)
    ):
        rows = to_pandas(
            run_sql(
                awkward_dir,
                f"from {sql.cube_input_sql(grain, [level], '2021-01-01', '2021-06-30')}",
            )
        )
        totals = len(rows), rows.posts_amount.sum(), rows.submitted_exercises.sum()
        assert set(
            zip(job_summary.job_rows, job_summary.job_posts, job_summary.job_submitted)
        ) == {totals}
        assert list(job_summary.label) == [
            *DEFAULT_LABELS[:2],
            "ponto de atenção",
            DEFAULT_LABELS[3],
            "observação",
        ]
        assert (
            job_summary.label_rows.sum() == len(rows)
            and job_summary.label_rows.min() > 0
        )


def test_configuration_edits_update_only_matching_rows(workspace):
    configuration = Configuration(workspace).create()
    configuration.switch_level("LEC", active=False)
    configuration.change_grain("WEEK", "QUARTER")
    configuration.add_job(Job.of("LEC", "YEAR"))
    configuration.set_parameter(START, date(2021, 1, 1))
    with pytest.raises(ConfigurationError, match="matches no row"):
        configuration.rename_label(9, "unknown")
    settings = configuration.load()
    assert set(settings.jobs) == {
        *build_jobs(LEVELS[:4], ["QUARTER", "MONTH"]),
        Job.of("LEC", "YEAR"),
    }
    assert (settings.start, settings.end) == (date(2021, 1, 1), date(2021, 12, 31))
    assert tuple(settings.labels.values()) == DEFAULT_LABELS


def test_missing_or_duplicate_parameter_raises(workspace):
    configuration = Configuration(workspace).create()
    parameters_df = configuration.parameters.read()
    is_start = F.col("parametro") == START
    for invalid_df, reason in (
        (parameters_df.union(parameters_df.where(is_start)), "repeated"),
        (parameters_df.where(~is_start), "missing"),
    ):
        configuration.parameters.replace(invalid_df)
        with pytest.raises(ConfigurationError, match=f"{START} is {reason}"):
            configuration.load()
