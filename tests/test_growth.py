"""Scalability tests: compute and memory usage must stay bounded as tables grow."""

import math
import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from studytide.operators import sampling
from studytide.operators.joins import MIN_BYTES_SETTING, SLICE_ROWS_SETTING
from studytide.plans.activity.metrics import MetricRequest, engagement
from studytide.plans.cube.adhoc import train_and_classify
from studytide.plans.cube.classification import (
    materialize_learner_series,
    states_to_write,
)
from studytide.plans.cube.config import Configuration, build_jobs
from studytide.plans.cube.jobs import CubeJobs
from studytide.plans.cube.queries import MIXED_JOBS
from studytide.plans.discussions.threads import derive_comment_counters
from studytide.session import setting
from tests.support import assert_same_rows, get_query_plan


@pytest.mark.parametrize("few, merged", [(50, False), (2, True)])
def test_synthetic_rows_are_never_broadcast_regardless_of_compressed_size(
    spark, monkeypatch, few, merged
):
    df = spark.range(400).selectExpr(
        "id", "string(int(id < 60)) as name", "double(id % 7) as x"
    )
    expected = sampling.generate_smote_samples(df, "name", "id", ["x"])
    monkeypatch.setattr("studytide.operators.joins.SMALL_ROWS", few)
    with setting(spark, SLICE_ROWS_SETTING, 5):
        actual = sampling.generate_smote_samples(df, "name", "id", ["x"])
    plan = get_query_plan(actual)
    assert "BuildLeft" not in plan and ("SortMergeJoin" in plan) == merged
    assert_same_rows(actual, expected)


def test_series_per_sort_task_are_bounded_for_short_calendars(replicas, monkeypatch):
    request = MetricRequest(level="ENV", grain="YEAR")
    series = materialize_learner_series(replicas, request)
    monkeypatch.setattr("studytide.plans.cube.classification._MAX_TASK_SERIES", 5)
    assert (
        states_to_write(series, request.calendar).rdd.getNumPartitions()
        == math.ceil(series.count() / 5)
        > 1
    )


def test_adhoc_run_returns_rows_without_extra_shuffle(workspace, replicas):
    classified_df = train_and_classify(
        replicas, MetricRequest(level="ENV", grain="YEAR"), workspace, date(2022, 4, 1)
    )
    assert "partitioning" not in get_query_plan(classified_df)


def test_refresh_reuses_series_materialized_during_retraining(workspace, replicas):
    Configuration(workspace).create(build_jobs(["ENV"], ["YEAR"]))
    jobs = CubeJobs(workspace, replicas)
    centroids_df = jobs.retrain(for_cube=True)
    with patch(
        "studytide.plans.cube.inputs.engagement_series", side_effect=AssertionError
    ):
        assert jobs.classify_cube(date(2022, 4, 1))
    assert jobs.cube.read().count() == centroids_df.first().training_rows


def test_facts_are_shuffled_before_level_expansion_unless_user_key_is_skewed(
    spark, replicas
):
    request, series_shuffle_pattern = (
        MetricRequest(grain="YEAR"),
        r"hashpartitioning\(user_id#\w+, node_id",
    )
    with setting(spark, MIN_BYTES_SETTING, 0):
        by_user_df = engagement(replicas, request)
        with setting(spark, SLICE_ROWS_SETTING, 30):
            by_series_df = engagement(replicas, request)
    assert re.search(
        series_shuffle_pattern, get_query_plan(by_series_df)
    ) and not re.search(series_shuffle_pattern, get_query_plan(by_user_df))
    assert_same_rows(by_user_df, by_series_df)


def test_jobs_with_different_sources_compute_shared_steps_once(workspace, replicas):
    Configuration(workspace).create(MIXED_JOBS)
    input_files = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        input_files.append(" ".join(writer._df.inputFiles()))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_inputs_and_write):
        CubeJobs(workspace, replicas).train_models(for_cube=True)
    for table in ("results", "user_space_associations", "users"):
        assert sum(f"/{table}.parquet" in files for files in input_files) == 1


def test_posts_are_shuffled_by_id_and_by_wall_only_once(spark, replicas):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        shuffle_keys = re.findall(
            r"hashpartitioning\((.*), \d+\)",
            re.sub(r"#\w+", "", get_query_plan(derive_comment_counters(replicas))),
        )
    assert shuffle_keys.count("cliente, id") == 1
    assert (
        shuffle_keys.count("cliente, statusable_type, statusable_id") == 2
    )  # One shuffle per join side: posts and walls
