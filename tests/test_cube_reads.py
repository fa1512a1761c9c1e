"""Test that a cube refresh with stored models reads only the series partitions each level needs."""

from datetime import date
from unittest.mock import patch

import pytest

from studytide.columns import GRAIN, LEVEL, METRICS
from studytide.operators.models import MODEL_COLUMNS
from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.cube.adhoc import replace_cube
from studytide.plans.cube.classification import (
    materialize_learner_series,
    states_to_write,
)
from studytide.plans.cube.config import Configuration, build_jobs
from studytide.plans.cube.jobs import CubeJobs
from studytide.plans.cube.store import Cube
from studytide.sources.frames import create_local_df
from studytide.sources.replicas import Replicas
from studytide.streaming.queries import STREAM_MODEL
from tests.support import assert_same_rows, get_query_plan

TODAY = date(2022, 4, 1)
REQUEST = MetricRequest(level=("ENV", "SPA"), grain="YEAR")


@pytest.fixture
def jobs(spark, workspace, replicas) -> CubeJobs:
    Configuration(workspace).create(build_jobs(REQUEST.levels, [REQUEST.grain]))
    jobs = CubeJobs(workspace, replicas)
    models = (
        {LEVEL: level, GRAIN: REQUEST.grain, "features": METRICS, **STREAM_MODEL}
        for level in REQUEST.levels
    )
    jobs.store_models(
        create_local_df(
            spark, models, f"{LEVEL} string, {GRAIN} string, {MODEL_COLUMNS}"
        )
    )
    jobs.generate_labels()
    return jobs


def test_per_level_refresh_prunes_partitions_and_matches_single_pass(
    jobs, workspace, replicas
):
    with patch(
        "studytide.plans.cube.jobs.states_to_write", side_effect=states_to_write
    ) as states_spy:
        assert jobs.classify_cube(TODAY)
    assert states_spy.call_count == len(REQUEST.levels)
    for series, _, count in (call.args for call in states_spy.call_args_list):
        assert f"PartitionFilters: [isnotnull({LEVEL}" in get_query_plan(series)
        assert count == series.count() > 0

    single_pass_cube = Cube.at(workspace, "in_one_go")
    replace_cube(
        single_pass_cube,
        materialize_learner_series(replicas, REQUEST),
        REQUEST,
        *jobs.labelling(),
        TODAY,
    )
    assert_same_rows(jobs.cube.read(), single_pass_cube.read())


def test_levels_without_series_produce_empty_cube(spark, jobs, workspace, empty_dir):
    assert CubeJobs(workspace, Replicas.from_folder(spark, empty_dir)).classify_cube(
        TODAY
    )
    assert jobs.cube.table.exists() and jobs.cube.read().isEmpty()
