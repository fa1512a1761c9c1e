"""Test every query that can be fully expressed in SQL against its reference SQL."""

from inspect import getmembers, isfunction
from types import ModuleType

import pytest

from studytide.plans.activity import queries as activity
from studytide.plans.activity import sql as activity_sql
from studytide.plans.cube import queries as cube
from studytide.plans.cube import sql as cube_sql
from studytide.plans.discussions import queries as discussions
from studytide.plans.discussions import sql as discussions_sql
from studytide.plans.incremental import queries as incremental
from studytide.plans.incremental import sql as incremental_sql
from studytide.plans.studies import queries as studies
from studytide.plans.studies import sql as studies_sql
from studytide.plans.warehouse import queries as warehouse
from studytide.plans.warehouse import sql as warehouse_sql
from studytide.streaming import queries as streaming
from studytide.streaming import sql as streaming_sql
from tests.support import assert_same_rows, get_query_plan, run_sql


def map_queries_to_sql(query_module: ModuleType, sql_module: ModuleType) -> dict:
    """Map each public query function to the SQL constant of the same name in upper case, if one exists."""
    return {
        query: getattr(sql_module, name.upper())
        for name, query in getmembers(query_module, isfunction)
        if not name.startswith("_") and hasattr(sql_module, name.upper())
    }


REFERENCE_SQL = {
    **map_queries_to_sql(activity, activity_sql),
    **map_queries_to_sql(discussions, discussions_sql),
    **map_queries_to_sql(cube, cube_sql),
    **map_queries_to_sql(studies, studies_sql),
    **map_queries_to_sql(warehouse, warehouse_sql),
    **map_queries_to_sql(incremental, incremental_sql),
    **map_queries_to_sql(streaming, streaming_sql),
}

QUERIES_WITH_HOT_KEYS = (
    activity.engagement_per_user,
    activity.engagement_all_users,
    activity.hierarchy_leaf_paths,
    activity.interaction_loss_audit,
    activity.exercise_usage_by_environment,
    discussions.help_response_times,
    discussions.build_comment_counters,
    cube.cube_append_and_verify,
    studies.neighbour_imputation,
)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases(spark, awkward_dir, query):
    expected = run_sql(awkward_dir, REFERENCE_SQL[query])
    result = query(spark, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    plan = get_query_plan(result)
    assert not any(
        operator in plan for operator in ("CartesianProduct", "BatchEvalPython")
    )
    # The SQL report is exempt because Spark passes a SQL function's arguments to its body as a single-row table.
    assert (
        "BroadcastNestedLoopJoin" not in plan or query is activity.sql_engagement_report
    )


@pytest.mark.parametrize("query", QUERIES_WITH_HOT_KEYS)
def test_salting_preserves_results(spark, awkward_dir, salted, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, REFERENCE_SQL[query])
    )


@pytest.mark.parametrize(
    "query",
    (activity.engagement_per_user, discussions.thread_roots, studies.feature_summary),
)
@pytest.mark.parametrize("folder", ("sample_dir", "empty_dir"))
def test_query_matches_reference_sql_on_sample_and_empty_data(
    spark, request, folder, query
):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))
