"""Test that per-user series below the space level are co-partitioned with the member-to-node join."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.operators.joins import (
    MIN_BYTES_SETTING,
    SLICE_ROWS_SETTING,
    WIDE_BYTES_SETTING,
    fan_out_join,
    build_shared_grid,
)
from studytide.plans.activity import sql
from studytide.plans.activity.metrics import MetricRequest, engagement, interactions
from studytide.session import setting
from studytide.sources.replicas import Replicas
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, get_query_plan, run_sql


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory) -> Replicas:
    """Return the synthetic tables, each corrupted with duplicate rows and row copies with one null value."""
    tables = {}
    for name, rows in generate_edge_case_tables().items():
        rows_with_nulls = [
            {**row, list(row)[index % len(row)]: None}
            for index, row in enumerate(rows[::4])
        ]
        tables[name] = [*rows, *rows[::5], *rows_with_nulls]
    return Replicas.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("damaged"), tables)
    )


def get_final_stage_operators(df: DataFrame) -> list[str]:
    """Return the physical plan operators whose output reaches the result without another exchange."""
    operators = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        if "Exchange" not in node.nodeName():
            operators.append(node.simpleString(100))
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return operators


@pytest.mark.parametrize("measure", [engagement, interactions])
@pytest.mark.parametrize(
    "min_bytes, slice_rows", [(2**30, 200_000), (0, 200_000), (0, 3)]
)
def test_member_lecture_pairs_are_not_shuffled(
    spark, replicas, measure, min_bytes, slice_rows
):
    with setting(spark, MIN_BYTES_SETTING, min_bytes), setting(
        spark, SLICE_ROWS_SETTING, slice_rows
    ):
        operators = get_final_stage_operators(
            measure(replicas, MetricRequest(grain="YEAR"))
        )
    assert any(operator.startswith("SortMergeJoin [space_id") for operator in operators)


def test_grid_copartitions_rows_with_join_output_and_distributes_hot_key(spark, salted):
    left, right = (
        spark.range(200).selectExpr("if(id < 150, 0, id) as key", f"id as {name}")
        for name in "ab"
    )
    grid = build_shared_grid(left, right, ["key"], ["a"], ["b"], tasks=6)
    joined, repartitioned = (
        df.select("key", "a", "b", F.spark_partition_id().alias("task")).toArrow()
        for df in (
            fan_out_join(left, right, ["key"], shared=grid),
            grid.place(left.join(right, "key")),
        )
    )
    assert_same_rows(joined, repartitioned)
    assert joined["task"].to_pandas().value_counts(normalize=True).max() < 0.25
    null_key_df = grid.place(left.selectExpr("bigint(null) as key", "a", "0L as b"))
    assert null_key_df.select(F.spark_partition_id()).distinct().count() == 6


def test_grid_partition_count_scales_with_fact_table_size(spark, replicas):
    def get_partition_count(sources: Replicas) -> int:
        (count,) = set(
            re.findall(
                r"_column#\w+, (\d+)\)",
                get_query_plan(engagement(sources, MetricRequest())),
            )
        )
        return int(count)

    feed = replicas["cubo_comentarios"]
    with setting(spark, WIDE_BYTES_SETTING, 20_000):
        assert get_partition_count(replicas) < get_partition_count(
            replicas.replace(cubo_comentarios=feed.union(feed))
        )


def test_series_on_fine_grained_grid_match_reference_sql(replicas, awkward_dir, salted):
    expected = run_sql(awkward_dir, f"from {sql.metric_rows_sql('YEAR')}")
    assert_same_rows(engagement(replicas, MetricRequest(grain="YEAR")), expected)


@pytest.mark.parametrize("measure", [engagement, interactions])
def test_grid_preserves_results_with_nulls_and_duplicate_ids(
    spark, damaged, monkeypatch, measure
):
    request = MetricRequest(grain="YEAR")
    with setting(spark, MIN_BYTES_SETTING, 0), setting(spark, SLICE_ROWS_SETTING, 1500):
        grid_result = measure(damaged, request)
    monkeypatch.setattr(MetricRequest, "fans_out", False)
    assert_same_rows(grid_result, measure(damaged, request))


@pytest.mark.parametrize("measure", [engagement, interactions])
def test_empty_sources_produce_no_series(spark, empty_dir, salted, measure):
    assert measure(Replicas.from_folder(spark, empty_dir), MetricRequest()).isEmpty()


def test_comments_are_shuffled_before_level_explode_unless_users_are_skewed(
    spark, replicas
):
    request, series_shuffle_pattern = (
        MetricRequest(grain="YEAR"),
        r"hashpartitioning\(user_id#\w+, node_id",
    )
    without_results = replicas.replace(results=None)
    with setting(spark, MIN_BYTES_SETTING, 0):
        by_user = interactions(without_results, request)
        with setting(spark, SLICE_ROWS_SETTING, 30):
            by_series = interactions(without_results, request)
    assert re.search(
        series_shuffle_pattern, get_query_plan(by_series)
    ) and not re.search(series_shuffle_pattern, get_query_plan(by_user))
    assert_same_rows(by_user, by_series)
