"""Test the query plans generated for large inputs."""

import re

from studytide.operators.joins import WIDE_BYTES_SETTING, spread_join
from studytide.plans.activity.hierarchy import Scope
from studytide.plans.activity.metrics import (
    MetricRequest,
    engagement,
    filter_to_scope,
    interactions,
)
from studytide.plans.activity.sql import LEAVES
from studytide.plans.discussions.threads import derive_comment_counters
from studytide.session import setting
from tests.support import assert_same_rows_on_expected_columns, get_query_plan, run_sql


def count_table_scans(plan: str, table: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", plan))


def test_salting_adds_no_table_scans(spark, replicas, salted):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        metrics_plan = get_query_plan(engagement(replicas, MetricRequest()))
        counters_plan = get_query_plan(derive_comment_counters(replicas))
    assert "_slice" in metrics_plan and "_slice" in counters_plan
    assert (
        count_table_scans(metrics_plan, "cubo_comentarios"),
        count_table_scans(metrics_plan, "user_space_associations"),
    ) == (1, 4)
    assert count_table_scans(counters_plan, "statuses") == 3


def test_salting_is_skipped_for_unskewed_or_broadcast_joins(spark, replicas, salted):
    assert "_slice" not in get_query_plan(
        spread_join(spark.range(100), spark.range(100), ["id"])
    )
    environments = replicas["environments"].selectExpr(
        "cliente", "id as environment_id"
    )
    join_args = (
        replicas["user_environment_associations"],
        environments,
        ["cliente", "environment_id"],
    )
    assert "_slice" in get_query_plan(spread_join(*join_args))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10m"):
        assert "_slice" not in get_query_plan(spread_join(*join_args))


def test_partition_counts_scale_with_input_size(spark, replicas):
    def get_partition_counts(sources) -> list[int]:
        plan = get_query_plan(interactions(sources, MetricRequest(level="LEC")))
        return [
            int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        ]

    enrolments = replicas["user_space_associations"]
    with setting(spark, WIDE_BYTES_SETTING, 200):
        small = get_partition_counts(replicas)
        large = get_partition_counts(
            replicas.replace(user_space_associations=enrolments.union(enrolments))
        )
    assert len(small) == 3 and all(
        before < after for before, after in zip(small, large)
    )


def test_filter_to_scope_drops_out_of_scope_enrolments_and_results(
    replicas, awkward_dir
):
    scoped_sources, _ = filter_to_scope(
        replicas, MetricRequest(scope=Scope("norte", space_id=1))
    )
    predicate = "cliente = 'norte' and space_id = 1"
    results = run_sql(
        awkward_dir,
        f"from results semi join (from {LEAVES} where {predicate}) using (cliente, exercise_id)",
    )
    assert 0 < results.num_rows < replicas["results"].count()
    assert_same_rows_on_expected_columns(scoped_sources["results"], results)
    enrolments = run_sql(awkward_dir, f"from user_space_associations where {predicate}")
    assert_same_rows_on_expected_columns(
        scoped_sources["user_space_associations"], enrolments
    )
