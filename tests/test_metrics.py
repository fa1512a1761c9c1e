"""Test the three metric functions: counting rules on a small fixture, and each argument against reference SQL."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from studytide.columns import CONTEXT_IDS, GRAIN, RATE
from studytide.functions.periods import GRAINS
from studytide.plans.activity import queries, reach, sql
from studytide.plans.activity.hierarchy import Scope
from studytide.plans.activity.metrics import (
    ASSIGNED,
    SUBMITTED,
    MetricRequest,
    engagement,
    performance,
)
from studytide.plans.discussions.threads import derive_comment_counters
from studytide.session import setting
from studytide.sources.replicas import Replicas
from tests.awkward import write_tables
from tests.layouts import run_report
from tests.support import assert_same_rows, get_query_plan, run_sql, sorted_rows

LEARNER, TEACHER, VISITOR = 1, 2, 3
MARCH_REQUEST = MetricRequest(
    date(2020, 3, 1), date(2020, 3, 31), level="SPA", grain="MONTH"
)


@pytest.fixture(scope="module")
def one_class(spark, tmp_path_factory) -> Replicas:
    """Build a synthetic class with one exercise, a learner with a duplicate enrolment, a teacher and a visitor."""
    context = dict.fromkeys(CONTEXT_IDS, 1)
    tables = {
        "environments": [{"id": 1}],
        "courses": [{"id": 1, "environment_id": 1}],
        "spaces": [{"id": 1, "course_id": 1}],
        "subjects": [{"id": 1, "space_id": 1}],
        "lectures": [
            {
                "id": 1,
                "subject_id": 1,
                "lectureable_type": "Exercise",
                "lectureable_id": 9,
            }
        ],
        "users": [{"id": user} for user in (LEARNER, TEACHER, VISITOR)],
        "user_space_associations": [
            {"user_id": user, "space_id": 1} for user in (LEARNER, LEARNER, TEACHER)
        ],
        "user_environment_associations": [
            {"user_id": user, "environment_id": 1, "role": role}
            for user, role in (
                (LEARNER, "member"),
                (TEACHER, "teacher"),
                (VISITOR, "guest"),
            )
        ],
        "cubo_comentarios": [
            {
                **context,
                "user_id": user,
                "interaction_date": date(2020, 3, 5),
                "posts_amount": posts,
            }
            for user, posts in ((LEARNER, 1), (TEACHER, 10), (VISITOR, 100))
        ],
        "results": [
            {
                "id": month,
                "user_id": LEARNER,
                "exercise_id": 9,
                "created_at": datetime(2020, month, 1),
            }
            for month in (2, 3)
        ],
    }
    tables = {
        name: [{"cliente": "t", "client": "t", **row} for row in rows]
        for name, rows in tables.items()
    }
    return Replicas.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("class"), tables)
    )


def compute_march_metrics(replicas: Replicas, **changes) -> list[tuple]:
    metrics_df = engagement(replicas, replace(MARCH_REQUEST, **changes))
    return sorted_rows(
        metrics_df.filter("month(period_end_date) = 3").select(
            "user_id", "posts_amount", ASSIGNED, SUBMITTED
        )
    )


def test_per_user_metrics_double_posts_for_duplicate_enrolment_and_zero_fill_staff(
    one_class,
):
    assert compute_march_metrics(one_class) == [(LEARNER, 2, 1, 1), (TEACHER, 0, 1, 0)]


def test_count_once_deduplicates_enrolments(one_class):
    assert compute_march_metrics(one_class, count_once=True) == [
        (LEARNER, 1, 1, 1),
        (TEACHER, 0, 1, 0),
    ]


def test_aggregate_metrics_include_visitor_posts_and_staff_assignments(one_class):
    assert compute_march_metrics(one_class, by_user=False) == [(None, 101, 2, 1)]


def test_class_without_enrolments_has_no_assigned_exercises(one_class):
    without_enrolments = one_class.replace(
        user_space_associations=one_class["user_space_associations"].filter(
            "user_id < 0"
        )
    )
    assert performance(
        without_enrolments, replace(MARCH_REQUEST, by_user=False)
    ).isEmpty()


def test_first_submission_is_determined_within_date_range(one_class):
    assert compute_march_metrics(one_class, start=date(2020, 2, 1))[0] == (
        LEARNER,
        2,
        1,
        0,
    )


@pytest.mark.parametrize(
    "changes",
    [{"level": "GERAL"}, {"end": date(2020, 1, 1)}, {"scope": Scope("other")}],
)
def test_requests_without_matching_data_return_no_rows(one_class, changes):
    assert engagement(one_class, replace(MARCH_REQUEST, **changes)).isEmpty()


@pytest.mark.parametrize("by_user", [True, False])
def test_all_grains_in_one_request(replicas, awkward_dir, by_user):
    request = MetricRequest(
        queries.CUT_START, queries.CUT_END, by_user, level=["CRS", "SUB"], grain=GRAINS
    )
    rows = engagement(replicas, request).toArrow()
    for grain in GRAINS:
        expected_sql = sql.metric_rows_sql(
            grain, request.levels, by_user, sql.CUT_START, sql.CUT_END
        )
        actual = run_sql(
            awkward_dir,
            f"select * exclude ({GRAIN}) from found where {GRAIN} = '{grain}'",
            found=rows,
        )
        assert_same_rows(actual, run_sql(awkward_dir, f"from {expected_sql}"))


@pytest.mark.parametrize(
    "column, by_user", list(zip(CONTEXT_IDS, [True, False, True, False, True]))
)
def test_each_scope_filter_matches_sql(replicas, awkward_dir, column, by_user):
    active_nodes_sql = f"select {column} from {sql.metric_rows_sql('RANGE', ['LEC'])} where cliente = 'norte' and {RATE} > 0"
    (node_id,) = run_sql(
        awkward_dir, f"{active_nodes_sql} order by posts_amount desc, 1 limit 1"
    )[0].to_pylist()
    request = MetricRequest(
        by_user=by_user, scope=Scope("norte", **{column: node_id}), grain="YEAR"
    )
    expected_sql = sql.metric_rows_sql(
        "YEAR", by_user=by_user, scope=f"cliente = 'norte' and {column} = {node_id}"
    )
    assert_same_rows(
        engagement(replicas, request), run_sql(awkward_dir, f"from {expected_sql}")
    )


def test_date_range_and_scope_filters_are_pushed_down(spark, replicas):
    with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        plan = get_query_plan(
            engagement(
                replicas, replace(MARCH_REQUEST, scope=Scope("norte", space_id=2))
            )
        )
    pushed_filters = " ".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    for predicate in (
        "EqualTo(client,norte)",
        "EqualTo(space_id,2)",
        "LessThanOrEqual(interaction_date,2020-03-31)",
    ):
        assert predicate in pushed_filters
    assert "LessThan(created_at,2020-04-01" in pushed_filters
    assert "synced_at" not in plan


def test_counters_derived_from_posts_can_replace_feed(replicas, awkward_dir, workspace):
    counters = workspace.save("counters", derive_comment_counters(replicas))
    actual = engagement(
        replicas.replace(cubo_comentarios=counters),
        MetricRequest(level="ENV", grain="YEAR"),
    )
    expected = run_sql(
        awkward_dir,
        f"from {sql.metric_rows_sql('YEAR', ['ENV'], feed='counters')}",
        counters=counters,
    )
    assert_same_rows(actual, expected)


def test_exported_files_preserve_report_order(spark, sample_dir):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        files = sorted(
            queries.engagement_ordered_report(spark, sample_dir).inputFiles()
        )
    positions = [
        row.report_position
        for path in files
        for row in spark.read.parquet(path).collect()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


def test_active_user_estimates_are_exact_at_low_cardinality(spark, awkward_dir):
    estimates = run_report(queries.approx_active_users, spark, awkward_dir)
    assert_same_rows(estimates, run_sql(awkward_dir, sql.EXACT_ACTIVE_USERS))


def test_merged_monthly_sketches_estimate_active_users_at_high_cardinality(spark):
    feed_df = spark.range(300_000).selectExpr(
        "'t' as client",
        "1L as environment_id",
        "id % 100000 + 20000 * (id div 100000) as user_id",
        "add_months(date'2020-01-15', int(id div 100000)) as interaction_date",
    )
    baseline, with_duplicates = (
        reach.estimate_active_users_between(
            reach.build_monthly_sketches(df), date(2020, 2, 1), date(2020, 3, 1)
        ).first()
        for df in (feed_df, feed_df.union(feed_df).repartition(7))
    )
    assert baseline.active_users == pytest.approx(120_000, rel=0.05)
    assert (with_duplicates.source_rows, with_duplicates.active_users) == (
        400_000,
        baseline.active_users,
    )
