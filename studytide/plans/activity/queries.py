"""Entry points that run the activity reports with standard settings on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import CONTEXT, COUNTERS, LEVELS, METRICS, RATE, TENANT
from studytide.functions.periods import GRAINS, Calendar
from studytide.plans.activity import audits, hierarchy, reach, reports
from studytide.plans.activity.metrics import (
    MetricRequest,
    engagement,
    interactions,
    performance,
)
from studytide.plans.activity.subjects import roll_up_subjects
from studytide.plans.activity.table_functions import (
    register_metric_functions,
    materialize_with_bounded_tasks,
)
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas, read_source
from studytide.sources.tables import Workspace

# A date range whose first and last periods are partial at every grain.
CUT_START = date(2020, 2, 20)
CUT_END = date(2021, 11, 10)


def interactions_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly comment totals across all learners for every node at all five levels."""
    return interactions(
        Replicas.from_folder(spark, data_dir),
        MetricRequest(by_user=False, grain="MONTH"),
    )


def interactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-yearly comment totals per enrolled user at all five levels."""
    return interactions(
        Replicas.from_folder(spark, data_dir), MetricRequest(grain="SEMESTER")
    )


def performance_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly exercise completion across all users for every node with assignments."""
    return performance(
        Replicas.from_folder(spark, data_dir),
        MetricRequest(by_user=False, grain="QUARTER"),
    )


def performance_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly exercise completion per enrolled user at all five levels."""
    return performance(
        Replicas.from_folder(spark, data_dir), MetricRequest(grain="YEAR")
    )


def engagement_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly social and academic metrics per enrolled user at all five levels."""
    return engagement(
        Replicas.from_folder(spark, data_dir), MetricRequest(grain="QUARTER")
    )


def engagement_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly social and academic totals per course."""
    df = engagement(
        Replicas.from_folder(spark, data_dir),
        MetricRequest(by_user=False, level="CRS", grain="WEEK"),
    )
    return df.select(
        TENANT, "period_start_date", "period_end_date", *CONTEXT[:4], *METRICS, RATE
    )


def sql_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quarterly engagement per user and space to course and space totals, using the SQL table functions."""
    replicas = Replicas.from_folder(spark, data_dir)
    register_metric_functions(replicas)
    date_range_args = "date'2020-01-01', date'2021-12-31'"
    report = spark.sql(f"""
        select cliente, own.user_id, own.user_name, own.environment_id, course_id, space_id, own.space_name,
            period_start_date, {", ".join(METRICS)}, {RATE},
            course_posts, course_post_replies, course_help_requests, course_help_replies,
            space_assigned, space_submitted, space_rate
        from engagement({date_range_args}, true, p_level => 'SPA', p_grain => 'QUARTER') as own
        left join (
            select cliente, course_id, period_start_date,
                posts_amount as course_posts, post_replies_amount as course_post_replies,
                help_requests_amount as course_help_requests, help_request_replies_amount as course_help_replies
            from interactions({date_range_args}, false, p_level => 'CRS', p_grain => 'QUARTER')
        ) using (cliente, course_id, period_start_date)
        left join (
            select cliente, space_id,
                assigned_exercises as space_assigned, submitted_exercises as space_submitted, {RATE} as space_rate
            from performance({date_range_args}, false, p_level => 'SPA', p_grain => 'RANGE')
        ) using (cliente, space_id)
        """)
    return materialize_with_bounded_tasks(replicas, report)


def engagement_scoped_to_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement by subject and fortnight for the space with the most enrolments in each tenant."""
    replicas = Replicas.from_folder(spark, data_dir)
    largest_spaces = materialize(
        reports.get_mode_per_tenant(replicas["user_space_associations"], "space_id"),
        "scopes",
    )
    request = MetricRequest(
        CUT_START,
        CUT_END,
        scope=hierarchy.ScopeTable(largest_spaces),
        level="SUB",
        grain="FORTNIGHT",
    )
    return engagement(replicas, request).select(
        TENANT,
        "user_id",
        "space_id",
        "subject_id",
        "period_start_date",
        "period_end_date",
        *METRICS,
        RATE,
    )


def engagement_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly engagement per learner and space without double-counting duplicate enrolments or roles."""
    df = reports.get_learner_space_activity(
        Replicas.from_folder(spark, data_dir), MetricRequest(grain="MONTH")
    )
    return df.withColumnRenamed("period_start_date", "month_start")


def engagement_ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export quarterly engagement per user and space in presentation order."""
    df = engagement(
        Replicas.from_folder(spark, data_dir),
        MetricRequest(level="SPA", grain="QUARTER"),
    )
    return reports.export_in_presentation_order(
        df.select(
            TENANT,
            "user_id",
            "user_name",
            "space_id",
            "period_start_date",
            COUNTERS[0],
            RATE,
        ),
        Workspace.scratch(spark, "report").table("engagement_report"),
    )


def performance_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top five and bottom five spaces by completion rate."""
    return reports.get_top_and_bottom_spaces(
        Replicas.from_folder(spark, data_dir), MetricRequest()
    )


def silent_learner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's longest and trailing streaks of inactive weeks per course."""
    return reports.compute_inactivity_streaks(
        Replicas.from_folder(spark, data_dir), MetricRequest()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly learner retention, with cohorts defined by first active month."""
    return reports.compute_cohort_retention(
        Replicas.from_folder(spark, data_dir), MetricRequest()
    )


def period_totals_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed totals per environment at all seven grains."""
    return reports.compute_period_totals(
        Replicas.from_folder(spark, data_dir), Calendar(CUT_START, CUT_END, GRAINS)
    )


def hierarchy_leaf_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened hierarchy with the leaf level of each path."""
    when_clauses = [
        f"when {column} is not null then '{level}'"
        for column, level in zip(CONTEXT[::2], LEVELS)
    ]
    paths = hierarchy.build_leaf_paths(Replicas.from_folder(spark, data_dir))
    return paths.selectExpr(
        TENANT, *CONTEXT, f"case {' '.join(reversed(when_clauses))} end as leaf_level"
    )


def user_leaf_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and leaf path in the spaces they are enrolled in."""
    replicas = Replicas.from_folder(spark, data_dir)
    paths = hierarchy.join_members_to_paths(
        replicas, hierarchy.build_leaf_paths(replicas, reaching="SPA")
    )
    return paths.select(TENANT, "user_id", "user_name", *CONTEXT, "enrolment_rows")


def exercise_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every assigned exercise with its first submission, if any."""
    return reports.get_assignment_status(
        Replicas.from_folder(spark, data_dir), MetricRequest().calendar
    )


def exercise_usage_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exercise usage and retry statistics per environment."""
    return reports.summarize_exercise_usage(Replicas.from_folder(spark, data_dir))


def subject_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lecture and comment counts through nested subjects."""
    return roll_up_subjects(Replicas.from_folder(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly sketches of feed authors, then use them to estimate monthly, yearly and all-time active users."""
    sketches = reach.build_monthly_sketches(
        read_source(spark, data_dir, "cubo_comentarios")
    )
    return reach.estimate_active_users_by_period(
        Workspace.scratch(spark, "reach").save("monthly_sketches", sketches)
    )


def learner_filter_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the learner filter drops, duplicates or incorrectly includes enrolled users."""
    return audits.audit_learner_filter(Replicas.from_folder(spark, data_dir))


def interaction_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why feed rows are excluded from the all-user totals, the per-user totals or both."""
    return audits.classify_feed_outcomes(
        Replicas.from_folder(spark, data_dir), MetricRequest().calendar
    )
