"""Reports derived from the activity metrics."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import (
    CONTEXT,
    CONTEXT_IDS,
    COUNTERS,
    FEED_TENANT,
    GRAIN,
    LEVEL,
    METRICS,
    RATE,
    TENANT,
)
from studytide.functions.periods import WHOLE_RANGE, Calendar
from studytide.operators.joins import spread_join
from studytide.operators.ranking import with_global_row_number
from studytide.operators.series import pack_activity, explode_activity, with_activity
from studytide.plans.activity.hierarchy import (
    build_ancestor_paths,
    join_members_to_paths,
    get_exercise_lectures,
    count_learner_roles,
    get_space_members,
)
from studytide.plans.activity.metrics import (
    ASSIGNED,
    SUBMISSION_KEY,
    SUBMITTED,
    MetricRequest,
    build_academic_facts,
    assign_feed_to_periods,
    engagement_series,
    get_first_submissions,
    performance,
    get_requested_paths,
)
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Table


def get_assignment_status(replicas: Replicas, calendar: Calendar) -> DataFrame:
    """Return one row per exercise lecture and enrolled user, with their first submission in the date range, if any."""
    return (
        join_members_to_paths(replicas, get_exercise_lectures(replicas))
        .join(
            get_first_submissions(replicas["results"], calendar),
            list(SUBMISSION_KEY),
            "left",
        )
        .select(
            TENANT, "user_id", *CONTEXT_IDS, "exercise_id", "result_id", "submitted_on"
        )
    )


def compute_period_totals(replicas: Replicas, calendar: Calendar) -> DataFrame:
    """Compute raw feed totals for every calendar period and every environment present in the feed."""
    group_keys = [FEED_TENANT, "environment_id"]
    feed = replicas["cubo_comentarios"].filter("environment_id is not null")
    facts = feed.withColumn("slot", F.explode_outer(calendar.slots("interaction_date")))
    return explode_activity(pack_activity(facts, group_keys, COUNTERS), calendar)


def build_learner_space_series(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Build engagement series per learner and space, counting each of the space's feed rows exactly once.

    Unlike ``engagement_series``, this includes comments on the space's wall and excludes staff.
    """
    request = replace(request, by_user=True, level="SPA")
    join_keys = ["user_id", TENANT, "space_id"]
    members = get_space_members(
        replicas, request.scope.restrict(build_ancestor_paths(replicas, "SPA"))
    )
    learners = spread_join(
        members,
        count_learner_roles(replicas),
        [TENANT, "user_id", "environment_id"],
        "semi",
    )
    null_context_columns = (
        f"{'bigint' if name in CONTEXT_IDS else 'string'}(null) as {name}"
        for name in CONTEXT[6:]
    )
    learners = learners.drop("enrolment_rows").selectExpr(
        "*", *null_context_columns, f"'SPA' as {LEVEL}"
    )
    social_facts = request.scope.restrict(
        assign_feed_to_periods(replicas, request.calendar)
    ).select(*join_keys, "slot", *COUNTERS)
    paths = get_requested_paths(replicas, request)
    academic_facts = build_academic_facts(replicas, request, paths).withColumnRenamed(
        "node_id", "space_id"
    )
    facts = social_facts.unionByName(academic_facts, allowMissingColumns=True)
    return with_activity(learners, facts, join_keys, (*COUNTERS, SUBMITTED), [ASSIGNED])


def get_learner_space_activity(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Explode the output of ``build_learner_space_series`` to one row per learner, space and period."""
    return (
        explode_activity(
            build_learner_space_series(replicas, request).fillna(0, [ASSIGNED]),
            request.calendar,
        )
        .withColumn(RATE, F.try_divide(SUBMITTED, ASSIGNED))
        .select(TENANT, "user_id", "space_id", "period_start_date", *METRICS, RATE)
    )


def presentation_order(df: DataFrame) -> list[Column | str]:
    """Return the report sort keys: name, period, posts and rate, or highest rate first if there is no posts column."""
    leading_sort_keys = [
        F.asc_nulls_first("user_name"),
        "period_start_date",
        F.desc("posts_amount"),
    ]
    tiebreakers = [TENANT, "user_id", *CONTEXT_IDS, LEVEL, GRAIN, "period_start_date"]
    return [
        *(leading_sort_keys if "posts_amount" in df.columns else []),
        *([F.desc_nulls_last(RATE)] if RATE in df.columns else []),
        *(name for name in tiebreakers if name in df.columns),
    ]


def export_in_presentation_order(df: DataFrame, target: Table) -> DataFrame:
    """Add a global row number in ``presentation_order`` and write the rows to ``target`` in that order."""
    target.replace(
        with_global_row_number(df, presentation_order(df), "report_position")
    )
    return target.read()


def get_top_and_bottom_spaces(
    replicas: Replicas, request: MetricRequest, n: int = 5
) -> DataFrame:
    """Return each tenant's top (``head``) and bottom (``tail``) ``n`` spaces by completion rate over the full range."""
    spaces = performance(
        replicas, replace(request, by_user=False, level="SPA", grain=WHOLE_RANGE)
    )
    spaces_by_side = spaces.selectExpr(
        "*",
        "inline(array(('head' as side, 1 as direction), ('tail' as side, -1 as direction)))",
    )
    sort_keys = [
        F.expr(f"direction * {key}") for key in (f"-{RATE}", f"-{ASSIGNED}", "space_id")
    ]
    return (
        spaces_by_side.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(TENANT, "side").orderBy(*sort_keys)),
        )
        .filter(F.col("place") <= n)
        .select(
            TENANT, "side", "place", "space_id", "space_name", ASSIGNED, SUBMITTED, RATE
        )
    )


def _get_active_slots(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Return the series of each environment's learners, with a sorted ``active`` array of slots that have activity."""
    series = spread_join(
        engagement_series(replicas, request),
        count_learner_roles(replicas),
        [TENANT, "user_id", "environment_id"],
        census=get_space_members(replicas, build_ancestor_paths(replicas, "SPA")),
    )
    is_active = f"greatest({', '.join(f'period.{name}' for name in (*COUNTERS, SUBMITTED))}) > 0"
    active_slots_expr = f"coalesce(sort_array(map_keys(map_filter(activity, (slot, period) -> {is_active}))), array())"
    return series.withColumn("active", F.expr(active_slots_expr))


def compute_inactivity_streaks(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Compute each learner's longest and trailing streaks of inactive weeks per course.

    Streaks are derived from the gaps between active weeks, which avoids generating a row per inactive week.
    """
    request = replace(request, by_user=True, level="CRS", grain="WEEK")
    weeks = request.calendar.periods
    if not weeks:
        raise ValueError("the date range is empty")
    return (
        _get_active_slots(replicas, request)
        .withColumn("after", F.expr("concat(array(-1), active)"))
        .withColumn(
            "gaps",
            F.expr(
                f"zip_with(after, concat(active, array({len(weeks)})), (a, b) -> b - a - 1)"
            ),
        )
        .withColumn("longest", F.array_max("gaps"))
        .withColumn(
            "first_week",
            F.expr("element_at(after, int(array_position(gaps, longest))) + 1"),
        )
        .withColumn(
            "first_sunday",
            F.date_add(F.lit(weeks[0].period_start_date), 7 * F.col("first_week")),
        )
        .selectExpr(
            TENANT,
            "user_id",
            "course_id",
            "size(active) as active_weeks",
            "longest as longest_silence",
            "if(longest > 0, first_sunday, null) as longest_silence_start",
            "element_at(gaps, -1) as trailing_silence",
        )
    )


def compute_cohort_retention(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Compute monthly learner retention per environment, with cohorts defined by first active month."""
    request = replace(request, by_user=True, level="ENV", grain="MONTH")
    cohort_key = [TENANT, "environment_id", "cohort_month"]
    facts = _get_active_slots(replicas, request).select(
        *cohort_key[:-1],
        F.get(request.calendar.by_slot(), F.get("active", 0)).period_start_date.alias(
            "cohort_month"
        ),
        F.posexplode("active").alias("place", "slot"),
    )
    facts = facts.selectExpr(
        "*", "1L as active_learners", "bigint(place = 0) as cohort_learners"
    )
    return (
        explode_activity(
            pack_activity(facts, cohort_key, ["active_learners"], ["cohort_learners"]),
            request.calendar,
        )
        .filter("period_start_date >= cohort_month")
        .selectExpr(
            *cohort_key,
            "period_start_date as month_start",
            "cohort_learners",
            "active_learners",
        )
        .withColumn("retention", F.col("active_learners") / F.col("cohort_learners"))
    )


def summarize_exercise_usage(replicas: Replicas) -> DataFrame:
    """Count total and attempted exercises, attempts, submitters and retries per environment."""
    environment_key = [TENANT, "environment_id"]
    exercises = (
        get_exercise_lectures(replicas)
        .filter("exercise_id is not null")
        .select(*environment_key, "exercise_id")
        .distinct()
    )
    results = replicas["results"].filter("user_id is not null")
    attempt_counts = results.groupBy(*SUBMISSION_KEY).agg(
        F.count_distinct("id").alias("tries")
    )
    usage = (
        spread_join(attempt_counts, exercises, [TENANT, "exercise_id"], census=results)
        .groupBy(environment_key)
        .agg(
            F.count_distinct("exercise_id").alias("used_exercises"),
            F.sum("tries").alias("attempts"),
            F.count_distinct("user_id").alias("submitters"),
            F.count_if(F.col("tries") > 1).alias("retried_pairs"),
            F.max("tries").alias("most_attempts"),
        )
    )
    exercise_counts = exercises.groupBy(environment_key).agg(
        F.count("*").alias("exercises")
    )
    return (
        build_ancestor_paths(replicas, "ENV")
        .select(environment_key)
        .join(exercise_counts, environment_key, "left")
        .join(usage, environment_key, "left")
        .fillna(0)
    )


def get_mode_per_tenant(df: DataFrame, column: str) -> DataFrame:
    """Return the most frequent non-null value of an id column per tenant, breaking ties by lowest id."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(TENANT, column).count()
    return counts.groupBy(TENANT).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    )
