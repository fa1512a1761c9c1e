"""Spark SQL table functions for ``interactions``, ``performance`` and ``engagement``.

    select * from engagement(date'2021-01-01', date'2021-06-30', true, 'acme', p_level => 'SPA', p_grain => 'WEEK')

A SQL function cannot call back into Python, so this module reimplements the jobs' logic over views of their inputs.
It uses the same sparse approach: facts are aggregated per series and period, and inactive periods are filled in last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studytide.columns import (
    CONTEXT,
    CONTEXT_IDS,
    CONTEXT_NAMES,
    COUNTERS,
    FEED_TENANT,
    LEVEL,
    LEVELS,
    RATE,
    TENANT,
)
from studytide.operators.joins import small_tasks
from studytide.plans.activity.hierarchy import (
    get_enrolments,
    build_leaf_paths,
    count_learner_roles,
)
from studytide.plans.activity.metrics import ALL_USERS, ASSIGNED, SUBMITTED
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas

_PARAMETERS = f"""
    p_start date, p_end date, p_by_user boolean default true, p_tenant string default null,
    {", ".join(f"p_{name} bigint default null" for name in CONTEXT_IDS)},
    p_level string default 'ENV', p_grain string default 'MONTH'
"""
_IDS = ", ".join(CONTEXT_IDS)
_NAMES = ", ".join(CONTEXT_NAMES)
_SERIES_KEY = f"{TENANT}, user_id, {_IDS}"
_TENANT_PREDICATE = f"(p_tenant is null or {TENANT} = p_tenant)"
_SCOPE_PREDICATE = " and ".join(
    [
        _TENANT_PREDICATE,
        *(f"(p_{name} is null or {name} = p_{name})" for name in CONTEXT_IDS),
    ]
)
_PATHS = (
    f"(select * from studytide_paths where {_SCOPE_PREDICATE} and p_level in {LEVELS})"
)
_EXERCISES = f"(select * from {_PATHS} where is_exercise)"
_PERIOD_END = """case p_grain
    when 'WEEK' then period + 6
    when 'FORTNIGHT' then if(day(period) = 1, period + 14, last_day(period))
    when 'MONTH' then last_day(period)
    when 'QUARTER' then add_months(period, 3) - 1
    when 'SEMESTER' then add_months(period, 6) - 1
    when 'YEAR' then add_months(period, 12) - 1
    else p_end end"""


def _period_start_sql(date_expr: str) -> str:
    return f"""case p_grain
        when 'WEEK' then next_day({date_expr}, 'Sunday') - 7
        when 'FORTNIGHT' then trunc({date_expr}, 'month') + if(day({date_expr}) > 15, 15, 0)
        when 'MONTH' then trunc({date_expr}, 'month')
        when 'QUARTER' then trunc({date_expr}, 'quarter')
        when 'SEMESTER' then add_months(trunc({date_expr}, 'year'), if(month({date_expr}) > 6, 6, 0))
        when 'YEAR' then trunc({date_expr}, 'year')
        else p_start end"""


# Period start dates. _PERIOD_PREDICATE excludes fortnights that start outside the range.
_PERIODS = f"""case
    when p_start > p_end then array()
    when p_grain = 'WEEK' then sequence({_period_start_sql("p_start")}, p_end, interval 7 days)
    when p_grain = 'FORTNIGHT' then concat(
        sequence(trunc(p_start, 'month'), p_end, interval 1 month),
        sequence(trunc(p_start, 'month') + 15, last_day(p_end), interval 1 month))
    when p_grain in ('MONTH', 'QUARTER', 'SEMESTER', 'YEAR') then sequence(
        {_period_start_sql("p_start")}, p_end,
        make_ym_interval(0, decode(p_grain, 'MONTH', 1, 'QUARTER', 3, 'SEMESTER', 6, 12)))
    else array(p_start) end"""
_PERIOD_PREDICATE = (
    "not (p_grain <=> 'FORTNIGHT') or period >= p_start and period <= p_end"
)


def _truncate_to_level_sql(columns: Sequence[str]) -> str:
    """Build a select list that sets context ids or names below the requested level to null."""
    depth = f"array_position(array{LEVELS}, p_level)"
    return ", ".join(
        f"if({depth} > {index}, {name}, null) as {name}"
        for index, name in enumerate(columns)
    )


def _event_columns_sql(
    ids: str, user: str, names: str = "null", period: str = "null", **measure_exprs: str
) -> str:
    """Build the select list shared by the dimension and fact rows of a series."""
    measures = ", ".join(
        f"bigint({measure_exprs.get(name, 'null')}) as {name}"
        for name in (*COUNTERS, ASSIGNED, SUBMITTED)
    )
    return f"{TENANT}, {user} as user_id, {ids}, {names} as names, date({period}) as period, {measures}"


def _series_dimension_queries(paths: str) -> list[str]:
    node_columns = f"{TENANT}, {_truncate_to_level_sql(CONTEXT_IDS)}, {_truncate_to_level_sql(CONTEXT_NAMES)}"
    all_users_struct = f"struct('{ALL_USERS}' as user_name, {_NAMES})"
    return [
        f"""
        select {_event_columns_sql(_IDS, "user_id", f"struct(user_name, {_NAMES})")}
        from (select distinct space_id as class_id, {node_columns} from {paths} where p_by_user)
        join (select {TENANT}, space_id as class_id, user_id, user_name from studytide_enrolments)
            using ({TENANT}, class_id)
        """,
        f"select {_event_columns_sql(_IDS, 'null', all_users_struct)} from (select distinct {node_columns} from {paths} where not p_by_user)",
    ]


def _comment_queries() -> list[str]:
    counter_sums = ", ".join(f"sum({name}) as {name}" for name in COUNTERS)
    leaf_comments = f"""(
        select * from (
            select {_SERIES_KEY}, struct({_IDS}) as leaf, period, {counter_sums}
            from (
                select *, {_period_start_sql("interaction_date")} as period from studytide_feed
                where interaction_date >= p_start and interaction_date <= p_end and {_SCOPE_PREDICATE}
            )
            group by {_SERIES_KEY}, period
        )
        join (select {TENANT}, struct({_IDS}) as leaf from studytide_paths) using ({TENANT}, leaf)
        join studytide_learner_roles using ({TENANT}, user_id, environment_id)
    )"""

    def weighted_columns_sql(user: str, weight: str) -> str:
        return _event_columns_sql(
            _truncate_to_level_sql(CONTEXT_IDS),
            user,
            period="period",
            **{name: f"{name} * {weight}" for name in COUNTERS},
        )

    return [
        f"""
        select {weighted_columns_sql("user_id", "role_rows * enrolment_rows")}
        from {leaf_comments} join studytide_enrolments using ({TENANT}, user_id, space_id) where p_by_user
        """,
        f"select {weighted_columns_sql('null', 'role_rows')} from {leaf_comments} where lecture_id is not null and not p_by_user",
    ]


def _exercise_queries() -> list[str]:
    assignments = f"""(
        select distinct {TENANT}, user_id, exercise_id, {_truncate_to_level_sql(CONTEXT_IDS)}
        from {_EXERCISES} join studytide_enrolments using ({TENANT}, space_id)
    )"""
    first_submissions = f"""(
        select {TENANT}, user_id, exercise_id, date(min(created_at)) as submitted_on from studytide_results
        where created_at >= p_start::timestamp_ntz and created_at < (p_end + 1)::timestamp_ntz and {_TENANT_PREDICATE}
        group by {TENANT}, user_id, exercise_id
    )"""
    user_expr = "if(p_by_user, user_id, null)"
    assigned_columns = _event_columns_sql(
        _IDS, user_expr, **{ASSIGNED: "exercise_id is not null or not p_by_user"}
    )
    submitted_columns = _event_columns_sql(
        _IDS, user_expr, period=_period_start_sql("submitted_on"), **{SUBMITTED: "1"}
    )
    return [
        f"select {assigned_columns} from {assignments}",
        f"select {submitted_columns} from {assignments} join {first_submissions} using ({TENANT}, user_id, exercise_id)",
    ]


def _function_body_sql(include_social: bool, include_academic: bool) -> str:
    dimension_queries = _series_dimension_queries(
        _PATHS if include_social else _EXERCISES
    )
    fact_queries = (
        _comment_queries() * include_social + _exercise_queries() * include_academic
    )
    period_metrics = [*COUNTERS] * include_social + [SUBMITTED] * include_academic
    metric_exprs = {
        name: f"coalesce(try_element_at(activity, period).{name}, 0)"
        for name in period_metrics
    }
    measures = [
        f"{metric_exprs[name]} as {name}" for name in COUNTERS if include_social
    ]
    if include_academic:
        measures += [
            f"coalesce(assigned, 0) as {ASSIGNED}",
            f"{metric_exprs[SUBMITTED]} as {SUBMITTED}",
            f"if(assigned = 0, 0d, {metric_exprs[SUBMITTED]} / assigned) as {RATE}",
        ]
    return f"""
        select {TENANT}, user_id, names.user_name, period as period_start_date, {_PERIOD_END} as period_end_date,
            {", ".join(f"names.{name}" if name in CONTEXT_NAMES else name for name in CONTEXT)},
            p_level as {LEVEL}, {", ".join(measures)}
        from (
            select *, explode(periods) as period from (
                select *, {_PERIODS} as periods from (
                    select {_SERIES_KEY}, max(names) as names, sum(assigned) as assigned,
                        map_from_entries(collect_list(if(period is null, null, struct(period, sums)))) as activity
                    from (
                        select {_SERIES_KEY}, period, null as names, sum({ASSIGNED}) as assigned,
                            struct({", ".join(f"sum({name}) as {name}" for name in period_metrics)}) as sums
                        from ({" union all ".join(fact_queries)})
                        group by {_SERIES_KEY}, period
                        union all
                        select {_SERIES_KEY}, period, names, null, null from ({" union all ".join(dimension_queries)})
                    )
                    group by {_SERIES_KEY}
                )
                where names is not null and {"true" if include_social else "assigned is not null"}
            )
        )
        where {_PERIOD_PREDICATE}
    """


def register_metric_functions(replicas: Replicas) -> None:
    """Register the three table functions in the Spark session. Their arguments mirror ``MetricRequest``.

    A null tenant or id disables that filter, an unknown level returns no rows, and an unknown grain treats the whole
    range as one period.
    """
    views = {
        "paths": build_leaf_paths(replicas),
        "enrolments": get_enrolments(replicas),
        "learner_roles": count_learner_roles(replicas),
        "feed": replicas["cubo_comentarios"].withColumnRenamed(FEED_TENANT, TENANT),
        "results": replicas["results"],
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"studytide_{name}")
    bodies = {
        "interactions": _function_body_sql(True, False),
        "performance": _function_body_sql(False, True),
        "engagement": _function_body_sql(True, True),
    }
    for name, body in bodies.items():
        definition = f"create or replace temporary function {name}({_PARAMETERS}) returns table return {body}"
        views["paths"].sparkSession.sql(definition)


def materialize_with_bounded_tasks(replicas: Replicas, report: DataFrame) -> DataFrame:
    """Materialize a query over the table functions, keeping task size bounded as the source tables grow."""
    with small_tasks(
        *(
            replicas[name]
            for name in ("cubo_comentarios", "results", "user_space_associations")
        )
    ):
        return materialize(report, "report")
