"""DuckDB reference queries for the activity reports, over views named after the source tables.

The queries favour readability over speed. The tests compare the output of the Spark jobs against them.
"""

from collections.abc import Sequence

from studytide.columns import CONTEXT, CONTEXT_IDS, COUNTERS, LEVELS, METRICS

START, END = "2020-01-01", "2021-12-31"
CUT_START, CUT_END = "2020-02-20", "2021-11-10"


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name into ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{}", name) for name in names)


IDS = format_each("{}", CONTEXT_IDS)
PATH = format_each("{}", CONTEXT)
METRIC_LIST = format_each("{}", METRICS)
ALL_COUNTERS = format_each("coalesce({}, 0)", COUNTERS, " + ")
COUNTER_SUMS = format_each("coalesce(sum({}), 0)::bigint as {}", COUNTERS)

LEARNER_ROLES = """(
    from user_environment_associations where role not in ('teacher', 'tutor', 'environment_admin')
)"""

LEAVES = """(
    select *
    from (select cliente, id as environment_id, name as environment_name from environments)
    left join (select cliente, environment_id, id as course_id, name as course_name from courses)
        using (cliente, environment_id)
    left join (select cliente, course_id, id as space_id, name as space_name from spaces) using (cliente, course_id)
    left join (select cliente, space_id, id as subject_id, name as subject_name from subjects) using (cliente, space_id)
    left join (
        select cliente, subject_id, id as lecture_id, name as lecture_name, lectureable_type,
            lectureable_id as exercise_id
        from lectures
    ) using (cliente, subject_id)
)"""

# One row per enrolment row and leaf path of its space.
USER_LEAVES = f"""(
    select *
    from user_space_associations
    join (select cliente, id as user_id, name as user_name from users) using (cliente, user_id)
    join {LEAVES} using (cliente, space_id)
)"""

_BOUNDS = {
    "WEEK": ("day - dayofweek(day)::int", "day - dayofweek(day)::int + 6"),
    "FORTNIGHT": (
        "make_date(year(day), month(day), if(dayofmonth(day) < 16, 1, 16))",
        "if(dayofmonth(day) < 16, make_date(year(day), month(day), 15), last_day(day))",
    ),
    "MONTH": ("date_trunc('month', day)", "last_day(day)"),
    "QUARTER": (
        "date_trunc('quarter', day)",
        "last_day(make_date(year(day), 3 * quarter(day), 1))",
    ),
    "SEMESTER": (
        "make_date(year(day), if(quarter(day) < 3, 1, 7), 1)",
        "last_day(make_date(year(day), if(quarter(day) < 3, 6, 12), 1))",
    ),
    "YEAR": ("date_trunc('year', day)", "make_date(year(day), 12, 31)"),
}


def days(start: str, end: str, grain: str) -> str:
    """Return SQL mapping each day in the range to its period, excluding fortnights that begin before ``start``."""
    period_start, period_end = _BOUNDS.get(grain, (f"'{start}'", f"'{end}'"))
    return f"""(
        select day, ({period_start})::date as period_start_date, ({period_end})::date as period_end_date
        from (select unnest(generate_series(date '{start}', date '{end}', interval 1 day))::date as day)
        where '{grain}' != 'FORTNIGHT' or period_start_date >= '{start}'
    )"""


def first_results_sql(
    start: str = START, end: str = END, results: str = "results"
) -> str:
    return f"""(
        select distinct on (cliente, user_id, exercise_id)
            cliente, user_id, exercise_id, id as result_id, created_at::date as day
        from {results} where created_at::date between '{start}' and '{end}' and user_id + exercise_id is not null
        order by created_at, id
    )"""


def metric_rows_sql(
    grain: str,
    levels: Sequence[str] = LEVELS,
    by_user: bool = True,
    start: str = START,
    end: str = END,
    scope: str = "true",
    feed: str = "cubo_comentarios",
    results: str = "results",
) -> str:
    """Return SQL for all metrics by user (or all users), node and period. ``scope`` filters the leaf paths."""
    user_columns = (
        "user_id, user_name"
        if by_user
        else "null::bigint as user_id, 'ALL USERS' as user_name"
    )
    truncated_context = ", ".join(
        f"if(depth >= {index // 2}, {name}, null) as {name}"
        for index, name in enumerate(CONTEXT)
    )
    leaf_join_condition = format_each(
        f"leaf.{{}} {'is not distinct from' if by_user else '='} comment.{{}}",
        CONTEXT_IDS,
        " and ",
    )
    level_depths = ", ".join(f"('{level}', {LEVELS.index(level)})" for level in levels)
    assignment_key = "exercise_id" if by_user else "(student, exercise_id)"
    return f"""(
        with calendar as {days(start, end, grain)},
        paths as (from {USER_LEAVES if by_user else LEAVES} where {scope}),
        events as (
            select cliente, {user_columns}, {PATH}, period_start_date, period_end_date
            from paths, (select distinct period_start_date, period_end_date from calendar)
            union all by name
            select leaf.cliente, {format_each("leaf.{}", ("user_id", "user_name")) if by_user else user_columns},
                {format_each("leaf.{}", CONTEXT)}, period_start_date, period_end_date, {format_each("{}", COUNTERS)}
            from {feed} comment
            join calendar on day = interaction_date
            join {LEARNER_ROLES} role on role.cliente = client
                and role.user_id = comment.user_id and role.environment_id = comment.environment_id
            join paths leaf on leaf.cliente = client
                and {leaf_join_condition} {"and leaf.user_id = comment.user_id" if by_user else ""}
            union all by name
            select cliente, task.user_id as student, {user_columns}, {PATH}, period_start_date, period_end_date, exercise_id,
                coalesce(day in (select day from calendar) and day between period_start_date and period_end_date, false)
                    as is_submitted
            from (from {USER_LEAVES} where lectureable_type = 'Exercise' and {scope}) task
            left join {first_results_sql(start, end, results)} using (cliente, user_id, exercise_id),
            (select distinct period_start_date, period_end_date from calendar)
        )
        select cliente, user_id, user_name, period_start_date, period_end_date, {PATH}, nivel_agregacao, {COUNTER_SUMS},
            count(distinct {assignment_key}) filter (student is not null) as assigned_exercises,
            count(distinct {assignment_key}) filter (is_submitted) as submitted_exercises,
            if(count(student) > 0, coalesce(submitted_exercises / nullif(assigned_exercises, 0), 0), null)
                as performance_rate
        from (
            select * replace ({truncated_context})
            from events, (values {level_depths}) t(nivel_agregacao, depth)
        )
        group by cliente, user_id, user_name, period_start_date, period_end_date, {PATH}, nivel_agregacao
    )"""


def learner_rows_sql(
    grain: str, levels: Sequence[str] = LEVELS, start: str = START, end: str = END
) -> str:
    """Return SQL for per-learner metrics, with the number of learner role rows as ``copies``."""
    return f"""(
        select *, '{grain}' as tipo_agregacao_data
        from {metric_rows_sql(grain, levels, start=start, end=end)}
        join (select cliente, user_id, count(*) as copies from {LEARNER_ROLES} group by all) using (cliente, user_id)
    )"""


def mode_per_tenant_sql(relation: str, column: str) -> str:
    return f"""(
        select distinct on (cliente) cliente, {column} from {relation} where {column} is not null
        group by cliente, {column} order by count(*) desc, {column}
    )"""


_ACADEMIC = "assigned_exercises, submitted_exercises, performance_rate"
_SOCIAL = format_each("{}", COUNTERS)

INTERACTIONS_ALL_USERS = (
    f"select * exclude ({_ACADEMIC}) from {metric_rows_sql('MONTH', by_user=False)}"
)

INTERACTIONS_PER_USER = (
    f"select * exclude ({_ACADEMIC}) from {metric_rows_sql('SEMESTER')}"
)

PERFORMANCE_ALL_USERS = f"""
    select * exclude ({_SOCIAL}) from {metric_rows_sql("QUARTER", by_user=False)} where performance_rate is not null
"""

PERFORMANCE_PER_USER = f"select * exclude ({_SOCIAL}) from {metric_rows_sql('YEAR')} where performance_rate is not null"

ENGAGEMENT_PER_USER = f"select * from {metric_rows_sql('QUARTER')}"

ENGAGEMENT_ALL_USERS = f"""
    select cliente, period_start_date, period_end_date, {format_each("{}", CONTEXT[:4])}, {_SOCIAL}, {_ACADEMIC}
    from {metric_rows_sql("WEEK", ["CRS"], by_user=False)}
"""

ENGAGEMENT_SCOPED_TO_SPACE = f"""
    select cliente, user_id, space_id, subject_id, period_start_date, period_end_date, {_SOCIAL}, {_ACADEMIC}
    from {metric_rows_sql("FORTNIGHT", ["SUB"], start=CUT_START, end=CUT_END)}
    semi join {mode_per_tenant_sql("user_space_associations", "space_id")} using (cliente, space_id)
"""

ENGAGEMENT_COUNTED_ONCE = f"""
    select cliente, user_id, space_id, month_start, {format_each("coalesce({}, 0) as {}", COUNTERS)},
        assigned_exercises, submitted_exercises, submitted_exercises / nullif(assigned_exercises, 0) as performance_rate
    from (select * exclude ({_SOCIAL}), period_start_date as month_start from {metric_rows_sql("MONTH", ["SPA"])})
    semi join {LEARNER_ROLES} using (cliente, user_id, environment_id)
    left join (
        select client as cliente, user_id, space_id, date_trunc('month', interaction_date)::date as month_start,
            {COUNTER_SUMS}
        from cubo_comentarios group by all
    ) using (cliente, user_id, space_id, month_start)
"""

ENGAGEMENT_ORDERED_REPORT = f"""
    select row_number() over (
            order by user_name nulls first, period_start_date, posts_amount desc, performance_rate desc nulls last,
                cliente, user_id, space_id
        ) as report_position,
        cliente, user_id, user_name, space_id, period_start_date, posts_amount, performance_rate
    from {metric_rows_sql("QUARTER", ["SPA"])}
"""

PERFORMANCE_HEAD_AND_TAIL = f"""
    with ranked as (
        select *, count(*) over (partition by cliente) as spaces, row_number() over (
            partition by cliente order by performance_rate desc, assigned_exercises desc, space_id
        ) as position
        from {metric_rows_sql("RANGE", ["SPA"], by_user=False)} where assigned_exercises > 0
    )
    select cliente, side, if(side = 'head', position, spaces + 1 - position)::int as place, space_id, space_name,
        {_ACADEMIC}
    from ranked, (values ('head'), ('tail')) t(side) where place <= 5
"""

SILENT_LEARNER_STREAKS = f"""
    with texts as (
        select cliente, user_id, course_id, min(period_start_date) as first_sunday,
            string_agg(if(greatest({_SOCIAL}, submitted_exercises) > 0, 'x', '-'), '' order by period_start_date)
                as weeks
        from {metric_rows_sql("WEEK", ["CRS"])} semi join {LEARNER_ROLES} using (cliente, user_id, environment_id)
        group by all
    )
    select cliente, user_id, course_id, length(replace(weeks, '-', ''))::int as active_weeks,
        length(list_max(string_split(weeks, 'x')))::int as longest_silence,
        if(longest_silence > 0, first_sunday + 7 * (instr(weeks, repeat('-', longest_silence)) - 1)::int, null)
            as longest_silence_start,
        length(string_split(weeks, 'x')[-1])::int as trailing_silence
    from texts
"""

COHORT_RETENTION = f"""
    with months as (
        select cliente, environment_id, period_start_date as month_start,
            greatest({_SOCIAL}, submitted_exercises) > 0 as is_active,
            min(if(is_active, month_start, null)) over (partition by cliente, environment_id, user_id) as cohort_month
        from {metric_rows_sql("MONTH", ["ENV"])} semi join {LEARNER_ROLES} using (cliente, user_id, environment_id)
    )
    select cliente, environment_id, cohort_month, month_start, count(*) as cohort_learners,
        count(*) filter (is_active) as active_learners, active_learners / cohort_learners as retention
    from months where month_start >= cohort_month group by cliente, environment_id, cohort_month, month_start
"""

PERIOD_TOTALS_ALL_GRAINS = " union all ".join(f"""
    select client, environment_id, '{grain}' as grain, period_start_date, period_end_date, {COUNTER_SUMS}
    from (select distinct client, environment_id from cubo_comentarios where environment_id is not null)
    cross join {days(CUT_START, CUT_END, grain)}
    left join (select *, interaction_date as day from cubo_comentarios) using (client, environment_id, day)
    group by all
    """ for grain in (*_BOUNDS, "RANGE"))

HIERARCHY_LEAF_PATHS = f"""
    select cliente, {PATH}, {list(LEVELS)}[{format_each("({} is not null)::int", CONTEXT_IDS, " + ")}] as leaf_level
    from {LEAVES}
"""

USER_LEAF_PATHS = f"""
    select cliente, user_id, user_name, {PATH}, count(*) as enrolment_rows from {USER_LEAVES} group by all
"""

EXERCISE_ASSIGNMENTS = f"""
    select distinct cliente, user_id, {IDS}, exercise_id, result_id, day as submitted_on
    from {USER_LEAVES} left join {first_results_sql()} using (cliente, user_id, exercise_id)
    where lectureable_type = 'Exercise'
"""

EXERCISE_USAGE_BY_ENVIRONMENT = f"""
    select cliente, environment_id, count(distinct exercise_id) as exercises,
        count(distinct exercise_id) filter (tries > 0) as used_exercises, coalesce(sum(tries), 0)::bigint as attempts,
        count(distinct user_id) as submitters, count(*) filter (tries > 1) as retried_pairs,
        coalesce(max(tries), 0) as most_attempts
    from (select distinct cliente, environment_id, if(lectureable_type = 'Exercise', exercise_id, null) as exercise_id
        from {LEAVES})
    left join (
        select cliente, exercise_id, user_id, count(distinct id) as tries from results where user_id is not null
        group by all
    ) using (cliente, exercise_id)
    group by all
"""

SUBJECT_TREE_ROLLUP = f"""
    with recursive nodes as materialized (select distinct cliente, id, parent_id from subjects),
    placed as (
        select cliente, id, id as root_id, 0 as depth, [id] as lineage from nodes child
        where not exists (from nodes parent where parent.cliente = child.cliente and parent.id = child.parent_id)
        union all
        select child.cliente, child.id, root_id, depth + 1, list_append(lineage, child.id)
        from placed join nodes child on child.cliente = placed.cliente and child.parent_id = placed.id
    ),
    members as (
        select cliente, id, unnest(coalesce(lineage, [id])) as subject_id from subjects
        left join placed using (cliente, id)
    ),
    totals as (
        select cliente, subject_id, count(*) as subtree_subjects,
            coalesce(sum(lectures), 0)::bigint as subtree_lectures,
            coalesce(sum(comments), 0)::bigint as subtree_interactions
        from members
        left join (select cliente, subject_id as id, count(*) as lectures from lectures group by 1, 2)
            using (cliente, id)
        left join (select client as cliente, subject_id as id, sum({ALL_COUNTERS}) as comments from cubo_comentarios
            group by all)
            using (cliente, id)
        group by all
    )
    select cliente, subject_id, root_id, depth, subtree_subjects, subtree_lectures, subtree_interactions
    from totals left join (select *, id as subject_id from placed) using (cliente, subject_id)
"""

LEARNER_FILTER_FANOUT = f"""
    with counted as (
        select member.cliente, member.environment_id, member.user_id, count(role.role) as anywhere,
            count(*) filter (role.environment_id = member.environment_id) as here
        from (select distinct cliente, environment_id, user_id from {USER_LEAVES}) member
        left join {LEARNER_ROLES} role using (cliente, user_id)
        group by all
    )
    select cliente, environment_id, count(*) as members, count(*) filter (anywhere = 0) as dropped,
        count(*) filter (anywhere = 1) as kept_once, count(*) filter (anywhere > 1) as repeated,
        sum(anywhere)::bigint as rows_after_filter, count(*) filter (here > 0) as local_learners,
        count(*) filter (anywhere > 0 and here = 0) as admitted_elsewhere
    from counted group by all
"""

INTERACTION_LOSS_AUDIT = f"""
    with judged as (
        select *,
            exists (from {LEARNER_ROLES}
                where cliente = client and user_id = f.user_id and environment_id = f.environment_id)
                as is_learner,
            exists (from {LEAVES} where cliente = client
                and {format_each("{} is not distinct from f.{}", CONTEXT_IDS, " and ")})
                as is_leaf,
            exists (
                from user_space_associations a join users u on u.cliente = a.cliente and u.id = a.user_id
                where a.cliente = client and a.user_id = f.user_id and a.space_id = f.space_id
            ) as is_enrolled
        from cubo_comentarios f
    )
    select client,
        case when interaction_date is null or interaction_date not between '{START}' and '{END}' then 'out_of_range'
             when not is_learner then 'not_learner'
             when not is_leaf then 'no_leaf'
             when lecture_id is not null and is_enrolled then 'both'
             when lecture_id is not null then 'all_users_only'
             when is_enrolled then 'per_user_only'
             else 'neither' end as outcome,
        count(*) as source_rows, sum({ALL_COUNTERS})::bigint as interactions
    from judged group by all
"""

# Exact distinct counts for validating the sketch estimates.
EXACT_ACTIVE_USERS = """
    select client, environment_id, grain,
        case grain when 'MONTH' then date_trunc('month', interaction_date) when 'YEAR'
            then date_trunc('year', interaction_date)
        end::date as period_start,
        count(*) as source_rows, count(distinct user_id) as active_users
    from cubo_comentarios, (values ('MONTH'), ('YEAR'), ('ALL')) t(grain)
    where user_id is not null and environment_id is not null and interaction_date is not null
    group by all
"""

SQL_ENGAGEMENT_REPORT = f"""
    select own.cliente, own.user_id, own.user_name, own.environment_id, own.course_id, own.space_id, own.space_name,
        own.period_start_date, {format_each("own.{}", METRICS)}, own.performance_rate,
        course.posts_amount as course_posts, course.post_replies_amount as course_post_replies,
        course.help_requests_amount as course_help_requests, course.help_request_replies_amount as course_help_replies,
        class.assigned_exercises as space_assigned, class.submitted_exercises as space_submitted,
        class.performance_rate as space_rate
    from {metric_rows_sql("QUARTER", ["SPA"])} own
    join {metric_rows_sql("QUARTER", ["CRS"], by_user=False)} course on course.cliente = own.cliente
        and course.course_id = own.course_id and course.period_start_date = own.period_start_date
    left join (from {metric_rows_sql("RANGE", ["SPA"], by_user=False)} where performance_rate is not null) class
        on class.cliente = own.cliente and class.space_id = own.space_id
"""
