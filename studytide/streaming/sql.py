"""DuckDB batch equivalents of the streaming jobs, used by the tests to verify their final results."""

from studytide.columns import METRICS
from studytide.plans.activity.sql import COUNTER_SUMS, LEARNER_ROLES
from studytide.plans.cube.sql import LABELS, distances_sql, logged
from studytide.streaming.queries import STREAM_MODEL

STREAM_WEEKLY_INTERACTIONS = f"""
    select client, space_id, interaction_date - dayofweek(interaction_date)::int as week_start, {COUNTER_SUMS},
        count(*) as source_rows
    from (select *, client as cliente from cubo_comentarios)
    semi join {LEARNER_ROLES} using (cliente, user_id, environment_id)
    where space_id is not null and interaction_date is not null
    group by all
"""

STREAM_FIRST_SUBMISSIONS = """
    select cliente, exercise_id, date_trunc('month', first_at)::date as month_start, count(*) as first_submissions
    from (select cliente, user_id, exercise_id, min(created_at) as first_at from results group by all)
    where user_id is not null and exercise_id is not null and first_at is not null
    group by all
"""

STREAM_HELP_REPLIES = """
    select request.cliente, request.id as request_id, request.statusable_type, request.statusable_id,
        count(distinct reply.id) as replies,
        first(reply.id order by reply.created_at nulls last, reply.id) as first_reply_id,
        count(reply.id) = 0 as is_open
    from statuses request left join statuses reply on reply.cliente = request.cliente
        and reply.in_response_to_id = request.id
    where request.type = 'Help'
    group by all
"""

_POINT = ", ".join(
    f"({logged(name)} - {mean}) / {stddev}"
    for name, mean, stddev in zip(
        METRICS, STREAM_MODEL["offsets"], STREAM_MODEL["spreads"]
    )
)

STREAM_CLASSIFY_ROWS = f"""
    select row_id, list_position(d, list_min(d)) as centroid_id, list_min(d) as distance,
        {LABELS}[centroid_id] as predicted_label
    from (select row_id, {distances_sql(f"[{_POINT}]", str(STREAM_MODEL["centres"]))} as d from engagement_history)
"""
