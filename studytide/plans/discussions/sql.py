"""DuckDB reference queries for the discussion reports, used by the tests to validate the Spark jobs."""

from studytide.plans.activity.sql import ALL_COUNTERS, IDS, LEAVES

_POSTS = "(select distinct * exclude (text) from statuses)"

_WALLS = f"""(
    select cliente, 'Lecture' as statusable_type, lecture_id as statusable_id, environment_name, {IDS} from {LEAVES}
    union
    select cliente, 'Space', space_id, environment_name, environment_id, course_id, space_id, null, null from {LEAVES}
)"""


def _thread_counts_sql(condition: str, count_exprs: str) -> str:
    return f"""
        with counted as (
            select cliente, environment_name, count(distinct parent.id) as parents, count(*) as replies
            from {_POSTS} parent
            join {_WALLS} using (cliente, statusable_type, statusable_id)
            join (select cliente, in_response_to_id as id, type as reply_type from {_POSTS}) using (cliente, id)
            where starts_with(environment_name, 'UF') and {condition}
            group by all
        )
        from (select cliente, environment_name, {count_exprs} from counted)
            t(cliente, environment_name, posts, posts_replies, help_requests, help_requests_replies)
    """


_ZEROS = "0::bigint, 0::bigint"

HELP_THREADS_BY_ENVIRONMENT = _thread_counts_sql(
    "type = 'Help' and statusable_type = 'Lecture'", f"{_ZEROS}, parents, replies"
)

SPACE_THREADS_BY_ENVIRONMENT = _thread_counts_sql(
    "type in ('Activity', 'Answer') and statusable_type = 'Space'",
    f"parents, replies, {_ZEROS}",
)

ANSWERED_POSTS_BY_ENVIRONMENT = _thread_counts_sql(
    "type = 'Activity' and statusable_type = 'Space' and reply_type = 'Answer'",
    f"parents, replies, {_ZEROS}",
)

USER_WALL_POSTS = f"""
    select cliente, count(*) filter (on_wall) as posts,
        count(*) filter (on_wall and user_id = statusable_id) as own_wall_posts
    from (select *, type = 'Activity' and statusable_type = 'User' as on_wall from {_POSTS}) group by all
"""

HELP_RESPONSE_TIMES = f"""
    with waits as (
        select request.cliente, c.id as course_id, (
            select min(epoch_us(reply.created_at) - epoch_us(request.created_at)) / 1e6 from statuses reply
            where reply.cliente = request.cliente and reply.in_response_to_id = request.id
                and reply.created_at >= request.created_at
        ) as wait
        from {_POSTS} request
        join lectures l on l.cliente = request.cliente and l.id = statusable_id
        join subjects u on u.cliente = request.cliente and u.id = l.subject_id
        join spaces s on s.cliente = request.cliente and s.id = u.space_id
        join courses c on c.cliente = request.cliente and c.id = s.course_id
        where type = 'Help' and statusable_type = 'Lecture' and request.created_at is not null
    )
    select cliente, course_id, count(*) as requests, count(wait) as answered,
        count(*) filter (wait <= 86400) as answered_within_day,
        quantile_cont(wait, 0.5) as median_wait, quantile_cont(wait, 0.9) as p90_wait
    from waits group by all
"""

THREAD_ROOTS = f"""
    with recursive posts as {_POSTS},
    threads as (
        select cliente, id, user_id, id as root_id, type as root_type, in_response_to_id is not null as orphaned,
            0 as depth
        from posts child
        where not exists (from posts parent
            where parent.cliente = child.cliente and parent.id = child.in_response_to_id)
        union all
        select child.cliente, child.id, child.user_id, root_id, root_type, orphaned, depth + 1
        from threads join posts child on child.cliente = threads.cliente and child.in_response_to_id = threads.id
    )
    select cliente, root_id, root_type, orphaned, count(*) - 1 as replies,
        count(*) filter (depth = 1) as direct_replies,
        max(depth) as max_depth, count(distinct user_id) as participants
    from threads group by all
"""

BUILD_COMMENT_COUNTERS = f"""
    with kinds as (
        select cliente, user_id, created_at, statusable_type, statusable_id, 'opening ' || type as kind
        from {_POSTS} where in_response_to_id is null and type in ('Activity', 'Help')
        union all
        select reply.cliente, reply.user_id, reply.created_at, parent.statusable_type, parent.statusable_id,
            'reply to ' || parent.type
        from {_POSTS} reply join {_POSTS} parent on parent.cliente = reply.cliente
            and parent.id = reply.in_response_to_id
        where parent.type in ('Activity', 'Answer', 'Help')
    )
    select cliente as client, user_id, {IDS}, created_at::date as interaction_date,
        count(*) filter (kind = 'opening Activity') as posts_amount,
        count(*) filter (kind in ('reply to Activity', 'reply to Answer')) as post_replies_amount,
        count(*) filter (kind = 'opening Help') as help_requests_amount,
        count(*) filter (kind = 'reply to Help') as help_request_replies_amount
    from kinds join {_WALLS} using (cliente, statusable_type, statusable_id)
    where user_id is not null and created_at is not null
    group by all
"""


def _monthly_interactions_sql(counters: str) -> str:
    return f"""(
        select client, space_id, date_trunc('month', interaction_date)::date as month_start,
            sum({ALL_COUNTERS})::bigint as total
        from {counters} where space_id is not null and interaction_date is not null group by all
    )"""


FEED_RECONCILIATION = f"""
    select client, space_id, month_start, coalesce(feed.total, 0) as feed_interactions,
        coalesce(posts.total, 0) as post_interactions, feed_interactions - post_interactions as difference
    from {_monthly_interactions_sql("cubo_comentarios")} feed
    full join {_monthly_interactions_sql(f"({BUILD_COMMENT_COUNTERS})")} posts using (client, space_id, month_start)
"""
