"""Reply counts, response times and thread statistics.

A post may be delivered more than once. Each job deduplicates on only the columns it needs, so the
post bodies are never read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import CONTEXT_IDS, COUNTERS, FEED_TENANT, TENANT
from studytide.operators.ancestry import find_roots
from studytide.operators.joins import spread_join
from studytide.operators.quantiles import compute_exact_quantiles, value_counts
from studytide.plans.activity.hierarchy import build_ancestor_paths
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas

PARENT_ID = "in_response_to_id"
WALL_KEY = ("statusable_type", "statusable_id")
SECONDS_PER_DAY = 86_400

# Maps each wall type that belongs to a hierarchy node to that node's level and id column.
_WALL_NODES = {"Space": ("SPA", "space_id"), "Lecture": ("LEC", "lecture_id")}

# SQL predicate for each counter. For a reply, ``type`` is the parent's type.
_COUNTER_PREDICATES = {
    "posts_amount": f"{PARENT_ID} is null and type != 'Help'",
    "post_replies_amount": f"{PARENT_ID} is not null and type != 'Help'",
    "help_requests_amount": f"{PARENT_ID} is null and type = 'Help'",
    "help_request_replies_amount": f"{PARENT_ID} is not null and type = 'Help'",
}


def deduplicate_statuses(statuses_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per status with its tenant, id and the given columns."""
    return statuses_df.select(TENANT, "id", *columns).distinct()


def _build_wall_paths(
    replicas: Replicas, wall_type: str, top: str = "ENV"
) -> DataFrame:
    level, id_col = _WALL_NODES[wall_type]
    return build_ancestor_paths(replicas, level, top).withColumns(
        dict(zip(WALL_KEY, (F.lit(wall_type), F.col(id_col))))
    )


def count_replied_posts(
    replicas: Replicas,
    name_pattern: str,
    wall_type: str,
    parent_types: Sequence[str],
    reply_type: str | None = None,
) -> DataFrame:
    """Count posts with direct replies (``parents``) and their ``replies``, per tenant and environment name.

    ``name_pattern`` is a LIKE pattern. Parents must have one of ``parent_types`` and be on a wall of
    ``wall_type``; replies may have any type unless ``reply_type`` is given.
    """
    statuses_df = replicas["statuses"]
    replies_df = statuses_df.filter(F.col(PARENT_ID).isNotNull())
    if reply_type is not None:
        replies_df = replies_df.filter(F.col("type") == reply_type)
    reply_counts_df = (
        deduplicate_statuses(replies_df, PARENT_ID)
        .groupBy(TENANT, F.col(PARENT_ID).alias("id"))
        .count()
    )
    parents_df = statuses_df.filter(
        F.col("type").isin(*parent_types) & (F.col("statusable_type") == wall_type)
    )
    wall_counts_df = (
        deduplicate_statuses(parents_df, *WALL_KEY)
        .join(reply_counts_df, [TENANT, "id"])
        .groupBy(TENANT, *WALL_KEY)
        .agg(F.count("*").alias("parents"), F.sum("count").alias("replies"))
    )
    walls_df = _build_wall_paths(replicas, wall_type).filter(
        F.col("environment_name").like(name_pattern)
    )
    return (
        wall_counts_df.join(walls_df, [TENANT, *WALL_KEY])
        .groupBy(TENANT, "environment_name")
        .agg(F.sum("parents").alias("parents"), F.sum("replies").alias("replies"))
    )


def count_help_threads(replicas: Replicas, name_pattern: str) -> DataFrame:
    """Count lecture help requests that have a reply, and their replies, per environment name."""
    return _format_thread_report(
        count_replied_posts(replicas, name_pattern, "Lecture", ["Help"]), is_help=True
    )


def count_space_threads(replicas: Replicas, name_pattern: str) -> DataFrame:
    """Count class wall posts and answers that have a reply of any type, per environment name."""
    return _format_thread_report(
        count_replied_posts(replicas, name_pattern, "Space", ["Activity", "Answer"]),
        is_help=False,
    )


def count_answered_posts(replicas: Replicas, name_pattern: str) -> DataFrame:
    """Count class wall posts that have a reply of type ``Answer``, per environment name."""
    return _format_thread_report(
        count_replied_posts(replicas, name_pattern, "Space", ["Activity"], "Answer"),
        is_help=False,
    )


def _format_thread_report(counts_df: DataFrame, is_help: bool) -> DataFrame:
    """Project counts onto the schema shared by the three thread reports so that they can be unioned."""
    count_cols = ["parents", "replies"]
    zeros = ["0L", "0L"]
    return counts_df.selectExpr(
        TENANT,
        "environment_name",
        *(zeros + count_cols if is_help else count_cols + zeros),
    ).toDF(
        TENANT,
        "environment_name",
        "posts",
        "posts_replies",
        "help_requests",
        "help_requests_replies",
    )


def count_personal_wall_posts(statuses_df: DataFrame) -> DataFrame:
    """Count posts on personal walls, and those on the author's own wall, per tenant."""
    on_wall = "type = 'Activity' and statusable_type = 'User'"
    on_own_wall = f"{on_wall} and user_id = statusable_id"
    # Null out the ids of all other statuses so they deduplicate to one row per tenant before the shuffle.
    posts_df = statuses_df.selectExpr(
        TENANT, f"if({on_wall}, id, null) as id", f"{on_own_wall} as own"
    )
    return (
        posts_df.distinct()
        .groupBy(TENANT)
        .agg(F.expr("count(id) as posts"), F.expr("count_if(own) as own_wall_posts"))
    )


def compute_help_response_times(replicas: Replicas) -> DataFrame:
    """Per course, the help requests on its lectures, how many got a reply, and the seconds they waited."""
    course_key = [TENANT, "course_id"]
    dated_df = replicas["statuses"].filter("created_at is not null")
    raw_requests_df = dated_df.filter("type = 'Help' and statusable_type = 'Lecture'")
    requests_df = deduplicate_statuses(raw_requests_df, *WALL_KEY, "created_at")
    replies_df = dated_df.filter(F.col(PARENT_ID).isNotNull()).selectExpr(
        TENANT, f"{PARENT_ID} as id", "created_at as replied_at"
    )
    wait_expr = "double(cast(replied_at - created_at as decimal(20, 6)))"
    wait_times_df = (
        spread_join(replies_df.distinct(), requests_df, [TENANT, "id"], "right")
        .groupBy(TENANT, "id", *WALL_KEY)
        .agg(F.expr(f"min(if(replied_at >= created_at, {wait_expr}, null)) as value"))
    )
    lectures_df = _build_wall_paths(replicas, "Lecture", top="CRS").select(
        *course_key, *WALL_KEY
    )
    wait_times_df = materialize(
        spread_join(
            wait_times_df, lectures_df, [TENANT, *WALL_KEY], census=raw_requests_df
        ).select(*course_key, "value"),
        "waits",
    )
    counts_df = wait_times_df.groupBy(course_key).agg(
        F.expr("count(*) as requests"),
        F.expr("count(value) as answered"),
        F.expr(f"count_if(value <= {SECONDS_PER_DAY}) as answered_within_day"),
    )
    quantiles_df = compute_exact_quantiles(
        value_counts(wait_times_df, course_key),
        course_key,
        {"median_wait": 0.5, "p90_wait": 0.9},
    )
    return counts_df.join(quantiles_df, course_key, "left")


def compute_thread_statistics(statuses_df: DataFrame) -> DataFrame:
    """Return one row per root post with its thread's size, depth and participant count.

    A reply whose parent is missing becomes the root of its own thread and is flagged as ``orphaned``.
    """
    posts_df = materialize(
        deduplicate_statuses(statuses_df, PARENT_ID, "type", "user_id"), "posts"
    )
    thread_posts_df, _ = find_roots(
        posts_df.withColumnRenamed(PARENT_ID, "parent_id"), carried=["user_id"]
    )
    stats_df = thread_posts_df.groupBy(TENANT, "root_id").agg(
        F.expr("count_if(depth > 0) as replies"),
        F.expr("count_if(depth = 1) as direct_replies"),
        F.expr("max(depth) as max_depth"),
        F.expr("count(distinct user_id) as participants"),
    )
    roots_df = posts_df.selectExpr(
        TENANT,
        "id as root_id",
        "type as root_type",
        f"{PARENT_ID} is not null as orphaned",
    )
    return roots_df.join(stats_df, [TENANT, "root_id"])


def derive_comment_counters(replicas: Replicas) -> DataFrame:
    """Compute daily counters per author and context, using the comment feed's schema.

    Root posts are counted by their own type and wall; replies inherit both from their parent.
    """
    statuses_df = replicas["statuses"].withColumn(
        "interaction_date", F.col("created_at").cast("date")
    )
    author_day_cols = ["user_id", "interaction_date"]
    attribution_cols = [*WALL_KEY, "type"]

    posts_df = statuses_df.filter(F.col("statusable_type").isin(*_WALL_NODES)).filter(
        "type in ('Activity', 'Answer', 'Help')"
    )
    roots_df = deduplicate_statuses(
        posts_df.filter(f"{PARENT_ID} is null and type != 'Answer'"),
        *author_day_cols,
        *attribution_cols,
        PARENT_ID,
    )
    # Repartition by id so that deduplication and the join to replies share one shuffle.
    parents_df = deduplicate_statuses(
        posts_df.repartition(TENANT, "id"),
        *author_day_cols,
        *attribution_cols,
        PARENT_ID,
    )
    raw_replies_df = statuses_df.filter(F.col(PARENT_ID).isNotNull())
    replies_df = spread_join(
        deduplicate_statuses(raw_replies_df, *author_day_cols, PARENT_ID),
        parents_df.select(TENANT, F.col("id").alias(PARENT_ID), *attribution_cols),
        [TENANT, PARENT_ID],
        census=raw_replies_df,
    )
    interactions_df = (
        roots_df.unionByName(replies_df)
        .filter("user_id is not null and interaction_date is not null")
        .drop("id")
    )
    walls_df = _build_wall_paths(replicas, "Space").unionByName(
        _build_wall_paths(replicas, "Lecture"), allowMissingColumns=True
    )
    return (
        spread_join(
            interactions_df,
            walls_df.select(TENANT, *WALL_KEY, *CONTEXT_IDS),
            [TENANT, *WALL_KEY],
            census=posts_df,
        )
        .groupBy(
            F.col(TENANT).alias(FEED_TENANT),
            "user_id",
            *CONTEXT_IDS,
            "interaction_date",
        )
        .agg(
            *(
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in _COUNTER_PREDICATES.items()
            )
        )
    )


def reconcile_counters(feed_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Return the feed and post-derived interaction totals, and their difference, per space and month."""
    space_key = [FEED_TENANT, "space_id"]
    total_expr = " + ".join(f"coalesce({name}, 0)" for name in COUNTERS)
    combined_df = feed_df.selectExpr(
        *space_key, "interaction_date", f"{total_expr} as fed", "0L as posted"
    ).unionByName(
        derived_df.selectExpr(
            *space_key, "interaction_date", "0L as fed", f"{total_expr} as posted"
        )
    )
    return (
        combined_df.filter("space_id is not null and interaction_date is not null")
        .groupBy(*space_key, F.trunc("interaction_date", "month").alias("month_start"))
        .agg(
            F.sum("fed").alias("feed_interactions"),
            F.sum("posted").alias("post_interactions"),
        )
        .withColumn(
            "difference", F.col("feed_interactions") - F.col("post_interactions")
        )
    )
