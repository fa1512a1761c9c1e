"""Audits that explain what the activity metrics exclude or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import CONTEXT_IDS, COUNTERS, FEED_TENANT, TENANT
from studytide.functions.periods import Calendar
from studytide.operators.joins import spread_join
from studytide.plans.activity.hierarchy import (
    build_ancestor_paths,
    get_enrolments,
    leaf_key,
    build_leaf_paths,
    count_learner_roles,
    get_space_members,
)
from studytide.sources.replicas import Replicas

_OUTCOME_SQL = """
    case when not in_range then 'out_of_range'
         when role_rows is null then 'not_learner'
         when is_leaf is null then 'no_leaf'
         when lecture_id is not null then if(enrolment_rows is null, 'all_users_only', 'both')
         else if(enrolment_rows is null, 'neither', 'per_user_only')
    end
"""


def audit_learner_filter(replicas: Replicas) -> DataFrame:
    """Count members per environment that the tenant-wide learner filter drops, duplicates or admits via another one."""
    join_keys = [TENANT, "user_id", "environment_id"]
    members_df = (
        get_space_members(replicas, build_ancestor_paths(replicas, "SPA"))
        .select(join_keys)
        .distinct()
    )
    tenant_roles_df = count_learner_roles(
        replicas, per_environment=False
    ).withColumnRenamed("role_rows", "copies")
    return (
        members_df.join(count_learner_roles(replicas), join_keys, "left")
        .join(tenant_roles_df, [TENANT, "user_id"], "left")
        .fillna(0, ["role_rows", "copies"])
        .groupBy(TENANT, "environment_id")
        .agg(
            F.expr("count(*) as members"),
            F.expr("count_if(copies = 0) as dropped"),
            F.expr("count_if(copies = 1) as kept_once"),
            F.expr("count_if(copies > 1) as repeated"),
            F.expr("sum(copies) as rows_after_filter"),
            F.expr("count_if(role_rows > 0) as local_learners"),
            F.expr("count_if(copies > 0 and role_rows = 0) as admitted_elsewhere"),
        )
    )


def classify_feed_outcomes(replicas: Replicas, calendar: Calendar) -> DataFrame:
    """Classify feed rows by whether they count towards the all-user totals, the per-user totals, both or neither."""
    feed_df = (
        replicas["cubo_comentarios"]
        .withColumnRenamed(FEED_TENANT, TENANT)
        .select("*", leaf_key())
    )
    in_range = F.coalesce(calendar.has_day("interaction_date"), F.lit(False)).alias(
        "in_range"
    )
    counts_df = feed_df.groupBy(TENANT, "user_id", *CONTEXT_IDS, in_range).agg(
        F.count("*").alias("source_rows"),
        F.expr(
            f"sum({' + '.join(f'coalesce({name}, 0)' for name in COUNTERS)}) as interactions"
        ),
    )
    leaves_df = build_leaf_paths(replicas).select(
        TENANT, leaf_key(), F.lit(True).alias("is_leaf")
    )
    counts_df = spread_join(
        counts_df.select("*", leaf_key()),
        leaves_df,
        [TENANT, "leaf"],
        "left",
        census=feed_df,
    )
    counts_df = spread_join(
        counts_df,
        count_learner_roles(replicas),
        [TENANT, "user_id", "environment_id"],
        "left",
        census=feed_df,
    )
    counts_df = spread_join(
        counts_df,
        get_enrolments(replicas),
        [TENANT, "user_id", "space_id"],
        "left",
        census=feed_df,
    )
    return counts_df.groupBy(
        F.col(TENANT).alias(FEED_TENANT), F.expr(_OUTCOME_SQL).alias("outcome")
    ).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("interactions").alias("interactions"),
    )
