"""Roll up totals through the subject hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import COUNTERS, FEED_TENANT, TENANT
from studytide.operators.ancestry import find_roots, subtree_totals
from studytide.sources.replicas import Replicas

_SUBTREE_TOTAL_COLUMNS = (
    "subtree_subjects",
    "subtree_lectures",
    "subtree_interactions",
)


def roll_up_subjects(replicas: Replicas) -> DataFrame:
    """Return each subject's root and depth, with the subject, lecture and comment counts of its subtree.

    A subject that is part of or descends from a cycle has no root, and its subtree contains only itself.
    """
    join_keys = [TENANT, "id"]
    roots, max_depth = find_roots(replicas["subjects"])
    subjects = replicas["subjects"].join(roots, join_keys, "left")
    lecture_counts = (
        replicas["lectures"].groupBy(TENANT, F.col("subject_id").alias("id")).count()
    )
    comment_counts = (
        replicas["cubo_comentarios"]
        .groupBy(F.col(FEED_TENANT).alias(TENANT), F.col("subject_id").alias("id"))
        .agg(
            F.expr(
                f"sum({' + '.join(f'coalesce({name}, 0)' for name in COUNTERS)}) as comments"
            )
        )
    )
    direct_counts = (
        subjects.join(lecture_counts, join_keys, "left")
        .join(comment_counts, join_keys, "left")
        .selectExpr(
            *join_keys,
            "if(depth > 0, parent_id, null) as parent_id",
            "1L as subtree_subjects",
            "coalesce(count, 0) as subtree_lectures",
            "coalesce(comments, 0) as subtree_interactions",
        )
    )
    totals = subtree_totals(direct_counts, _SUBTREE_TOTAL_COLUMNS, max_depth)
    return totals.join(roots, join_keys, "left").selectExpr(
        TENANT, "id as subject_id", "root_id", "depth", *_SUBTREE_TOTAL_COLUMNS
    )
