"""Entry points that run the discussion reports with default settings on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from studytide.plans.discussions import threads
from studytide.sources.replicas import Replicas, read_source
from studytide.sources.tables import Workspace

# LIKE pattern for the federal universities' environment names.
UNIVERSITY_PATTERN = "UF%"


def help_threads_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered help requests on lectures in the universities' environments."""
    return threads.count_help_threads(
        Replicas.from_folder(spark, data_dir), UNIVERSITY_PATTERN
    )


def space_threads_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class wall posts and answers that have replies in the universities' environments."""
    return threads.count_space_threads(
        Replicas.from_folder(spark, data_dir), UNIVERSITY_PATTERN
    )


def answered_posts_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count class wall posts with a reply of type ``Answer`` in the universities' environments."""
    return threads.count_answered_posts(
        Replicas.from_folder(spark, data_dir), UNIVERSITY_PATTERN
    )


def user_wall_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts on personal walls per tenant."""
    return threads.count_personal_wall_posts(read_source(spark, data_dir, "statuses"))


def help_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many help requests each course answers, and how fast."""
    return threads.compute_help_response_times(Replicas.from_folder(spark, data_dir))


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and depth of every discussion thread."""
    return threads.compute_thread_statistics(read_source(spark, data_dir, "statuses"))


def build_comment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily comment counters from the raw posts and store them.

    The stored table can be used in place of the feed: ``replicas.replace(cubo_comentarios=counters_df)``.
    """
    counters_df = threads.derive_comment_counters(Replicas.from_folder(spark, data_dir))
    return Workspace.scratch(spark, "counters").save("comment_counters", counters_df)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the comment feed against the raw posts, per space and month."""
    replicas = Replicas.from_folder(spark, data_dir)
    return threads.reconcile_counters(
        replicas["cubo_comentarios"], threads.derive_comment_counters(replicas)
    )
