"""Incremental jobs that each replay a folder of source tables into a new workspace in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.incremental.counters import MonthlyCounters
from studytide.plans.incremental.engagement import SpaceEngagement
from studytide.plans.incremental.merging import REPLAY_CUTOFFS, split_by_arrival
from studytide.plans.incremental.submissions import FirstSubmissions
from studytide.sources.replicas import Replicas, read_source
from studytide.sources.tables import Load, Workspace


def first_submission_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads of results and return the first attempts for 2020 and 2021."""
    submissions = FirstSubmissions(
        Workspace.scratch(spark, "submissions"), MetricRequest().calendar
    )
    for load_number, results_df in enumerate(
        split_by_arrival(read_source(spark, data_dir, "results")), 1
    ):
        submissions.apply(results_df, Load(f"load {load_number}"))
    return submissions.read()


def monthly_counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three loads of the comment feed and return the monthly totals."""
    counters = MonthlyCounters(Workspace.scratch(spark, "counters"))
    for load_number, feed_df in enumerate(
        split_by_arrival(read_source(spark, data_dir, "cubo_comentarios")), 1
    ):
        counters.apply(feed_df, load_number)
    return counters.totals.read()


def engagement_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly space engagement from data that arrived by mid-2021, then refresh it with the rest."""
    replicas = Replicas.from_folder(spark, data_dir)
    feed_loads, result_loads = (
        split_by_arrival(replicas[name], REPLAY_CUTOFFS[-1:])
        for name in ("cubo_comentarios", "results")
    )
    engagement = SpaceEngagement(
        Workspace.scratch(spark, "engagement"), MetricRequest(grain="MONTH")
    )
    engagement.build(
        replicas.replace(cubo_comentarios=feed_loads[0], results=result_loads[0])
    )
    engagement.refresh(
        replicas.replace(cubo_comentarios=feed_loads[1], results=result_loads[1]), 1
    )
    return (
        engagement.table.read()
        .withColumn("changed", F.col("changed_by") > 0)
        .drop("changed_by")
    )
