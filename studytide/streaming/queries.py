"""Entry points that backfill each streaming job from a directory of source tables into a new workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studytide.plans.cube.adhoc import build_label_mapping
from studytide.plans.cube.config import DEFAULT_LABELS
from studytide.plans.incremental.merging import split_by_arrival
from studytide.sources.frames import create_local_df
from studytide.sources.replicas import Replicas, read_history, read_source
from studytide.sources.tables import Workspace
from studytide.streaming.jobs import (
    HelpRequests,
    MonthlyFirstSubmissions,
    RowClassificationJob,
    WeeklyInteractions,
)
from studytide.streaming.landing import Landing, backfill

# Model for classifying incoming rows: the means and standard deviations of the six transformed metrics,
# and the centroids of the four default labels in the standardized feature space.
STREAM_MODEL = {
    "offsets": [0.6, 0.7, 0.3, 0.3, 1.4, 0.7],
    "spreads": [0.8, 0.9, 0.5, 0.6, 0.9, 0.9],
    "centres": [
        [1.3, 1.3, 0.8, 1.4, 0.6, 1.3],
        [1.0, 1.1, 1.0, 0.7, -0.2, -0.4],
        [-0.4, -0.4, -0.2, -0.3, 0.7, 1.2],
        [-0.6, -0.6, -0.5, -0.5, -0.3, -0.6],
    ],
}

# Classification dates at which the second and third batches of a history replay start.
HISTORY_CUTS = (date(2018, 1, 1), date(2018, 7, 1))


def _backfill_and_read(job, batches: list[DataFrame]) -> DataFrame:
    backfill(
        Landing(job.workspace.spark, job.workspace.path("landing"), job.schema),
        batches,
        job.writer,
    )
    return job.read()


def stream_weekly_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full comment feed and return learners' weekly comment totals per space."""
    replicas = Replicas.from_folder(spark, data_dir)
    job = WeeklyInteractions(Workspace.scratch(spark, "stream"), replicas)
    return _backfill_and_read(job, split_by_arrival(replicas["cubo_comentarios"]))


def stream_first_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first submissions per exercise after all results have streamed in."""
    job = MonthlyFirstSubmissions(Workspace.scratch(spark, "stream"))
    return _backfill_and_read(
        job, split_by_arrival(read_source(spark, data_dir, "results"))
    )


def stream_help_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return each help request with its reply count and first reply."""
    job = HelpRequests(Workspace.scratch(spark, "stream"))
    return _backfill_and_read(
        job, split_by_arrival(read_source(spark, data_dir, "statuses"))
    )


def stream_classify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the engagement history and return each row's nearest centroid and predicted label."""
    workspace = Workspace.scratch(spark, "stream")
    model_schema = (
        "offsets array<double>, spreads array<double>, centres array<array<double>>"
    )
    model = workspace.save(
        "model", create_local_df(spark, [STREAM_MODEL], model_schema)
    )
    job = RowClassificationJob(
        workspace, model, build_label_mapping(model, DEFAULT_LABELS)
    )
    batches = split_by_arrival(
        read_history(spark, data_dir), HISTORY_CUTS, "data_classificacao"
    )
    return _backfill_and_read(job, batches).select(
        "row_id", "centroid_id", "distance", "predicted_label"
    )
