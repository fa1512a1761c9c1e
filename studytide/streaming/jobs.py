"""Streaming jobs. Each provides ``writer`` for its input stream and ``read`` for its current result.

Rows arrive up to a year late and none may be dropped, so no job uses a watermark. Aggregates are stored in
tables that commit each micro-batch ID together with its rows, so replaying a batch after a restart is
idempotent. A table rejects batches from any checkpoint other than the one it was loaded from.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from studytide.columns import CATEGORY, COUNTERS, FEED_TENANT, TENANT
from studytide.functions.periods import period_start
from studytide.operators.joins import spread_join
from studytide.plans.activity.hierarchy import count_learner_roles
from studytide.plans.activity.metrics import SUBMISSION_KEY, counter_sums
from studytide.plans.cube.classification import classify
from studytide.plans.incremental.merging import (
    KeyedTable,
    merge_partitions,
    make_sum_combiner,
)
from studytide.sources.files import materialize, scratch_scope
from studytide.sources.replicas import Replicas
from studytide.sources.schemas import SOURCE_SCHEMAS
from studytide.sources.tables import Load, Workspace

_QUERY_ID_PROPERTY = (
    "sql.streaming.queryId"  # stable across restarts from the same checkpoint
)


def _source_schema(table: str, *excluded_cols: str) -> StructType:
    return StructType(
        [field for field in SOURCE_SCHEMAS[table] if field.name not in excluded_cols]
    )


class _MicroBatchMergeJob(ABC):
    """Base class for jobs that merge each micro-batch into their target tables."""

    name: str

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        checkpoint = self.workspace.path(f"checkpoints/{self.name}")
        return stream_df.writeStream.foreachBatch(self._on_batch).option(
            "checkpointLocation", checkpoint
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.workspace.spark
        load = Load(
            self.name, batch_id, spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        )
        with scratch_scope(spark):
            # Materialize first so that the streaming plan runs only once and the merges use the workspace's session.
            self.apply(materialize(batch_df, "batch", spark), load)

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: Load) -> None:
        """Merge one micro-batch, unless ``load`` has already been applied."""


class WeeklyInteractions(_MicroBatchMergeJob):
    """Aggregate the comment feed into learner totals per space and week. Roles are treated as static."""

    name = "weekly_interactions"
    schema = _source_schema("cubo_comentarios", "course_id", "subject_id", "lecture_id")

    def __init__(self, workspace: Workspace, replicas: Replicas):
        super().__init__(workspace)
        self.learners = count_learner_roles(replicas).withColumnRenamed(
            TENANT, FEED_TENANT
        )
        self.table = workspace.table(self.name, partition_by=["quarter"])

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        join_keys = [FEED_TENANT, "user_id", "environment_id"]
        group_cols = [FEED_TENANT, "space_id", "week_start", "quarter"]
        week_start = period_start("interaction_date", "WEEK")
        author_totals_df = (
            batch_df.dropna(subset=["space_id", "interaction_date"])
            .groupBy(
                *join_keys,
                "space_id",
                week_start.alias("week_start"),
                period_start(week_start, "QUARTER").alias("quarter"),
            )
            .agg(*counter_sums(), F.count("*").alias("source_rows"))
        )
        sum_by_key = make_sum_combiner(group_cols, [*COUNTERS, "source_rows"])
        merge_partitions(
            self.table,
            sum_by_key(
                spread_join(author_totals_df, self.learners, join_keys, census=batch_df)
            ),
            sum_by_key,
            load,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("quarter")


class MonthlyFirstSubmissions(_MicroBatchMergeJob):
    """Users' first submissions per exercise and month, from the results. A late earlier attempt moves its user.

    The stream's state holds the months in which each user tried each exercise. A batch looks up only its own
    keys there and appends the changes of the counts, so its cost does not grow with the history.
    """

    name = "monthly_first_submissions"
    schema = _source_schema("results")

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        sum_by_key = make_sum_combiner(
            [TENANT, "exercise_id", "month_start"], ["first_submissions"]
        )
        self.stored = KeyedTable(
            workspace.table(self.name),
            lambda df: sum_by_key(df).filter("first_submissions != 0"),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # current_timestamp() is constant within a micro-batch, so it distinguishes new months from those already in state.
        attempt_months_df = (
            stream_df.select(
                *SUBMISSION_KEY,
                period_start(F.col("created_at").cast("date"), "MONTH").alias("month"),
            )
            .dropna()
            .dropDuplicates()
            .withColumn("batch", F.current_timestamp())
            .groupBy(*SUBMISSION_KEY)
            .agg(F.expr("collect_list(struct(month, batch)) as tried"))
            .withColumn("this_batch", F.current_timestamp())
        )
        first_months_df = attempt_months_df.selectExpr(
            *SUBMISSION_KEY,
            "array_min(tried).month as new_month",
            "array_min(filter(tried, one -> one.batch != this_batch)).month as old_month",
        )
        return super().writer(first_months_df).outputMode("update")

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        deltas_expr = "stack(2, new_month, 1L, old_month, -1L) as (month_start, first_submissions)"
        self.stored.upsert(
            batch_df.selectExpr(TENANT, "exercise_id", deltas_expr).filter(
                "month_start is not null"
            ),
            load,
        )

    def read(self) -> DataFrame:
        return self.stored.read()


class HelpRequests(_MicroBatchMergeJob):
    """Track each help request's reply count and first reply from the raw posts.

    A reply may arrive before its request, so replies are aggregated for every parent ID, and ``read`` returns
    a row only once its request has arrived.
    """

    name = "help_requests"
    schema = _source_schema("statuses", "user_id", "text")

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.stored = KeyedTable(workspace.table(self.name), self._tallied)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        requests_and_replies_df = stream_df.filter(
            "type = 'Help' or in_response_to_id is not null"
        )
        return super().writer(requests_and_replies_df.dropDuplicates([TENANT, "id"]))

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        requests_df = batch_df.filter("type = 'Help'").selectExpr(
            TENANT,
            "id as request_id",
            "struct(statusable_type, statusable_id) as wall",
            "0L as replies",
        )
        replies_df = batch_df.filter("in_response_to_id is not null").selectExpr(
            TENANT,
            "in_response_to_id as request_id",
            "1L as replies",
            "struct(created_at is null as undated, created_at, id) as first_reply",
        )
        self.stored.upsert(
            requests_df.unionByName(replies_df, allowMissingColumns=True), load
        )

    @staticmethod
    def _tallied(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("request_id", TENANT).agg(
            F.max("wall").alias("wall"),
            F.sum("replies").alias("replies"),
            F.min("first_reply").alias("first_reply"),
        )

    def read(self) -> DataFrame:
        requests_df = self.stored.read().filter("wall is not null")
        return requests_df.selectExpr(
            TENANT,
            "request_id",
            "wall.*",
            "replies",
            "first_reply.id as first_reply_id",
            "replies = 0 as is_open",
        )


class RowClassificationJob:
    """Classify engagement rows with a single model and append them, with all input columns, to a Parquet table.

    The file sink's metadata log guarantees exactly-once output.
    """

    name = "classified_rows"
    schema = _source_schema("engagement_history")

    def __init__(
        self, workspace: Workspace, model: DataFrame, label_mapping: DataFrame
    ):
        self.workspace = workspace
        self.model = model
        self.mapping = label_mapping

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        path = self.workspace.path(self.name)
        checkpoint = self.workspace.path(f"checkpoints/{self.name}")
        return (
            self._labelled(stream_df)
            .writeStream.format("parquet")
            .options(path=path, checkpointLocation=checkpoint)
        )

    def read(self) -> DataFrame:
        prediction_schema = StructType.fromDDL(
            "centroid_id int, distance double, predicted_label string"
        )
        schema = StructType([*self.schema, *prediction_schema])
        return self.workspace.spark.read.schema(schema).parquet(
            self.workspace.path(self.name)
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        labelled_df = classify(
            df.withColumnRenamed(CATEGORY, "_stored"),
            self.model,
            self.mapping,
            groups=(),
        )
        renamed_df = labelled_df.withColumnRenamed(
            CATEGORY, "predicted_label"
        ).withColumnRenamed("_stored", CATEGORY)
        return renamed_df.select(
            *df.columns, "centroid_id", "distance", "predicted_label"
        )
