"""Engagement table that is refreshed incrementally, without rereading historical activity."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import COUNTERS, METRICS, RATE, TENANT
from studytide.functions.literals import collection_literal
from studytide.plans.activity.metrics import (
    ASSIGNED,
    SUBMITTED,
    MetricRequest,
    join_assigned_pairs,
    counter_sums,
    engagement,
    get_requested_paths,
    build_social_facts,
)
from studytide.plans.incremental.merging import merge_partitions
from studytide.plans.incremental.submissions import FirstSubmissions
from studytide.session import run_concurrently
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Load, Workspace

_PERIOD = "period_start_date"
_KEY = (TENANT, "user_id", "space_id", _PERIOD)
_INCREMENTAL_MEASURES = (*COUNTERS, SUBMITTED)


class SpaceEngagement:
    """Engagement per user, space and period, partitioned by period.

    Counters are additive, and a late-arriving attempt moves one submission between two periods, so a refresh
    needs only the new rows and the stored first submissions. If enrolments or the hierarchy change, run a full
    rebuild in a new workspace.
    """

    def __init__(self, workspace: Workspace, request: MetricRequest):
        self.request = replace(request, by_user=True, level="SPA")
        self.table = workspace.table("space_engagement", partition_by=[_PERIOD])
        self.firsts = FirstSubmissions(
            workspace, self.request.calendar, "state/space_engagement/first_submissions"
        )

    def build(self, replicas: Replicas) -> None:
        """Run the workspace's initial full load from all the activity in ``replicas``."""
        load = Load("build")
        engagement_df = engagement(replicas, self.request).select(
            *_KEY, *METRICS, RATE, F.lit(0).alias("changed_by")
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.replace(engagement_df.hint("rebalance", _PERIOD), load),
            lambda: self.firsts.apply(replicas["results"], load),
        )

    def refresh(self, batch: Replicas, load_number: int) -> None:
        """Apply an incremental load. ``batch`` holds only new feed rows and results, and all other tables in full.

        First submissions are updated last, so retrying an interrupted refresh computes the same deltas.
        """
        load = Load(f"refresh {load_number}")
        deltas_df = self._changes(batch).withColumns(
            {
                ASSIGNED: F.lit(0).cast("long"),
                RATE: F.lit(None).cast("double"),
                "changed_by": F.lit(load_number),
            }
        )
        merge_partitions(self.table, deltas_df, _apply_deltas, load)
        self.firsts.apply(batch["results"], load)

    def _changes(self, batch: Replicas) -> DataFrame:
        calendar = self.request.calendar
        paths = get_requested_paths(batch, self.request)
        submissions_df = (
            join_assigned_pairs(
                batch, self.request, paths, self.firsts.moves(batch["results"]), "inner"
            )
            .withColumn("slot", F.explode(calendar.slots("day")))
            .select(*self.request.series_key, "slot", F.col("change").alias(SUBMITTED))
        )
        period_starts = collection_literal(
            [period.period_start_date for period in calendar.periods], "array<date>"
        )
        return (
            build_social_facts(batch, self.request, paths)
            .unionByName(submissions_df, allowMissingColumns=True)
            .withColumns(
                {"space_id": F.col("node_id"), _PERIOD: F.get(period_starts, "slot")}
            )
            .groupBy(*_KEY)
            .agg(
                *counter_sums(), F.expr(f"coalesce(sum({SUBMITTED}), 0) as {SUBMITTED}")
            )
            .filter(" or ".join(f"{name} != 0" for name in _INCREMENTAL_MEASURES))
        )


def _apply_deltas(rows: DataFrame) -> DataFrame:
    """Sum stored rows with their deltas. A rate that was null because there were no exercises stays null."""
    rate_expr = f"case when max({RATE}) is not null then coalesce(try_divide(sum({SUBMITTED}), sum({ASSIGNED})), 0) end"
    return rows.groupBy(*_KEY).agg(
        *(F.sum(name).alias(name) for name in METRICS),
        F.expr(rate_expr).alias(RATE),
        F.max("changed_by").alias("changed_by"),
    )
