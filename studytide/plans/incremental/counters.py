"""Monthly comment totals, updated incrementally for late-arriving feed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import COUNTERS, FEED_TENANT
from studytide.functions.periods import period_start
from studytide.plans.activity.metrics import counter_sums
from studytide.plans.incremental.merging import merge_partitions
from studytide.session import run_concurrently
from studytide.sources.tables import Load, Workspace

_KEY = (FEED_TENANT, "user_id", "space_id", "month_start")


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(
        *counter_sums(),
        F.sum("source_rows").alias("source_rows"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


class MonthlyCounters:
    """Totals per user, space and month, partitioned by month. Rows with a null date are quarantined in ``undated``."""

    def __init__(self, workspace: Workspace):
        self.totals = workspace.table("monthly_counters", partition_by=["month_start"])
        self.undated = workspace.table("undated_feed_rows")

    def apply(self, feed_df: DataFrame, load_number: int) -> None:
        """Merge a load's feed rows into the totals, unless the load has already been applied."""
        load = Load(f"load {load_number}")
        dated_df = feed_df.filter("interaction_date is not null").select(
            *_KEY[:-1],
            period_start("interaction_date", "MONTH").alias("month_start"),
            *COUNTERS,
            F.lit(1).alias("source_rows"),
            F.lit(load_number).alias("first_load"),
            F.lit(load_number).alias("last_load"),
        )
        run_concurrently(
            feed_df.sparkSession,
            lambda: self.undated.append(
                feed_df.filter("interaction_date is null"), load
            ),
            lambda: merge_partitions(
                self.totals, _aggregate_totals(dated_df), _aggregate_totals, load
            ),
        )
