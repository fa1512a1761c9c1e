"""Incremental tracking of each user's first attempt per exercise, handling out-of-order results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import TENANT
from studytide.functions.periods import Calendar
from studytide.plans.activity.metrics import SUBMISSION_KEY
from studytide.plans.incremental.merging import KeyedTable
from studytide.sources.schemas import TIMESTAMP_NTZ, LONG, TEXT, build_schema
from studytide.sources.tables import Load, Workspace

_SCHEMA = build_schema(
    cliente=TEXT,
    user_id=LONG,
    exercise_id=LONG,
    result_id=LONG,
    created_at=TIMESTAMP_NTZ,
    attempts=LONG,
)


def _aggregate_first_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*SUBMISSION_KEY).agg(
        F.min_by("result_id", F.struct("created_at", "result_id")).alias("result_id"),
        F.min("created_at").alias("created_at"),
        F.sum("attempts").alias("attempts"),
    )


class FirstSubmissions:
    """A table of first attempts, optionally considering only results created within a calendar's date range.

    A job that aggregates ``moves`` needs its own table ``name``, or it would miss loads applied by other jobs.
    """

    def __init__(
        self,
        workspace: Workspace,
        calendar: Calendar | None = None,
        name: str = "first_submissions",
    ):
        self.stored = KeyedTable(
            workspace.table(name, _SCHEMA), _aggregate_first_attempts
        )
        self.calendar = calendar

    def read(self) -> DataFrame:
        first_attempts_df = self.stored.read().withColumn(
            "submitted_on", F.col("created_at").cast("date")
        )
        return first_attempts_df.select(
            TENANT, "user_id", "exercise_id", "result_id", "submitted_on", "attempts"
        )

    def apply(self, results_df: DataFrame, load_id: Load) -> None:
        """Deduplicate and upsert a load. Duplicate results share an arrival time, so they never span loads."""
        self.stored.upsert(self._attempts(results_df).distinct(), load_id)

    def moves(self, results_df: DataFrame) -> DataFrame:
        """Return a load's pending deltas: ``change`` is +1 on a new first-attempt date and -1 on the date it replaces."""
        incoming_df = _aggregate_first_attempts(self._attempts(results_df)).selectExpr(
            *SUBMISSION_KEY, "date(created_at) as new_day"
        )
        existing_df = self.stored.matching(incoming_df.select(*SUBMISSION_KEY))
        return (
            incoming_df.join(
                existing_df.selectExpr(*SUBMISSION_KEY, "date(created_at) as old_day"),
                list(SUBMISSION_KEY),
                "left",
            )
            .filter("old_day is null or new_day < old_day")
            .selectExpr(
                *SUBMISSION_KEY, "stack(2, new_day, 1L, old_day, -1L) as (day, change)"
            )
            .filter("day is not null")
        )

    def _attempts(self, results_df: DataFrame) -> DataFrame:
        valid_df = results_df.dropna(subset=["user_id", "exercise_id", "created_at"])
        if self.calendar is not None:
            valid_df = valid_df.filter(self.calendar.has_instant("created_at"))
        return valid_df.selectExpr(
            *SUBMISSION_KEY, "id as result_id", "created_at", "1L as attempts"
        )
