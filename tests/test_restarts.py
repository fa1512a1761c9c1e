"""Test that incremental and streaming jobs recover when restarted after worst-case failures."""

from datetime import date, datetime

import pytest

from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.cube.adhoc import build_label_mapping
from studytide.plans.cube.config import DEFAULT_LABELS
from studytide.plans.incremental import sql as incremental_sql
from studytide.plans.incremental.counters import MonthlyCounters
from studytide.plans.incremental.engagement import SpaceEngagement
from studytide.plans.incremental.merging import (
    REPLAY_CUTOFFS,
    KeyedTable,
    split_by_arrival,
    make_sum_combiner,
)
from studytide.plans.incremental.submissions import FirstSubmissions
from studytide.sources.frames import create_local_df
from studytide.sources.schemas import SOURCE_SCHEMAS
from studytide.sources.tables import Load
from studytide.streaming import sql as streaming_sql
from studytide.streaming.jobs import (
    HelpRequests,
    MonthlyFirstSubmissions,
    RowClassificationJob,
    WeeklyInteractions,
)
from studytide.streaming.landing import Landing, backfill, run_available_now
from studytide.streaming.queries import STREAM_MODEL
from tests.support import (
    assert_same_rows_on_expected_columns,
    assert_same_rows,
    run_sql,
    sorted_rows,
    stopped_at_commit,
)


def test_late_arriving_earlier_attempt_replaces_first_submission_idempotently(
    spark, workspace
):
    def make_attempt(result_id: int, month: int):
        row = {
            "cliente": "t",
            "id": result_id,
            "user_id": 1,
            "exercise_id": 2,
            "created_at": datetime(2020, month, 1),
        }
        return create_local_df(spark, [row, row], SOURCE_SCHEMAS["results"])

    first_submissions = FirstSubmissions(workspace)
    first_submissions.apply(make_attempt(1, month=6), Load("first"))
    deltas = first_submissions.moves(make_attempt(2, month=3)).select("day", "change")
    assert sorted_rows(deltas) == [(date(2020, 3, 1), 1), (date(2020, 6, 1), -1)]
    for _ in range(2):
        first_submissions.apply(make_attempt(2, month=3), Load("late"))
    assert sorted_rows(first_submissions.read()) == [
        ("t", 1, 2, 2, date(2020, 3, 1), 2)
    ]


def test_small_upsert_appends_and_large_upsert_rewrites_table(spark, workspace):
    def make_batch(num_rows: int):
        return spark.range(num_rows).selectExpr("xxhash64(id) as key", "1L as total")

    totals = KeyedTable(
        workspace.table("totals"), make_sum_combiner(["key"], ["total"])
    )
    totals.upsert(make_batch(5000), Load("first"))
    initial_files = set(totals.table.read().inputFiles())
    for _ in range(2):
        totals.upsert(make_batch(2), Load("small"))
    assert initial_files < set(totals.table.read().inputFiles())
    assert sorted_rows(totals.read().groupBy("total").count()) == [(1, 4998), (2, 2)]
    assert sorted_rows(
        totals.matching(make_batch(3).select("key")).select("total")
    ) == [(1,), (2,), (2,)]

    totals.upsert(make_batch(6000), Load("large"))
    assert initial_files.isdisjoint(totals.table.read().inputFiles())
    assert sorted_rows(totals.table.read().groupBy("total").count()) == [
        (1, 1000),
        (2, 4998),
        (3, 2),
    ]


def test_retried_load_is_idempotent_and_preserves_other_month_partitions(
    spark, workspace
):
    def make_feed(*days: date | None):
        rows = (
            {"client": "t", "interaction_date": day, "posts_amount": 2} for day in days
        )
        return create_local_df(spark, rows, SOURCE_SCHEMAS["cubo_comentarios"])

    counters = MonthlyCounters(workspace)
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    counters.apply(make_feed(january, february), 1)
    february_files = {
        path for path in counters.totals.read().inputFiles() if str(february) in path
    }
    with stopped_at_commit("undated_feed_rows@main"):
        counters.apply(make_feed(january, None), 2)
    counters.apply(make_feed(january, None), 2)
    totals = counters.totals.read()
    assert sorted_rows(totals.select("month_start", "posts_amount", "last_load")) == [
        (january, 4, 2),
        (february, 2, 1),
    ]
    assert february_files and february_files < set(totals.inputFiles())
    assert counters.undated.read().count() == 1


def test_refresh_recovers_from_crash_between_table_commits(
    replicas, workspace, awkward_dir
):
    feeds, results = (
        split_by_arrival(replicas[name], REPLAY_CUTOFFS[-1:])
        for name in ("cubo_comentarios", "results")
    )
    early, late = (
        replicas.replace(cubo_comentarios=feed, results=batch)
        for feed, batch in zip(feeds, results)
    )
    space_engagement = SpaceEngagement(workspace, MetricRequest(grain="MONTH"))
    space_engagement.build(early)
    with stopped_at_commit("/first_submissions@main"):
        space_engagement.refresh(late, 1)
    space_engagement.refresh(late, 1)
    actual = space_engagement.table.read().selectExpr(
        "* except (changed_by)", "changed_by > 0 as changed"
    )
    assert_same_rows(
        actual, run_sql(awkward_dir, incremental_sql.ENGAGEMENT_INCREMENTAL_REFRESH)
    )


@pytest.mark.parametrize(
    "job_class, source, statement",
    [
        (
            WeeklyInteractions,
            "cubo_comentarios",
            streaming_sql.STREAM_WEEKLY_INTERACTIONS,
        ),
        (MonthlyFirstSubmissions, "results", streaming_sql.STREAM_FIRST_SUBMISSIONS),
        (HelpRequests, "statuses", streaming_sql.STREAM_HELP_REPLIES),
    ],
    ids=["weekly interactions", "first submissions", "help requests"],
)
def test_stream_handles_crash_out_of_order_data_and_redelivery_and_detects_lost_checkpoint(
    spark, replicas, workspace, awkward_dir, job_class, source, statement
):
    has_keys = (
        job_class is not WeeklyInteractions
    )  # The feed has no keys, so redelivery would double-count
    job = job_class(workspace) if has_keys else job_class(workspace, replicas)
    early, late = split_by_arrival(replicas[source], REPLAY_CUTOFFS[:1])
    landing = Landing(spark, workspace.path("landing"), job.schema)
    backfill(landing, [late], job.writer)
    with stopped_at_commit(f"/{job.name}@main"):
        backfill(landing, [early], job.writer)
    backfill(landing, [late if has_keys else late.limit(0)], job.writer)
    assert_same_rows(job.read(), run_sql(awkward_dir, statement))

    with pytest.raises(Exception, match="loaded from another checkpoint"):
        run_available_now(
            spark,
            job.writer(landing.stream()).option(
                "checkpointLocation", workspace.path("elsewhere")
            ),
        )
    assert_same_rows(job.read(), run_sql(awkward_dir, statement))


def test_small_results_batch_only_appends_changes(spark, workspace):
    def make_results(num_rows: int, month: int):
        columns = "'t' as cliente", "id", "1L as user_id", "xxhash64(id) as exercise_id"
        timestamp = f"timestamp_ntz'2020-{month}-01'"
        return spark.range(num_rows).selectExpr(
            *columns, f"{timestamp} as created_at", f"{timestamp} as synced_at"
        )

    job = MonthlyFirstSubmissions(workspace)
    landing = Landing(spark, workspace.path("landing"), job.schema)
    backfill(landing, [make_results(5000, month=6)], job.writer)
    initial_files = set(job.read().inputFiles())
    backfill(landing, [make_results(1, month=3)], job.writer)
    assert (
        initial_files < set(job.read().inputFiles())
        and job.stored.table.read().count() == 5002
    )
    assert sorted_rows(job.read().groupBy("month_start").count()) == [
        (date(2020, 3, 1), 1),
        (date(2020, 6, 1), 4999),
    ]


def test_classified_rows_are_written_exactly_once_after_mid_batch_crash(
    spark, replicas, workspace, awkward_dir
):
    model_schema = (
        "offsets array<double>, spreads array<double>, centres array<array<double>>"
    )
    model = create_local_df(spark, [STREAM_MODEL], model_schema)
    job = RowClassificationJob(
        workspace, model, build_label_mapping(model, DEFAULT_LABELS)
    )
    landing = Landing(spark, workspace.path("landing"), job.schema)
    landing.deliver(replicas["engagement_history"].repartition(8))
    failing_predicate = f"if(row_id = {replicas['engagement_history'].first().row_id}, raise_error('stopped'), true)"
    with pytest.raises(Exception, match="stopped"):
        run_available_now(spark, job.writer(landing.stream().filter(failing_predicate)))
    run_available_now(spark, job.writer(landing.stream()))
    assert_same_rows_on_expected_columns(
        job.read(), run_sql(awkward_dir, streaming_sql.STREAM_CLASSIFY_ROWS)
    )
