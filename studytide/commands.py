"""CLI command handlers. Each takes a workspace and the parsed options, and returns a DataFrame."""

from argparse import Namespace
from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from studytide.columns import CATEGORY, CONTEXT_IDS, FEATURES
from studytide.plans.activity import metrics
from studytide.plans.activity import queries as activity_reports
from studytide.plans.activity.hierarchy import Scope
from studytide.plans.activity.reports import presentation_order
from studytide.plans.cube import queries as cube_reports
from studytide.plans.cube.config import (
    END,
    START,
    TENANT_FILTER,
    Configuration,
    build_jobs,
)
from studytide.plans.cube.jobs import CubeJobs
from studytide.plans.cube.store import Cube, Lookup, summarize_load
from studytide.plans.discussions import queries as discussion_reports
from studytide.plans.incremental import queries as incremental_reports
from studytide.plans.incremental.counters import MonthlyCounters
from studytide.plans.incremental.submissions import FirstSubmissions
from studytide.plans.studies import classifier, segments
from studytide.plans.studies import queries as study_reports
from studytide.plans.warehouse import ingest as ingestion
from studytide.plans.warehouse import loads
from studytide.plans.warehouse import queries as warehouse_reports
from studytide.plans.warehouse.loader import Warehouse
from studytide.sources.frames import create_local_df
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Load, Workspace
from studytide.streaming import queries as streaming_reports
from studytide.streaming.jobs import (
    HelpRequests,
    MonthlyFirstSubmissions,
    WeeklyInteractions,
)
from studytide.streaming.landing import Landing, run_available_now

METRICS = {
    "interactions": metrics.interactions,
    "performance": metrics.performance,
    "engagement": metrics.engagement,
}

STUDIES = {
    "yearly-spaces": study_reports.YEARLY_SPACES,
    "quarterly-spaces": study_reports.QUARTERLY_SPACES,
    "environments": study_reports.ENVIRONMENTS,
    "upper-levels": study_reports.UPPER_LEVELS,
}

STREAMS = {
    "weekly-interactions": WeeklyInteractions,
    "first-submissions": lambda workspace, _: MonthlyFirstSubmissions(workspace),
    "help-requests": lambda workspace, _: HelpRequests(workspace),
}

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        activity_reports,
        discussion_reports,
        cube_reports,
        study_reports,
        warehouse_reports,
        incremental_reports,
        streaming_reports,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _load_replicas(workspace: Workspace, options: Namespace) -> Replicas:
    return Replicas.from_folder(workspace.spark, options.sources)


def _get_node_ids(options: Namespace) -> dict[str, int | None]:
    return {name: getattr(options, name) for name in CONTEXT_IDS}


def _build_metric_request(options: Namespace) -> metrics.MetricRequest:
    return metrics.MetricRequest(
        options.start,
        options.end,
        by_user=not options.all_users,
        scope=Scope(options.tenant, **_get_node_ids(options)),
        level=options.level,
        grain=options.grain,
        count_once=options.count_once,
    )


def configure(workspace: Workspace, options: Namespace) -> DataFrame:
    """Write the job, parameter and label tables that configure training and classification."""
    parameters = {START: options.start, END: options.end, TENANT_FILTER: options.tenant}
    return (
        Configuration(workspace)
        .create(build_jobs(options.level, options.grain), parameters=parameters)
        .jobs.read()
    )


def edit(workspace: Workspace, options: Namespace) -> DataFrame:
    """Update the stored configuration. Run relabel after renaming a label, or retrain after adding one."""
    configuration = Configuration(workspace)
    for level in (*options.switch_on, *options.switch_off):
        configuration.switch_level(level, active=level not in options.switch_off)
    if options.change_grain:
        configuration.change_grain(*options.change_grain)
    if options.change_source:
        configuration.change_source(*options.change_source)
    if options.range:
        configuration.set_range(*options.range)
    for ranking, label in options.rename_label:
        configuration.rename_label(int(ranking), label)
    for ranking, label in options.add_label:
        configuration.add_label(int(ranking), label)
    configuration.load()  # validate now so conflicting edits are reported before the next run
    return configuration.jobs.read()


def retrain(workspace: Workspace, options: Namespace) -> DataFrame:
    """Train a model per active job and label its clusters. Run this when learner behaviour has drifted."""
    return CubeJobs(workspace, _load_replicas(workspace, options)).retrain()


def preview_retraining(workspace: Workspace, options: Namespace) -> DataFrame:
    """Count the rows whose label would change after retraining. Defaults to the configured date range."""
    jobs = CubeJobs(workspace, _load_replicas(workspace, options))
    return jobs.preview_retraining(
        options.start or jobs.settings.start, options.end or jobs.settings.end
    )


def relabel(workspace: Workspace, options: Namespace) -> DataFrame:
    """Regenerate the stored models' cluster labels from the label table, without retraining."""
    return CubeJobs(workspace, _load_replicas(workspace, options)).generate_labels()


def classify(workspace: Workspace, options: Namespace) -> DataFrame:
    """Overwrite the cube with newly classified rows. Run daily; reuse the run date to resume an interrupted run."""
    jobs = CubeJobs(workspace, _load_replicas(workspace, options))
    jobs.classify_cube(options.run_date)
    return summarize_load(jobs.cube.read(), options.run_date).drop("appended")


def lookup(workspace: Workspace, options: Namespace) -> DataFrame:
    """Fetch the cube rows for one tenant, level and grain."""
    date_range = {"start": options.start, "end": options.end}
    request = Lookup(
        options.tenant,
        options.level,
        options.grain,
        **_get_node_ids(options),
        **date_range,
    )
    return Cube.at(workspace, Configuration(workspace).load().cube_table).lookup(
        request
    )


def measure(workspace: Workspace, options: Namespace) -> DataFrame:
    """Compute gap-filled social metrics, academic metrics or both, directly from the source tables."""
    metrics_df = METRICS[options.metrics](
        _load_replicas(workspace, options), _build_metric_request(options)
    )
    return (
        metrics_df.orderBy(presentation_order(metrics_df))
        if options.sorted
        else metrics_df
    )


def segment(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run a segmentation study, save its rows, models and rules, and return its cluster profiles."""
    segments.run_segmentation(
        _load_replicas(workspace, options),
        STUDIES[options.study],
        workspace,
        options.run_date,
    )
    return workspace.table("segment_profiles").read()


def train_classifier(workspace: Workspace, options: Namespace) -> DataFrame:
    """Train, tune and save a classifier on the labelled history, and report its test set metrics."""
    history_df = _load_replicas(workspace, options)["engagement_history"]
    classifier.train_classifier(
        history_df.select("row_id", CATEGORY, *FEATURES), "row_id", workspace
    )
    return workspace.table("test_report").read()


def predict(workspace: Workspace, options: Namespace) -> DataFrame:
    """Predict the category of current engagement rows with the saved classifier."""
    engagement_df = metrics.engagement(
        _load_replicas(workspace, options), _build_metric_request(options)
    )
    return classifier.Classifier.load(workspace).predict(engagement_df)


def merge(workspace: Workspace, options: Namespace) -> DataFrame:
    """Merge a numbered incremental load of feed rows or results into its target table. Loads are idempotent."""
    replicas = _load_replicas(workspace, options)
    if options.table == "monthly-counters":
        counters = MonthlyCounters(workspace)
        counters.apply(replicas["cubo_comentarios"], options.load)
        return counters.totals.read()
    first_submissions = FirstSubmissions(workspace)
    first_submissions.apply(replicas["results"], Load(f"load {options.load}"))
    return first_submissions.read()


def stream(workspace: Workspace, options: Namespace) -> DataFrame:
    """Resume a streaming job, process all files that have landed since its last run, and stop."""
    job = STREAMS[options.name](workspace, _load_replicas(workspace, options))
    run_available_now(
        workspace.spark,
        job.writer(Landing(workspace.spark, options.landing, job.schema).stream()),
    )
    return job.read()


def ingest(workspace: Workspace, options: Namespace) -> DataFrame:
    """Publish validated copies of the source tables and quarantine invalid rows."""
    return ingestion.ingest(options.sources, workspace)


def load_warehouse(workspace: Workspace, options: Namespace) -> DataFrame:
    """Merge the hierarchy, users and posts of all tenants into the shared warehouse."""
    warehouse = Warehouse(workspace)
    replicas = _load_replicas(workspace, options)
    nodes_df = loads.load_hierarchy(warehouse, replicas)
    loads.load_interactions(warehouse, replicas)
    return nodes_df.groupBy("source_table", "outcome").count()


def unused(workspace: Workspace, options: Namespace) -> DataFrame:
    """List the folders that a table's latest versions no longer reference, so a retention policy can expire them."""
    folders = workspace.table(options.table).unused_folders(options.keep_versions)
    return create_local_df(
        workspace.spark, ({"folder": folder} for folder in folders), "folder string"
    )


def report(workspace: Workspace, options: Namespace) -> DataFrame:
    """Run a standard report from scratch. Only the final result is persisted, and only with --save-as."""
    return REPORTS[options.name](workspace.spark, options.sources)
