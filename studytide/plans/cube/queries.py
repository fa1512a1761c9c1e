"""Entry points that run the cube jobs and reports with standard settings on a directory of source tables.

Each job starts in an empty workspace in the cluster's shared directory and reports on the output it writes there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import CATEGORY, CONTEXT_IDS, LEVEL, METRICS, TENANT
from studytide.operators.models import centre_coordinates
from studytide.plans.activity.metrics import DEFAULT_END, DEFAULT_START, MetricRequest
from studytide.plans.activity.reports import get_mode_per_tenant
from studytide.plans.cube import adhoc, store, trends
from studytide.plans.cube.classification import (
    MODEL_KEY,
    SCORE_WEIGHTS,
    materialize_learner_series,
    build_training_points,
)
from studytide.plans.cube.config import DEFAULT_LABELS, END, Configuration, Job
from studytide.plans.cube.jobs import JOB_TOTALS, CubeJobs
from studytide.sources.files import materialize
from studytide.sources.frames import collect_to_local_df
from studytide.sources.replicas import Replicas, read_history, read_source
from studytide.sources.tables import Workspace

RUN_DATE = date(2022, 4, 1)
BASELINE_UNTIL = date(2018, 1, 1)

MIXED_JOBS = (
    Job.of("ENV", "WEEK", "feed"),
    Job.of("CRS", "MONTH", "posts"),
    Job.of("SPA", "MONTH", "counted_once"),
)

# Manually chosen centres for the four default labels, as z-scores of the six log-transformed metrics.
TEMPLATE_CENTRES = (
    (2, 2, 2, 2, 0.5, 3),
    (0, 0, 0, 0, 0.5, 3),
    (2, 2, 2, 2, 0, 0),
    (0, 0, 0, 0, 0, 0),
)


def _create_cube_jobs(spark: SparkSession, data_dir: str) -> CubeJobs:
    workspace = Workspace.scratch(spark, "cube")
    Configuration(workspace).create()
    return CubeJobs(workspace, Replicas.from_folder(spark, data_dir))


def train_engagement_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ten configured models and return their stored centres and feature statistics."""
    jobs = _create_cube_jobs(spark, data_dir)
    jobs.train_models()
    return centre_coordinates(jobs.active_models(), MODEL_KEY).drop(
        "imputed_rows", "original_value"
    )


def retrain_and_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the configured models, regenerate the label mapping and return the labelled centres."""
    centres = _create_cube_jobs(spark, data_dir).retrain()
    cluster_columns = ["training_rows", "centroid_id", "cluster_rows"]
    return centres.select(
        *MODEL_KEY,
        "ranking",
        CATEGORY,
        *cluster_columns,
        *SCORE_WEIGHTS,
        "engagement_score",
    )


def classify_engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and aggregate the new cube by tenant, level, grain and period."""
    jobs = _create_cube_jobs(spark, data_dir)
    jobs.classify_cube(RUN_DATE)
    labels = jobs.settings.labels
    metric_sums = (F.sum(name).alias(name) for name in METRICS)
    rank_counts = (
        F.count_if(F.col(CATEGORY) == labels[rank]).alias(f"rank{rank}_rows")
        for rank in labels
    )
    by_period = jobs.cube.read().groupBy(TENANT, *MODEL_KEY, "data_inicio", "data_fim")
    return by_period.agg(F.count("*").alias("cube_rows"), *metric_sums, *rank_counts)


def config_edit_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disable the lecture level, narrow the date range, rename one label and add a fifth; then retrain and reclassify."""
    workspace = Workspace.scratch(spark, "cube")
    configuration = Configuration(workspace).create()
    configuration.switch_level("LEC", active=False)
    configuration.set_range(date(2021, 1, 1), date(2021, 6, 30))
    configuration.rename_label(3, "ponto de atenção")
    configuration.add_label(5, "observação")

    jobs = CubeJobs(workspace, Replicas.from_folder(spark, data_dir))
    jobs.retrain(for_cube=True)
    jobs.classify_cube(RUN_DATE)
    output_columns = (
        "ranking",
        "label",
        "job_rows",
        "job_posts",
        "job_submitted",
        "label_rows",
    )
    return jobs.label_usage().select(*MODEL_KEY, *output_columns)


def cube_from_job_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one cube from three jobs with different sources, and summarise each job's rows and labelled centres."""
    workspace = Workspace.scratch(spark, "cube")
    configuration = Configuration(workspace).create(MIXED_JOBS)
    jobs = CubeJobs(workspace, Replicas.from_folder(spark, data_dir))
    jobs.classify_cube(RUN_DATE)
    (models, mapping), join_keys = jobs.labelling(), list(MODEL_KEY)
    centres = configuration.jobs.read().join(models, join_keys).join(mapping, join_keys)
    usage = (
        jobs.label_usage()
        .withColumnRenamed("label", CATEGORY)
        .join(centres, [*join_keys, CATEGORY])
    )
    output_columns = (
        "ranking",
        "tabela_fonte as source_name",
        CATEGORY,
        "job_rows",
        *JOB_TOTALS,
    )
    return usage.selectExpr(
        *join_keys, *output_columns, "centres[centroid_id - 1] as centre", "label_rows"
    )


def retraining_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would change label if the first-year models were retrained on both years."""
    workspace = Workspace.scratch(spark, "cube")
    Configuration(workspace).create(parameters={END: date(2020, 12, 31)})
    jobs = CubeJobs(workspace, Replicas.from_folder(spark, data_dir))
    jobs.retrain()
    return jobs.preview_retraining(DEFAULT_START, DEFAULT_END)


def classify_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the monthly learner rows of all spaces against the template centres, and return the cube."""
    request = MetricRequest(level="SPA", grain="MONTH")
    workspace = Workspace.scratch(spark, "cube")
    series = materialize_learner_series(Replicas.from_folder(spark, data_dir), request)
    models = adhoc.build_models_from_centres(
        build_training_points(series, request.calendar), request, TEMPLATE_CENTRES
    )
    models = collect_to_local_df(workspace.save("models", models), "models")
    cube = adhoc.get_default_cube(workspace)
    adhoc.replace_cube(
        cube,
        series,
        request,
        models,
        adhoc.build_label_mapping(models, DEFAULT_LABELS),
        RUN_DATE,
    )
    return cube.read()


def undamped_scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly space rows that change label when raw counts are scored against log-scale centres."""
    request = MetricRequest(level="SPA", grain="MONTH")
    points = build_training_points(
        materialize_learner_series(Replicas.from_folder(spark, data_dir), request),
        request.calendar,
    )
    models = adhoc.build_models_from_centres(points, request, TEMPLATE_CENTRES)
    return adhoc.compare_labels_without_log_transform(
        points, models, adhoc.build_label_mapping(models, DEFAULT_LABELS)
    )


def quarterly_train_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, label and classify all five levels by quarter in a single run."""
    replicas = Replicas.from_folder(spark, data_dir)
    workspace = Workspace.scratch(spark, "cube")
    classified_df = adhoc.train_and_classify(
        replicas, MetricRequest(grain="QUARTER"), workspace, RUN_DATE
    )
    key_columns = [TENANT, "user_id", *CONTEXT_IDS, LEVEL, "data_inicio"]
    return classified_df.select(
        *key_columns, *METRICS, "copies", "centroid_id", "engagement_score", CATEGORY
    )


def mean_imputed_space_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quarterly space-level model on five features and return its centres."""
    replicas = Replicas.from_folder(spark, data_dir)
    workspace = Workspace.scratch(spark, "cube")
    models = adhoc.train_rate_model(
        replicas, MetricRequest(level="SPA", grain="QUARTER"), workspace
    )
    return centre_coordinates(models, ())


def cube_lookup_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and weekly rows for each tenant's most frequent course."""
    cube = store.history_to_cube(read_history(spark, data_dir))
    requests = get_mode_per_tenant(
        cube.filter(F.col(LEVEL) == "CRS"), "course_id"
    ).toDF("tenant", "course")
    requests = requests.withColumn("grain", F.explode(F.lit(["MONTH", "WEEK"])))
    request = store.Lookup(
        F.col("tenant"), "CRS", F.col("grain"), course_id=F.col("course")
    )
    return store.lookup_many(cube, requests, request)


def cube_lookup_space_half_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly subject rows for each tenant's most frequent space in the second half of 2018."""
    cube = store.history_to_cube(read_history(spark, data_dir))
    date_range = {"start": date(2018, 7, 1), "end": date(2018, 12, 31)}
    all_tenants_df = store.lookup(
        cube, store.Lookup(F.col(TENANT), "SUB", "MONTH", **date_range)
    )
    requests = get_mode_per_tenant(all_tenants_df, "space_id").toDF("tenant", "space")
    request = store.Lookup(
        F.col("tenant"), "SUB", "MONTH", space_id=F.col("space"), **date_range
    )
    return store.lookup_many(cube, requests, request)


def sql_current_cube_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL lookup of each tenant's monthly space rows after an initial load, a full refresh and an append."""
    history = store.history_to_cube(read_history(spark, data_dir))
    is_baseline = F.col("data_inicio") < BASELINE_UNTIL
    is_latest_run = (
        F.col(store.RUN_DATE) == history.select(F.max(store.RUN_DATE)).first()[0]
    )
    tenants = materialize(
        history.select(F.col(TENANT).alias("tenant")).distinct(), "tenants"
    )

    def run_lookup(stage: int) -> DataFrame:
        query = "select :stage as stage, found.* from {tenants}, lateral history_cube(tenant, 'SPA', 'MONTH') as found"
        return materialize(spark.sql(query, {"stage": stage}, tenants=tenants), "found")

    cube = store.Cube.at(Workspace.scratch(spark, "cube"), "history", history.schema)
    cube.replace(store.repartition_for_write(history.filter(is_baseline)))
    cube.register_lookup("history_cube")
    initial_df = run_lookup(1)
    cube.replace(
        store.repartition_for_write(history.filter(~is_baseline & ~is_latest_run))
    )
    refreshed_df = run_lookup(2)
    cube.append(
        store.repartition_for_write(history.filter(~is_baseline & is_latest_run))
    )
    return initial_df.union(refreshed_df).union(run_lookup(3))


def cube_append_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history before the latest classification run, append and validate that run, and summarise the cube."""
    replicas = Replicas.from_folder(spark, data_dir)
    history = store.history_to_cube(read_history(spark, data_dir))
    run_date_col = F.col(store.RUN_DATE)
    run_date = history.select(F.max(run_date_col)).first()[0]
    cube = adhoc.get_default_cube(Workspace.scratch(spark, "cube"))
    if run_date is not None:
        cube.replace(
            store.repartition_for_write(
                store.with_names(replicas, history.filter(run_date_col < run_date))
            )
        )
        cube.append_run(
            store.with_names(replicas, history.filter(run_date_col == run_date)),
            run_date,
        )
    return store.summarize_load(cube.read(), run_date)


def category_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learner category transitions between consecutive periods."""
    return trends.count_category_transitions(read_history(spark, data_dir))


def course_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's category distribution over time."""
    return trends.compute_course_trend(
        read_history(spark, data_dir), read_source(spark, data_dir, "courses")
    )


def feature_drift_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly feature drift relative to the baseline year."""
    return trends.compute_feature_drift(read_history(spark, data_dir), BASELINE_UNTIL)
