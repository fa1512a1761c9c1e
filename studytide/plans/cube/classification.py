"""Build training points from learner activity, label cluster centres and produce classified cube rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import (
    CATEGORY,
    CONTEXT_IDS,
    COUNTERS,
    GRAIN,
    LEVEL,
    METRICS,
    TENANT,
    UNDEFINED_CATEGORY,
    WEIGHT,
)
from studytide.functions.periods import Calendar
from studytide.operators import models as cluster_models
from studytide.operators.joins import attach_summary
from studytide.operators.points import collapse
from studytide.operators.series import build_activity_states, explode_state_periods
from studytide.plans.activity.metrics import (
    ASSIGNED,
    SUBMITTED,
    MetricRequest,
    with_completion_rate,
)
from studytide.plans.cube.inputs import from_feed
from studytide.plans.cube.writer import PERIOD_DATE_RENAMES, CubeStates
from studytide.session import estimate_task_count
from studytide.sources.files import materialize
from studytide.sources.frames import create_local_df
from studytide.sources.replicas import Replicas
from studytide.sources.schemas import CUBE_SCHEMA, INT, TEXT, build_schema

MODEL_KEY = (LEVEL, GRAIN)

MAPPING_SCHEMA = build_schema(
    required=(LEVEL, "centroid_id"),
    nivel_agregacao=TEXT,
    tipo_agregacao_data=TEXT,
    centroid_id=INT,
    categoria_engajamento=TEXT,
)

# Weight of each metric in a centre's engagement score.
SCORE_WEIGHTS = {**dict.fromkeys(COUNTERS, 1.0), SUBMITTED: 1.5}

# Bounds on the number of rows each task expands and writes, once all cluster cores are in use.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 20_000_000
# Each task also sorts its series, including the name columns, so cap the series per task even with few periods.
_MAX_TASK_SERIES = 200_000


class LabelledModels(NamedTuple):
    """Clustering models and their centre-to-label mapping."""

    models: DataFrame
    mapping: DataFrame


def materialize_learner_series(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Materialize the learner engagement series, including ``copies``, for reuse in training and classification."""
    return materialize(from_feed(replicas, request), "series")


def build_learner_states(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row of metrics per active period of a series, plus one row for all its inactive periods."""
    return with_completion_rate(
        build_activity_states(series, calendar)
    ).withColumnRenamed("grain", GRAIN)


def build_training_points(
    series: DataFrame, calendar: Calendar, features: Sequence[str] = METRICS
) -> DataFrame:
    """Return weighted distinct feature vectors per level and grain, without exploding inactive periods."""
    return collapse(
        build_learner_states(series, calendar),
        [*MODEL_KEY, *features],
        "copies * periods",
    )


def rank_centres(models: DataFrame, labels: Mapping[int, str]) -> DataFrame:
    """Return each centre in original units with its score, its ``ranking`` within the model, and its label if any."""
    labels_df = create_local_df(
        models.sparkSession,
        ({"ranking": ranking, CATEGORY: label} for ranking, label in labels.items()),
        f"ranking int, {CATEGORY} string",
    )
    score = sum(weight * F.col(name) for name, weight in SCORE_WEIGHTS.items())
    score_window = Window.partitionBy(*MODEL_KEY).orderBy(
        F.round("engagement_score", 9).desc(), "centroid_id"
    )
    return (
        cluster_models.centre_profiles(models, MODEL_KEY, METRICS)
        .withColumn("engagement_score", score)
        .withColumn("ranking", F.row_number().over(score_window))
        .join(labels_df, "ranking", "left")
    )


def states_to_write(
    series: DataFrame, calendar: Calendar, count: int | None = None
) -> DataFrame:
    """Return the output of ``build_learner_states`` in partitions sized by the expected number of cube rows.

    Range partitioning by level, tenant and node lets lookups skip most files using file statistics.
    Pass the number of series as ``count`` to avoid a scan.
    """
    count = series.count() if count is None else count
    num_periods = max(len(calendar.periods), 1)
    max_task_rows = min(_MAX_TASK_ROWS, _MAX_TASK_SERIES * num_periods)
    num_partitions = estimate_task_count(
        series.sparkSession, count * num_periods, _MIN_TASK_ROWS, max_task_rows
    )
    sort_keys = [LEVEL, TENANT, *CONTEXT_IDS, "user_id"]
    return build_learner_states(
        series.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        calendar,
    )


def classify(
    df: DataFrame,
    models: DataFrame,
    mapping: DataFrame,
    groups: Sequence[str] = MODEL_KEY,
) -> DataFrame:
    """Assign each row to its nearest centre and join ``mapping``, keeping unlabelled rows as ``UNDEFINED_CATEGORY``."""
    predictions = cluster_models.predict(df, models, groups, METRICS)
    return attach_summary(predictions, mapping, [*groups, "centroid_id"]).fillna(
        UNDEFINED_CATEGORY, [CATEGORY]
    )


def count_label_changes(
    points: DataFrame, current: LabelledModels, candidate: LabelledModels
) -> DataFrame:
    """Return the weighted row count (``pair_rows``) for each model and pair of current and candidate labels."""
    model_keys, labelled_centres = list(MODEL_KEY), []
    for version, (models, mapping) in (("current", current), ("candidate", candidate)):
        points = classify(points, models, mapping).withColumnRenamed(
            CATEGORY, f"{version}_label"
        )
        points = points.drop("centroid_id", "distance")
        metadata_exprs = (
            f"training_rows as {version}_training_rows",
            f"centres[centroid_id - 1] as {version}_centre",
        )
        labelled_centres.append(
            models.join(mapping, model_keys).selectExpr(
                *model_keys, f"{CATEGORY} as {version}_label", *metadata_exprs
            )
        )
    pair_keys = [*model_keys, "current_label", "candidate_label"]
    pair_counts = points.groupBy(pair_keys).agg(F.sum(WEIGHT).alias("pair_rows"))
    # Each model has one centre per label, so the per-model Cartesian product is small.
    label_pairs = labelled_centres[0].join(labelled_centres[1], model_keys)
    return label_pairs.join(pair_counts, pair_keys, "left").selectExpr(
        *pair_keys,
        "current_label != candidate_label as changed",
        "current_training_rows",
        "candidate_training_rows as scored_rows",
        "coalesce(pair_rows, 0) as pair_rows",
        "current_centre",
        "candidate_centre",
    )


def explode_cube_periods(states: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each state into one row per period and rename the date columns to match the cube schema."""
    return explode_state_periods(states, calendar).withColumnsRenamed(
        PERIOD_DATE_RENAMES
    )


def cube_rows(classified: DataFrame, calendar: Calendar, run_date: date) -> CubeStates:
    """Prepare classified states for the 26-column cube. They are expanded to one row per period and copy on write."""
    derived_columns = {
        "conclusion_percent": F.try_divide(SUBMITTED, ASSIGNED),
        "data_classificacao": F.lit(run_date),
    }
    state_columns = (
        name for name in CUBE_SCHEMA.names if name not in PERIOD_DATE_RENAMES.values()
    )
    return CubeStates(
        classified.withColumns(derived_columns).select(
            *state_columns, "slots", "copies"
        ),
        calendar,
    )
