"""Ad hoc cube runs that take their settings as arguments instead of from the configuration tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import CATEGORY, FEATURES, LEVEL, METRICS, WEIGHT
from studytide.operators import models as cluster_models
from studytide.operators.joins import attach_summary
from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.cube.classification import (
    MODEL_KEY,
    classify,
    cube_rows,
    materialize_learner_series,
    build_learner_states,
    explode_cube_periods,
    rank_centres,
    states_to_write,
    build_training_points,
)
from studytide.plans.cube.config import CUBE_TABLE, DEFAULT_LABELS, DEFAULT_PARAMETERS
from studytide.plans.cube.store import Cube, unsorted_writes
from studytide.session import map_concurrently
from studytide.sources.frames import create_local_df, collect_to_local_df
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Workspace

log = logging.getLogger(__name__)


def get_default_cube(workspace: Workspace) -> Cube:
    return Cube.at(workspace, DEFAULT_PARAMETERS[CUBE_TABLE][0])


def build_label_mapping(models: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Map each model's cluster centres to ``labels`` by their stored position."""
    keys = [name for name in MODEL_KEY if name in models.columns]
    indexed_labels = models.select(
        *keys, F.posexplode(F.lit(list(labels))).alias("place", CATEGORY)
    )
    return indexed_labels.selectExpr(*keys, "place + 1 as centroid_id", CATEGORY)


def build_models_from_centres(
    points: DataFrame, request: MetricRequest, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Build models from predefined centres, given in standard deviations from the mean of the weighted points."""
    statistics = cluster_models.feature_statistics(points, MODEL_KEY, METRICS)
    centres_by_model = {
        (level, grain): centres
        for level in request.levels
        for grain in request.calendar.grains
    }
    return cluster_models.build_models(statistics, MODEL_KEY, METRICS, centres_by_model)


def replace_cube(
    cube: Cube,
    series: DataFrame,
    request: MetricRequest,
    models: DataFrame,
    mapping: DataFrame,
    run_date: date,
) -> None:
    """Classify the learner series with the given models and labels, and overwrite the cube with the result."""
    classified = classify(states_to_write(series, request.calendar), models, mapping)
    with unsorted_writes(series.sparkSession):
        cube.replace([cube_rows(classified, request.calendar, run_date)])


def compare_labels_without_log_transform(
    points: DataFrame, models: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compare the labels assigned to weighted points with and without the log transform.

    Returns the weighted ``row_count`` for each pair of baseline label and ``undamped_label`` (no log transform),
    and the pair's ``share`` of the rows with that baseline label.
    """
    no_log_predictions = cluster_models.predict(
        points, models, MODEL_KEY, METRICS, damp=False
    )
    no_log_mapping = mapping.withColumnRenamed(CATEGORY, "undamped_label")
    no_log_predictions = attach_summary(
        no_log_predictions, no_log_mapping, [*MODEL_KEY, "centroid_id"]
    ).drop("centroid_id", "distance")
    return (
        classify(no_log_predictions, models, mapping)
        .groupBy(*MODEL_KEY, CATEGORY, "undamped_label")
        .agg(F.sum(WEIGHT).alias("row_count"))
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy(*MODEL_KEY, CATEGORY)),
        )
    )


def train_rate_model(
    replicas: Replicas, request: MetricRequest, workspace: Workspace, k: int = 4
) -> DataFrame:
    """Train and save models on the five features, imputing missing completion rates with the mean."""
    points = build_training_points(
        materialize_learner_series(replicas, request), request.calendar, FEATURES
    )
    return workspace.save(
        "rate_models", cluster_models.train(points, MODEL_KEY, FEATURES, k).coalesce(1)
    )


class _LevelResult(NamedTuple):
    models: DataFrame
    centres: DataFrame
    rows: DataFrame
    draft: Cube


def train_and_classify(
    replicas: Replicas,
    request: MetricRequest,
    workspace: Workspace,
    run_date: date,
    labels: Sequence[str] = DEFAULT_LABELS,
    k: int = 4,
) -> DataFrame:
    """Train a model per level, label its centres, overwrite the cube and return each classified row once.

    Failed levels are logged, recorded in the ``level_report`` table and skipped; the remaining levels still run.
    """
    spark = workspace.spark
    calendar = request.calendar
    cube = get_default_cube(workspace)
    failures: dict[str, Exception] = {}

    def prepare_training_data(levels: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        series = materialize_learner_series(replicas, replace(request, level=levels))
        return series, build_training_points(series, calendar)

    try:
        shared_training_data = prepare_training_data(request.levels)
    except Exception:
        log.exception("the shared pass failed; measuring each level on its own")
        shared_training_data = None

    def run_level(level: str) -> _LevelResult | None:
        try:
            series, points = shared_training_data or prepare_training_data([level])
            models = cluster_models.train(
                points.filter(F.col(LEVEL) == level), MODEL_KEY, METRICS, k
            )
            centres = collect_to_local_df(
                rank_centres(models, dict(enumerate(labels, 1))), "centres"
            )
            mapping = centres.select(
                *MODEL_KEY, "centroid_id", "engagement_score", CATEGORY
            )
            level_series = series.filter(F.col(LEVEL) == level)
            staging_cube = cube.draft(f"single-run-{level}")
            staging_cube.replace(
                [
                    cube_rows(
                        classify(
                            states_to_write(level_series, calendar), models, mapping
                        ),
                        calendar,
                        run_date,
                    )
                ]
            )
            # Only the output files need sorting, so build the returned rows directly from the materialized series.
            classified = classify(
                build_learner_states(level_series, calendar), models, mapping
            )
        except Exception as error:
            log.exception("skipping level %s", level)
            failures[level] = error
            return None
        return _LevelResult(
            models, centres, explode_cube_periods(classified, calendar), staging_cube
        )

    with unsorted_writes(spark):
        successful_results = [
            result
            for result in map_concurrently(spark, run_level, request.levels)
            if result
        ]
    if not successful_results:
        raise ExceptionGroup(
            "every level failed; the cube is unchanged", list(failures.values())
        )

    report_rows = (
        {LEVEL: level, "error": repr(failures[level]) if level in failures else None}
        for level in request.levels
    )
    outputs = {
        "level_report": create_local_df(
            spark, report_rows, f"{LEVEL} string, error string"
        ),
        "level_models": reduce(
            DataFrame.unionByName, (result.models for result in successful_results)
        ),
        "centres": reduce(
            DataFrame.unionByName, (result.centres for result in successful_results)
        ),
    }
    map_concurrently(
        spark, lambda name: workspace.save(name, outputs[name].coalesce(1)), outputs
    )
    cube.publish(*(result.draft for result in successful_results))
    return reduce(DataFrame.unionByName, (result.rows for result in successful_results))
