"""Recurring cube jobs for training, labelling and classification, driven by the configuration tables."""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import CATEGORY, GRAIN, LEVEL, LEVELS, METRICS
from studytide.functions.literals import collection_literal
from studytide.functions.periods import Calendar
from studytide.operators import models as cluster_models
from studytide.plans.activity.hierarchy import Scope, nullify_names
from studytide.plans.activity.metrics import MetricRequest
from studytide.plans.cube.classification import (
    MAPPING_SCHEMA,
    MODEL_KEY,
    LabelledModels,
    classify,
    cube_rows,
    count_label_changes,
    rank_centres,
    states_to_write,
    build_training_points,
)
from studytide.plans.cube.config import Configuration, ConfigurationError, Job, Settings
from studytide.plans.cube.inputs import SOURCES
from studytide.plans.cube.store import Cube, unsorted_writes
from studytide.session import map_concurrently
from studytide.sources.files import materialize, materialize_partitioned
from studytide.sources.frames import create_local_df, collect_to_local_df
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Workspace

log = logging.getLogger(__name__)

# Column names for the six metric totals returned by ``label_usage``.
JOB_TOTALS = (
    "job_posts",
    "job_post_replies",
    "job_help_requests",
    "job_help_replies",
    "job_assigned",
    "job_submitted",
)


class _SourceSeries(NamedTuple):
    """Series from one source, covering all levels and grains of the jobs that use it."""

    jobs: Sequence[Job]
    series: DataFrame
    calendar: Calendar
    counts: Mapping[str, int]  # Series count per level, if known


def _get_job_levels(jobs: Sequence[Job]) -> list[str]:
    return [level for level in LEVELS if any(job.level == level for job in jobs)]


class CubeJobs:
    """A single run of the cube jobs in a workspace. Settings are loaded once, so edits apply to the next run.

    The label mapping records the model table version it was generated from, and classification is
    pinned to that version. New models therefore take effect only once their labels are published.
    """

    def __init__(
        self, workspace: Workspace, replicas: Replicas, settings: Settings | None = None
    ):
        self.spark = workspace.spark
        self.workspace = workspace
        self.replicas = replicas
        self.settings = settings = settings or Configuration(workspace).load()
        self.models = workspace.table("models")
        self.mapping = workspace.table(settings.mapping_table, MAPPING_SCHEMA)
        self.cube = Cube.at(workspace, settings.cube_table)
        self._model_ids = {job.model_id for job in settings.jobs}
        self._kept: list[_SourceSeries] | None = None

    def train_models(self, for_cube: bool = False) -> DataFrame:
        """Fit and store one model per active job, with one centre per label, and return the weighted training points.

        With ``for_cube``, the series are cached so this run's next ``classify_cube`` call does not recompute them.
        """
        inputs = self._inputs(self.settings.jobs, for_cube)
        self._kept = inputs if for_cube else None
        return self._train(self.settings.jobs, inputs)

    def store_models(
        self, models: DataFrame, jobs: Sequence[Job] | None = None
    ) -> None:
        """Upsert ``models`` by model id, matching them to ``jobs`` (default: the active jobs) on level and grain."""
        jobs = self.settings.jobs if jobs is None else jobs
        models_with_ids = self._keys(jobs).join(models, list(MODEL_KEY))
        if self.models.exists():
            models_with_ids = models_with_ids.unionByName(
                self.models.read().join(self._keys(jobs), "modelo_id", "left_anti")
            )
        trained_ids = {
            *self.models.version().properties.get("model_ids", ()),
            *(job.model_id for job in jobs),
        }
        self.models.replace(
            models_with_ids.coalesce(1), properties={"model_ids": sorted(trained_ids)}
        )
        log.info("stored the models of %d jobs in %s", len(jobs), self.models.path)

    def active_models(self, version: int | None = None) -> DataFrame:
        """Return the stored models for the active jobs."""
        stored_models = self.models.read(version).drop(*MODEL_KEY)
        return collect_to_local_df(
            self._keys(self.settings.jobs).join(stored_models, "modelo_id"), "models"
        )

    def generate_labels(self) -> DataFrame:
        """Rank the stored models' centres, overwrite the label mapping, and return the labelled centres."""
        models_version = self.models.version()
        centres = rank_centres(
            self.active_models(models_version.number), self.settings.labels
        )
        centres = collect_to_local_df(
            centres.filter(F.col(CATEGORY).isNotNull()), "centres"
        )
        labelled_ids = sorted(
            self._model_ids.intersection(models_version.properties["model_ids"])
        )
        lineage = {"models_version": models_version.number, "model_ids": labelled_ids}
        self.mapping.replace(
            centres.select(MAPPING_SCHEMA.names).coalesce(1), properties=lineage
        )
        return centres

    def labelling(self) -> LabelledModels:
        """Return the current label mapping and the models it was generated from."""
        mapping_version = self.mapping.version()
        if not mapping_version.number:
            raise FileNotFoundError(
                f"no labels have been published at {self.mapping.path}; retrain first"
            )
        models = self.active_models(mapping_version.properties["models_version"])
        return LabelledModels(
            models,
            collect_to_local_df(self.mapping.read(mapping_version.number), "labels"),
        )

    def retrain(self, for_cube: bool = False) -> DataFrame:
        """Train the models, regenerate the label mapping, and return the labelled centres."""
        self.train_models(for_cube)
        return self.generate_labels()

    def preview_retraining(self, start: date, end: date) -> DataFrame:
        """Count the label changes that retraining on this date range would cause, leaving the current models unchanged.

        The candidate models and their labels are stored separately, under ``candidates``.
        """
        current_models = self.labelling()
        candidate_workspace = Workspace(self.spark, self.workspace.path("candidates"))
        candidate_jobs = CubeJobs(
            candidate_workspace,
            self.replicas,
            replace(self.settings, start=start, end=end),
        )
        points = candidate_jobs.train_models()
        candidate_jobs.generate_labels()
        return count_label_changes(points, current_models, candidate_jobs.labelling())

    def classify_cube(self, run_date: date, max_levels: int | None = None) -> bool:
        """Overwrite the cube with newly classified rows, first training only the jobs that have no stored model.

        Each level is staged in its own draft table, and all drafts are published together. If a run is
        interrupted or limited by ``max_levels``, the next run with the same date, settings and labels
        resumes it, skipping completed levels. Returns whether the new cube was published.
        """
        jobs, inputs, self._kept = self.settings.jobs, self._kept, None
        trained_ids = self.models.version().properties.get("model_ids", ())
        untrained_jobs = [job for job in jobs if job.model_id not in trained_ids]
        if untrained_jobs or not self.models.exists():
            inputs = self._inputs(jobs, for_cube=True)
            self._train(untrained_jobs, inputs)
        if not self.mapping.exists() or not self._model_ids.issubset(
            self.mapping.version().properties["model_ids"]
        ):
            self.generate_labels()
        labelled_models = self.labelling()

        refresh_key = repr(
            (
                self.cube.table.version().number,
                self.mapping.version().number,
                run_date,
                self.settings,
            )
        )
        refresh_id = hashlib.sha256(refresh_key.encode()).hexdigest()[:16]
        drafts = {
            level: self.cube.draft(f"{refresh_id}-{level}")
            for level in _get_job_levels(jobs)
        }
        pending_levels = [
            level for level, draft in drafts.items() if not draft.table.exists()
        ]
        levels_to_run = pending_levels[:max_levels]

        def classify_level(level: str) -> None:
            cube_dfs = []
            for source_jobs, series, calendar, counts in inputs:
                if grains := [job.grain for job in source_jobs if job.level == level]:
                    states = states_to_write(
                        series.filter(F.col(LEVEL) == level),
                        calendar,
                        counts.get(level),
                    )
                    classified_df = classify(
                        states.filter(F.col(GRAIN).isin(grains)), *labelled_models
                    )
                    cube_dfs.append(cube_rows(classified_df, calendar, run_date))
            drafts[level].replace(cube_dfs)
            log.info("level %s is finished", level)

        with unsorted_writes(self.spark):
            inputs = inputs or self._inputs(
                [job for job in jobs if job.level in levels_to_run],
                for_cube=True,
                by_level=True,
            )
            map_concurrently(self.spark, classify_level, levels_to_run)
        if levels_to_run == pending_levels:
            self.cube.publish(*drafts.values())
            log.info("published the cube of %s in %s", run_date, self.cube.table.path)
        return levels_to_run == pending_levels

    def label_usage(self) -> DataFrame:
        """Count cube rows per active job and label, alongside each job's total row count and ``JOB_TOTALS``."""
        labels = [
            {"ranking": ranking, "label": label}
            for ranking, label in self.settings.labels.items()
        ]
        totals = {
            "job_rows": F.count("*"),
            **dict(zip(JOB_TOTALS, map(F.sum, METRICS))),
        }
        by_category = self.cube.read().groupBy(*MODEL_KEY, CATEGORY)
        return (
            self._keys(self.settings.jobs)
            .select(
                *MODEL_KEY,
                F.inline(
                    collection_literal(
                        labels, "array<struct<ranking:int,label:string>>"
                    )
                ),
            )
            .join(
                by_category.agg(*(total.alias(name) for name, total in totals.items())),
                list(MODEL_KEY),
                "left",
            )
            .groupBy(*MODEL_KEY, "ranking", "label")
            .agg(
                *(F.expr(f"coalesce(sum({name}), 0) as {name}") for name in totals),
                F.expr(f"sum(if({CATEGORY} = label, job_rows, 0)) as label_rows"),
            )
        )

    def _keys(self, jobs: Sequence[Job]) -> DataFrame:
        records = (
            {LEVEL: job.level, GRAIN: job.grain, "modelo_id": job.model_id}
            for job in jobs
        )
        return create_local_df(
            self.spark, records, f"{LEVEL} string, {GRAIN} string, modelo_id string"
        )

    def _inputs(
        self, jobs: Sequence[Job], for_cube: bool, by_level: bool = False
    ) -> list[_SourceSeries]:
        """Build the input series for each source used by ``jobs``.

        Series for the cube include names and are materialized; training-only series skip both.
        Classification-only series are partitioned ``by_level``, so each level scans only its own partition.
        """
        settings, replicas = self.settings, (
            self.replicas if for_cube else nullify_names(self.replicas)
        )
        sources = sorted({job.source for job in jobs})
        if len(sources) > 1:
            replicas = replicas.sharing()

        def build_source_series(source: str) -> _SourceSeries:
            source_jobs = [job for job in jobs if job.source == source]
            dimensions = {
                "level": _get_job_levels(source_jobs),
                "grain": sorted({job.grain for job in source_jobs}),
            }
            request = MetricRequest(
                settings.start, settings.end, scope=Scope(settings.tenant), **dimensions
            )
            series = SOURCES[source].series(replicas, request)
            if by_level:
                partitioned_series, counts = materialize_partitioned(
                    series, "series", LEVEL, request.levels
                )
                return _SourceSeries(
                    source_jobs, partitioned_series, request.calendar, counts
                )
            return _SourceSeries(
                source_jobs,
                materialize(series, "series") if for_cube else series,
                request.calendar,
                {},
            )

        return map_concurrently(self.spark, build_source_series, sources)

    def _train(self, jobs: Sequence[Job], inputs: Sequence[_SourceSeries]) -> DataFrame:
        if not jobs or not self.settings.labels:
            raise ConfigurationError("training needs an active job and a label")
        required_inputs = [source for source in inputs if set(source.jobs) & set(jobs)]

        def build_source_points(source: _SourceSeries) -> DataFrame:
            job_keys = self._keys([job for job in source.jobs if job in jobs])
            return build_training_points(source.series, source.calendar).join(
                job_keys, list(MODEL_KEY), "left_semi"
            )

        points = reduce(
            DataFrame.union,
            map_concurrently(self.spark, build_source_points, required_inputs),
        )
        self.store_models(
            cluster_models.train(points, MODEL_KEY, METRICS, len(self.settings.labels)),
            jobs,
        )
        return points
