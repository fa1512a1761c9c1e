"""Gap-filled social and academic metrics per hierarchy node and period.

``interactions``, ``performance`` and ``engagement`` take the same ``MetricRequest``. All requested levels and
grains are computed in one pass over the sources, and only periods with activity are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import (
    CONTEXT,
    CONTEXT_IDS,
    COUNTERS,
    FEED_TENANT,
    GRAIN,
    LEVEL,
    LEVELS,
    METRICS,
    NODE_TABLES,
    RATE,
    TENANT,
)
from studytide.functions.periods import Calendar
from studytide.operators.joins import (
    JoinGrid,
    is_fan_out_balanced,
    exceeds_size_threshold,
    build_shared_grid,
    spread_join,
    wide_stage_tasks,
)
from studytide.operators.series import Partitioner, explode_activity, with_activity
from studytide.plans.activity.hierarchy import (
    LEVELS_BELOW_SPACE,
    NODE_KEY,
    SPACE_KEY,
    Scope,
    ScopeTable,
    truncate_paths_to_levels,
    join_members_to_paths,
    leaf_key,
    build_leaf_paths,
    get_learner_enrolments,
    count_learner_roles,
    build_user_nodes,
)
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas

# Default date range for reports.
DEFAULT_START = date(2020, 1, 1)
DEFAULT_END = date(2021, 12, 31)

ALL_USERS = "ALL USERS"
ASSIGNED = "assigned_exercises"
SUBMITTED = "submitted_exercises"
SUBMISSION_KEY = ("user_id", "exercise_id", TENANT)


@dataclass(frozen=True)
class MetricRequest:
    """Parameters of a metric query. ``level`` and ``grain`` accept a single code or a sequence.

    A comment counts once per learner role row of its author in the environment and, in per-user metrics, also
    once per enrolment row. ``count_once`` disables both multipliers.
    """

    start: date = DEFAULT_START
    end: date = DEFAULT_END
    by_user: bool = True
    scope: Scope | ScopeTable = Scope()
    level: str | Sequence[str] = LEVELS
    grain: str | Sequence[str] | None = "MONTH"
    count_once: bool = False

    @cached_property
    def levels(self) -> tuple[str, ...]:
        return (self.level,) if isinstance(self.level, str) else tuple(self.level)

    @cached_property
    def calendar(self) -> Calendar:
        is_single_grain = self.grain is None or isinstance(self.grain, str)
        return Calendar(
            self.start, self.end, [self.grain] if is_single_grain else self.grain
        )

    @property
    def fans_out(self) -> bool:
        """Whether an enrolment has a series for every subject or lecture of its space."""
        return self.by_user and any(
            level in LEVELS_BELOW_SPACE for level in self.levels
        )

    @property
    def series_key(self) -> list[str]:
        """The key columns that identify a series, most selective first."""
        return [*(["user_id"] if self.by_user else []), *NODE_KEY, TENANT]

    @property
    def fact_key(self) -> list[str]:
        """The ``series_key``, plus the space id needed for grid partitioning if the request fans out."""
        return ["user_id", *NODE_KEY, *SPACE_KEY] if self.fans_out else self.series_key


def interactions(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Learners' posts, replies, help requests and help replies, with a row for every node and period."""
    replicas, paths = filter_to_scope(replicas, request)
    feed = replicas["cubo_comentarios"]
    partitioner = _choose_user_partitioner(replicas, request, paths, feed)
    grid = _choose_space_grid(replicas, request, paths, feed)
    dimensions = _build_series_dimensions(replicas, request, paths, partitioner, grid)
    facts = build_social_facts(replicas, request, paths, partitioner)
    series = with_activity(
        dimensions, facts, request.fact_key, COUNTERS, place=partitioner, grid=grid
    )
    return _select_report_columns(
        explode_activity(series, request.calendar), request, COUNTERS
    )


def performance(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Compute assigned and submitted exercise counts and the completion rate per period for nodes with assignments."""
    replicas, paths = filter_to_scope(replicas, request)
    paths = paths.filter("is_exercise")
    facts = build_academic_facts(replicas, request, paths)
    series = with_activity(
        _build_series_dimensions(replicas, request, paths),
        facts,
        request.series_key,
        [SUBMITTED],
        [ASSIGNED],
    )
    period_metrics = explode_series(
        series.filter(F.col(ASSIGNED).isNotNull()), request.calendar
    )
    return _select_report_columns(period_metrics, request, (ASSIGNED, SUBMITTED, RATE))


def engagement(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Combine the social and academic metrics. The completion rate is null for nodes without assignments."""
    series = engagement_series(replicas, request, by_space=True)
    return _select_report_columns(
        explode_series(series, request.calendar), request, (*METRICS, RATE)
    )


def engagement_series(
    replicas: Replicas, request: MetricRequest, by_space: bool = False
) -> DataFrame:
    """Return sparse ``engagement``: one row per user (or all users) and node, with an ``activity`` map keyed by slot.

    ``by_space`` returns the same rows with less shuffling, but in a different order, which changes the initial
    centroids of a clustering fit.
    """
    replicas, paths = filter_to_scope(replicas, request)
    sources = replicas["cubo_comentarios"], replicas["results"]
    partitioner = _choose_user_partitioner(replicas, request, paths, *sources)
    grid = _choose_space_grid(replicas, request, paths, *sources) if by_space else None
    social_facts = build_social_facts(replicas, request, paths, partitioner)
    academic_facts = build_academic_facts(replicas, request, paths, partitioner)
    dimensions = _build_series_dimensions(replicas, request, paths, partitioner, grid)
    facts = social_facts.unionByName(academic_facts, allowMissingColumns=True)
    join_keys = request.fact_key if grid else request.series_key
    return with_activity(
        dimensions,
        facts,
        join_keys,
        (*COUNTERS, SUBMITTED),
        [ASSIGNED],
        partitioner,
        grid,
    ).drop(*NODE_KEY)


def _choose_user_partitioner(
    replicas: Replicas, request: MetricRequest, paths: DataFrame, *facts: DataFrame
) -> Partitioner | None:
    """Return a partitioner by user, so that facts are shuffled only once, before the per-level explode.

    Return None if the explode adds little data, or if a user is enrolled in too many spaces for one task.
    """
    user_key = ["user_id", TENANT]
    enrolments = replicas["user_space_associations"]
    sources = (*facts, enrolments, paths)
    num_levels = len(request.levels)
    has_large_fan_out = (
        request.by_user
        and num_levels > 1
        and exceeds_size_threshold(*sources, growth=num_levels)
    )
    if not has_large_fan_out or not is_fan_out_balanced(
        enrolments.dropna(subset=user_key), user_key
    ):
        return None
    num_partitions = wide_stage_tasks(*sources, growth=num_levels)
    return lambda df: df.repartition(num_partitions, *user_key)


def _choose_space_grid(
    replicas: Replicas, request: MetricRequest, paths: DataFrame, *facts: DataFrame
) -> JoinGrid | None:
    """Return a join grid over each space's members and nodes, so that series and their names are not reshuffled.

    Return None if the request does not fan out.
    """
    if not request.fans_out:
        return None
    enrolments = replicas["user_space_associations"]
    num_partitions = wide_stage_tasks(
        *facts, growth=len(request.levels), paired=(enrolments, paths)
    )
    return build_shared_grid(
        enrolments, paths, SPACE_KEY, ["user_id"], ["node_id"], num_partitions
    )


def get_requested_paths(replicas: Replicas, request: MetricRequest) -> DataFrame:
    """Return the leaf paths in the request's scope, materialized because every step reads them.

    Per-user requests include only paths that contain a space.
    """

    def materialize_paths() -> DataFrame:
        paths = build_leaf_paths(replicas, reaching="SPA" if request.by_user else "ENV")
        return materialize(request.scope.restrict(paths), "paths")

    return replicas.once(
        "paths",
        materialize_paths,
        request.scope,
        request.by_user,
        *(replicas[name] for name in NODE_TABLES),
    )


def filter_to_scope(
    replicas: Replicas, request: MetricRequest
) -> tuple[Replicas, DataFrame]:
    """Return the sources, with enrolments and results filtered to the requested paths, along with those paths."""
    paths = get_requested_paths(replicas, request)
    if not request.scope.names_nodes():
        return replicas, paths
    filtered_tables = {
        table: spread_join(
            request.scope.restrict(replicas[table]),
            paths.select(join_keys).distinct(),
            join_keys,
            "semi",
        )
        for table, join_keys in (
            ("user_space_associations", [TENANT, "space_id"]),
            ("results", [TENANT, "exercise_id"]),
        )
    }
    return (
        replicas.replace(
            **{table: materialize(df, table) for table, df in filtered_tables.items()}
        ),
        paths,
    )


def explode_series(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each series to one row per period and add the completion rate."""
    return with_completion_rate(explode_activity(series, calendar))


def with_completion_rate(df: DataFrame) -> DataFrame:
    """Add the completion rate. A null assigned count (no assignments) gives a null rate and is then filled with 0."""
    rate = F.expr(f"if({ASSIGNED} = 0, 0d, {SUBMITTED} / {ASSIGNED})")
    return df.withColumns({RATE: rate, ASSIGNED: F.coalesce(ASSIGNED, F.lit(0))})


def assign_feed_to_periods(replicas: Replicas, calendar: Calendar) -> DataFrame:
    """Filter the comment feed to the calendar's range and explode it to one row per matching period ``slot``."""
    feed = replicas["cubo_comentarios"].withColumnRenamed(FEED_TENANT, TENANT)
    slot = F.explode(calendar.slots("interaction_date"))
    return feed.filter(calendar.has_day("interaction_date")).withColumn("slot", slot)


def counter_sums(weight_expr: str = "1") -> list[Column]:
    """Return sum expressions for the four counters, weighted by ``weight_expr`` and treating nulls as zero."""
    return [
        F.expr(f"coalesce(sum({name} * {weight_expr}), 0) as {name}")
        for name in COUNTERS
    ]


def build_social_facts(
    replicas: Replicas,
    request: MetricRequest,
    paths: DataFrame,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Build counter facts keyed by series and slot from learners' feed rows that match one of the leaf ``paths``."""
    feed = request.scope.restrict(assign_feed_to_periods(replicas, request.calendar))
    aggregate_comments = (
        _aggregate_per_user_comments
        if request.by_user
        else _aggregate_all_user_comments
    )
    comments = aggregate_comments(replicas, request, feed, paths)
    facts = truncate_paths_to_levels(
        partitioner(comments) if partitioner else comments, request.levels
    )
    return facts.select(*request.fact_key, "slot", *COUNTERS)


def _aggregate_per_user_comments(
    replicas: Replicas, request: MetricRequest, feed: DataFrame, paths: DataFrame
) -> DataFrame:
    """Compute counters by learner, slot and leaf path, limited to the spaces the learner is enrolled in.

    Few feed rows share all three keys, so pre-aggregating is only worth a shuffle when several levels are requested.
    """
    weight_expr = "1" if request.count_once else "enrolment_rows * role_rows"
    learners = get_learner_enrolments(replicas).selectExpr(
        "user_id", TENANT, "space_id", f"{weight_expr} as factor"
    )
    leaf_keys = paths.select(TENANT, leaf_key())
    counts = feed.select("user_id", TENANT, *CONTEXT_IDS, "slot", *COUNTERS)
    if len(request.levels) > 1:
        counts = counts.groupBy("user_id", TENANT, *CONTEXT_IDS, "slot").agg(
            *counter_sums()
        )
    keyed_counts = (
        counts.fillna(0, list(COUNTERS)).select("*", leaf_key()).drop(*CONTEXT_IDS)
    )
    leaf_counts = spread_join(
        keyed_counts, leaf_keys, [TENANT, "leaf"], census=feed.select("*", leaf_key())
    ).select("*", "leaf.*")
    learner_counts = spread_join(
        leaf_counts.drop("leaf"), learners, ["user_id", TENANT, "space_id"], census=feed
    )
    return learner_counts.withColumns(
        {name: F.expr(f"{name} * factor") for name in COUNTERS}
    )


def _aggregate_all_user_comments(
    replicas: Replicas, request: MetricRequest, feed: DataFrame, paths: DataFrame
) -> DataFrame:
    """Sum counters per slot and lecture over all learners in the lecture's environment, regardless of enrolment."""
    lecture_key = [*reversed(CONTEXT_IDS), TENANT]
    author_counts = (
        feed.filter("lecture_id is not null")
        .groupBy("user_id", *lecture_key, "slot")
        .agg(*counter_sums())
    )
    return (
        spread_join(
            author_counts,
            count_learner_roles(replicas),
            [TENANT, "user_id", "environment_id"],
            census=feed,
        )
        .groupBy(*lecture_key, "slot")
        .agg(*counter_sums("1" if request.count_once else "role_rows"))
        .join(paths.select(lecture_key), lecture_key)
    )


def get_first_submissions(results: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the earliest result per user and exercise within the date range, breaking ties by lowest id."""
    attempts = results.filter(calendar.has_instant("created_at")).dropna(
        subset=["user_id", "exercise_id"]
    )
    return attempts.groupBy(*SUBMISSION_KEY).agg(
        F.min_by("id", F.struct("created_at", "id")).alias("result_id"),
        F.min("created_at").cast("date").alias("submitted_on"),
    )


def join_assigned_pairs(
    replicas: Replicas,
    request: MetricRequest,
    paths: DataFrame,
    outcomes: DataFrame,
    how: str,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Join the distinct (user, exercise) pairs under each node of ``paths`` to ``outcomes``.

    An exercise can appear in several of a user's lectures. These are sorted by path, and each emits the pair only
    for nodes it does not share with the previous lecture, which deduplicates without a shuffle per level.
    """

    def build_pairs_with_outcomes() -> DataFrame:
        pairs = join_members_to_paths(replicas, paths.filter("is_exercise")).select(
            *SUBMISSION_KEY, *CONTEXT_IDS
        )
        path_window = Window.partitionBy(*SUBMISSION_KEY).orderBy(*CONTEXT_IDS)
        shared_levels_expr = " + ".join(
            f"int({name} <=> before.{name})" for name in CONTEXT_IDS
        )
        pairs = pairs.withColumn("before", F.lag(leaf_key()).over(path_window))
        pairs = pairs.selectExpr(
            *SUBMISSION_KEY, *CONTEXT_IDS, f"{shared_levels_expr} as shared_levels"
        )
        return pairs.join(outcomes, list(SUBMISSION_KEY), how)

    member_tables = replicas["users"], replicas["user_space_associations"]
    pairs = replicas.common(
        "pairs", build_pairs_with_outcomes, *member_tables, paths, outcomes, how
    )
    node_pairs = truncate_paths_to_levels(
        partitioner(pairs) if partitioner else pairs, request.levels
    )
    return node_pairs.filter("level_depth >= shared_levels")


def build_academic_facts(
    replicas: Replicas,
    request: MetricRequest,
    paths: DataFrame,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Build assignment facts (null slot) and submission facts (by slot) for each series' (user, exercise) pairs.

    A lecture without an exercise id counts as assigned in all-user metrics, but not in per-user metrics.
    """

    def build_submissions() -> DataFrame:
        return get_first_submissions(
            request.scope.restrict(replicas["results"]), request.calendar
        ).drop("result_id")

    first_submissions = replicas.once(
        "submitted",
        build_submissions,
        replicas["results"],
        request.scope,
        request.start,
        request.end,
    )
    pairs = join_assigned_pairs(
        replicas, request, paths, first_submissions, "left", partitioner
    )
    pairs = pairs.withColumn("slots", request.calendar.slots("submitted_on"))
    assigned_condition = "exercise_id is not null" if request.by_user else "true"
    return pairs.withColumn(
        "slot", F.expr("explode(array_append(coalesce(slots, array()), int(null)))")
    ).selectExpr(
        *request.fact_key,
        "slot",
        f"bigint(slot is null and {assigned_condition}) as {ASSIGNED}",
        f"bigint(slot is not null) as {SUBMITTED}",
    )


def _build_series_dimensions(
    replicas: Replicas,
    request: MetricRequest,
    paths: DataFrame,
    partitioner: Partitioner | None = None,
    grid: JoinGrid | None = None,
) -> DataFrame:
    """Build one dimension row per series in ``paths``, with its user and hierarchy ids and names."""
    paths = paths.select(TENANT, *CONTEXT)
    if request.by_user:
        return build_user_nodes(
            replicas, paths, request.levels, partitioner if grid else None, grid
        )
    all_users_columns = {
        "user_id": F.lit(None).cast("long"),
        "user_name": F.lit(ALL_USERS),
    }
    return (
        truncate_paths_to_levels(paths, request.levels)
        .distinct()
        .withColumns(all_users_columns)
    )


def _select_report_columns(
    df: DataFrame, request: MetricRequest, measures: Sequence[str]
) -> DataFrame:
    """Select the report columns in output order. The grain column is included only for multi-grain requests."""
    grain_columns = [f"grain as {GRAIN}"] if len(request.calendar.grains) > 1 else []
    user_period_columns = [
        TENANT,
        "user_id",
        "user_name",
        "period_start_date",
        "period_end_date",
    ]
    return df.selectExpr(
        *user_period_columns, *CONTEXT, LEVEL, *grain_columns, *measures
    )
