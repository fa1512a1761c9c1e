"""Hierarchy paths, enrolments and learner filters for the five-level content hierarchy.

Ids are unique only within a tenant, so every join key includes the tenant.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import (
    CONTEXT,
    CONTEXT_IDS,
    CONTEXT_NAMES,
    LEVEL,
    LEVELS,
    NODE_TABLES,
    STAFF_ROLES,
    TENANT,
)
from studytide.functions.literals import collection_literal
from studytide.operators.joins import JoinGrid, fan_out_join, spread_join
from studytide.operators.series import Partitioner
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas

# Identifies a truncated path within its tenant: the id and depth of its last node, and the depth of the target
# level. Unlike the five context ids, these columns are never null and are cheaper to hash and sort.
NODE_KEY = ("node_id", "node_depth", "level_depth")

SPACE_KEY = ("space_id", TENANT)
LEVELS_BELOW_SPACE = LEVELS[3:]

_SCOPE_COLUMNS = (TENANT, *CONTEXT_IDS)
_LEVELS_THROUGH_SPACE = LEVELS[:3]
_CONTEXT_BELOW_SPACE = CONTEXT[6:]  # Id and name columns below the space level


@dataclass(frozen=True)
class Scope:
    """Tenant and hierarchy filters for a job. Fields left as None are not filtered on."""

    tenant: str | None = None
    environment_id: int | None = None
    course_id: int | None = None
    space_id: int | None = None
    subject_id: int | None = None
    lecture_id: int | None = None

    def names_nodes(self) -> bool:
        return any(getattr(self, name) is not None for name in CONTEXT_IDS)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` on the scope columns it contains."""
        for column, value in zip(_SCOPE_COLUMNS, astuple(self)):
            if value is not None and column in df.columns:
                df = df.filter(F.col(column) == value)
        return df


@dataclass(frozen=True)
class ScopeTable:
    """Multiple scopes processed in one run, given as a table with the tenant and any of the five context ids."""

    scopes: DataFrame

    def names_nodes(self) -> bool:
        return any(name in self.scopes.columns for name in CONTEXT_IDS)

    def restrict(self, df: DataFrame) -> DataFrame:
        join_keys = [
            column
            for column in _SCOPE_COLUMNS
            if column in df.columns and column in self.scopes.columns
        ]
        return spread_join(df, self.scopes.select(join_keys).distinct(), join_keys)


def _select_level_nodes(replicas: Replicas, depth: int) -> DataFrame:
    """Select one level's nodes, aliased to the context column names. Lectures also include their exercise columns."""
    columns = [TENANT, f"id as {CONTEXT_IDS[depth]}", f"name as {CONTEXT_NAMES[depth]}"]
    if depth > 0:
        columns.append(CONTEXT_IDS[depth - 1])
    if LEVELS[depth] == "LEC":
        columns += [
            "lectureable_type = 'Exercise' as is_exercise",
            "lectureable_id as exercise_id",
        ]
    return replicas[NODE_TABLES[depth]].selectExpr(*columns)


def _join_child_levels(
    replicas: Replicas, paths: DataFrame, depths: range, how: str
) -> DataFrame:
    for depth in depths:
        paths = spread_join(
            _select_level_nodes(replicas, depth),
            paths,
            [TENANT, CONTEXT_IDS[depth - 1]],
            how,
        )
    return paths


def build_ancestor_paths(
    replicas: Replicas, level: str, root_level: str = "ENV"
) -> DataFrame:
    """Return the path ids and names of nodes at ``level`` whose ancestors all exist up to ``root_level``."""
    start_depth = LEVELS.index(root_level)
    end_depth = LEVELS.index(level)
    return _join_child_levels(
        replicas,
        _select_level_nodes(replicas, start_depth),
        range(start_depth + 1, end_depth + 1),
        "inner",
    )


def build_leaf_paths(replicas: Replicas, reaching: str = "ENV") -> DataFrame:
    """Return every environment-to-leaf path, with nulls for the levels below the leaf.

    Paths that end above the level ``reaching`` are excluded.
    """
    return _join_child_levels(
        replicas,
        build_ancestor_paths(replicas, reaching),
        range(LEVELS.index(reaching) + 1, len(LEVELS)),
        "right",
    )


def get_exercise_lectures(replicas: Replicas) -> DataFrame:
    """Return the paths of all exercise lectures. Their ``exercise_id`` may be null."""
    return build_ancestor_paths(replicas, "LEC").filter("is_exercise")


def get_enrolments(replicas: Replicas) -> DataFrame:
    """Return one row per existing user and enrolled space, with the source row count as ``enrolment_rows``."""
    associations = replicas["user_space_associations"]
    enrolment_counts = associations.groupBy(TENANT, "user_id", "space_id").agg(
        F.count("*").alias("enrolment_rows")
    )
    weight_columns = ["copies"] if "copies" in replicas["users"].columns else []
    users = replicas["users"].selectExpr(
        TENANT, "id as user_id", "name as user_name", *weight_columns
    )
    join_users = partial(
        spread_join, enrolment_counts, users, [TENANT, "user_id"], census=associations
    )
    return replicas.common("enrolments", join_users, associations, replicas["users"])


def get_space_members(replicas: Replicas, spaces: DataFrame) -> DataFrame:
    """Join enrolments to ``spaces``, which must have one row per space."""
    return spread_join(
        get_enrolments(replicas),
        spaces,
        [TENANT, "space_id"],
        census=replicas["user_space_associations"],
    )


def join_members_to_paths(
    replicas: Replicas,
    paths: DataFrame,
    members: DataFrame | None = None,
    grid: JoinGrid | None = None,
) -> DataFrame:
    """Join ``members`` (default: all enrolments) to ``paths`` by space. Skewed spaces are split across tasks."""
    members = get_enrolments(replicas) if members is None else members
    return fan_out_join(
        members, paths, SPACE_KEY, replicas["user_space_associations"], grid
    )


def count_learner_roles(replicas: Replicas, per_environment: bool = True) -> DataFrame:
    """Count each user's non-staff roles as ``role_rows``, per environment or across the tenant."""
    group_keys = (
        [TENANT, "user_id", "environment_id"]
        if per_environment
        else [TENANT, "user_id"]
    )
    learner_roles = replicas["user_environment_associations"].filter(
        ~F.col("role").isin(*STAFF_ROLES)
    )
    return learner_roles.groupBy(group_keys).agg(F.count("*").alias("role_rows"))


def get_learner_enrolments(replicas: Replicas) -> DataFrame:
    """Return the enrolments of users who are learners in the space's environment, with their ``role_rows`` there."""
    spaces = build_ancestor_paths(replicas, "SPA").select(TENANT, *CONTEXT_IDS[:3])
    return spread_join(
        get_space_members(replicas, spaces),
        count_learner_roles(replicas),
        [TENANT, "user_id", "environment_id"],
    )


def learners_only(replicas: Replicas, count_once: bool = False) -> Replicas:
    """Filter the users table to learners and add ``copies``, which propagates to their enrolments and series.

    ``copies`` is the row weight in models and the cube: the user's learner role count across the tenant, or 1
    with ``count_once``. Adding it here, once per user, avoids a join against the much larger series.
    """
    weight_expr = "1L" if count_once else "role_rows"
    learners = count_learner_roles(replicas, per_environment=False).selectExpr(
        TENANT, "user_id as id", f"{weight_expr} as copies"
    )
    users = (
        replicas["users"].select(TENANT, "id", "name").join(learners, [TENANT, "id"])
    )
    dependencies = (
        replicas["users"],
        replicas["user_environment_associations"],
        count_once,
    )
    return replicas.replace(
        users=replicas.once(
            "learners", partial(materialize, users, "learners"), *dependencies
        )
    )


def nullify_names(replicas: Replicas) -> Replicas:
    """Set user and node names to null so that jobs that do not output them avoid reading and shuffling them."""
    null_name = F.lit(None).cast("string")
    return replicas.replace(
        **{
            table: replicas[table].withColumn("name", null_name)
            for table in ("users", *NODE_TABLES)
        }
    )


def leaf_key() -> Column:
    """Return the five context ids as a struct, for use as a null-safe join key."""
    return F.struct(*CONTEXT_IDS).alias("leaf")


def truncate_paths_to_levels(paths: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Explode each path to one row per level, null the ids and names below that level, and add ``NODE_KEY``."""
    level_rows = [
        {LEVEL: level, "level_depth": depth}
        for depth, level in enumerate(LEVELS)
        if level in levels
    ]
    column_depths = {
        name: depth
        for names in (CONTEXT_IDS, CONTEXT_NAMES)
        for depth, name in enumerate(names)
    }
    truncated_columns = (
        (
            f"if(level_depth >= {column_depths[name]}, {name}, null) as {name}"
            if name in column_depths
            else name
        )
        for name in paths.columns
    )
    return (
        paths.select(
            "*",
            F.inline(
                collection_literal(
                    level_rows, f"array<struct<{LEVEL}:string,level_depth:int>>"
                )
            ),
        )
        .selectExpr(*truncated_columns, LEVEL, "level_depth")
        .selectExpr(
            "*",
            f"coalesce({', '.join(reversed(CONTEXT_IDS))}) as node_id",
            f"{' + '.join(f'int({name} is not null)' for name in CONTEXT_IDS[1:])} as node_depth",
        )
    )


def build_user_nodes(
    replicas: Replicas,
    paths: DataFrame,
    levels: Sequence[str],
    partitioner: Partitioner | None = None,
    grid: JoinGrid | None = None,
) -> DataFrame:
    """Return one row per enrolled user and distinct truncation of their spaces' ``paths`` to each of ``levels``.

    ``partitioner`` repartitions members by user before the per-level explode. ``grid`` partitions the output by cell.
    """
    upper_levels = [level for level in levels if level in _LEVELS_THROUGH_SPACE]
    lower_levels = [level for level in levels if level in LEVELS_BELOW_SPACE]
    if (
        lower_levels and "SPA" in upper_levels
    ):  # The member join for the lower levels can also produce the space rows
        upper_levels, lower_levels = [
            level for level in upper_levels if level != "SPA"
        ], ["SPA", *lower_levels]
    spaces = (
        truncate_paths_to_levels(paths, ["SPA"]).select(TENANT, *CONTEXT).distinct()
    )
    members = get_space_members(replicas, spaces).drop("enrolment_rows")

    def build_upper_nodes() -> DataFrame:
        nodes = truncate_paths_to_levels(
            partitioner(members) if partitioner else members, upper_levels
        ).distinct()
        return grid.place(nodes) if grid else nodes

    def build_lower_nodes() -> DataFrame:
        # Take the names down to the space level from members to avoid shuffling them with every node.
        nodes = (
            truncate_paths_to_levels(paths, lower_levels)
            .select(*SPACE_KEY, *_CONTEXT_BELOW_SPACE, LEVEL, *NODE_KEY)
            .distinct()
        )
        return join_members_to_paths(
            replicas, nodes, members.drop(*_CONTEXT_BELOW_SPACE), grid
        )

    if upper_levels and lower_levels:
        return build_upper_nodes().unionByName(build_lower_nodes())
    return build_lower_nodes() if lower_levels else build_upper_nodes()
