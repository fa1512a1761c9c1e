"""Root lookup and subtree aggregation over parent-pointer forests, in O(log depth) iterations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from studytide.columns import TENANT
from studytide.operators.joins import spread_join
from studytide.sources.files import materialize


def find_roots(nodes: DataFrame, carried: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Resolve ``root_id`` and ``depth`` for each (tenant, id, parent_id) node, and also return the maximum depth.

    The ``carried`` columns are passed through. A root is a node whose parent is null or does not exist.
    Nodes in or leading into a cycle have no root and are dropped. Each pointer-jumping iteration doubles the
    distance a pointer spans and reads only the previously unresolved nodes, so a few deep threads do not
    cause the whole table to be reshuffled.
    """
    node_cols = [TENANT, "id", *carried]
    resolved_dfs = [
        nodes.filter("parent_id is null").selectExpr(
            *node_cols, "id as root_id", "0 as depth"
        )
    ]
    pointers = _init_ancestor_pointers(nodes, node_cols)
    max_depth = 0
    while True:
        observation = Observation()
        metrics = F.expr("count_if(not rooted) as open"), F.expr(
            "max(if(rooted, depth, null)) as deepest"
        )
        state = materialize(pointers.observe(observation, *metrics), "ancestors")
        resolved_dfs.append(
            state.filter("rooted").selectExpr(
                *node_cols, "ancestor as root_id", "depth"
            )
        )
        iteration_max_depth = observation.get["deepest"]
        max_depth = max(max_depth, iteration_max_depth or 0)
        # Depths are contiguous, so if an iteration resolves no nodes, only cycles remain.
        if iteration_max_depth is None or observation.get["open"] == 0:
            return reduce(DataFrame.unionByName, resolved_dfs), max_depth
        pointers = _jump_pointers(state, node_cols)


def _init_ancestor_pointers(nodes: DataFrame, node_cols: list[str]) -> DataFrame:
    """Initialize each child's ``ancestor`` to its parent, or to itself if the parent does not exist."""
    children = nodes.filter("parent_id is not null").selectExpr(
        *node_cols, "parent_id as via"
    )
    parents = nodes.selectExpr(TENANT, "id as via", "parent_id is null as is_top")
    return spread_join(children, parents, ["via", TENANT], "left").selectExpr(
        *node_cols,
        "if(is_top is null, id, via) as ancestor",
        "int(is_top is not null) as depth",
        "coalesce(is_top, true) as rooted",
        "bigint(null) as via",
        "int(null) as steps",
    )


def _jump_pointers(state: DataFrame, node_cols: list[str]) -> DataFrame:
    """Advance each unresolved node's pointer by the ``steps`` that its current ancestor, ``via``, points ahead.

    An ancestor is either in ``state`` or was resolved earlier, in which case its pointer is recovered from a node
    that jumped via it in the previous iteration.
    """
    resolved_pointers = state.filter("rooted and via is not null").select(
        TENANT, "via", "ancestor", "steps", "rooted"
    )
    pointers = state.select(TENANT, "id", "ancestor", "depth", "rooted").union(
        resolved_pointers.distinct()
    )
    unresolved = state.filter("not rooted").selectExpr(
        *node_cols, "ancestor as via", "depth"
    )
    jumps = spread_join(
        unresolved, pointers.toDF(*resolved_pointers.columns), ["via", TENANT]
    )
    return jumps.selectExpr(
        *node_cols, "ancestor", "depth + steps as depth", "rooted", "via", "steps"
    )


def subtree_totals(
    nodes: DataFrame, value_cols: Sequence[str], max_depth: int
) -> DataFrame:
    """Sum ``value_cols`` over each node's subtree in an acyclic forest of (tenant, id, parent_id) rows.

    After iteration r, a node holds the total of its descendants fewer than 2^r steps away and points to its
    2^r-th ancestor. The transitive closure is never built, so a long chain costs O(n log n) rather than O(n^2).
    """
    state = nodes.select(TENANT, "id", "parent_id", *value_cols)
    for _ in range(max_depth.bit_length()):
        state = materialize(state, "subtrees")
        descendants = state.filter("parent_id is not null")
        ancestors = state.selectExpr(TENANT, "id as parent_id", "parent_id as next")
        jumps = spread_join(
            descendants.select(TENANT, "id", "parent_id"),
            ancestors,
            [TENANT, "parent_id"],
        )
        state = (
            state.drop("parent_id")
            .unionByName(
                descendants.select(TENANT, F.col("parent_id").alias("id"), *value_cols)
            )
            .unionByName(
                jumps.selectExpr(TENANT, "id", "next as parent_id"),
                allowMissingColumns=True,
            )
            .groupBy(TENANT, "id")
            .agg(
                F.max("parent_id").alias("parent_id"),
                *(F.sum(name).alias(name) for name in value_cols),
            )
        )
    return state.drop("parent_id")
