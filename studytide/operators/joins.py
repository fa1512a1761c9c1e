"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Large inputs are sampled to detect hot keys before the join is planned. Detection runs once, and its result is
embedded in the plan as a constant. If there are no hot keys, a regular join is used.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from studytide.session import setting, get_fanout_partition_count
from studytide.sources.files import materialize, source_bytes
from studytide.sources.frames import (
    SMALL_ROWS,
    collect_small,
    collect_up_to,
    create_local_df,
)

# Session settings: the minimum input size for skew handling, and the target rows per salt bucket.
MIN_BYTES_SETTING = "spark.studytide.skew.minInputBytes"
SLICE_ROWS_SETTING = "spark.studytide.skew.rowsPerSlice"
# Target input bytes per task for a fan-out stage.
WIDE_BYTES_SETTING = "spark.studytide.wideStage.inputBytesPerTask"
_DEFAULTS = {
    MIN_BYTES_SETTING: 32 * 2**20,
    SLICE_ROWS_SETTING: 200_000,
    WIDE_BYTES_SETTING: 8 * 2**20,
}

_MAX_TASKS = 200_000
_UNKNOWN_SIZE_BYTES = (
    2**62
)  # the planner's estimate for an input of unknown size exceeds this
_MAX_HOT_KEYS = 10_000  # salt only the most frequent keys to bound the broadcast; the rest join as usual
_SAMPLES_PER_SLICE = (
    200  # expected sampled rows per full salt bucket during hot key detection
)
_FAN_OUT = 32  # fan-out joins lower the size threshold for salting by this factor
_DECOMPRESSION_FACTOR = 4  # approximate ratio of shuffle size to file size
_SLICES_PER_TASK = 4  # enough to distribute one key's salt buckets evenly across tasks

# Salt columns that, together with the join key, identify a row's grid cell.
GRID_CELL_COLUMNS = ("_row", "_column")


def _get_int_conf(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _sum_known_bytes(inputs: Sequence[DataFrame]) -> int:
    return sum(size for size in map(source_bytes, inputs) if size < _UNKNOWN_SIZE_BYTES)


def wide_stage_tasks(
    *inputs: DataFrame, growth: int = 1, paired: Sequence[DataFrame] = ()
) -> int:
    """Return a size-based partition count for a fan-out stage, no lower than ``get_fanout_partition_count``.

    ``paired`` holds the sides of a ``fan_out_join`` whose output the stage processes in addition to ``inputs``.
    """
    estimated_bytes = growth * _sum_known_bytes(inputs) + _FAN_OUT * _sum_known_bytes(
        paired
    )
    tasks_by_size = min(
        math.ceil(estimated_bytes / _get_int_conf(inputs[0], WIDE_BYTES_SETTING)),
        _MAX_TASKS,
    )
    return max(get_fanout_partition_count(inputs[0].sparkSession), tasks_by_size)


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark SQL to scale task count, rather than task size, with ``inputs``.

    Broadcast decisions are left to adaptive execution, which uses runtime data sizes rather than file sizes.
    """
    spark = inputs[0].sparkSession
    bytes_per_task = _get_int_conf(inputs[0], WIDE_BYTES_SETTING)
    static_conf = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_conf = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with (
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            wide_stage_tasks(*inputs, growth=_DECOMPRESSION_FACTOR),
        ),
        setting(spark, "spark.sql.files.maxPartitionBytes", bytes_per_task),
        setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", bytes_per_task
        ),
        setting(
            spark,
            adaptive_conf,
            spark.conf.get(adaptive_conf, None) or spark.conf.get(static_conf),
        ),
        setting(spark, static_conf, -1),
    ):
        yield


def _needs_skew_check(rows: DataFrame, dimension: DataFrame | None) -> bool:
    """Return whether skew could matter: ``rows`` is large and there is no broadcastable ``dimension``."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    is_large = source_bytes(rows) >= _get_int_conf(rows, MIN_BYTES_SETTING)
    return is_large and (
        dimension is None or source_bytes(dimension) > broadcast_threshold
    )


def _select_top_hot_keys(
    key_counts: DataFrame, on: list[str], num_buckets: Column
) -> DataFrame | None:
    """Return the top keys needing multiple salt buckets, with the count in ``_slices``, or None if there are none."""
    candidates = key_counts.select(*on, num_buckets.alias("_slices")).filter(
        "_slices > 1"
    )
    top_keys = candidates.orderBy(F.desc("_slices"), *on).limit(_MAX_HOT_KEYS).collect()
    if not top_keys:
        return None
    return F.broadcast(
        create_local_df(
            key_counts.sparkSession,
            (row.asDict(True) for row in top_keys),
            candidates.schema,
        )
    )


def _detect_hot_keys(
    census: DataFrame, on: list[str], rows_per_bucket: int, max_buckets: int = 2**31 - 1
) -> DataFrame | None:
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_bucket)
    key_counts = (
        census.select(on)
        .sample(fraction, seed=0)
        .groupBy(on)
        .agg(F.count("*").alias("_rows"))
    )
    return _select_top_hot_keys(
        key_counts,
        on,
        F.least(
            F.ceil(F.col("_rows") / (fraction * rows_per_bucket)), F.lit(max_buckets)
        ),
    )


def exceeds_size_threshold(*inputs: DataFrame, growth: int) -> bool:
    """Return whether the total size of ``inputs``, multiplied by ``growth``, reaches the skew handling threshold."""
    return growth * sum(map(source_bytes, inputs)) >= _get_int_conf(
        inputs[0], MIN_BYTES_SETTING
    )


def is_fan_out_balanced(rows: DataFrame, on: Sequence[str]) -> bool:
    """Return whether each key's rows fit in a single task, even after a fan-out join."""
    if not exceeds_size_threshold(rows, growth=_FAN_OUT):
        return True
    return (
        _detect_hot_keys(
            rows,
            list(on),
            math.ceil(_get_int_conf(rows, SLICE_ROWS_SETTING) / _FAN_OUT),
        )
        is None
    )


def _add_salt(
    rows: DataFrame,
    hot_keys: DataFrame,
    on: list[str],
    salt_col: str,
    hash_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign each row to one salt bucket of its key. Null keys never match, so they can take any salt.

    The salt is a hash of the key and ``hash_cols``, which defaults to all columns except strings, arrays and maps.
    """
    # Exclude strings and collections from the hash so that Spark can still prune them when unused.
    default_cols = (
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, ArrayType | MapType | StringType)
    )
    row_hash = F.xxhash64(*on, *(hash_cols or default_cols))
    has_null_key = F.expr(" or ".join(f"{column} is null" for column in on))
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_slices", F.lit(1)))
    )
    return rows.join(hot_keys, on, "left").withColumn(salt_col, salt).drop("_slices")


def _replicate_across_salts(
    rows: DataFrame, hot_keys: DataFrame, on: list[str], salt_col: str
) -> DataFrame:
    """Replicate each row across all salt buckets of its key."""
    return rows.join(hot_keys, on, "left").withColumn(
        salt_col, F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    )


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    if hot_keys is None:
        return rows.join(dimension, on, how)
    salted = _add_salt(rows, hot_keys, on, "_slice").withColumn("_matched", F.lit(True))
    joined = salted.join(
        _replicate_across_salts(dimension, hot_keys, on, "_slice"), [*on, "_slice"], how
    )
    if how == "right":
        joined = joined.filter(
            "_matched or _slices is null"
        )  # an empty salt bucket does not mean its key is unmatched
    return joined.drop("_slice", "_slices", "_matched")


def salt_hot_keys(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys for a cogroup, returning both sides and the grouping columns.

    Each hot key in ``rows`` is split into salt buckets in proportion to its row count, and only the
    dimension rows of those keys are replicated.
    """
    on = list(on)
    hot_keys = (
        _detect_hot_keys(rows, on, _get_int_conf(rows, SLICE_ROWS_SETTING))
        if _needs_skew_check(rows, None)
        else None
    )
    if hot_keys is None:
        return rows, dimension, on
    return (
        _add_salt(rows, hot_keys, on, "_slice"),
        _replicate_across_salts(dimension, hot_keys, on, "_slice"),
        [*on, "_slice"],
    )


def spread_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension``, salting hot keys. Supports inner, left, right, semi and anti joins.

    ``census`` is an optional table that is cheaper to scan for hot keys than ``rows``, such as the source
    that ``rows`` is derived from.
    """
    on = list(on)
    hot_keys = None
    is_right_join = how == "right"
    if _needs_skew_check(rows, None if is_right_join else dimension):
        key_source = rows if census is None or is_right_join else census
        hot_keys = _detect_hot_keys(
            key_source, on, _get_int_conf(rows, SLICE_ROWS_SETTING)
        )
    return _salted_join(rows, dimension, on, how, hot_keys)


def skew_join_with_counts(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized summary like ``spread_join``, using its per-key ``count_col`` instead of sampling."""
    on, hot_keys = list(on), None
    if _needs_skew_check(rows, summary):
        hot_keys = _select_top_hot_keys(
            summary,
            on,
            F.ceil(F.col(count_col) / _get_int_conf(rows, SLICE_ROWS_SETTING)),
        )
    return _salted_join(rows, summary.drop(count_col), on, how, hot_keys)


def size_aware_join(
    rows: DataFrame, dimension: DataFrame, on: Sequence[str], max_rows: int
) -> DataFrame:
    """Run a skew-aware inner join of sides with up to ``max_rows`` each, choosing whether to broadcast by row count.

    Spark decides by file size, but a few megabytes of files can hold, or explode into, many millions of rows.
    """
    on = list(on)
    if max_rows <= SMALL_ROWS:
        return spread_join(rows, dimension, on)
    dimension = materialize(dimension, "dimension")
    if dimension.count() <= SMALL_ROWS:
        return rows.join(F.broadcast(dimension), on)
    hot_keys = _detect_hot_keys(rows, on, _get_int_conf(rows, SLICE_ROWS_SETTING))
    if hot_keys is not None:
        rows = _add_salt(rows, hot_keys, on, "_slice")
        dimension = _replicate_across_salts(dimension, hot_keys, on, "_slice")
        on = [*on, "_slice"]
    return rows.join(dimension.hint("merge"), on).drop("_slice", "_slices")


@dataclass(frozen=True)
class JoinGrid:
    """Partitioning for a ``fan_out_join``: join keys, task count, and each side's hot keys and id columns to hash."""

    on: list[str]
    tasks: int
    hot_left: DataFrame | None
    hot_right: DataFrame | None
    left_ids: Sequence[str] = ()
    right_ids: Sequence[str] = ()

    def place(self, rows: DataFrame) -> DataFrame:
        """Co-partition rows with the join output by key and ids. Rows with a null key are partitioned by ids alone."""
        rows = _add_salt(rows, self.hot_left, self.on, "_row", self.left_ids)
        rows = _add_salt(rows, self.hot_right, self.on, "_column", self.right_ids)
        # Null-key rows are salted with full hashes, which compress poorly in a shuffle, so bound their range.
        bounded_salts = {
            name: F.pmod(name, F.lit(self.tasks * _SLICES_PER_TASK))
            for name in GRID_CELL_COLUMNS
        }
        return rows.withColumns(bounded_salts).repartition(
            self.tasks, *self.on, *GRID_CELL_COLUMNS
        )


def _detect_hot_keys_per_side(
    left: DataFrame, right: DataFrame, on: list[str], tasks: int, rows_per_cell: int
) -> list[DataFrame | None]:
    return [
        _detect_hot_keys(side, on, math.isqrt(rows_per_cell), tasks * _SLICES_PER_TASK)
        for side in (left, right)
    ]


def _build_join_grid(
    left: DataFrame, right: DataFrame, on: list[str], census: DataFrame | None
) -> JoinGrid:
    tasks = wide_stage_tasks(left, right)
    hot_keys = [None, None]
    if exceeds_size_threshold(left, right, growth=_FAN_OUT):
        hot_keys = _detect_hot_keys_per_side(
            left if census is None else census,
            right,
            on,
            tasks,
            _get_int_conf(left, SLICE_ROWS_SETTING),
        )
    return JoinGrid(on, tasks, *hot_keys)


def build_shared_grid(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ids: Sequence[str],
    right_ids: Sequence[str],
    tasks: int,
) -> JoinGrid:
    """Build a grid from each side's hot keys for co-partitioning other rows with the output of a ``fan_out_join``.

    No later shuffle rebalances the output, so the size threshold for salting and the cells are smaller than usual.
    """
    on, hot_keys = list(on), [None, None]
    if exceeds_size_threshold(left, right, growth=_FAN_OUT * _FAN_OUT):
        hot_keys = _detect_hot_keys_per_side(
            left,
            right,
            on,
            tasks,
            math.ceil(_get_int_conf(left, SLICE_ROWS_SETTING) / _FAN_OUT),
        )
    empty_keys = create_local_df(
        left.sparkSession, [], left.selectExpr(*on, "1L as _slices").schema
    )
    return JoinGrid(
        on,
        tasks,
        *(empty_keys if keys is None else keys for keys in hot_keys),
        left_ids,
        right_ids,
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    census: DataFrame | None = None,
    shared: JoinGrid | None = None,
) -> DataFrame:
    """Run a many-to-many inner join whose output is far larger than its input.

    Each hot key is split into a grid of left by right salt buckets. The partition count is set explicitly,
    because Spark would base it on input size. ``census`` replaces ``left`` for hot key detection.
    With a ``shared`` grid the output keeps ``GRID_CELL_COLUMNS``, so it can be grouped with rows
    partitioned by ``JoinGrid.place``.
    """
    on, salt_cols = list(on), []
    grid = shared or _build_join_grid(left, right, on, census)
    if grid.hot_left is not None:
        left = _add_salt(left, grid.hot_left, on, "_row", grid.left_ids)
        right = _replicate_across_salts(right, grid.hot_left, on, "_row").drop(
            "_slices"
        )
        salt_cols.append("_row")
    if grid.hot_right is not None:
        right = _add_salt(right, grid.hot_right, on, "_column", grid.right_ids)
        left = _replicate_across_salts(left, grid.hot_right, on, "_column").drop(
            "_slices"
        )
        salt_cols.append("_column")
    left, right = (
        side.repartition(grid.tasks, *on, *salt_cols) for side in (left, right)
    )
    joined = left.join(right.hint("merge"), on + salt_cols)
    return joined if shared else joined.drop(*salt_cols)


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Return a local copy of ``rows`` with a broadcast hint, or None if there are too many rows."""
    collected = collect_up_to(rows)
    if collected is None:
        return None
    return F.broadcast(
        create_local_df(
            rows.sparkSession, (row.asDict(True) for row in collected), rows.schema
        )
    )


def attach_summary(rows: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join per-group statistics to ``rows``, using a broadcast join if they are small and a salted join otherwise.

    If ``on`` is empty, the summary is a single row for the whole table, and its values are added as literals.
    """
    if not on:
        summary_row = next(
            iter(collect_small(summary, "table-wide statistics", limit=1)), None
        )
        return rows.withColumns(
            {
                f.name: F.lit(summary_row and summary_row[f.name]).cast(f.dataType)
                for f in summary.schema
            }
        )
    broadcast_summary = broadcast_if_small(summary)
    return (
        spread_join(rows, summary, on, "left")
        if broadcast_summary is None
        else rows.join(broadcast_summary, list(on), "left")
    )
