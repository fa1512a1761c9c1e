"""Size-balanced sharding by sample-based range partitioning, in pure Spark SQL.

A size-weighted sample of the keys gives quantile boundaries, and each resulting range is then measured exactly.
A range that is too large for one task, or that would unbalance a shard, is resampled and split again.
Consecutive ranges then form the shards. Rows are numbered per range, so no shard has to fit in a single task.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.literals import collection_literal
from studytide.operators.points import uniform
from studytide.operators.ranking import with_unique_id
from studytide.sources.files import materialize

_SMALLEST, _LARGEST = -(2**63), 2**63 - 1
_RANGES_PER_SHARD = 32
_SAMPLES_PER_RANGE = 12
_SUBDIVISIONS = 16  # minimum number of subranges when splitting an oversized range
_MAX_RANGES = 20_000  # ranges grow larger beyond this count, which bounds the number of samples and splitters
_WHOLE_GROUP_SHARE = (
    0.1  # rows sharing a key stay in one shard up to this fraction of the shard size
)


@dataclass(frozen=True)
class Layout:
    """Sharding settings. Boundaries deviate from an even split by at most ``tolerance`` of a shard, or half a key.

    Each row-numbering task handles at most about ``range_rows`` rows or ``range_bytes`` bytes.
    """

    shards: int
    tolerance: float = 0.002
    range_rows: int = 1_000_000
    range_bytes: int = 2**29
    seed: int = 0


class _KeyRange(NamedTuple):
    """An inclusive range of points. A point is a composite sort key: the key plus, for hot keys, tie-breakers."""

    first: tuple[int, ...]
    last: tuple[int, ...]
    size: int
    rows: int


class _RangePartitioning(NamedTuple):
    """The ``point`` expression, its ranges, and whether rows tied on one point exceed the size or row limit."""

    point: Column
    ranges: list[_KeyRange]
    has_lump: bool


def assign_shards(
    docs: DataFrame, config: Layout, key: Column | None = None
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the zero-based row index within the shard) to ``docs`` (doc_id, text).

    A row's size is its text's UTF-8 byte length plus 1, so 1 for a null or empty text. Rows are ordered by the integer
    ``key``, nulls first, then id and text hash. The default key is a hash of the text, which randomises the order and
    co-locates identical texts unless there are too many. Duplicate rows are consecutive and may span shards.
    Shards may be empty if rows are few or very large. Existing columns with the three new names are replaced; others
    are preserved. The result is deterministic, but boundaries that split duplicate rows depend on input partitioning.
    """
    key = F.xxhash64(F.lit(config.seed), "text") if key is None else key
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(key.cast("long"), F.lit(_SMALLEST)).alias("key"),
        F.coalesce("doc_id", F.lit(_SMALLEST)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
    )
    # Flatten the row struct so that Spark can prune columns that are unused downstream.
    passthrough_cols = {
        f"column_{index}": name
        for index, name in enumerate(docs.drop("size", "shard", "slot").columns)
    }
    keyed_df = keyed_df.withColumns(
        {alias: F.col("row")[name] for alias, name in passthrough_cols.items()}
    ).drop("row")
    point, ranges, has_oversized_tie = _partition_by_range(keyed_df, ["id"], config)
    if has_oversized_tie:
        keyed_df = with_unique_id(keyed_df, "serial")
        point, ranges, _ = _partition_by_range(
            keyed_df, ["id", "text_hash", "serial"], config
        )

    ranged_df = _with_range_id(
        keyed_df.withColumn("point", point), [r.first for r in ranges[1:]]
    )
    assignment = F.get(
        collection_literal(
            _assign_ranges_to_shards(ranges, config.shards),
            "array<struct<shard: int, slot: long>>",
        ),
        "range",
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "id", "text_hash")
    )
    shard_cols = (
        "size",
        assignment["shard"].alias("shard"),
        (assignment["slot"] + row_number - 1).alias("slot"),
    )
    return ranged_df.select(*passthrough_cols, *shard_cols).toDF(
        *passthrough_cols.values(), "size", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, config: Layout, key: Column | None = None
) -> None:
    """Write ``assign_shards`` output as Parquet to a new directory, partitioned by shard with files sorted by slot."""
    assign_shards(docs, config, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _partition_by_range(
    keyed_df: DataFrame, tie_breakers: Sequence[str], config: Layout
) -> _RangePartitioning:
    """Range-partition rows by key, splitting only hot keys further by ``tie_breakers``."""
    records = materialize(keyed_df.select("key", *tie_breakers, "size"), "records")
    total_size, total_rows = records.selectExpr(
        "coalesce(sum(size), 1)", "count(*)"
    ).first()
    max_size = max(config.range_bytes, total_size / _MAX_RANGES)
    max_rows = max(config.range_rows, total_rows / _MAX_RANGES)
    max_key_size = min(max_size, _WHOLE_GROUP_SHARE * total_size / config.shards)

    # Each hot key exceeds a fixed fraction of the total, which bounds the number collected to the driver.
    key_stats = records.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    hot_keys = key_stats.filter(
        (F.col("size") > max_key_size) | (F.col("rows") > max_rows)
    )
    is_hot_key = F.col("key").isin(
        [row.key for row in hot_keys.select("key").collect()]
    )
    point = F.struct(
        "key",
        *(
            F.when(is_hot_key, F.col(name)).otherwise(0).alias(name)
            for name in tie_breakers
        ),
    )
    ranges = _build_balanced_ranges(
        records.select(point.alias("point"), "id", "size"), config, max_size, max_rows
    )
    tied_ranges = (r for r in ranges if r.first == r.last and r.rows > 1)
    return _RangePartitioning(
        point,
        ranges,
        any(r.size > max_key_size or r.rows > max_rows for r in tied_ranges),
    )


def _with_range_id(df: DataFrame, splitters: list[tuple[int, ...]]) -> DataFrame:
    """Add ``range``: the number of sorted splitters at or before the row's ``point``, found by binary search."""
    point = F.col("point")
    point_type = df.schema["point"].dataType
    bounds = collection_literal(
        [dict(zip(point_type.names, splitter)) for splitter in splitters],
        f"array<{point_type.simpleString()}>",
    )
    steps = F.lit([2**power for power in range(len(splitters).bit_length(), -1, -1)])
    range_id = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(bounds, acc + step - 1) <= point, step).otherwise(0),
    )
    return df.withColumn("range", range_id)


def _build_balanced_ranges(
    records: DataFrame, config: Layout, max_size: float, max_rows: float
) -> list[_KeyRange]:
    splitters = []
    while True:
        range_stats = _with_range_id(records, splitters).groupBy("range")
        range_stats = range_stats.agg(
            F.min("point"), F.max("point"), F.sum("size"), F.count("*")
        ).collect()
        ranges = sorted(
            _KeyRange(tuple(first), tuple(last), size, rows)
            for _, first, last, size, rows in range_stats
        )
        split_counts = _compute_split_counts(ranges, config, max_size, max_rows)
        if max(split_counts, default=1) == 1:
            return ranges
        splitters = sorted(
            {
                *(r.first for r in ranges),
                *_sample_splitters(records, ranges, split_counts, config.seed),
            }
        )


def _compute_split_counts(
    ranges: list[_KeyRange], config: Layout, max_size: float, max_rows: float
) -> list[int]:
    """Return the number of subranges to split each range into; 1 means no split."""
    shard_size = sum(r.size for r in ranges) / config.shards
    split_counts = []
    for key_range, end_offset in zip(ranges, accumulate(r.size for r in ranges)):
        next_boundary = (
            math.floor((end_offset - key_range.size) / shard_size + config.tolerance)
            + 1
        )
        spans_boundary = next_boundary < end_offset / shard_size - config.tolerance
        load_factor = max(key_range.size / max_size, key_range.rows / max_rows)
        proportional_splits = min(
            _RANGES_PER_SHARD * key_range.size / shard_size, _MAX_RANGES
        )
        target_splits = math.ceil(
            max(_SUBDIVISIONS, 2 * load_factor, proportional_splits)
        )
        split_counts.append(
            target_splits
            if key_range.first != key_range.last and (spans_boundary or load_factor > 1)
            else 1
        )
    return split_counts


def _sample_splitters(
    records: DataFrame, ranges: list[_KeyRange], split_counts: list[int], seed: int
) -> Iterator[tuple[int, ...]]:
    """Yield quantile boundaries for the ranges being split, estimated from a size-weighted sample of each."""
    sample_intervals = [
        r.size / (count * _SAMPLES_PER_RANGE) if count > 1 else None
        for r, count in zip(ranges, split_counts)
    ]
    sample = (
        _with_range_id(records, [r.first for r in ranges[1:]])
        .withColumn(
            "spacing",
            F.get(collection_literal(sample_intervals, "array<double>"), "range"),
        )
        .filter(
            uniform(F.lit(seed), F.lit(len(ranges)), "point", "id") * F.col("spacing")
            < F.col("size")
        )
        .groupBy("range", "point")
        .agg(F.sum(F.greatest("size", "spacing")))
    )
    for range_id, sampled_rows in groupby(
        sorted(sample.collect()), lambda row: row.range
    ):
        target_size = ranges[range_id].size / split_counts[range_id]
        current_size = 0
        for _, (*prefix, last_field), weight in sampled_rows:
            if current_size + weight > target_size:
                yield *prefix, last_field
                current_size = 0
            if weight > target_size:  # isolate an oversized point in its own range
                yield *prefix, min(last_field + 1, _LARGEST)
            current_size += weight
    # Always split off the last point, which guarantees termination regardless of the sample.
    yield from (r.last for r, count in zip(ranges, split_counts) if count > 1)


def _assign_ranges_to_shards(ranges: list[_KeyRange], num_shards: int) -> list[dict]:
    """Return, for each range, the shard containing its byte midpoint and the slot of its first row."""
    total_size = sum(r.size for r in ranges)
    assignments = []
    rows_per_shard = Counter()
    for key_range, end_offset in zip(ranges, accumulate(r.size for r in ranges)):
        shard = (2 * end_offset - key_range.size) * num_shards // (2 * total_size)
        assignments.append({"shard": shard, "slot": rows_per_shard[shard]})
        rows_per_shard[shard] += key_range.rows
    return assignments
