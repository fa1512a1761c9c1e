"""Row numbers and running totals over groups of any size.

A window over a whole group would sort it in a single task. Instead, each group is split into order-preserving
buckets; each bucket is sorted independently and offset by the total of the preceding buckets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.literals import collection_literal
from studytide.sources.files import materialize, get_checkpoint_dir

_HASH_BUCKET_BITS = 14
_ROW_BITS = 33  # monotonically_increasing_id stores the row index in these low bits and the partition ID above them


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``_position``, the running total of ``amount`` sorted by ``order_by``, and the group's ``_total``.

    ``bucket`` must be non-decreasing in the sort order and should have a few thousand distinct values.
    """
    df = df.withColumns(
        {"_cell": F.struct(*group_cols, bucket.alias("_bucket")), "_amount": amount}
    )
    group_window = Window.partitionBy(
        F.lit(0), *(f"_cell.{name}" for name in group_cols)
    )
    offsets_df = (
        df.groupBy("_cell")
        .agg(F.sum("_amount").alias("_size"))
        .select(
            "_cell",
            (
                F.sum("_size").over(group_window.orderBy("_cell._bucket"))
                - F.col("_size")
            ).alias("_before"),
            F.sum("_size").over(group_window).alias("_total"),
        )
    )
    bucket_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(offsets_df, "_cell")
        .withColumn(
            "_position", F.col("_before") + F.sum("_amount").over(bucket_window)
        )
        .drop("_cell", "_amount", "_before")
    )


def with_random_row_number(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Number each group's rows from 1, ordered by a seeded hash of ``key_cols``, which must form a unique key."""
    key_hash = F.xxhash64(F.lit(seed), *key_cols)
    bucket = F.shiftright(key_hash, 64 - _HASH_BUCKET_BITS)
    return with_running_total(df, group_cols, bucket, [key_hash, *key_cols], F.lit(1))


def with_unique_id(df: DataFrame, output_col: str) -> DataFrame:
    """Add a unique ID to every row, including duplicates. Materializing keeps IDs stable across task retries."""
    return materialize(
        df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort all rows and number them from 1. The output partitions follow the same order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    # Range boundaries are sampled, so checkpoint the sorted partitions before counting their rows.
    sorted_df = (
        df.orderBy(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    row_number = (
        F.get(collection_literal(offsets, "array<bigint>"), partition_id)
        + F.col("_id") % 2**_ROW_BITS
    )
    return sorted_df.select(row_number.alias(output_col), *df.columns)
