"""Idempotent merges of incremental loads into stored tables, with limited write amplification."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.sources.files import materialize, scratch_scope, source_bytes
from studytide.sources.frames import collect_small
from studytide.sources.tables import Load, Table

# A keyed table is compacted once appends push it past this growth factor or this number of parts.
_MAX_GROWTH, _MAX_PARTS = 1.25, 32

# Start dates of the second and third loads when replaying a full table.
REPLAY_CUTOFFS = (date(2021, 1, 1), date(2021, 7, 1))


def split_by_arrival(
    df: DataFrame,
    cutoffs: Sequence[date] = REPLAY_CUTOFFS,
    arrival_col: str = "synced_at",
) -> list[DataFrame]:
    """Split rows by arrival time: before the first cutoff, between cutoffs, and from the last cutoff onward."""
    bounds = [F.lit(cutoff).cast(df.schema[arrival_col].dataType) for cutoff in cutoffs]
    lower_filters = [F.lit(True), *(F.col(arrival_col) >= bound for bound in bounds)]
    upper_filters = [*(F.col(arrival_col) < bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def merge_partitions(
    table: Table,
    changes_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    load_id: Load,
) -> None:
    """Merge ``changes_df`` into the table, overwriting only the affected partitions.

    ``combine`` receives the union of those partitions' existing rows and the changes, and returns their new content.
    The load ID is recorded in the same commit as its rows, so retrying after an interruption is idempotent.
    """
    version = table.version()
    if version.includes(load_id):
        return
    partition_col = table.partition_by[0]
    affected_partitions = []
    with scratch_scope(table.spark):
        if version.folders:
            changes_df = materialize(changes_df, "changes")
            affected_partitions = [
                row[0]
                for row in collect_small(
                    changes_df.select(partition_col).distinct(), "partitions"
                )
            ]
            changes_df = (
                table.read()
                .filter(F.col(partition_col).isin(affected_partitions))
                .unionByName(changes_df)
            )
        table.replace_partitions(
            combine(changes_df).hint("rebalance", partition_col),
            affected_partitions,
            load_id,
        )


@dataclass(frozen=True)
class KeyedTable:
    """An unpartitioned merge-on-read table with one row per key, where any load may update any key.

    ``combine`` reduces rows to one per key. Small loads are appended and merged on read. The table is
    compacted only once enough appends accumulate, which avoids a full rewrite for every micro-batch.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        version = self.table.version()
        df = self.table.read(version.number)
        return self.combine(df) if len(version.folders) > 1 else df

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the given keys. For a small key set, the table is scanned but not shuffled."""
        return self.combine(
            self.table.read().join(keys_df, keys_df.columns, "left_semi")
        )

    def upsert(self, df: DataFrame, load_id: Load) -> None:
        """Insert new keys and update existing ones, unless the load has already been applied."""
        self.table.append(self.combine(df), load_id)
        version = self.table.version()
        current_df = self.table.read()
        last_compacted_df = self.table.read(version.number - len(version.folders) + 1)
        if len(version.folders) > _MAX_PARTS or source_bytes(
            current_df
        ) > _MAX_GROWTH * source_bytes(last_compacted_df):
            self.table.compact(self.combine(current_df))


def make_sum_combiner(
    key_cols: Sequence[str], sum_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``combine`` function that sums ``sum_cols`` per key."""
    return lambda df: df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
