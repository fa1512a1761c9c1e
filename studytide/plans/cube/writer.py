"""Columnar Parquet writer for the cube.

A state represents many rows that differ only in their dates. Spark's writer would re-encode its name columns for
every row. Here each task dictionary-encodes them once and repeats the indices, producing the same rows in
standard Parquet.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import GRAIN, LEVEL
from studytide.functions.periods import Calendar, period_bounds
from studytide.operators.series import split_states_by_quarter, explode_state_periods
from studytide.sources.schemas import CUBE_SCHEMA

START_QUARTER = "start_quarter"
PERIOD_DATE_RENAMES = {
    "period_start_date": "data_inicio",
    "period_end_date": "data_fim",
}

# Each task buffers this many bytes of states, plus one row group of expanded rows, at a time.
_BLOCK_BYTES = 16 * 2**20
_GROUP_ROWS = 400_000


class CubeStates(NamedTuple):
    """Compact cube rows: instead of dates, each state has period indices (``slots``) and a repeat count (``copies``)."""

    states: DataFrame
    calendar: Calendar

    def rows(self) -> DataFrame:
        """Expand the states into the cube's 26 columns, repeating each period's row ``copies`` times."""
        # The cube is partitioned by quarter, and switching output files every few rows is much slower.
        split_df = split_states_by_quarter(self.states, self.calendar)
        repeated_df = split_df.withColumn(
            "_copy", F.expr("explode(sequence(1L, copies))")
        )
        return (
            explode_state_periods(repeated_df, self.calendar)
            .withColumnsRenamed(PERIOD_DATE_RENAMES)
            .select(CUBE_SCHEMA.names)
        )

    def write(
        self, system: fs.FileSystem, root: str, stats_cols: Sequence[str]
    ) -> None:
        """Write ``rows()`` to ``root``, partitioned by level, grain and quarter, with statistics for ``stats_cols``.

        Files are written with an underscore prefix so that readers skip them. Only files from the task attempts
        that Spark accepts are then committed by renaming.
        """
        periods = self.calendar.periods
        row_group_size = _GROUP_ROWS
        data_cols = [name for name in CUBE_SCHEMA.names if name not in (LEVEL, GRAIN)]
        dates = pa.record_batch(
            {
                new: [getattr(period, old) for period in periods]
                for old, new in PERIOD_DATE_RENAMES.items()
            }
        )
        quarter_dirs = [
            f"{GRAIN}={_escape_partition_value(period.grain)}/{START_QUARTER}={period_bounds(period.period_start_date, 'QUARTER')[0]}"
            for period in periods
        ]
        options = {
            "compression": "zstd",
            "write_statistics": list(stats_cols),
            "store_schema": False,
        }

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filename = f"part-{uuid.uuid4().hex}.parquet"
            writers = {}
            with ExitStack() as open_files:
                for batch in _coalesce_batches(batches):
                    for folder, row_group in _iter_row_groups(
                        batch, dates, quarter_dirs, row_group_size
                    ):
                        row_group = row_group.select(data_cols)
                        if folder not in writers:
                            system.create_dir(f"{root}/{folder}")
                            writer = pq.ParquetWriter(
                                f"{root}/{folder}/_{filename}",
                                row_group.schema,
                                system,
                                **options,
                            )
                            writers[folder] = open_files.enter_context(writer)
                        writers[folder].write_batch(row_group)
            if writers:
                yield pa.record_batch(
                    {"folder": list(writers), "name": [filename] * len(writers)}
                )

        for folder, filename in (
            self.states.drop(GRAIN)
            .mapInArrow(write_partition, "folder string, name string")
            .collect()
        ):
            system.move(f"{root}/{folder}/_{filename}", f"{root}/{folder}/{filename}")


def _escape_partition_value(value: str) -> str:
    """Percent-encode a partition value for use in a directory name."""
    return "".join(
        f"%{ord(char):02X}" if char.isascii() and not char.isalnum() else char
        for char in value
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_row_groups(
    states: pa.RecordBatch,
    dates: pa.RecordBatch,
    quarter_dirs: Sequence[str],
    row_group_size: int,
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield expanded row groups by partition, in state order. ``dates`` and ``quarter_dirs`` are indexed by slot."""
    state_cols = {
        name: (
            column.dictionary_encode()
            if column.type in (pa.string(), pa.large_string())
            else column
        )
        for name, column in zip(states.schema.names, states.columns)
        if name not in ("slots", "copies")
    }
    levels, (folders, slot_to_folder) = state_cols.pop(LEVEL), np.unique(
        quarter_dirs, return_inverse=True
    )
    state_indices = states["slots"].value_parent_indices().to_numpy()
    slots = states["slots"].flatten().to_numpy()
    partition_ids = (
        levels.indices.to_numpy()[state_indices] * len(folders)
        + slot_to_folder.astype(np.int32)[slots]
    )
    for partition_id in np.flatnonzero(np.bincount(partition_ids)):
        row_indices, (level_idx, folder_idx) = np.flatnonzero(
            partition_ids == partition_id
        ), divmod(partition_id, len(folders))
        for chunk in _repeat_in_chunks(
            row_indices,
            states["copies"].to_numpy()[state_indices[row_indices]],
            row_group_size,
        ):
            values = pa.record_batch(state_cols).take(state_indices[chunk])
            row_dates = dates.take(slots[chunk])
            row_group = pa.record_batch(
                values.columns + row_dates.columns,
                values.schema.names + row_dates.schema.names,
            )
            yield f"{LEVEL}={levels.dictionary[level_idx]}/{folders[folder_idx]}", row_group


def _repeat_in_chunks(
    values: np.ndarray, counts: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the result of ``np.repeat`` in chunks of at most ``chunk_size``, even if a single count is larger."""
    ends = np.cumsum(counts)
    for start in range(0, ends[-1], chunk_size):
        first, last = np.searchsorted(ends, [start, start + chunk_size])
        yield np.repeat(
            values[first : last + 1],
            np.diff(ends[first : last + 1].clip(max=start + chunk_size), prepend=start),
        )


# Pickle these functions by value with the task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
