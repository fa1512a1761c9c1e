"""Streaming large rows through a task, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 2**23


def map_partition_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Feed each partition's rows to ``transform``, which yields tuples of the given ``columns``."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in transform(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            held.append(row)
            size += sum(
                len(value) if isinstance(value, str | bytes) else 8 for value in row
            )
            if size >= _BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*held))), schema=schema)
                held, size = [], 0
        if held:
            yield pa.record_batch(list(map(list, zip(*held))), schema=schema)

    return rows.mapInArrow(per_partition, columns)
