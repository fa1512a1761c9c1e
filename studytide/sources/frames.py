"""Helpers for moving small datasets between the driver and DataFrames, with row limits on collection."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SMALL_ROWS = 100_000


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``records`` that the planner treats as a local relation of known size."""
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in declared_schema]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(nullable_schema)),
        nullable_schema,
    )


def collect_up_to(df: DataFrame, limit: int = SMALL_ROWS) -> list[Row] | None:
    """Collect ``df`` to the driver, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_small(
    df: DataFrame, description: str, limit: int = SMALL_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as settings or model parameters. Raise if it exceeds ``limit`` rows."""
    rows = collect_up_to(df, limit)
    if rows is None:
        raise ValueError(f"expected at most {limit} rows of {description}")
    return rows


def collect_to_local_df(df: DataFrame, description: str) -> DataFrame:
    """Collect a small DataFrame into a local relation so that reusing it does not trigger another job."""
    return create_local_df(
        df.sparkSession,
        (row.asDict(True) for row in collect_small(df, description)),
        df.schema,
    )


def create_keyed_df(
    template_df: DataFrame,
    group_cols: Sequence[str],
    records: Mapping[tuple, Mapping],
    value_ddl: str,
) -> DataFrame:
    """Create a local DataFrame with one record per group key, taking the key column types from ``template_df``."""
    schema = StructType(
        [template_df.schema[name] for name in group_cols]
        + StructType.fromDDL(value_ddl).fields
    )
    return create_local_df(
        template_df.sparkSession,
        ({**dict(zip(group_cols, key)), **row} for key, row in records.items()),
        schema,
    )
