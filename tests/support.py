"""Test helpers for running SQL on source tables, comparing results, and computing brute-force clustering metrics."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from studytide.sources.replicas import source_path
from studytide.sources.schemas import SOURCE_SCHEMAS
from studytide.sources.tables import Table


def run_sql(data_dir: str, sql: str, **extra_tables: DataFrame | pa.Table) -> pa.Table:
    """Run a DuckDB query against the source tables and any ``extra_tables``, registered by keyword name."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.execute(
                f"create view {table} as from '{source_path(data_dir, table)}'"
            )
        for name, data in extra_tables.items():
            connection.register(name, to_arrow(data))
        return connection.sql(sql).to_arrow_table()


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return to_arrow(data).to_pandas()


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first so rounding errors do not affect the order."""
    table = to_arrow(data)
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        if actual_row != expected_row and not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(
                f"columns {actual.column_names}\nfound  {actual_row}\nwanted {expected_row}"
            )


def assert_same_rows_on_expected_columns(
    actual: DataFrame | pa.Table, expected: pa.Table
) -> None:
    """Run ``assert_same_rows`` on only the columns present in ``expected``."""
    assert_same_rows(to_arrow(actual).select(expected.column_names), expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stopped_at_commit(target_suffix: str) -> Iterator[None]:
    """Inject and expect a pre-commit failure on a table whose ``<path>@<branch>`` ends with ``target_suffix``."""
    original_commit = Table._commit

    def commit_or_fail(table: Table, version) -> None:
        if f"{table.path}@{table.branch}".endswith(target_suffix):
            raise RuntimeError("stopped by the test")
        original_commit(table, version)

    with patch.object(Table, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def compute_pairwise_distances(points, other_points) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points, float)[:, None] - np.asarray(other_points, float)[None],
        axis=2,
    )


def compute_group_means(
    points: np.ndarray, groups: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    weights = np.ones(len(points)) if weights is None else weights
    return np.array(
        [
            np.average(points[groups == g], axis=0, weights=weights[groups == g])
            for g in np.unique(groups)
        ]
    )


def compute_nearest_centroid_agreement(points, clusters, weights) -> float:
    points = np.asarray(points, float)
    clusters = np.asarray(clusters)
    weights = np.asarray(weights)
    nearest = np.unique(clusters)[
        compute_pairwise_distances(
            points, compute_group_means(points, clusters, weights)
        ).argmin(axis=1)
    ]
    return np.average(nearest == clusters, weights=weights)


def compute_exact_silhouettes(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    scores = []
    for distances, cluster in zip(compute_pairwise_distances(points, points), clusters):
        in_cluster = clusters == cluster
        intra_dist = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            distances[clusters == other].mean() for other in set(clusters) - {cluster}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if in_cluster.sum() > 1 and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)


def standardise(values: np.ndarray) -> np.ndarray:
    """Compute z-scores using the sample standard deviation. Constant columns become 0."""
    non_constant = np.ptp(values, axis=0) > 0
    scores = np.zeros(values.shape)
    if non_constant.any():
        scores[:, non_constant] = (values - values.mean(axis=0))[
            :, non_constant
        ] / values[:, non_constant].std(axis=0, ddof=1)
    return scores


def damp(values) -> np.ndarray:
    return np.log1p(np.asarray(values, float).clip(min=0))


def assert_schema_and_unique_key(
    df: DataFrame, schema_ddl: str, key: str
) -> pd.DataFrame:
    """Assert that ``df`` is non-empty, matches ``schema_ddl`` and is unique on ``key``, then return it as pandas."""
    assert df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    pdf = to_pandas(df)
    assert len(pdf) and not pdf.duplicated(key.split()).any()
    return pdf
