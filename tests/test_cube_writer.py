"""Test that the Arrow and Spark write paths expand cube states into the same stored rows."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from studytide.columns import (
    CATEGORY,
    CONTEXT_IDS,
    CONTEXT_NAMES,
    GRAIN,
    LEVEL,
    METRICS,
)
from studytide.functions.periods import Calendar
from studytide.plans.cube.adhoc import get_default_cube
from studytide.plans.cube.classification import cube_rows
from studytide.plans.cube.writer import CubeStates
from studytide.session import setting
from studytide.sources.files import Folder
from tests.support import assert_same_rows

CALENDAR = Calendar(date(2020, 1, 1), date(2020, 6, 30), ["MONTH", "WEEK"])


@pytest.fixture
def states(spark) -> CubeStates:
    classified_df = spark.range(0, 12, numPartitions=2).selectExpr(
        "concat('t', id % 2) as cliente",
        "id as user_id",
        "if(id = 3, null, concat('usuário ', id)) as user_name",
        *(
            f"nullif(id % 3, {depth}) as {name}"
            for depth, name in enumerate(CONTEXT_IDS)
        ),
        *(f"string(null) as {name}" for name in CONTEXT_NAMES),
        f"if(id % 4 = 0, 'ENV', 'CRS') as {LEVEL}",
        f"if(id % 3 = 0, 'MONTH', 'WEEK') as {GRAIN}",
        "if(id % 3 = 0, array(0, 2, 5), sequence(6, 32, int(id))) as slots",
        "if(id = 5, 70, 1 + id % 2) as copies",
        *(f"id % 5 as {name}" for name in METRICS),
        f"string(id % 4) as {CATEGORY}",
    )
    return cube_rows(classified_df, CALENDAR, date(2022, 4, 1))


def test_arrow_writer_stores_all_rows_in_bounded_row_groups(
    spark, workspace, states, monkeypatch
):
    monkeypatch.setattr("studytide.plans.cube.writer._GROUP_ROWS", 20)
    monkeypatch.setattr("studytide.plans.cube.writer._BLOCK_BYTES", 600)
    cube = get_default_cube(workspace)
    expected = states.rows()
    with (
        patch.object(DataFrameWriter, "parquet", side_effect=AssertionError),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2),
    ):
        cube.replace([states])
    assert_same_rows(cube.read(), expected)
    footers = [
        pq.read_metadata(path) for path in Path(cube.table.path).rglob("*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == expected.count()
    assert (
        max(
            footer.row_group(index).num_rows
            for footer in footers
            for index in range(footer.num_row_groups)
        )
        == 20
    )


def test_falls_back_to_spark_writer_when_arrow_cannot_access_folder(workspace, states):
    cube = get_default_cube(workspace)
    with patch.object(Folder, "create_for_arrow", return_value=None):
        cube.replace([states, states])
    assert_same_rows(cube.read(), states.rows().union(states.rows()))


def test_overwrite_with_empty_states_produces_empty_cube(workspace, states):
    cube = get_default_cube(workspace)
    cube.replace([states])
    cube.replace([states._replace(states=states.states.filter("user_id < 0"))])
    assert cube.read().isEmpty()


def test_sources_with_different_calendars_are_committed_in_one_version(
    workspace, states
):
    cube = get_default_cube(workspace)
    later_states = states._replace(
        calendar=Calendar(date(2020, 4, 1), date(2020, 9, 30), ["MONTH", "WEEK"])
    )
    cube.replace([states, later_states])
    assert cube.table.version().number == 1
    assert_same_rows(cube.read(), states.rows().union(later_states.rows()))
