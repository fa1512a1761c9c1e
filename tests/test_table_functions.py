"""Test the SQL table functions against the same reference queries as the metric jobs."""

import pytest

from studytide.columns import COUNTERS, METRICS, RATE
from studytide.operators.joins import WIDE_BYTES_SETTING, small_tasks
from studytide.plans.activity.sql import CUT_END, CUT_START, metric_rows_sql
from studytide.plans.activity.table_functions import register_metric_functions
from studytide.session import setting
from tests.support import assert_same_rows, run_sql

RANGE = f"date'{CUT_START}', date'{CUT_END}'"
SQL_TEMPLATES = {
    "engagement": "from {}",
    "interactions": f"select * exclude ({', '.join(METRICS[len(COUNTERS) :])}, {RATE}) from {{}}",
    "performance": f"select * exclude ({', '.join(COUNTERS)}) from {{}} where {RATE} is not null",
}


@pytest.fixture(scope="module", autouse=True)
def registered(replicas):
    register_metric_functions(replicas)


@pytest.mark.parametrize(
    "function, by_user, level, grain, scope",
    [
        ("engagement", True, "LEC", "FORTNIGHT", {}),
        ("engagement", False, "ENV", "WEEK", {}),
        ("engagement", True, "CRS", "MONTH", {"cliente": "'norte'", "space_id": 2}),
        ("interactions", True, "ENV", "SEMESTER", {}),
        ("interactions", False, "SUB", "RANGE", {"environment_id": -1}),
        ("performance", True, "SUB", "YEAR", {}),
        ("performance", False, "SPA", "QUARTER", {}),
    ],
)
def test_matches_reference_sql_across_modes_levels_and_grains(
    spark, awkward_dir, function, by_user, level, grain, scope
):
    named_args = "".join(
        f"p_{name.replace('cliente', 'tenant')} => {value}, "
        for name, value in scope.items()
    )
    named_args += f"p_level => '{level}', p_grain => '{grain}'"
    actual_df = spark.sql(f"select * from {function}({RANGE}, {by_user}, {named_args})")
    condition = " and ".join(
        ["true", *(f"{name} = {value}" for name, value in scope.items())]
    )
    reference_sql = metric_rows_sql(
        grain, [level], by_user, CUT_START, CUT_END, condition
    )
    expected = run_sql(awkward_dir, SQL_TEMPLATES[function].format(reference_sql))
    assert expected.num_rows > 0
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "arguments", [f"{RANGE}, p_level => 'WORLD'", "date'2021-01-01', date'2020-01-01'"]
)
def test_unknown_level_or_reversed_date_range_returns_no_rows(spark, arguments):
    assert spark.sql(f"select * from interactions({arguments})").isEmpty()


def test_partition_count_scales_with_input_size_and_session_config_is_restored(spark):
    def count_shuffle_partitions(num_rows: int) -> int:
        df = spark.range(num_rows)
        with setting(spark, WIDE_BYTES_SETTING, 2**20), small_tasks(df):
            return (
                df.selectExpr("xxhash64(id)", "xxhash64(id, 1)")
                .distinct()
                .rdd.getNumPartitions()
            )

    original_conf = spark.conf.getAll
    assert 2 * count_shuffle_partitions(200_000) <= count_shuffle_partitions(800_000)
    assert spark.conf.getAll == original_conf
