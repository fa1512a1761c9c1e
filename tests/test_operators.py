"""Test the relational operators against brute-force reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from studytide.columns import COUNTERS, RATE
from studytide.operators.ancestry import find_roots, subtree_totals
from studytide.operators.joins import (
    attach_summary,
    broadcast_if_small,
    fan_out_join,
    salt_hot_keys,
    spread_join,
)
from studytide.operators.kmeans import ConvergenceError, run_until_converged
from studytide.operators.mixture import mixture_sweep
from studytide.operators.neighbours import nearest_neighbours
from studytide.operators.quantiles import compute_exact_quantiles, value_counts
from studytide.operators.ranking import with_global_row_number, with_random_row_number
from studytide.plans.studies.queries import approx_feature_quartiles
from studytide.sources.frames import SMALL_ROWS, create_local_df
from tests.support import to_pandas, assert_same_rows, sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    return spark.range(90).selectExpr(
        "id", "case when id < 30 then 0 when id < 85 then id end as key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_spread_join_matches_unsalted_join(spark, salted, skewed, how):
    dimension = spark.createDataFrame(
        [(0, "a"), (0, "b"), (40, "c"), (7, "d"), (None, "e")], "key long, name string"
    )
    assert_same_rows(
        spread_join(skewed, dimension, ["key"], how), skewed.join(dimension, "key", how)
    )


def test_salting_splits_only_hot_keys(spark, salted, skewed):
    salted_df, dimension, join_keys = salt_hot_keys(
        skewed, spark.range(90).toDF("key"), ["key"]
    )
    assert (
        salted_df.where("key = 0")
        .groupBy(join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 10
    )
    assert dimension.count() == 89 + 10


def test_salting_distributes_null_keys(spark, salted, skewed):
    salted_df, _, join_keys = salt_hot_keys(
        skewed, spark.range(90).toDF("key"), ["key"]
    )
    assert salted_df.where("key is null").select(join_keys).distinct().count() == 5


def test_fan_out_join_distributes_key_skewed_on_both_sides(spark, salted, skewed):
    right = skewed.withColumnRenamed("id", "other")
    joined = fan_out_join(skewed, right, ["key"])
    assert_same_rows(joined, skewed.join(right, "key"))
    partition_ids = (
        to_pandas(joined.withColumn("task", F.spark_partition_id()))
        .query("key == 0")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.5


def test_attach_summary_handles_summary_too_large_to_broadcast(spark, skewed):
    summary = spark.range(SMALL_ROWS + 1).selectExpr("id as key", "2 * id as twice")
    assert broadcast_if_small(summary) is None
    assert_same_rows(
        attach_summary(skewed, summary, ["key"]),
        skewed.selectExpr("key", "id", "2 * key as twice"),
    )


def test_global_row_numbers_follow_sort_order(spark):
    df = spark.range(500).selectExpr("id", "id * 7919 % 13 as key").repartition(5)
    ranked = sorted_rows(with_global_row_number(df, [F.desc("key"), "id"], "position"))
    assert [row[0] for row in ranked] == list(range(1, 501))
    assert ranked == sorted(ranked, key=lambda row: (-row[2], row[1]))


def test_random_row_numbers_are_consecutive_and_independent_of_partitioning(skewed):
    ranked = with_random_row_number(skewed, ["key"], ["id"])
    assert sorted(
        row["_position"] for row in ranked.where("key = 0").collect()
    ) == list(range(1, 31))
    assert ranked.where("key is null and _total = 5").count() == 5
    assert_same_rows(
        with_random_row_number(skewed.repartition(7), ["key"], ["id"]), ranked
    )


def test_quantiles_are_exact_across_signs_and_magnitudes(spark):
    rng = np.random.default_rng(1)
    groups = {
        "wide": [
            *(rng.normal(size=200) * 10.0 ** rng.integers(-8, 8, 200)),
            0.0,
            0.0,
            1e300,
            -5e-324,
        ],
        "tied": [0.0] * 50 + [1.0, 1.0001, 1.0002] * 20,
        "single": [-3.0],
    }
    records = [
        {"name": name, "value": value}
        for name, values in groups.items()
        for value in (*values, None)
    ]
    counts = value_counts(
        create_local_df(spark, records, "name string, value double"), ["name"]
    )
    quantiles = {
        "lowest": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "p90": 0.9,
        "highest": 1.0,
    }
    actual = {
        name: values
        for name, *values in compute_exact_quantiles(
            counts, ["name"], quantiles
        ).collect()
    }
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, list(quantiles.values())), rel=1e-12, abs=0
        )


def test_roots_and_subtree_totals_of_deep_chain_ignore_unrelated_cycles(spark):
    parents = {
        0: 999,
        **{node: node - 1 for node in range(1, 33)},
        50: 51,
        51: 52,
        52: 50,
        53: 53,
        54: 50,
        60: None,
    }
    nodes = spark.createDataFrame(
        [("t", *edge) for edge in parents.items()],
        "cliente string, id long, parent_id long",
    )
    roots, max_depth = find_roots(nodes)
    assert sorted_rows(roots) == [("t", node, 0, node) for node in range(33)] + [
        ("t", 60, 60, 0)
    ]
    chain = nodes.where("id < 33").selectExpr(
        "cliente", "id", "nullif(parent_id, 999) as parent_id", "id as amount"
    )
    totals = subtree_totals(chain, ["amount"], max_depth)
    assert sorted_rows(totals) == [
        ("t", node, sum(range(node, 33))) for node in range(33)
    ]


def test_find_roots_matches_naive_traversal_on_random_trees(spark):
    rng = random.Random(8)
    parents = {
        node: rng.choices([node - rng.randint(1, 3), None, -9], [60, 1, 1])[0]
        for node in range(600)
    }

    def get_root_and_depth(node: int) -> tuple[int, int]:
        depth = 0
        while parents[node] in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    nodes = spark.createDataFrame(
        [("t", *edge) for edge in parents.items()],
        "cliente string, id long, parent_id long",
    )
    roots, max_depth = find_roots(nodes, carried=["parent_id"])
    assert sorted_rows(roots) == [
        ("t", node, parent, *get_root_and_depth(node))
        for node, parent in parents.items()
    ]
    assert max_depth == max(get_root_and_depth(node)[1] for node in parents) > 32


@pytest.mark.parametrize("cell_points", [4, 10_000])
def test_nearest_neighbours_match_brute_force_search(spark, salted, cell_points):
    rng = random.Random(3)

    def make_points(count: int, group: str) -> list[tuple]:
        return [
            (group, float(int(rng.expovariate(0.2))), float(rng.randint(-4, 4)))
            for _ in range(count)
        ]

    candidates = pd.DataFrame(
        make_points(400, "many") + make_points(3, "few"), columns=["name", "x", "y"]
    ).reset_index(names="id")
    query_points = {
        *make_points(150, "many"),
        *make_points(4, "few"),
        ("many", 1e6, 0.5),
        ("none", 0.0, 0.0),
    }
    queries = spark.createDataFrame(
        sorted(query_points), "name string, x double, y double"
    )
    actual = nearest_neighbours(
        queries, spark.createDataFrame(candidates), ["name"], ["x", "y"], 5, cell_points
    )

    def brute_force_knn(name: str, x: float, y: float) -> list[int]:
        group_df = candidates[candidates.name == name]
        return [
            key
            for _, key in sorted(
                zip((group_df.x - x) ** 2 + (group_df.y - y) ** 2, group_df.id)
            )[:5]
        ]

    expected = {
        query: brute_force_knn(*query) for query in query_points if query[0] != "none"
    }
    assert {
        row[:3]: [neighbour.id for neighbour in row.neighbours]
        for row in actual.collect()
    } == expected


def test_approx_quartiles_are_within_rank_tolerance(spark, tmp_path):
    num_rows = 60_000
    features = (
        f"xxhash64(id, {i}) % {10**i} as {name}" for i, name in enumerate(COUNTERS, 1)
    )
    rate = f"case id % 9 when 0 then null when 1 then double('nan') else sin(id) end as {RATE}"
    history = spark.range(num_rows).selectExpr(
        "'t' as cliente", "'ENV' as nivel_agregacao", *features, rate
    )
    history.write.parquet(f"{tmp_path}/engagement_history.parquet")
    history_pdf = to_pandas(history)
    estimates = to_pandas(approx_feature_quartiles(spark, str(tmp_path)))
    assert len(estimates) == 5 * 4
    for feature, actual in estimates.sort_values("percent").groupby("feature"):
        values = np.sort(history_pdf[feature].dropna())
        target_ranks = len(values) * actual.percent.to_numpy() / 100
        tolerance = 0.001 * len(values) + 1
        first, last = (
            np.searchsorted(values, actual.estimate, side) for side in ("left", "right")
        )
        assert list(actual.percent) == [25, 50, 75, 99] and set(actual.value_count) == {
            len(values)
        }
        assert (
            all(first < last)
            and all(first + 1 <= target_ranks + tolerance)
            and all(last >= target_ranks - tolerance)
        )


def test_unconverged_fit_raises_convergence_error(spark):
    points = spark.range(50).selectExpr("double(id * id) as x", "1L as weight")
    with pytest.raises(ConvergenceError, match="after 1 rounds"):
        run_until_converged(
            points, (), ["x"], {(): np.array([[0.0], [1.0]])}, max_rounds=1
        )
    with pytest.raises(ConvergenceError, match="after 1 rounds"):
        mixture_sweep(points, ["x"], [2], max_rounds=1)
