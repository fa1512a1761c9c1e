import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from studytide.llm import queries
from studytide.llm.sharding import Layout, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import to_pandas, get_query_plan


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_balanced_shards_on_sample_corpus(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir)
    assignments = to_pandas(result)
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert to_multiset(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == to_multiset(expected)
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16))
    assert (sizes - sizes.mean()).abs().max() <= assignments["size"].max()
    assert "Python" not in get_query_plan(result)


def test_shards_stay_balanced_with_heavily_duplicated_text(spark):
    text_expr = "if(id % 3 = 0, repeat('hot', 40), repeat(string(id div 6), int(id div 6 % 50) + 1))"
    docs = spark.range(30_000).selectExpr("id as doc_id", f"{text_expr} as text")
    config = Layout(8, range_rows=100)
    assignments = to_pandas(assign_shards(docs, config))
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    assert (sizes / sizes.mean() - 1).abs().max() <= 2 * config.tolerance
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text.pop("hot" * 40) >= 3 and (shards_per_text == 1).all()
    assert to_multiset(assign_shards(docs.repartition(5), config)) == to_multiset(
        assignments.itertuples(index=False)
    )


@pytest.mark.parametrize(
    "hot_id, hot_text, key",
    [("7", "repeat('hot', 40)", None), ("null", "repeat(string(id), 30)", "doc_id")],
)
def test_shards_stay_balanced_with_skewed_key_and_id(spark, hot_id, hot_text, key):
    docs = spark.range(9000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) as doc_id",
        f"if(id % 3 = 0, {hot_text}, repeat(string(id), 30)) as text",
        "id",
    )
    config = Layout(8, range_rows=200)
    assignments = to_pandas(assign_shards(docs, config, F.col(key) if key else None))
    assert sorted(assignments.id) == list(range(9000))
    assert_contiguous_slots(assignments)
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(sizes) == 8
        and (sizes / sizes.mean() - 1).abs().max() <= 2 * config.tolerance
    )


def test_written_shards_are_sorted_by_custom_key(spark, tmp_path):
    docs = spark.range(500).selectExpr(
        "id as doc_id", "repeat('x', int(id % 9)) as text"
    )
    write_shards(docs, f"{tmp_path}/shards", Layout(4), key=-F.col("doc_id"))
    stored = to_pandas(spark.read.parquet(f"{tmp_path}/shards")).sort_values(
        ["shard", "slot"]
    )
    assert (
        stored.doc_id.tolist() == list(range(499, -1, -1))
        and stored.shard.nunique() == 4
    )


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (-(2**63), "é" * 1_000_000),
    ]
    docs = add_conflicting_columns(create_df(spark, rows))
    assignments = assign_shards(docs, Layout(5))
    added_columns = ["size", "shard", "slot"]
    assert to_multiset(assignments.drop(*added_columns)) == to_multiset(
        docs.drop(*added_columns)
    )
    assert to_multiset(assignments.select("size")) == to_multiset(
        (len((text or "").encode()) + 1,) for _, text in rows
    )
    assert_contiguous_slots(to_pandas(assignments))


def test_empty_input(spark):
    assert assign_shards(create_df(spark, []), Layout(3)).count() == 0
