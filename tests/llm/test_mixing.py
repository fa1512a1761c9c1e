import math
from itertools import cycle

import pytest

from studytide.llm import mixing, queries
from studytide.llm.mixing import Recipe, mix_sources, plan_mix, compute_source_targets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    read_table_rows,
    add_conflicting_columns,
    extract_words,
)
from tests.support import to_pandas, get_query_plan

DOCS_SCHEMA = "doc_id long, text string, source string"


def allocate_capped_budget(
    sizes: list[int], weights: list[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate the budget by weight, iteratively capping sources at ``max_epochs`` and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            (
                max_epochs * size
                if source in capped
                else weight and remaining_budget * weight / uncapped_weight
            )
            for source, (size, weight) in enumerate(zip(sizes, weights))
        ]
        over_cap = {
            source
            for source, size in enumerate(sizes)
            if targets[source] > max_epochs * size
        }
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("budget", [0.2, 1.5, 9])
@pytest.mark.parametrize("weights", [(5, 2, 1), {"B": 1, "b": 3, None: 2}])
def test_source_targets_redistribute_budget_over_cap(spark, weights, budget):
    sources = ["", "B", "a", "b", "é", None]
    sizes = [10, 900, 0, 40, 300, 75]
    source_weights = (
        [weights.get(name, 0) for name in sources]
        if isinstance(weights, dict)
        else [*weights, *weights]
    )
    sizes_df = create_df(spark, zip(sources, sizes), "source string, source_size long")
    actual = compute_source_targets(sizes_df, Recipe(weights, budget, 2))
    expected = dict(
        zip(sources, allocate_capped_budget(sizes, source_weights, budget, 2))
    )
    assert dict(actual.select("source", "target").collect()) == pytest.approx(expected)


def test_source_mix_on_sample_corpus(spark, sample_dir):
    plan = to_pandas(queries.source_mix(spark, sample_dir))
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    assert dict(zip(plan.doc_id, plan["size"])) == {
        doc_id: len(extract_words(text)) for doc_id, text in texts.items()
    }
    by_source = plan.groupby("source")
    sizes = by_source["size"].sum().tolist()
    expected = allocate_capped_budget(
        sizes, [weight for weight, _ in zip(cycle((5, 2, 1)), sizes)], 1.5, 2
    )
    assert by_source.target.first().tolist() == pytest.approx(expected)
    assert (
        (by_source.taken.sum() - expected).abs() <= by_source["size"].max() / 2 + 1e-6
    ).all()
    assert (plan.taken <= 2 * plan["size"]).all()


def test_deep_sampling_tree_preserves_total_and_inclusion_probabilities(spark):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('w ', int(pow(4, id % 3))) as text", "'hot' as source"
    )
    config = Recipe([1], budget=1.3, fan_in=8)
    plan = to_pandas(plan_mix(docs, config))
    assert set(plan.copies) == {1, 2}
    assert abs(plan.taken.sum() - 1.3 * plan["size"].sum()) <= 8
    assert plan.groupby("size").copies.mean().tolist() == pytest.approx(
        [1.3] * 3, abs=0.04
    )
    assert to_multiset(plan_mix(docs.repartition(7), config)) == to_multiset(
        plan.itertuples(index=False)
    )


def test_edge_case_rows_are_replicated_per_plan_with_all_columns(spark, monkeypatch):
    rows = [
        (doc_id, text, source)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for source in ("a", None)
    ]
    rows += [
        (None, "no id", "a"),
        (None, "none either", None),
        (50, "long " * 200_000, "b"),
    ]
    rows += [(51, "same row", "c")] * 2
    docs = add_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA))
    config = Recipe([1], budget=1.2, max_epochs=2.5)
    plan = plan_mix(docs, config).collect()
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(extract_words(row[1]))) for row in rows
    )
    for row in plan:
        expected = row.size and row.target / row.source_size
        assert math.floor(expected) <= row.copies <= math.ceil(expected)

    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", 0)
    mixed = mix_sources(docs, config)
    assert (
        mixed.columns == docs.columns
        and not to_multiset(mixed).keys() - to_multiset(docs).keys()
    )
    planned = ((row.doc_id, row.source) for row in plan for _ in range(row.copies))
    assert to_multiset(mixed.select("doc_id", "source")) == to_multiset(planned)
    assert "Python" not in get_query_plan(mixed)


def test_empty_input(spark):
    assert (
        plan_mix(create_df(spark, [], DOCS_SCHEMA), queries.DEFAULT_MIX_CONFIG).count()
        == 0
    )
