import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studytide.llm import near_duplicates as search
from studytide.llm import queries
from studytide.llm.components import connected_components
from studytide.llm.minhash import MinMaxHash
from studytide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    create_df,
    near_duplicates,
    generate_text,
    build_shingle_set,
    find_connected_components,
    read_table_rows,
    add_conflicting_columns,
)


@settings(deadline=None)
@given(
    st.lists(st.text("aAb é\n\x00\u00a0", max_size=60), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashed = MinMaxHash(width).shingle_sets(pa.array(texts))
    expected = [build_shingle_set(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, expected))
    for row, shingles in enumerate(expected):
        assert len(np.intersect1d(hashed.row(0), hashed.row(row))) == len(
            expected[0] & shingles
        )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher, errors = MinMaxHash(width=3), []
    for seed in range(200):
        texts = [
            generate_text(seed, 120),
            replace_random_words(generate_text(seed, 120), seed, 8),
        ]
        shingles_a, shingles_b = (build_shingle_set(text, 3) for text in texts)
        sig_a, sig_b = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
        errors.append(
            (sig_a == sig_b).mean(axis=1)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert np.abs(np.mean(errors, axis=0)).max() < 0.01
    assert np.mean(errors, axis=1).var() < 0.65 * np.var(errors, axis=0).min()


def test_rejects_too_few_permutations():
    with pytest.raises(ValueError, match="miss rate"):
        MinMaxHash(permutations=2).band_length()


def test_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[50], node) for node in nodes[51:250]),
        (7, 7),
    ]
    edges += [*zip(nodes[250::2], nodes[251::2])] * 2
    expected = [
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    ]
    assert to_multiset(
        connected_components(
            create_df(spark, edges, "a long, b long"), links_per_task=150
        )
    ) == to_multiset(expected)


def test_near_duplicate_groups_on_sample_corpus(spark, sample_dir):
    expected = near_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_large_buckets_have_no_false_negatives_or_positives(spark, salted):
    rng = random.Random(2)
    variants = [generate_text(1, 150)]
    for seed in range(130):
        variants.append(
            replace_random_words(
                rng.choice(variants), seed, rng.choice([1, 2, 3, 4, 5, 9])
            )
        )
    shared_prefix_texts = [
        generate_text(2, 80) + " " + generate_text(seed, rng.randint(2, 25))
        for seed in range(100, 170)
    ]
    texts = [*variants, *shared_prefix_texts, *[variants[5]] * 40]
    docs = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = find_near_duplicates(
        create_df(spark, docs), MinMaxHash(width=3, percent=85), block_bytes=20_000
    )
    assert to_multiset(actual) == to_multiset(near_duplicates(docs, 3, 85))


def test_prunes_templated_candidate_pairs_that_cannot_reach_threshold(spark):
    def make_templated_doc(doc_id: int, extra_words: int) -> tuple[int, str]:
        return doc_id, " ".join(
            [
                *(f"w{i}" for i in range(104)),
                *(f"d{doc_id}x{n}" for n in range(extra_words)),
            ]
        )

    # All documents share 100 shingles, so a pair matches if it has at most 25 unshared shingles in total.
    docs = [make_templated_doc(doc_id, 23 + doc_id % 3) for doc_id in range(300)] + [
        make_templated_doc(300, 1)
    ]
    with patch.object(search, "_confirmed", wraps=search._confirmed) as verify_spy:
        actual = find_near_duplicates(create_df(spark, docs), block_bytes=20_000)
    assert (
        to_multiset(actual) == to_multiset(near_duplicates(docs, 5, 80))
        and actual.filter("kept").count() == 101
    )
    assert verify_spy.call_args.args[0].count() < len(docs)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(3, 120_000)
    words = [f"w{i}" for i in range(24)]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\n words",
        "é é 😀 漢字 ß ß",
        long_text,
        replace_random_words(long_text, 1, 900),
    ]
    texts += boundary_texts
    docs = [
        *enumerate(texts),
        (None, "one"),
        (3, "one"),
        (90, "two words"),
        (90, "x y z"),
        (91, "X y z"),
        (91, None),
    ]
    assert to_multiset(
        find_near_duplicates(add_conflicting_columns(create_df(spark, docs)))
    ) == to_multiset(near_duplicates(docs, 5, 80))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(4, 200)
    expected = [
        (1, text),
        (5, generate_text(5, 50)),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = create_df(
        spark,
        [
            *expected,
            (1, text),
            (2, text.upper()),
            (3, replace_random_words(text, 1, 2)),
            (3, replace_random_words(text, 1, 2)),
        ],
    )
    assert to_multiset(
        drop_near_duplicates(add_conflicting_columns(docs))
    ) == to_multiset(add_conflicting_columns(create_df(spark, expected)))


def test_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [])).count() == 0
