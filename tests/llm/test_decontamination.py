import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from studytide.llm import queries
from studytide.llm.decontamination import (
    Matching,
    contamination_report,
    decontaminate,
    find_leaks,
)
from studytide.llm.simhash import HammingIndex
from studytide.llm.text import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    create_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(1000 + item_id, num_words))
    for item_id, num_words in enumerate([8, 15, 15, 31, 32, 60])
]
BENCHMARK_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_best_matches_brute_force(
    docs: list[tuple], items: list[tuple], config: Matching
) -> list[tuple]:
    """Return the best match for each document and benchmark item by scanning every sliding window."""

    def count_bigrams(words: list[str]) -> Counter:
        return Counter(zip(words, words[1:]))

    def compute_simhash(words: list[str]) -> int:
        hashes = Texts(pa.array(words)).words().values.tolist()
        return sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(words)) << bit
            for bit in range(64)
        )

    def sum_weights(shingles: Counter) -> int:
        return sum(
            math.ceil(16 * math.log1p(len(items) / (doc_freq[bigram] or 1)))
            for bigram in shingles.elements()
        )

    doc_freq = Counter(
        bigram for _, text in items for bigram in count_bigrams(terms(text))
    )
    best_matches = []
    for doc_id, words in ((doc_id, terms(text)) for doc_id, text in docs):
        for item_id, item in ((item_id, terms(text)) for item_id, text in items):
            matches = []
            for start in range(len(words) - len(item) + 1):
                window = words[start : start + len(item)]
                similarity = sum_weights(
                    count_bigrams(window) & count_bigrams(item)
                ) / sum_weights(count_bigrams(window) | count_bigrams(item))
                if similarity >= config.similarity:
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            similarity,
                            (
                                compute_simhash(window) ^ compute_simhash(item)
                            ).bit_count(),
                            start,
                        )
                    )
            within_radius = [match for match in matches if match[3] <= config.radius]
            best_matches += (
                [max(within_radius, key=lambda match: match[2])]
                if within_radius
                else []
            )
    return best_matches


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (11, 4), (17, 6)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 50, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 22, replace=False))
        for i in range(2000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    probe_indices, entry_indices, _ = HammingIndex(
        fingerprints, radius, blocks
    ).within_radius(probes)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.column_stack([probe_indices, entry_indices]).tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("matching", "index_bytes"),
    [(Matching(), 2**23), (Matching(radius=7, blocks=4), 2500)],
)
def test_find_leaks_matches_brute_force(spark, matching, index_bytes):
    injected_items = [
        replace_random_words(text, edits, edits)
        for _, text in BENCHMARK_ITEMS
        for edits in range(7)
    ]
    texts = [
        f"{generate_text(i, i % 3 * 9)} {text} {generate_text(i + 99, i % 4 * 7)}"
        for i, text in enumerate(injected_items)
    ]
    item_halves = BENCHMARK_ITEMS[3][1][:100], BENCHMARK_ITEMS[3][1][100:]
    docs = list(
        enumerate(
            [
                *texts,
                *item_halves,
                " ".join(text for _, text in BENCHMARK_ITEMS * 2),
                generate_text(7, 200),
            ]
        )
    )
    leaks_df = find_leaks(
        create_df(spark, docs),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        matching,
        index_bytes,
    )
    expected = find_best_matches_brute_force(docs, BENCHMARK_ITEMS, matching)
    assert len(expected) > 15
    assert to_multiset(leaks_df.drop("text_hash")) == to_multiset(expected)


def test_flags_contaminated_documents_in_sample_corpus(spark, sample_dir):
    items = [
        " ".join(terms(text))
        for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in " ".join(terms(text)) for item in items))
        for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        )
    ) == to_multiset(expected)


def test_keeps_clean_edge_case_rows_and_drops_obfuscated_leaks(spark):
    item = BENCHMARK_ITEMS[1][1]
    long_text = generate_text(8, 150_000)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "clean"),
        (20, long_text),
        (21, "the of and to"),
    ]
    contaminated_rows = [
        (None, item),
        (3, item.upper()),
        (30, "“" + "”—“".join(item.split()) + "”"),
        (31, f"{long_text} {item}"),
    ]
    benchmark_df = create_df(
        spark,
        [(None, item), (1, item), (1, item), (2, None), (3, ""), (4, "the of")],
        BENCHMARK_SCHEMA,
    )
    result_df = decontaminate(
        add_conflicting_columns(create_df(spark, clean_rows + contaminated_rows * 2)),
        add_conflicting_columns(benchmark_df),
    )
    assert to_multiset(result_df) == to_multiset(
        add_conflicting_columns(create_df(spark, clean_rows))
    )


def test_item_repeated_in_document_is_reported_once(spark):
    docs_df = create_df(spark, [(1, " ".join([BENCHMARK_ITEMS[1][1]] * 6000))])
    assert to_multiset(
        find_leaks(docs_df, create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)).drop(
            "text_hash"
        )
    ) == to_multiset([(1, 1, 1.0, 0, 0)])


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            create_df(spark, []), create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    report_df = contamination_report(
        create_df(spark, BENCHMARK_ITEMS[:1]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert to_multiset(report_df) == to_multiset([(0, False, 0.0, None, None)])
