import numpy as np
import pytest
from pyspark.sql import functions as F

from studytide.llm import queries
from studytide.llm.quality_ranking import (
    TrainingConfig,
    drop_low_quality,
    compute_text_counts,
    train_from_preferences,
    score_quality,
)
from studytide.llm.quality_rules import (
    ABSTAIN,
    BAD,
    BASE_COUNTS,
    Rule,
    apply_labeling_rules,
    drop_by_rules,
    fit_label_model,
    judge_by_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    compute_text_stats,
    create_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import to_pandas

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text with one of three types of noise."""
    words = generate_text(seed, 120).split()
    variants = (
        "$$$ ".join(words),
        " | ".join(word for word in words if len(word) > 4),
        "!! ".join(words).upper(),
    )
    return variants[seed % 3]


HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id)) for doc_id in range(160)
]
LOW_QUALITY_DOCS = [
    (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 240)
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, 500),
    (None, HIGH_QUALITY_DOCS[0][1]),
    HIGH_QUALITY_DOCS[1],
    (600, generate_text(1, 150_000)),
]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = to_pandas(queries.quality_scores(spark, sample_dir)).set_index("doc_id")
    assert len(scored) == 200 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.7)).all()
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                scored.predicted[doc_id] == label
                for doc_id, label in labels
                if scored.held_out[doc_id]
            ]
        )
        >= 0.9
    )


def test_drops_unlabelled_low_quality_docs_and_scores_edge_cases(spark):
    labels = [
        *((doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS[::2]),
        *((doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[::2]),
    ]
    labels = add_conflicting_columns(
        create_df(
            spark,
            [*labels, labels[0], (None, 0), (999, 0), (1, None), (3, 7)],
            LABELS_SCHEMA,
        )
    )
    filtered_df = drop_low_quality(
        add_conflicting_columns(create_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)),
        labels,
        TrainingConfig(max_rows=80),
    )
    assert to_multiset(filtered_df) == to_multiset(
        add_conflicting_columns(create_df(spark, HIGH_QUALITY_DOCS))
    )

    scored = score_quality(
        add_conflicting_columns(
            create_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS)
        ),
        labels,
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(
        HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS
    ) and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[None] == scores[0] and scores[500] == scores[501] and scores[600] >= 0.7
    )


def test_preference_model_ranks_docs_and_filters_by_quantile(spark):
    docs = create_df(
        spark,
        [
            (n_symbols, generate_text(1, 200) + " #" * n_symbols)
            for n_symbols in range(40)
        ],
    )
    preference_pairs = [(n_symbols, n_symbols + 5) for n_symbols in range(35)]
    preferences = create_df(
        spark, [*preference_pairs, (None, 1), (2, 99)], "winner long, loser long"
    )
    model = train_from_preferences(
        compute_text_counts(docs), preferences, reject_share=0.25
    )
    assert model.reject_share == 0.25
    assert sorted(row.doc_id for row in model.keep(docs).collect()) == list(range(30))


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_predictions_are_constant_without_training_pairs(spark, labels, predicted):
    scored = score_quality(
        create_df(spark, HIGH_QUALITY_DOCS[:3] + LOW_QUALITY_DOCS[:2]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert [row.predicted for row in scored.collect()] == [predicted] * 5


def test_base_counts_match_reference_implementation(spark):
    tricky_texts = [
        "a b c a b c",
        "a a a a",
        "a b c",
        "x\n \nx\nx \n \nx",
        "x\r\nx\r\nx",
        "#*$%&|<>!",
        "b c a b",
        "c a b c",
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *enumerate(tricky_texts, 700),
        *LOW_QUALITY_DOCS[:3],
        (800, "echo " * 60),
    ]
    results = judge_by_rules(add_conflicting_columns(create_df(spark, docs)))
    assert to_multiset(results.select("doc_id", *BASE_COUNTS)) == to_multiset(
        (doc_id, *compute_text_stats(text)) for doc_id, text in docs
    )
    for row in results.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_rules_match_sample_corpus_labels(spark, sample_dir):
    results = to_pandas(queries.rule_verdicts(spark, sample_dir)).set_index("doc_id")
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert all(
        results.kept[doc_id] == label
        for doc_id, label in labels
        if not results.base_failed[doc_id]
    )


@pytest.mark.parametrize("bad", [LOW_QUALITY_DOCS, []])
def test_single_negative_vote_does_not_reject_high_quality_doc(spark, bad):
    unpunctuated = (900, generate_text(900, 300).replace(".", ""))
    assert (
        apply_labeling_rules(create_df(spark, [unpunctuated])).first().votes.count(BAD)
        == 1
    )
    filtered_df = judge_by_rules(
        create_df(spark, [*HIGH_QUALITY_DOCS, unpunctuated, *bad])
    ).where("kept")
    assert {row.doc_id for row in filtered_df.collect()} == {
        900,
        *dict(HIGH_QUALITY_DOCS),
    }


def test_rule_filter_preserves_columns_and_handles_null_or_duplicate_ids(spark):
    valid_rows = [
        *((seed, generate_text(seed, 200)) for seed in range(60)),
        *[(None, generate_text(0, 200))] * 2,
        (1, generate_text(99, 20_000)),
    ]
    # Synthetic spam that reuses the IDs of high-quality documents.
    spam_rows = [
        (doc_id, " ".join(f"$$$BUY{i}!!!" for i in range(80)))
        for doc_id in [None, *range(8)]
    ]
    filtered_df = drop_by_rules(
        add_conflicting_columns(
            create_df(spark, [*valid_rows, *spam_rows, *enumerate(EDGE_CASE_TEXTS)])
        )
    )
    assert to_multiset(filtered_df) == to_multiset(
        add_conflicting_columns(create_df(spark, valid_rows))
    )
    assert drop_by_rules(create_df(spark, [])).count() == 0


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_label = (F.rand(0) < 0.7).cast("int")
    votes = (
        F.expr(
            f"if(rand({100 * rule + 10}) < 0.3, {ABSTAIN}, if(rand({100 * rule + 50}) < {accuracy}, good, 1 - good))"
        )
        for rule, accuracy in enumerate(accuracies)
    )
    votes_df = (
        spark.range(50_000)
        .select(true_label.alias("good"))
        .select(F.array(*votes).alias("votes"))
    )
    model = fit_label_model(
        votes_df, [Rule(f"rule{rule}", "", "") for rule in range(5)]
    )
    assert model.converged and model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)


def test_empty_inputs(spark):
    assert judge_by_rules(create_df(spark, [])).count() == 0
    assert (
        score_quality(
            create_df(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )
