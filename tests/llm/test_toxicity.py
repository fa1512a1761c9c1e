import numpy as np

from studytide.llm import toxicity
from studytide.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_chain,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_pandas, get_query_plan

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"

# Nonsense words used as placeholders for abusive language.
INSULTS = ["zorgle", "blatwit", "quux"]
THREATS = ["smiteth", "xplode"]


def generate_labelled_example(doc_id: int) -> tuple[str, bool, bool]:
    insult, threat = doc_id % 5 == 0, doc_id % 7 == 0
    return (
        " ".join(
            [
                generate_text(doc_id, 40),
                INSULTS[doc_id % 3] * insult,
                THREATS[doc_id % 2] * threat,
            ]
        ),
        insult,
        threat,
    )


DOCS = [(doc_id, generate_labelled_example(doc_id)[0]) for doc_id in range(600)]
GROUND_TRUTH = [
    (doc_id, int(insult), int(threat), int(insult or threat))
    for doc_id in range(600)
    for _, insult, threat in [generate_labelled_example(doc_id)]
]


def test_classifies_held_out_docs_and_edge_cases(spark):
    labels = [
        *GROUND_TRUTH[:400],
        GROUND_TRUTH[0],
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
        (401, None, None, 0),
        (402, None, None, None),
    ]
    docs = add_conflicting_columns(create_df(spark, DOCS))
    chain = train_chain(
        docs,
        add_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
        CATEGORIES,
        TrainingConfig(max_rows=380),
    )
    scores = to_pandas(score_toxicity(docs, chain)).sort_values("doc_id")[
        [f"{name}_score" for name in CATEGORIES]
    ]
    assert ((scores.to_numpy() >= 0.5) == np.array(GROUND_TRUTH)[:, 1:])[
        400:
    ].mean() >= 0.995
    assert (chain.links[-1].context_weights[2:] > 1).all()

    toxic_suffix_text = "and so on " * 100_000 + " ".join([*INSULTS, *THREATS]).upper()
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, DOCS[5][1]),
        (None, DOCS[5][1]),
        (50, toxic_suffix_text),
    ]
    scored = score_toxicity(create_df(spark, edge_case_rows), chain).collect()
    assert [row.flagged for row in scored] == [False] * len(EDGE_CASE_TEXTS) + [
        True
    ] * 3
    assert [row.toxic_score for row in scored[:3]] == [0, 0, 0]
    non_toxic_rows = [*enumerate(EDGE_CASE_TEXTS), (50, DOCS[1][1]), (None, DOCS[1][1])]
    filtered_df = drop_toxic(
        add_conflicting_columns(
            create_df(spark, [*non_toxic_rows, *edge_case_rows[-3:]])
        ),
        chain,
    )
    assert to_multiset(filtered_df) == to_multiset(
        add_conflicting_columns(create_df(spark, non_toxic_rows))
    )


def test_downstream_models_are_trained_on_out_of_fold_predictions(spark, monkeypatch):
    """The first model can only memorize its random labels, which must not leak into the second model's features."""
    noise = np.random.default_rng(0).integers(0, 2, len(DOCS)).tolist()
    labels = create_df(
        spark, zip(range(len(DOCS)), noise, noise), "doc_id long, first int, second int"
    )
    fit_calls, original_fit = [], toxicity._fit_link
    monkeypatch.setattr(
        toxicity,
        "_fit_link",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    chain = train_chain(create_df(spark, DOCS), labels, ["first", "second"])
    terms, context, targets, *_ = fit_calls[-1]
    assert (
        np.corrcoef(chain.links[0].predict(terms, context[:, :2]), targets)[0, 1] > 0.7
    )
    assert abs(np.corrcoef(context[:, 2], targets)[0, 1]) < 0.15


def test_scores_all_categories_in_one_pass_without_shuffle(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "string(id) as text")
    chain = train_chain(
        docs,
        create_df(spark, [], LABELS_SCHEMA),
        CATEGORIES,
        TrainingConfig(folds=2, steps=1),
    )
    for plan in (
        get_query_plan(transform(docs, chain))
        for transform in (score_toxicity, drop_toxic)
    ):
        assert plan.count("per_text(") == 1 and "Exchange" not in plan


def test_empty_inputs(spark):
    chain = train_chain(
        create_df(spark, DOCS), create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert score_toxicity(create_df(spark, DOCS), chain).where("flagged").count() == 0
    assert score_toxicity(create_df(spark, []), chain).count() == 0
    assert drop_toxic(create_df(spark, []), chain).count() == 0
