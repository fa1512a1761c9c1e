"""Quality rules combined by weak supervision.

Each rule votes good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates each rule's
confusion matrix from the votes across the whole corpus, without labels. Documents are classified by their
posterior probability of being good, so a single unreliable rule cannot reject one.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.arrays import sigmoid
from studytide.llm.signals import text_counts, text_measures
from studytide.sources.files import materialize

log = logging.getLogger(__name__)

BAD, GOOD, ABSTAIN = range(3)
MAX_RULES = 13  # the model is fitted to the counts of at most 3^13 vote patterns
MIN_VOTING_WORDS = (
    20  # ratios are unreliable for shorter texts, so all rules abstain on them
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_REJECT_CONDITION = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

# Prior pseudo-counts of (bad, good, abstain) votes for bad and good documents. They prevent label switching
# and stop a corpus with no bad documents from being forced into two classes.
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.5], [0.05, 2.0, 0.5]])
_MAX_ITERATIONS = 1000


class Rule(NamedTuple):
    """SQL conditions over the ``COUNTS`` and ``text_measures`` columns; the rule abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str


RULES = (
    Rule("symbols", "symbols > 0.1", "symbols < 0.05"),
    Rule("letters", "letters < 0.8", "letters > 0.85"),
    Rule("wordlike", "terms < 0.8", "terms between 0.9 and 1.3"),
    Rule("function_words", "function_words < 0.08", "function_words > 0.15"),
    Rule(
        "word_length",
        "word_length not between 3 and 10",
        "word_length between 3.5 and 7",
    ),
    Rule("top_word", "top_word > 0.2", "top_word < 0.15"),
    Rule("variety", "variety < 0.75", "variety > 0.82"),
    Rule("repetition", "repetition > 0.6", "repetition < 0.4"),
    Rule("duplicate_lines", "duplicate_lines > 0.5", "duplicate_lines <= 0.3"),
    Rule("capitals", "capitals > 0.5", "capitals < 0.2"),
    Rule("exclamations", "exclamations > 0.3", "exclamations < 0.1"),
    Rule("sentences", "stops not between 0.005 and 0.5", "stops between 0.01 and 0.3"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (``good_share``) and the probability of each vote per rule and class (``chances``)."""

    rules: Sequence[Rule]
    good_share: float
    chances: np.ndarray
    converged: bool

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_probs = (
            self.chances[:, :, :ABSTAIN]
            * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        return {
            rule.name: float(np.trace(confusion) / confusion.sum())
            for rule, confusion in zip(self.rules, joint_probs)
        }

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_ratios = np.log(self.chances[:, GOOD] / self.chances[:, BAD]).tolist()
        log_odds = sum(
            F.get(F.lit(vote_weights), votes[index])
            for index, vote_weights in enumerate(log_ratios)
        )
        return 1 / (1 + F.exp(-log_odds) * (1 - self.good_share) / self.good_share)


def apply_labeling_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, carried: str = "doc_id"
) -> DataFrame:
    """Return each row's passthrough column ``carried``, full-text ``BASE_COUNTS`` and ``votes`` (one per rule)."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    measures = (
        measure.alias(name) for name, measure in text_measures(F.col("counts")).items()
    )
    votes = (
        F.when(F.col("n_words") < MIN_VOTING_WORDS, ABSTAIN)
        .when(F.expr(rule.bad_if), BAD)
        .when(F.expr(rule.good_if), GOOD)
        .otherwise(ABSTAIN)
        for rule in rules
    )
    features_df = docs.select(carried, text_counts("text").alias("counts")).select(
        carried, "counts.*", *measures
    )
    return features_df.select(carried, *BASE_COUNTS, F.array(*votes).alias("votes"))


def fit_label_model(votes_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model to the whole corpus using the document count of each vote pattern."""
    pattern = sum(
        F.col("votes")[index] * 3**index for index in range(len(rules))
    ).alias("pattern")
    codes, counts = (
        column.to_numpy()
        for column in votes_df.groupBy(pattern).count().toArrow().sort_by("pattern")
    )
    votes = np.array(
        [(codes // 3**index % 3).astype(np.int8) for index in range(len(rules))]
    )

    posterior = ((votes == BAD).sum(axis=0) < 2).astype(float)
    converged = False
    for _ in range(_MAX_ITERATIONS):
        class_counts = counts * (1 - posterior), counts * posterior
        vote_probs = _PRIOR_VOTES + [
            [np.bincount(rule_votes, weights, 3) for weights in class_counts]
            for rule_votes in votes
        ]
        vote_probs /= vote_probs.sum(axis=2, keepdims=True)
        good_share = (class_counts[GOOD].sum() + 2) / (counts.sum() + 3)
        log_ratios = np.log(vote_probs[:, GOOD] / vote_probs[:, BAD])
        log_odds = np.log(good_share / (1 - good_share)) + sum(
            vote_weights[rule_votes]
            for vote_weights, rule_votes in zip(log_ratios, votes)
        )
        prev_posterior = posterior
        posterior = sigmoid(log_odds)
        if converged := np.abs(posterior - prev_posterior).max(initial=0) < 1e-7:
            break
    else:
        log.warning(
            "the rules' accuracies had not settled after %d rounds", _MAX_ITERATIONS
        )
    return LabelModel(rules, float(good_share), vote_probs, bool(converged))


def judge_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``quality_probability`` for each (doc_id, text) row.

    A row is kept if it does not meet ``BASE_REJECT_CONDITION`` and its probability is at least ``min_probability``.
    Null or empty texts have zero counts and fail the base check. Texts are never truncated. Duplicates and null ids
    each get a row, identical texts get identical results, empty input gives no rows, and other columns are ignored.
    """
    votes_df = materialize(apply_labeling_rules(docs, rules), "votes")
    model = fit_label_model(votes_df, rules)
    log.info("estimated accuracies of the rules: %s", model.accuracies())
    probability = model.posterior(F.col("votes"))
    base_failed = F.expr(BASE_REJECT_CONDITION)
    flag_cols = base_failed.alias("base_failed"), (
        ~base_failed & (probability >= min_probability)
    ).alias("kept")
    return votes_df.select(
        "doc_id", *BASE_COUNTS, *flag_cols, probability.alias("quality_probability")
    )


def drop_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``judge_by_rules`` keeps, preserving all columns. No text is shuffled."""
    votes_df = apply_labeling_rules(
        docs.select(F.struct("*").alias("row"), "text"), rules, carried="row"
    )
    probability = fit_label_model(votes_df, rules).posterior(F.col("votes"))
    return votes_df.filter(
        ~F.expr(BASE_REJECT_CONDITION) & (probability >= min_probability)
    ).select("row.*")
