"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression on the words of a text and the predicted probabilities of earlier categories.
Training uses out-of-fold predictions for those probabilities, so a later model learns how reliable the earlier
ones are on unseen text rather than on their own training data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.arrays import (
    Lists,
    Vocabulary,
    iter_slices_by_size,
    sigmoid,
    to_struct_array,
)
from studytide.llm.text import Texts, make_text_udf
from studytide.operators.points import uniform
from studytide.sources.files import materialize

THRESHOLD = 0.3  # Prioritizes recall, since keeping a toxic text costs more than dropping a clean one

_TERM_BITS = 22
_STEM_BYTES = (
    4,
    6,
)  # Word prefixes of these lengths act as stems, so inflected forms share features
_TERMS_AT_ONCE = 2**21
_LEAST_ODDS = 2  # A term must raise the odds of a category by this factor, which excludes common words


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier chain.

    The sample has at most ``max_rows`` labelled documents and about ``max_terms`` terms. Each model is fitted on its
    category's top ``vocabulary`` terms, with an L1 ``penalty``, for ``steps`` steps of accelerated gradient descent.
    """

    max_rows: int = 40_000
    max_terms: int = 16_000_000
    folds: int = 4
    vocabulary: int = 512
    penalty: float = 0.2
    steps: int = 400
    seed: int = 0


def _extract_features(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return the hashed words and stems of each full text, and its log-scaled length, roughly centered on 0."""
    lowercased = Texts(pc.utf8_lower(texts))
    starts, ends = lowercased.term_runs()
    words = lowercased.hashed(starts, ends)
    hash_arrays = [
        words.values,
        *(
            lowercased.hashed(starts, np.minimum(ends, starts + size)).values
            for size in _STEM_BYTES
        ),
    ]
    terms = (np.column_stack(hash_arrays).ravel() >> (64 - _TERM_BITS)).astype(np.int32)
    return Lists(terms, words.bounds * len(hash_arrays)), np.log(
        (words.sizes + 20) / 300
    )


class _CategoryModel(NamedTuple):
    """Logistic regression for one category, on binary term features and dense ``context`` features."""

    vocabulary: Vocabulary
    term_weights: np.ndarray
    context_weights: np.ndarray

    def predict(self, terms: Lists, context: np.ndarray) -> np.ndarray:
        term_idx = _held(terms, self.vocabulary)
        return sigmoid(
            term_idx.fold(self.term_weights[term_idx.values])
            + context @ self.context_weights
        )


def _held(terms: Lists, vocabulary: Vocabulary) -> Lists:
    """Return the distinct vocabulary indices of each text's terms, dropping out-of-vocabulary terms."""
    term_idx = vocabulary.find(terms.values)
    return Lists(term_idx, terms.bounds).keep(term_idx >= 0).distinct()


def _merge_vocabularies(vocabularies: Iterable[Vocabulary]) -> Vocabulary:
    return Vocabulary(
        np.unique(np.concatenate([vocabulary.hashes for vocabulary in vocabularies]))
    )


def _build_context_features(
    lengths: np.ndarray, previous_probs: Sequence[np.ndarray]
) -> np.ndarray:
    return np.column_stack([np.ones(len(lengths)), lengths, *previous_probs])


class ClassifierChain:
    """A fitted classifier chain with one model per category, in ``categories`` order."""

    def __init__(self, categories: Sequence[str], links: Sequence[_CategoryModel]):
        self.categories, self.links = categories, links
        self._any = _merge_vocabularies(model.vocabulary for model in links)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        terms, lengths = _extract_features(texts)
        has_words = terms.sizes > 0
        terms = terms.keep(self._any.find(terms.values) >= 0)
        probs = []
        for model in self.links:
            probs.append(
                model.predict(terms, _build_context_features(lengths, probs))
                * has_words
            )
        return to_struct_array(**dict(zip(self.categories, probs)))

    def scores(self, text: Column | str) -> list[Column]:
        """Return one probability column per category. Spark evaluates the UDF once for all of them."""
        return_type = (
            f"struct<{', '.join(f'`{name}`: double' for name in self.categories)}>"
        )
        probs = make_text_udf(self.probabilities, return_type)(text)
        return [probs[name] for name in self.categories]


def _weighted_doc_frequencies(terms: Lists, selected_rows: np.ndarray) -> np.ndarray:
    """Count the selected documents containing each term, downweighting long ones as they match many terms by chance."""
    frequencies = np.zeros(2**_TERM_BITS, np.float32)
    selected_rows = np.flatnonzero(selected_rows)
    for chunk in iter_slices_by_size(terms.sizes[selected_rows], _TERMS_AT_ONCE):
        chunk_terms = terms.take(selected_rows[chunk])
        weights = np.rint(256 / np.sqrt(chunk_terms.sizes.clip(50, 2**16)))
        frequencies += np.bincount(
            chunk_terms.values, np.repeat(weights, chunk_terms.sizes), len(frequencies)
        )
    return frequencies


def _select_top_terms(
    positive_freq: np.ndarray, total_freq: np.ndarray, top_k: int
) -> Vocabulary:
    """Select the ``top_k`` terms most over-represented in the positive documents, ranked by log-likelihood ratio."""
    base_rate = (positive_freq.sum(dtype=float) + 1) / (total_freq.sum(dtype=float) + 2)
    candidates = np.flatnonzero(
        positive_freq
        > total_freq
        * np.float32(_LEAST_ODDS * base_rate / (1 + (_LEAST_ODDS - 1) * base_rate))
    )
    positive_freq = positive_freq[candidates]
    total_freq = total_freq[candidates]
    rate = positive_freq / total_freq
    llr = positive_freq * np.log(rate / base_rate) + (
        total_freq - positive_freq
    ) * np.log(np.maximum(1 - rate, 1e-9) / (1 - base_rate))
    return Vocabulary(np.sort(candidates[np.argsort(-llr, kind="stable")[:top_k]]))


def _build_fold_vocabularies(
    terms: Lists, labels: np.ndarray, folds: np.ndarray, config: TrainingConfig
) -> dict[tuple, Vocabulary]:
    """Select a vocabulary for each (category, held-out fold). Fold number ``config.folds`` holds out no rows."""
    total_freq = _weighted_doc_frequencies(terms, folds >= 0)
    vocabularies = {}
    for fold in range(config.folds + 1):
        train_freq = total_freq - _weighted_doc_frequencies(terms, folds == fold)
        for category, targets in enumerate(labels):
            positive_freq, unlabelled_freq = (
                _weighted_doc_frequencies(terms, (targets == label) & (folds != fold))
                for label in (1, -1)
            )
            vocabularies[category, fold] = _select_top_terms(
                positive_freq, train_freq - unlabelled_freq, config.vocabulary
            )
    return vocabularies


def _fit_link(
    terms: Lists,
    context: np.ndarray,
    labels: np.ndarray,
    used: np.ndarray,
    vocabulary: Vocabulary,
    config: TrainingConfig,
) -> _CategoryModel:
    """Fit a logistic regression on the ``used`` rows. Term weights are non-negative so no word can offset toxicity."""
    term_idx = _held(terms, vocabulary).take(np.flatnonzero(used))
    context = context[used]
    labels = labels[used]
    n_terms = len(vocabulary.hashes)
    row_idx = term_idx.owners()

    def transpose_dot(row_values: np.ndarray, dense_features: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(term_idx.values, row_values[row_idx], n_terms),
                row_values @ dense_features,
            ]
        )

    # Weak L2 regularization shrinks the context weights towards 0. Without labels, the intercept stays at a low base rate.
    prior = np.zeros(n_terms + context.shape[1])
    prior[n_terms] = -4.0
    is_term = np.arange(len(prior)) < n_terms
    l2_penalty = np.where(is_term, 0, 0.1)
    step_sizes = 1 / (
        transpose_dot(term_idx.sizes + np.abs(context).sum(axis=1), np.abs(context)) / 4
        + 0.1
    )
    weights = lookahead = prior
    for step in range(config.steps):
        errors = (
            sigmoid(
                term_idx.fold(lookahead[term_idx.values])
                + context @ lookahead[n_terms:]
            )
            - labels
        )
        updated = lookahead - step_sizes * (
            transpose_dot(errors, context)
            + config.penalty * is_term
            + l2_penalty * (lookahead - prior)
        )
        updated[:n_terms] = updated[:n_terms].clip(min=0)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    nonzero_idx = np.flatnonzero(weights[:n_terms])
    return _CategoryModel(
        Vocabulary(vocabulary.hashes[nonzero_idx]),
        weights[nonzero_idx],
        weights[n_terms:],
    )


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> pa.Table:
    """Collect the sample's features, labels and text hashes. Folds are assigned by hash to prevent duplicate leakage."""

    def featurize(texts: pa.Array) -> pa.Array:
        terms, lengths = _extract_features(texts)
        return to_struct_array(terms=terms.distinct().to_arrow(), length=lengths)

    label_cols = (labels[name].cast("int") for name in categories)
    label_array = F.array(
        *(F.when(label.isin(0, 1), label).otherwise(-1) for label in label_cols)
    )
    labelled = labels.select("doc_id", label_array.alias("marks")).filter(
        "doc_id is not null and array_max(marks) >= 0"
    )
    sampled_labels = labelled.withColumn("draw", uniform(F.lit(config.seed), "doc_id"))
    sampled_labels = sampled_labels.orderBy("draw", "doc_id", "marks").limit(
        config.max_rows
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features_col = make_text_udf(
        featurize, "struct<terms: array<int>, length: double>"
    )("text")
    sample = sample.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "marks",
        features_col.alias("features"),
    )
    sample = materialize(
        sample.select("doc_id", "text_hash", "marks", "features.*"), "sample"
    )
    fraction = (
        config.max_terms
        / sample.selectExpr("coalesce(sum(size(terms) + 1), 1)").first()[0]
    )
    downsampled = sample.filter(
        uniform(F.lit(config.seed), "doc_id", "text_hash") < fraction
    )
    return downsampled.toArrow().sort_by(
        [("doc_id", "ascending"), ("text_hash", "ascending")]
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain to ``docs`` (doc_id, text) and ``labels`` (doc_id and one 0/1 column per category).

    A null label excludes a document from that category's model only. Labels with null or unmatched ids are ignored,
    and rows are not deduplicated. A category without positive labels is never predicted.
    """
    sample = _collect_training_sample(docs, labels, categories, config)
    terms = Lists.from_arrow(sample["terms"])
    lengths = sample["length"].to_numpy()
    folds = sample["text_hash"].to_numpy() % config.folds
    labels_by_category = (
        Lists.from_arrow(sample["marks"]).values.reshape(-1, len(categories)).T
    )
    vocabularies = _build_fold_vocabularies(terms, labels_by_category, folds, config)
    terms = terms.keep(
        _merge_vocabularies(vocabularies.values()).find(terms.values) >= 0
    )

    links, previous_probs = [], []
    for category, targets in enumerate(labels_by_category):
        context = _build_context_features(lengths, previous_probs)
        out_of_fold_probs = np.zeros(len(targets))
        links.append(
            _fit_link(
                terms,
                context,
                targets,
                targets >= 0,
                vocabularies[category, config.folds],
                config,
            )
        )
        for fold in range(config.folds if len(links) < len(categories) else 0):
            train_mask = (targets >= 0) & (folds != fold)
            model = _fit_link(
                terms,
                context,
                targets,
                train_mask,
                vocabularies[category, fold],
                config,
            )
            out_of_fold_probs[folds == fold] = model.predict(terms, context)[
                folds == fold
            ]
        previous_probs.append(out_of_fold_probs)
    return ClassifierChain(categories, links)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Score ``docs`` (doc_id, text), returning each ``<category>_score`` and ``flagged`` if any reaches ``threshold``.

    Null texts and texts without words score 0. Long texts are not truncated. Duplicate rows and null ids are kept,
    identical texts get identical scores, empty input returns no rows, and other columns are ignored.
    """
    scores = chain.scores("text")
    score_cols = (
        score.alias(f"{name}_score") for name, score in zip(chain.categories, scores)
    )
    return docs.select(
        "doc_id",
        (F.array_max(F.array(*scores)) >= threshold).alias("flagged"),
        *score_cols,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag, keeping all columns. No shuffle is required."""
    return docs.filter(F.array_max(F.array(*chain.scores(docs["text"]))) < threshold)
