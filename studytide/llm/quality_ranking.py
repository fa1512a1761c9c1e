"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's *strength* is a weighted sum of its text features, and the log-odds that one document is preferred
to another is the difference of their strengths. Strengths only rank documents, so the pass threshold is
a quantile of the strengths across the whole corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.llm.arrays import sigmoid
from studytide.llm.signals import text_counts, text_measures
from studytide.sources.files import materialize

PASS_SCORE = 0.7  # the score of a document exactly at the threshold

_NUM_RAMPS = 4  # piecewise-linear segments per feature, so both low and high values can be penalised
_STEPS, _MAX_STRENGTH = (
    256,
    128,
)  # quantise strengths to 1/256 within [-128, 128] to keep their exact histogram small
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting the ranker to at most ``max_rows`` labelled documents or preference pairs, sampled by hash.

    ``pairs`` is the number of (good, bad) pairs sampled from labels. ``penalty`` is the L2 regularisation strength.
    """

    max_rows: int = 100_000
    pairs: int = 50_000
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class Ranker:
    """A piecewise-linear model with ``weights`` for equal-width segments from each feature's ``low`` to ``high``."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray, penalty: float) -> "Ranker":
        """Minimise the mean logistic loss on pairwise feature differences, given each side's text measures."""
        if not len(winners):
            return cls(np.empty(0), np.empty(0), np.empty((0, _NUM_RAMPS)))
        low, high = np.quantile(
            np.concatenate([winners, losers]), [0.001, 0.999], axis=0
        )
        high = np.maximum(high, low + 1e-2)

        def encode_features(measures: np.ndarray) -> np.ndarray:
            scaled = (measures - low) / (high - low) * _NUM_RAMPS
            return (
                (scaled[:, :, None] - np.arange(_NUM_RAMPS))
                .clip(0, 1)
                .reshape(len(measures), -1)
            )

        diffs = encode_features(winners) - encode_features(losers)
        weights = np.zeros(diffs.shape[1])
        for _ in range(_NEWTON_STEPS):
            error_prob = sigmoid(-diffs @ weights)
            hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs / len(
                diffs
            ) + penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, diffs.T @ error_prob / len(diffs) - penalty * weights
            )
            weights += step
            if np.abs(step).max() < 1e-7:
                return cls(low, high, weights.reshape(-1, _NUM_RAMPS))
        raise ArithmeticError("the ranker did not settle; raise the penalty")

    def strength(self, counts: Column) -> Column:
        """Compute a document's Bradley-Terry strength from its ``text_counts``."""
        total = F.lit(0.0)
        for measure, low, high, weights in zip(
            text_measures(counts).values(), self.low, self.high, self.weights
        ):
            scaled = (measure - float(low)) * float(_NUM_RAMPS / (high - low))
            ramps = (
                F.least(F.greatest(scaled - ramp, F.lit(0.0)), F.lit(1.0))
                for ramp in range(_NUM_RAMPS)
            )
            total += sum(ramp * float(weight) for ramp, weight in zip(ramps, weights))
        return (
            F.rint(
                F.least(F.greatest(total, F.lit(-_MAX_STRENGTH)), F.lit(_MAX_STRENGTH))
                * _STEPS
            )
            / _STEPS
        )


@dataclass(frozen=True)
class QualityModel:
    """A ranker and its strength threshold ``cut``, set at the ``reject_share`` quantile of the training corpus."""

    ranker: Ranker
    cut: float
    reject_share: float

    def score(self, counts: Column) -> Column:
        """Return the probability of being preferred to a reference document, calibrated to ``PASS_SCORE`` at ``cut``."""
        return 1 / (
            1
            + F.exp(self.cut - self.ranker.strength(counts))
            * (1 - PASS_SCORE)
            / PASS_SCORE
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows whose text passes, preserving all columns. Requires no shuffle."""
        return docs.filter(self.score(text_counts(docs["text"])) >= PASS_SCORE)


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Materialize full-text ``counts`` per (doc_id, text) row. Null text counts as empty; other columns are ignored."""
    return materialize(
        docs.select("doc_id", text_counts("text").alias("counts")), "counts"
    )


def train_from_labels(
    counts_df: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    reject_share: float | None = None,
) -> QualityModel:
    """Train on ``labels`` (doc_id, quality), preferring documents labelled 1 to those labelled 0.

    If ``reject_share`` is omitted, use the quantile that misclassifies the fewest labelled documents. Other label
    values, null labels and unknown or null ids are ignored; duplicates each count. If either class is missing, all
    documents tie, and they pass unless the only labels are 0. Tied documents always get the same prediction.
    """
    labelled = counts_df.join(
        labels.select("doc_id", "quality").filter("quality in (0, 1)"), "doc_id"
    )
    sample = _sample_training_rows(labelled, ["doc_id"], config)
    matrix = _collect_sorted_matrix(
        sample, [F.col("quality"), *text_measures(F.col("counts")).values()]
    )
    positives, negatives = (matrix[matrix[:, 0] == quality, 1:] for quality in (1, 0))
    rng = np.random.default_rng(config.seed)
    num_pairs = config.pairs if len(positives) and len(negatives) else 0
    ranker = Ranker.fit(
        rng.choice(positives, num_pairs),
        rng.choice(negatives, num_pairs),
        config.penalty,
    )

    strengths, fractions_below = _compute_score_distribution(counts_df, ranker)
    if reject_share is None:
        labelled_strengths = _collect_sorted_matrix(
            sample, [ranker.strength(F.col("counts")), F.col("quality")]
        )
        reject_share = fractions_below[
            np.searchsorted(strengths, _find_best_threshold(*labelled_strengths.T))
        ]
    return _build_model_at_quantile(ranker, strengths, fractions_below, reject_share)


def train_from_preferences(
    counts_df: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the (winner, loser) id pairs in ``preferences``, ignoring pairs with an unknown or null id."""
    pairs = _sample_training_rows(
        preferences.select("winner", "loser"), ["winner", "loser"], config
    )
    for side in ("winner", "loser"):
        pairs = counts_df.toDF(side, f"{side}_counts").join(pairs, side)
    feature_cols = [
        column
        for side in ("winner", "loser")
        for column in text_measures(F.col(f"{side}_counts")).values()
    ]
    ranker = Ranker.fit(
        *np.hsplit(_collect_sorted_matrix(pairs, feature_cols), 2), config.penalty
    )
    return _build_model_at_quantile(
        ranker, *_compute_score_distribution(counts_df, ranker), reject_share
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return ``score`` and ``predicted`` (1 = pass) for every row, including duplicates and null ids or texts."""
    counts_df = compute_text_counts(docs)
    score = train_from_labels(counts_df, labels, config).score(F.col("counts"))
    scored = counts_df.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``score_quality`` predicts 1, preserving all columns."""
    return train_from_labels(compute_text_counts(docs), labels, config).keep(docs)


def _sample_training_rows(
    df: DataFrame, key_cols: Sequence[str], config: TrainingConfig
) -> DataFrame:
    sample = df.orderBy(F.xxhash64(F.lit(config.seed), *key_cols), *df.columns).limit(
        config.max_rows
    )
    return materialize(sample, "sample")


def _collect_sorted_matrix(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Collect a size-bounded DataFrame as a matrix, sorted so that the result is independent of partitioning."""
    table = df.select(
        *(
            column.cast("double").alias(f"c{index}")
            for index, column in enumerate(columns)
        )
    ).toArrow()
    values = np.array([column.to_numpy() for column in table])
    return values.T[np.lexsort(values[::-1])]


def _compute_score_distribution(
    counts_df: DataFrame, ranker: Ranker
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct strengths followed by infinity, and the fraction of documents below each."""
    histogram = counts_df.groupBy(
        ranker.strength(F.col("counts")).alias("strength")
    ).count()
    strengths, counts = _collect_sorted_matrix(
        histogram, [F.col("strength"), F.col("count")]
    ).T
    return np.append(strengths, math.inf), np.append(0, counts.cumsum()) / max(
        counts.sum(), 1
    )


def _find_best_threshold(strengths: np.ndarray, labels: np.ndarray) -> float:
    """Return the midpoint of the gap between strengths with the fewest misclassifications, widest on ties."""
    bounds = np.concatenate(
        [[-2 * _MAX_STRENGTH], np.unique(strengths), [2 * _MAX_STRENGTH]]
    )
    false_negatives, true_negatives = (
        np.searchsorted(strengths[labels == label], bounds[1:]) for label in (1, 0)
    )
    best_gap = np.lexsort((-np.diff(bounds), false_negatives - true_negatives))[0]
    return bounds[best_gap : best_gap + 2].mean()


def _build_model_at_quantile(
    ranker: Ranker,
    strengths: np.ndarray,
    fractions_below: np.ndarray,
    reject_share: float,
) -> QualityModel:
    """Build a model that rejects as much as ``reject_share`` allows, with its threshold midway between two strengths."""
    first_kept = np.searchsorted(fractions_below, reject_share, "right") - 1
    bounds = np.concatenate([[min(strengths[0], 0) - 1], strengths[:-1]])
    bounds = np.append(bounds, bounds[-1] + 1)
    return QualityModel(
        ranker,
        float(bounds[first_kept : first_kept + 2].mean()),
        float(fractions_below[first_kept]),
    )
