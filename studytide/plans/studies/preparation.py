"""Preprocessing of the five features for the studies: imputation, log transforms and scaling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import FEATURES, RATE, WEIGHT
from studytide.functions.features import (
    damped,
    damped_or_zero,
    finite_or_null,
    inverse_log_transform,
)
from studytide.operators.imputation import exact_median
from studytide.operators.points import collapse
from studytide.operators.scaling import fit_min_max, fit_standard, scale, unscale
from studytide.sources.frames import collect_to_local_df


def with_finite_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(RATE, finite_or_null(RATE))


def log_transform_features(df: DataFrame, fill: bool = False) -> DataFrame:
    """Apply ln(1+x) to each feature. A missing rate stays null, or becomes 0 if ``fill`` is set."""
    return df.withColumns(
        {name: (damped_or_zero if fill else damped)(name) for name in FEATURES}
    )


def restore_features(
    scaled_df: DataFrame, min_max_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Invert the min-max scaling and log transform to restore the features' original units."""
    return unscale(scaled_df, min_max_df, group_cols, FEATURES).withColumns(
        {name: inverse_log_transform(F.col(name)) for name in FEATURES}
    )


def build_min_max_points(
    df: DataFrame, keep_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return weighted points, log-transformed and globally scaled to 0..1, along with the scaling parameters."""
    points_df = log_transform_features(collapse(df, [*keep_cols, *FEATURES]), fill=True)
    min_max_df = collect_to_local_df(fit_min_max(points_df, (), FEATURES), "extremes")
    return scale(points_df, min_max_df, (), FEATURES), min_max_df


class Standardiser(NamedTuple):
    """Median imputation and standard scaling, fitted on training data and reusable on any dataset."""

    median_rate: float
    scaling: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Standardiser":
        median = exact_median(with_finite_rate(train_df), RATE)
        imputed_df = _impute_rate(train_df, median).withColumn(WEIGHT, F.lit(1))
        return cls(
            median,
            collect_to_local_df(
                fit_standard(imputed_df, (), FEATURES, sample=False), "scaling"
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features with their z-scores, or with null if the training set was empty."""
        return scale(
            _impute_rate(df, self.median_rate),
            self.scaling,
            (),
            FEATURES,
            keep_shift=True,
        )

    def to_frame(self) -> DataFrame:
        return self.scaling.selectExpr(
            "offsets", "spreads", f"{self.median_rate!r}d as median_rate"
        )

    @classmethod
    def from_frame(cls, params_df: DataFrame) -> "Standardiser":
        return cls(
            params_df.first().median_rate,
            collect_to_local_df(params_df.select("offsets", "spreads"), "scaling"),
        )


def _impute_rate(df: DataFrame, fill_value: float) -> DataFrame:
    return df.withColumns({name: finite_or_null(name) for name in FEATURES}).fillna(
        fill_value, [RATE]
    )


def impute_median_rate(df: DataFrame) -> DataFrame:
    """Cast the features to double and impute missing rates with the median rate in ``df``."""
    return _impute_rate(df, exact_median(with_finite_rate(df), RATE))
