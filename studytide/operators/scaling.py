"""Min-max and standard scaling, fitted per group.

A fitted scaler is a small DataFrame with the group columns and two arrays in feature order, ``offsets``
and ``spreads``. It can be saved, reloaded and applied to other data.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.operators.joins import attach_summary


def _array_expr(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def fit_min_max(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Fit a scaler that maps each feature's minimum to 0 and maximum to 1."""
    return df.groupBy(*group_cols).agg(
        _array_expr(f"double(min({x}))" for x in features).alias("offsets"),
        _array_expr(f"double(max({x}) - min({x}))" for x in features).alias("spreads"),
    )


def fit_standard(
    points_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    sample: bool = True,
) -> DataFrame:
    """Fit the weighted mean and sample or population standard deviation, imputing nulls with the mean.

    Also returns ``training_rows`` and each feature's ``imputed_rows``. Constant features are detected by
    comparing min and max, so rounding error never gives them a non-zero standard deviation.
    """
    total_weight = f"sum({WEIGHT})"
    null_counts, means, stddevs = [], [], []
    for x in features:
        non_null_weight = f"sum(if({x} is null, 0, {WEIGHT}))"
        has_variance = f"min({x}) < max({x})"
        mean = f"if({has_variance}, try_divide(sum({WEIGHT} * {x}), {non_null_weight}), coalesce(min({x}), 0d))"
        sum_of_squares = f"if({has_variance}, greatest(sum({WEIGHT} * {x} * {x}) - {non_null_weight} * pow({mean}, 2), 0), 0)"
        null_counts.append(f"{total_weight} - {non_null_weight}")
        means.append(mean)
        stddevs.append(
            f"sqrt(try_divide({sum_of_squares}, {total_weight} - {int(sample)}))"
        )
    scaler_df = points_df.groupBy(*group_cols).agg(
        F.expr(total_weight).alias("training_rows"),
        _array_expr(null_counts).alias("imputed_rows"),
        _array_expr(means).alias("offsets"),
        _array_expr(stddevs).alias("spreads"),
    )
    return scaler_df.filter("training_rows > 0")


def _apply_scaling_formula(
    df: DataFrame,
    scaler_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    formula: str,
) -> DataFrame:
    """Transform each feature with ``formula``, a SQL template with {x}, {offset} and {spread} placeholders."""
    param_exprs = []
    select_exprs = {name: name for name in df.columns}
    for index, name in enumerate(features):
        param_exprs += [
            f"get(offsets, {index}) as _offset_{index}",
            f"get(spreads, {index}) as _spread_{index}",
        ]
        select_exprs[name] = (
            formula.format(x=name, offset=f"_offset_{index}", spread=f"_spread_{index}")
            + f" as {name}"
        )
    return attach_summary(
        df, scaler_df.selectExpr(*group_cols, *param_exprs), group_cols
    ).selectExpr(*select_exprs.values())


def scale(
    df: DataFrame,
    scaler_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    keep_shift: bool = False,
) -> DataFrame:
    """Scale each feature to (x - offset) / spread, preserving nulls.

    A feature with no spread becomes 0, or x - offset if ``keep_shift`` is set.
    """
    fallback_sql = "{x} - {offset}" if keep_shift else "if({x} is null, null, 0d)"
    return _apply_scaling_formula(
        df,
        scaler_df,
        group_cols,
        features,
        "if({spread} > 0, ({x} - {offset}) / {spread}, " + fallback_sql + ")",
    )


def unscale(
    df: DataFrame,
    scaler_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Apply the inverse transform of ``scale``."""
    return _apply_scaling_formula(
        df, scaler_df, group_cols, features, "{x} * coalesce({spread}, 0) + {offset}"
    )
