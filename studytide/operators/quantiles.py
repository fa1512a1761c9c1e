"""Exact quantiles without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.operators.ranking import with_running_total

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Log-scale bucketing (128 buckets per power of two) avoids a pass over the data to find its bounds.
_LOG_BUCKET_SQL = "cast(signum(value) * (1 + floor(128 * (1075 + log2(greatest(abs(value), 4.9e-324d))))) as int)"


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each non-null ``value`` per group, storing the count in the weight column."""
    return (
        df.filter("value is not null")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias(WEIGHT))
    )


def compute_exact_quantiles(
    counts_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per named quantile, given the ``value_counts`` of finite values.

    The p-quantile is linearly interpolated at zero-based position p(n-1) of the sorted values.
    """
    ranked_df = with_running_total(
        counts_df, group_cols, F.expr(_LOG_BUCKET_SQL), ["value"], F.col(WEIGHT)
    )

    def build_quantile_sql(probability: float) -> str:
        position = f"{probability!r}d * (_total - 1)"
        lower, upper = (
            f"min(if(_position > {round_fn}({position}), value, null))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"

    return ranked_df.groupBy(*group_cols).agg(
        *(
            F.expr(build_quantile_sql(probability)).alias(name)
            for name, probability in quantiles.items()
        )
    )
