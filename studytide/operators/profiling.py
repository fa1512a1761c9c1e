"""Descriptive statistics per group and feature. Non-finite values are treated as null throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions.features import finite_or_null
from studytide.operators.joins import attach_summary
from studytide.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    value_counts,
)
from studytide.operators.ranking import with_global_row_number
from studytide.sources.files import materialize

_WHISKER_IQR_MULTIPLIER = 1.5
_EPSILON = 1e-9
_SKETCH_ACCURACY = 10_000  # the rank error of an estimate is at most n / accuracy


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the features to long format, with ``feature`` and ``value`` columns."""
    cleaned_df = df.select(
        *id_cols, *(finite_or_null(name).alias(name) for name in features)
    )
    return cleaned_df.unpivot(list(id_cols), list(features), "feature", "value")


def profile_columns(df: DataFrame, group_col: str) -> DataFrame:
    """Return the data type and the exact row, non-null and distinct counts per group and column."""
    dtypes = dict(df.dtypes)
    field_by_type = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_struct_sql(name: str) -> str:
        """Build a struct with the column's value in the field for its type, so values are compared without casting."""
        metadata_sql = f"'{name}' as column_name, '{dtypes[name]}' as data_type, `{name}` is not null as filled"
        values = {
            field: f"cast(null as {dtype})" for dtype, field in field_by_type.items()
        } | {field_by_type[dtypes[name]]: f"`{name}`"}
        return f"struct({metadata_sql}, {', '.join(f'{value} as {field}' for field, value in values.items())})"

    key_cols = [group_col, "column_name", "data_type"]
    return (
        df.selectExpr(
            group_col, f"inline(array({', '.join(map(build_struct_sql, dtypes))}))"
        )
        .groupBy(*key_cols, "filled", *field_by_type.values())
        .count()
        .groupBy(key_cols)
        .agg(
            F.expr("sum(count) as total_rows"),
            F.expr("sum(if(filled, count, 0)) as non_null_rows"),
            F.expr("count_if(filled) as distinct_values"),
        )
    )


def compute_summary_statistics(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles."""
    key_cols = [*group_cols, "feature"]
    values_df = unpivot_features(df, group_cols, features)
    moments_df = values_df.groupBy(key_cols).agg(
        F.expr("count(value) as value_count"),
        F.expr("avg(value) as mean_value"),
        F.expr("stddev_samp(value) * int(min(value) < max(value)) as stddev_value"),
        F.expr("min(value) as min_value"),
        F.expr("max(value) as max_value"),
    )
    summary_df = moments_df.join(
        compute_exact_quantiles(value_counts(values_df, key_cols), key_cols, QUARTILES),
        key_cols,
        "left",
    )
    return summary_df.select(
        *key_cols,
        "value_count",
        "mean_value",
        "stddev_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_histograms(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str], bins: int = 50
) -> DataFrame:
    """Count values in equal-width bins from min to max, including empty bins. Constants get a range of width 1."""
    key_cols = [*group_cols, "feature"]
    counts_df = materialize(
        value_counts(unpivot_features(df, group_cols, features), key_cols), "values"
    )
    margin = "if(min(value) = max(value), 0.5d, 0d)"
    ranges_df = counts_df.groupBy(key_cols).agg(
        F.expr(f"min(value) - {margin} as lo"), F.expr(f"max(value) + {margin} as hi")
    )
    bin_counts_df = (
        attach_summary(counts_df, ranges_df, key_cols)
        .groupBy(
            *key_cols,
            F.expr(
                f"int(least(floor(try_divide({bins} * (value - lo), hi - lo)), {bins - 1})) as bin"
            ),
        )
        .agg(F.sum(WEIGHT).alias("value_count"))
    )
    return (
        ranges_df.withColumn("bin", F.expr(f"explode(sequence(0, {bins - 1}))"))
        .join(bin_counts_df, [*key_cols, "bin"], "left")
        .selectExpr(
            *key_cols,
            "bin",
            f"lo + bin * (hi - lo) / {bins} as bin_low",
            f"lo + (bin + 1) * (hi - lo) / {bins} as bin_high",
            "coalesce(value_count, 0) as value_count",
        )
    )


def compute_box_plot_statistics(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers within 1.5 IQR of them, and outlier counts."""
    key_cols = [*group_cols, "feature"]
    counts_df = materialize(
        value_counts(unpivot_features(df, group_cols, features), key_cols), "values"
    )
    is_low_outlier = f"value < q1 - {_WHISKER_IQR_MULTIPLIER}d * (q3 - q1) - {_EPSILON}"
    is_high_outlier = (
        f"value > q3 + {_WHISKER_IQR_MULTIPLIER}d * (q3 - q1) + {_EPSILON}"
    )
    return (
        attach_summary(
            counts_df, compute_exact_quantiles(counts_df, key_cols, QUARTILES), key_cols
        )
        .groupBy(*key_cols, *QUARTILES)
        .agg(
            F.expr(f"min(if({is_low_outlier}, q1, least(value, q1))) as whisker_low"),
            F.expr(
                f"max(if({is_high_outlier}, q3, greatest(value, q3))) as whisker_high"
            ),
            F.expr(f"sum(if({is_low_outlier}, {WEIGHT}, 0)) as outliers_low"),
            F.expr(f"sum(if({is_high_outlier}, {WEIGHT}, 0)) as outliers_high"),
        )
    )


def compute_approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles in a single pass using a mergeable sketch."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    return (
        unpivot_features(df, group_cols, features)
        .filter("value is not null")
        .groupBy(*group_cols, "feature")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .selectExpr("*", "posexplode(estimates) as (place, estimate)")
        .select(
            *group_cols,
            "feature",
            F.get(F.lit(list(percentiles)), "place").alias("percent"),
            "value_count",
            "estimate",
        )
    )


def compute_class_profiles(
    df: DataFrame, group_cols: Sequence[str], label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute each class's size, size rank and feature means, both raw and min-max scaled across classes."""
    size_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("category_rows"), label_col
    )
    means_df = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(*group_cols, label_col)
        .agg(
            F.count("*").alias("category_rows"),
            *(F.avg(finite_or_null(name)).alias(name) for name in features),
        )
        .withColumn("size_rank", F.row_number().over(size_window))
        .unpivot(
            [*group_cols, label_col, "category_rows", "size_rank"],
            list(features),
            "feature",
            "mean_value",
        )
    )
    scaled_mean = min_max_scale_across_classes("mean_value", group_cols).alias(
        "scaled_mean"
    )
    return means_df.select(
        *group_cols,
        label_col,
        "feature",
        "category_rows",
        "size_rank",
        "mean_value",
        scaled_mean,
    )


def min_max_scale_across_classes(value_col: str, group_cols: Sequence[str]) -> Column:
    """Scale class values to [0, 1] within each group and ``feature``, returning 0 if all are equal."""
    feature_window = Window.partitionBy(*group_cols, "feature")
    min_value = F.min(value_col).over(feature_window)
    max_value = F.max(value_col).over(feature_window)
    scaled = F.when(max_value - min_value < _EPSILON, 0.0).otherwise(
        (F.col(value_col) - min_value) / (max_value - min_value)
    )
    return F.when(F.col(value_col).isNotNull(), scaled)


def compute_class_correlations(
    df: DataFrame, group_cols: Sequence[str], label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's Pearson correlation with the encoded label, or null if either is constant."""
    labelled_df = df.filter(F.col(label_col).isNotNull())
    encoded_df = attach_summary(
        labelled_df,
        with_global_row_number(
            labelled_df.select(label_col).distinct(), [label_col], "code"
        ),
        [label_col],
    )
    values_df = unpivot_features(encoded_df, [*group_cols, "code"], features)
    pairs_df = values_df.withColumn("code", F.expr("if(value is null, null, code)"))
    both_vary = "min(value) < max(value) and min(code) < max(code)"
    pearson = "try_divide(covar_pop(value, code), stddev_pop(value) * stddev_pop(code))"
    return pairs_df.groupBy(*group_cols, "feature").agg(
        F.expr("count(value) as pair_count"),
        F.expr(f"if({both_vary}, {pearson}, null) as correlation"),
    )
