"""Label encoding, confusion matrices and classification reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions.literals import collection_literal
from studytide.sources.frames import collect_small, collect_to_local_df

MAX_CLASSES = 300

_COUNT_COLUMNS = ("support", "predicted_rows", "correct_rows")
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def get_classes(df: DataFrame, label_col: str) -> list[str]:
    """Return the distinct non-null labels in code point order. Labels are encoded as indices into this list."""
    labels = df.select(label_col).dropna().distinct()
    return sorted(row[0] for row in collect_small(labels, "classes", MAX_CLASSES))


def encode_label(label_col: str, classes: Sequence[str]) -> Column:
    return (
        F.array_position(
            collection_literal(list(classes), "array<string>"), F.col(label_col)
        )
        - 1
    )


def decode_label(index_col: str, classes: Sequence[str]) -> Column:
    return F.get(
        collection_literal(list(classes), "array<string>"), F.col(index_col).cast("int")
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, weight_expr: str = "1"
) -> DataFrame:
    """Return ``row_count`` for each (true, ``predicted``) pair of classes seen in either column, including zeros."""
    grouped = df.dropna(subset=[label_col, prediction_col]).groupBy(
        label_col, F.col(prediction_col).alias("predicted")
    )
    counts = collect_to_local_df(
        grouped.agg(F.expr(f"sum({weight_expr})").alias(WEIGHT)), "confusion cells"
    )
    classes = collection_literal(
        sorted({name for row in counts.collect() for name in row[:2]}), "array<string>"
    )
    labels = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(classes).alias(label_col)
    )
    return (
        labels.withColumn("predicted", F.explode(classes))
        .join(counts, [label_col, "predicted"], "left")
        .select(label_col, "predicted", F.coalesce(WEIGHT, F.lit(0)).alias("row_count"))
    )


def classification_report(matrix: DataFrame, label_col: str) -> DataFrame:
    """Compute precision, recall and F1 per class (``kind`` is "category"), plus macro and support-weighted averages."""
    unpivot_sql = f"stack(2, {label_col}, row_count, 0L, predicted, 0L, row_count) as (name, support, predicted_rows)"
    per_class = (
        matrix.selectExpr(unpivot_sql, f"{label_col} = predicted as is_hit")
        .groupBy(F.col("name").alias(label_col))
        .agg(
            F.expr("sum(support) as support"),
            F.expr("sum(predicted_rows) as predicted_rows"),
            F.expr("sum(if(is_hit, support, 0)) as correct_rows"),
        )
        .selectExpr(
            "'category' as kind",
            "*",
            "coalesce(try_divide(correct_rows, predicted_rows), 0) as precision_score",
            "coalesce(try_divide(correct_rows, support), 0) as recall_score",
            "coalesce(try_divide(2 * correct_rows, support + predicted_rows), 0) as f1_score",
        )
    )
    averages = (
        per_class.selectExpr(
            *_COUNT_COLUMNS,
            *_SCORE_COLUMNS,
            "stack(2, 'macro', 1L, 'weighted', support) as (kind, share)",
        )
        .groupBy("kind")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(
                F.expr(f"sum(share * {name}) / sum(share) as {name}")
                for name in _SCORE_COLUMNS
            ),
        )
    )
    return per_class.unionByName(averages, allowMissingColumns=True)
