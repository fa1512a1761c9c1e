"""Stratified splits and class balancing. Sampling hashes row keys, so reruns and retries are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.functions.features import add_suffix
from studytide.operators.joins import size_aware_join, spread_join
from studytide.operators.neighbours import nearest_neighbours
from studytide.operators.points import uniform
from studytide.operators.ranking import with_random_row_number
from studytide.session import run_concurrently, estimate_task_count
from studytide.sources.files import materialize

SEED = 42
SPLITS = ("train", "validation", "test")
NEIGHBOURS = 5

_SAMPLES_PER_RUN = 10_000  # synthetic rows are numbered in batches of this size to spread a class across tasks


def stratified_split(
    df: DataFrame, label_col: str, key_col: str, seed: int = SEED
) -> DataFrame:
    """Add ``split`` and ``category_rows`` to the labelled rows.

    In each class, 20% of the rows go to ``test`` and 25% of the remainder to ``validation``, both rounded up.
    """
    test_size = "((_total + 4) div 5)"
    split_sql = f"""
        case when _position <= {test_size} then 'test'
             when _position <= {test_size} + (_total - {test_size} + 3) div 4 then 'validation'
             else 'train' end
    """
    ranked_df = with_random_row_number(
        df.filter(F.col(label_col).isNotNull()), [label_col], [key_col], seed
    )
    return ranked_df.selectExpr(
        *df.columns, "_total as category_rows", f"{split_sql} as split"
    )


def generate_smote_samples(
    df: DataFrame,
    label_col: str,
    key_col: str,
    features: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Generate rows that oversample minority classes to the majority class size (SMOTE; Chawla et al., 2002).

    Each sample is interpolated at a random fraction ``gap`` between a random row and one of its five nearest
    neighbours in the same class. Single-row classes are skipped. Features must be non-null doubles; each is
    divided by its population standard deviation when computing distances.
    """
    spark = df.sparkSession
    scaled_cols = add_suffix(features, "at")
    class_sizes_df, stddevs = run_concurrently(
        spark,
        lambda: materialize(
            df.groupBy(label_col).agg(F.count("*").alias("size")), "classes"
        ),
        df.select(
            *(F.expr(f"if(min({x}) < max({x}), stddev_pop({x}), 1d)") for x in features)
        ).first,
    )
    totals_df = class_sizes_df.selectExpr(
        "max(size)", "max(size) * count(*) - sum(size)", "sum(size) - max(size)"
    )
    majority_size, total_deficit, minority_row_count = totals_df.fillna(0).first()
    max_rows = max(total_deficit, minority_row_count)
    minority_classes_df = class_sizes_df.filter(f"size > 1 and size < {majority_size}")

    # Round each standard deviation to 12 significant digits so summation order cannot affect neighbour ties.
    scaled_exprs = (
        (F.col(x) / float(f"{stddev:.12g}")).alias(scaled_col)
        for x, stddev, scaled_col in zip(features, stddevs, scaled_cols)
    )
    minority_df = spread_join(
        df.select(label_col, F.col(key_col).alias("id"), *features, *scaled_exprs),
        minority_classes_df,
        [label_col],
        "semi",
    )
    minority_df = materialize(
        with_random_row_number(minority_df, [label_col], ["id"], seed).drop("_total"),
        "minorities",
    )

    def draw_uniform(salt: str) -> Column:
        return uniform(F.lit(f"{salt}:{seed}"), label_col, "sample_no")

    class_deficit = f"{majority_size} - size"
    samples_df = (
        minority_classes_df.withColumn(
            "first",
            F.expr(f"explode(sequence(1L, {class_deficit}, {_SAMPLES_PER_RUN}))"),
        )
        .repartition(
            estimate_task_count(
                spark, total_deficit, _SAMPLES_PER_RUN, 200 * _SAMPLES_PER_RUN
            ),
            label_col,
            "first",
        )
        .withColumn(
            "sample_no",
            F.expr(
                f"explode(sequence(first, least(first + {_SAMPLES_PER_RUN - 1}, {class_deficit})))"
            ),
        )
        .select(
            label_col,
            "sample_no",
            (F.floor(draw_uniform("base") * F.col("size")) + 1).alias("_position"),
        )
    )
    base_df, neighbours_df = run_concurrently(
        spark,
        lambda: materialize(
            size_aware_join(
                samples_df, minority_df, [label_col, "_position"], max_rows
            ),
            "bases",
        ),
        # Fetch one extra neighbour, since the results may include the row itself.
        lambda: nearest_neighbours(
            minority_df,
            minority_df.drop("_position"),
            [label_col],
            scaled_cols,
            NEIGHBOURS + 1,
        ),
    )
    return (
        size_aware_join(base_df, neighbours_df, [label_col, *scaled_cols], max_rows)
        .withColumn(
            "neighbours",
            F.expr(
                f"slice(filter(neighbours, other -> other.id != id), 1, {NEIGHBOURS})"
            ),
        )
        .withColumn(
            "other",
            F.get(
                "neighbours",
                (draw_uniform("neighbour") * F.size("neighbours")).cast("int"),
            ),
        )
        .withColumn("gap", draw_uniform("gap"))
        .selectExpr(
            label_col,
            "sample_no",
            "id as base_row_id",
            "other.id as neighbour_row_id",
            "gap",
            *(f"{name} + gap * (other.{name} - {name}) as {name}" for name in features),
        )
    )


def balance_classes(
    df: DataFrame,
    label_col: str,
    key_col: str,
    features: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Union the original rows with those from ``generate_smote_samples``, which are flagged as ``synthetic``."""
    synthetic_df = generate_smote_samples(
        df, label_col, key_col, features, seed
    ).withColumn("synthetic", F.lit(True))
    original_df = df.select(
        label_col, key_col, *features, F.lit(False).alias("synthetic")
    )
    return synthetic_df.unionByName(original_df, allowMissingColumns=True)
