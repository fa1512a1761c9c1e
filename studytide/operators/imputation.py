"""Mean, median and k-nearest-neighbour imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.functions.features import add_suffix
from studytide.operators.joins import attach_summary, spread_join
from studytide.operators.neighbours import nearest_neighbours
from studytide.operators.quantiles import compute_exact_quantiles, value_counts
from studytide.sources.files import materialize

NUM_NEIGHBOURS = 5


def fill_with_mean(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Replace nulls with the group mean, where one exists, and flag the originally null rows as ``imputed``."""
    means = df.groupBy(*group_cols).agg(F.avg(column).alias("_mean"))
    fill_exprs = {"imputed": F.isnull(column), column: F.coalesce(column, "_mean")}
    return attach_summary(df, means, group_cols).withColumns(fill_exprs).drop("_mean")


def exact_median(df: DataFrame, column: str, default: float = 0.0) -> float:
    """Return the median of a column's non-null values, or ``default`` if there are none."""
    counts = value_counts(df.select(F.col(column).alias("value")), ())
    median = compute_exact_quantiles(counts, (), {"median": 0.5}).first().median
    return default if median is None else median


def fill_from_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    column: str,
    donor_id: Column,
    copies: str | None = None,
) -> DataFrame:
    """Add ``filled``: ``column`` with nulls imputed from the mean of the five nearest non-null rows in the group.

    Distances are Euclidean over ``features``, and ties go to the lowest ``donor_id``. ``donors`` is the number
    of rows averaged. The optional ``copies`` column sets how many times a row may count as a donor.
    """
    coordinate_cols = add_suffix(features, "at")
    points = df.withColumns(
        {
            name: F.col(source).cast("double")
            for name, source in zip(coordinate_cols, features)
        }
    )
    join_keys = [*group_cols, *coordinate_cols]
    is_missing = F.isnull(column)
    donors = points.filter(~is_missing)
    if copies:
        donors = donors.withColumn(
            "_copy", F.expr(f"explode(sequence(1, least({copies}, {NUM_NEIGHBOURS})))")
        )
    donors = donors.select(*join_keys, donor_id.alias("id"), column)
    fill_values = nearest_neighbours(
        points.filter(is_missing), donors, group_cols, coordinate_cols, NUM_NEIGHBOURS
    ).selectExpr(
        *join_keys,
        f"aggregate(neighbours.{column}, 0d, (sum, value) -> sum + value) / size(neighbours) as filled",
        "size(neighbours) as donors",
    )
    imputed = spread_join(
        points.filter(is_missing), materialize(fill_values, "fills"), join_keys, "left"
    ).fillna(0, ["donors"])
    return imputed.drop(*coordinate_cols).unionByName(
        df.filter(~is_missing).withColumns(
            {"filled": F.col(column), "donors": F.lit(0)}
        )
    )
