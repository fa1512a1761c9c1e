"""Weighted points: rows aggregated by their distinct feature values.

Engagement metrics are small counts and mostly zero, so billions of rows hold far fewer distinct points.
Models fitted to the weighted points equal those fitted to all rows, at a fraction of the cost per pass.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.functions.geometry import squared_distance
from studytide.functions.kernels import iter_groups
from studytide.operators.joins import attach_summary
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small

_MAX_SAMPLE_ROWS = 5_000_000
_MAX_SUMS = 1_000_000


class WeightedSample(NamedTuple):
    points: np.ndarray
    weights: np.ndarray


def collapse(
    rows: DataFrame, columns: Sequence[Column | str], weight: str = "1"
) -> DataFrame:
    """Group by ``columns``, sum ``weight`` and materialize the result for repeated passes."""
    return materialize(
        rows.groupBy(*columns).agg(F.expr(f"sum({weight})").alias(WEIGHT)), "points"
    )


def weighted_mean(coordinates: Sequence[str]) -> Column:
    """Return an aggregate expression for the weighted mean point, as an array."""
    return F.expr(
        f"array({', '.join(f'sum({WEIGHT} * {name}) / sum({WEIGHT})' for name in coordinates)})"
    )


def sum_vectors(
    points: DataFrame,
    compute_partial_sums: Callable[[pd.DataFrame], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Sum the vectors that ``compute_partial_sums`` yields for each batch of points, element-wise by key.

    The totals are model parameters collected to the driver, so exceeding ``_MAX_SUMS`` elements raises an error.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for key, sums in compute_partial_sums(batch):
                totals[key] = totals.get(key, 0) + sums
        for key, sums in totals.items():
            yield pd.DataFrame(
                {"number": key, "place": np.arange(len(sums)), "part": sums}
            )

    partition_sums = points.mapInPandas(
        sum_partition, "number int, place int, part double"
    )
    aggregated = partition_sums.groupBy("number", "place").sum("part")
    totals = {}
    for key, _, total in sorted(collect_small(aggregated, "model sums", _MAX_SUMS)):
        totals.setdefault(key, []).append(total)
    return {key: np.array(sums) for key, sums in totals.items()}


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def importance_sample(
    points: DataFrame,
    groups: Sequence[str],
    coordinates: Sequence[str],
    size: int,
    seed: int = 42,
) -> dict[tuple, WeightedSample]:
    """Sample up to roughly ``3 * size`` reweighted points per group to initialise iterative fits.

    High-weight and outlying points are favoured, as in the lightweight coresets of Bachem, Lucic and Krause (2018).
    """
    sum_of_squares = " + ".join(
        f"sum({WEIGHT} * {x} * {x}) - pow(sum({WEIGHT} * {x}), 2) / sum({WEIGHT})"
        for x in coordinates
    )
    group_stats = points.groupBy(*groups).agg(
        F.expr("count(*) as _points"),
        F.expr(f"sum({WEIGHT}) as _weight"),
        F.expr(f"greatest({sum_of_squares}, 1e-12) as _spread"),
        weighted_mean(coordinates).alias("_mean"),
    )
    sampled_df = (
        attach_summary(points, group_stats.where("_points > 0"), groups)
        .withColumn("_away", squared_distance(coordinates, "_mean"))
        .withColumn(
            "_chance",
            F.expr(
                f"least(1, {size} * (1 / _points + {WEIGHT} * (1 / _weight + _away / _spread)))"
            ),
        )
        .where(uniform(F.lit(seed), *coordinates) < F.col("_chance"))
        .selectExpr(*groups, *coordinates, f"{WEIGHT} / _chance as {WEIGHT}")
    )
    sampled_pdf = sampled_df.limit(_MAX_SAMPLE_ROWS + 1).toArrow().to_pandas()
    if len(sampled_pdf) > _MAX_SAMPLE_ROWS:
        raise ValueError("too many groups to fit in one run")
    samples = {}
    for key, group_pdf in iter_groups(sampled_pdf, groups):
        distinct_points, inverse_indexes = np.unique(
            group_pdf[list(coordinates)].to_numpy(float), axis=0, return_inverse=True
        )
        samples[key] = WeightedSample(
            distinct_points, np.bincount(inverse_indexes, group_pdf[WEIGHT])
        )
    return samples
