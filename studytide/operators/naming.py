"""Rules for labelling clusters by their mean post count and mean completion rate."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import RATE, WEIGHT


class ClusterLabels(NamedTuple):
    """Labels for a rule's top and bottom clusters, and for the first two remaining clusters."""

    top: str
    bottom: str
    upper: str
    lower: str


# The published label sets, spelled as analysts see them.
EXTREME_LABELS = ClusterLabels(
    "Engajamento consistente",
    "não interagem",
    "Engajamento excelente",
    "Desempenho crítico",
)
ALERT_LABELS = ClusterLabels(
    "Engajamento consistente",
    "Desempenho Crítico",
    "Engajamento excelente",
    "Alerta de Desengajamento",
)
RANK_SUM_LABELS = ClusterLabels(
    "Engajamento excelente",
    "Não interagem",
    "Engajamento consistente",
    "Desempenho crítico",
)

# Round the means before comparing them so that summation order cannot affect tie-breaking.
_POSTS = "round(posts_amount, 9)"
_RATE = f"round({RATE}, 9)"


def cluster_means(
    points: DataFrame, groups: Sequence[str], cluster: str, features: Sequence[str]
) -> DataFrame:
    """Compute each cluster's size (``cluster_rows``) and weighted feature means, as input to the labelling rules."""
    means = (
        F.expr(f"sum({WEIGHT} * double({name})) / sum({WEIGHT}) as {name}")
        for name in features
    )
    return points.groupBy(*groups, cluster).agg(
        F.sum(WEIGHT).alias("cluster_rows"), *means
    )


def name_by_extremes(
    means: DataFrame,
    groups: Sequence[str],
    cluster: str,
    names: ClusterLabels = EXTREME_LABELS,
) -> DataFrame:
    """Add ``label``. The cluster with the most posts is ``top`` and the one with the lowest rate is ``bottom``.

    Of the first two remaining clusters, the one with the higher rate is ``upper``.
    """
    return _assign_cluster_labels(
        means, groups, cluster, f"-{_POSTS}", _RATE, _RATE, "_first > _second", names
    )


def name_by_rank_sum(
    means: DataFrame,
    groups: Sequence[str],
    cluster: str,
    names: ClusterLabels = RANK_SUM_LABELS,
) -> DataFrame:
    """Add ``rank_posts``, ``rank_rate`` and ``label``. The smallest rank sum is ``top`` and the largest ``bottom``.

    Of the first two remaining clusters, the first is ``upper`` if it ranks better in completion than in posting.
    """
    ranks = {
        "rank_posts": _rank_clusters(groups, cluster, f"-{_POSTS}"),
        "rank_rate": _rank_clusters(groups, cluster, f"-{_RATE}"),
    }
    rank_sum = "(rank_posts + rank_rate)"
    rank_diff = "rank_posts - rank_rate"
    return _assign_cluster_labels(
        means.withColumns(ranks),
        groups,
        cluster,
        rank_sum,
        f"-{rank_sum}",
        rank_diff,
        "_first > 0",
        names,
    )


def _rank_clusters(groups: Sequence[str], cluster: str, order_expr: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*groups).orderBy(F.expr(order_expr), cluster)
    )


def _assign_cluster_labels(
    means: DataFrame,
    groups: Sequence[str],
    cluster: str,
    top_order: str,
    bottom_order: str,
    score_expr: str,
    first_is_upper: str,
    names: ClusterLabels,
) -> DataFrame:
    """Label the first cluster by ``top_order`` and by ``bottom_order`` (which takes precedence), then the others.

    ``first_is_upper`` assigns ``upper`` and ``lower`` to the first two remaining clusters based on ``score_expr``.
    A single remaining cluster, or any beyond the first two, gets a null label.
    """
    group_window = Window.partitionBy(*groups)
    is_remaining = ~F.col("_top") & ~F.col("_bottom")
    in_pair = F.col("_seat").isin(1, 2) & F.col("_second").isNotNull()
    label = (
        F.when(F.col("_bottom"), names.bottom)
        .when(F.col("_top"), names.top)
        .when(
            in_pair,
            F.when(F.expr(f"(_seat = 1) = ({first_is_upper})"), names.upper).otherwise(
                names.lower
            ),
        )
    )
    return (
        means.withColumns(
            {
                "_top": _rank_clusters(groups, cluster, top_order) == 1,
                "_bottom": _rank_clusters(groups, cluster, bottom_order) == 1,
            }
        )
        .withColumn(
            "_seat",
            F.when(
                is_remaining,
                F.count_if(is_remaining).over(group_window.orderBy(cluster)),
            ),
        )
        .withColumn(
            "_first",
            F.expr(f"max(if(_seat = 1, {score_expr}, null))").over(group_window),
        )
        .withColumn(
            "_second",
            F.expr(f"max(if(_seat = 2, {score_expr}, null))").over(group_window),
        )
        .select(*means.columns, label.alias("label"))
    )
