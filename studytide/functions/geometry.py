"""Euclidean distances and projections between coordinate columns and points stored in array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _squared_distance_sql(coordinates: Sequence[str], centre: str) -> str:
    return " + ".join(
        f"pow({name} - get({centre}, {axis}), 2)"
        for axis, name in enumerate(coordinates)
    )


def squared_distance(coordinates: Sequence[str], centre: str) -> Column:
    return F.expr(_squared_distance_sql(coordinates, centre))


def centre_distances(coordinates: Sequence[str], centres: str) -> Column:
    """Return the distance to each centre, rounded to nine decimals so floating-point noise does not break ties."""
    sq_dist_sql = _squared_distance_sql(coordinates, "centre")
    return F.expr(
        f"transform({centres}, centre -> rint(sqrt({sq_dist_sql}) * 1e9) / 1e9)"
    )


def project_onto(coordinates: Sequence[str], origin: str, direction: str) -> Column:
    """Return the dot product of ``direction`` with the point's offset from ``origin``."""
    terms = (
        f"({name} - get({origin}, {axis})) * get({direction}, {axis})"
        for axis, name in enumerate(coordinates)
    )
    return F.expr(" + ".join(terms))
