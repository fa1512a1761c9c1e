"""Transforms that turn metrics into model features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(f"if(abs(double({name})) < double('inf'), double({name}), null)")


def damped(name: str) -> Column:
    """Apply log1p to compress long-tailed counts. Negatives map to 0; null and non-finite values map to null."""
    return F.expr(
        f"case when abs(double({name})) < double('inf') then if({name} > 0, log1p({name}), 0d) end"
    )


def damped_or_zero(name: str) -> Column:
    return F.coalesce(damped(name), F.lit(0.0))


def inverse_log_transform(log_value: Column) -> Column:
    """Invert the log1p transform applied by ``damped``, clamping floating-point noise near 0 to exactly 0."""
    value = F.expm1(log_value)
    return F.when(value < 1e-12, 0.0).otherwise(value)


def add_suffix(names: Sequence[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in names]
