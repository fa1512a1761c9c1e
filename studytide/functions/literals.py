"""Literal columns for nested types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, so the optimizer constant-folds it once instead of per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
