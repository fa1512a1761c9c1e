"""Access to the source tables."""

from collections.abc import Callable, Hashable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from studytide.sources.files import materialize
from studytide.sources.schemas import SOURCE_SCHEMAS


def source_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema to avoid inferring one from the Parquet footers."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
        source_path(data_dir, table)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "engagement_history")


class Replicas:
    """A catalog of source tables, indexed by name. ``load`` can be any table loader, such as ``spark.table``."""

    def __init__(self, load: Callable[[str], DataFrame], steps: dict | None = None):
        self._load, self._steps = cache(load), steps

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Replicas":
        """Create a catalog that reads each table from ``<data_dir>/<table>.parquet``."""
        return cls(lambda table: read_source(spark, data_dir, table))

    def __getitem__(self, table: str) -> DataFrame:
        return self._load(table)

    def replace(self, **overrides: DataFrame) -> "Replicas":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Replicas(
            lambda table: overrides[table] if table in overrides else self[table],
            self._steps,
        )

    def sharing(self) -> "Replicas":
        """Return a copy that memoizes intermediate results, so the jobs in a run compute shared steps only once."""
        return Replicas(self._load, {})

    def once(
        self, name: str, build: Callable[[], DataFrame], *inputs: Hashable
    ) -> DataFrame:
        """Return the result of ``build``, memoized by ``name`` and ``inputs`` when ``sharing`` is enabled."""
        if self._steps is None:
            return build()
        lock, cached_build = self._steps.setdefault(
            (name, *inputs), (Lock(), cache(build))
        )
        with lock:
            return cached_build()

    def common(
        self, name: str, build: Callable[[], DataFrame], *inputs: Hashable
    ) -> DataFrame:
        """Like ``once``, but also materialize the result when ``sharing`` is enabled and reuse justifies the write."""
        return (
            build()
            if self._steps is None
            else self.once(name, lambda: materialize(build(), name), *inputs)
        )
