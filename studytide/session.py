"""Helpers for configuring a Spark session and running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("studytide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_fanout_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose output is far larger than its input.

    Adaptive query execution sizes stages by their input, so it would give such a stage too few tasks.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(shuffle_partitions or spark.sparkContext.defaultParallelism)


def estimate_task_count(
    spark: SparkSession, total_size: float, min_size: float, max_size: float
) -> int:
    """Estimate the number of tasks for a workload of ``total_size``.

    Use up to one task per core as long as each gets ``min_size``, and more if a task would exceed ``max_size``.
    """
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, int(total_size // min_size)),
        math.ceil(total_size / max_size),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def map_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 12
) -> list:
    """Apply ``action`` to each item, running the Spark jobs concurrently, and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap the action per item so that each call gets its own copy of the caller's job group and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run zero-argument callables with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
