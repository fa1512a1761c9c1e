"""Shared scratch storage, DataFrame materialization and file operations not covered by the DataFrame API."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import ArrowException, fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_scratch_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, a local session falls back to a temporary directory and any other session raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="studytide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory and register it with the active scratch scope, if any."""
    path = f"{get_checkpoint_dir(spark)}/studytide/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    scratch_paths = _scratch_in_scope.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. No DataFrame may read them afterwards."""
    scratch_paths: list[str] = []
    token = _scratch_in_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for path in scratch_paths:
            filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


def materialize(
    rows: DataFrame,
    name: str,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back, by default in the same session.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, name)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_count(
    rows: DataFrame, name: str, predicate: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the number matching ``predicate``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(f"count_if({predicate}) as rows")), name
    )
    return materialized_df, observation.get["rows"]


def materialize_partitioned(
    rows: DataFrame, name: str, column: str, values: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` partitioned by ``column``, counting the rows for each of ``values`` during the write."""
    observation = Observation()
    count_exprs = (F.count_if(F.col(column) == value).alias(value) for value in values)
    materialized_df = materialize(
        rows.observe(observation, *count_exprs), name, partition_by=column
    )
    return materialized_df, observation.get


def source_bytes(rows: DataFrame) -> int:
    """Return the planner's estimate of the total input size of ``rows``, in bytes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._system, self._root = _resolve_hadoop_path(spark, path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create_for_arrow(self) -> tuple[fs.FileSystem, str] | None:
        """Create the directory and return its PyArrow file system and path, or None if PyArrow cannot access it."""
        self._system.mkdirs(self._root)
        uri = self._system.makeQualified(self._root).toUri()
        if uri.getScheme() == "file":
            return fs.LocalFileSystem(), uri.getPath()
        try:
            filesystem, path = fs.FileSystem.from_uri(
                re.sub(r"^s3[an]:", "s3:", uri.toString())
            )
            return (
                (filesystem, path)
                if filesystem.get_file_info(path).type == fs.FileType.Directory
                else None
            )
        except (ArrowException, ImportError, OSError, ValueError):
            return None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._root.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._root.suffix(f"/_{uuid.uuid4().hex}")
        target_path = self._root.suffix(f"/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
