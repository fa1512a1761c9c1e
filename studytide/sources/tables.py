"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory and then commits a numbered JSON manifest listing the table's data
directories. Readers use the latest manifest, so a job that fails mid-write leaves the table unchanged.
Files are never overwritten or deleted. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytide.sources.files import Folder, new_scratch_path
from studytide.sources.frames import create_local_df
from studytide.sources.schemas import check_schema

_EMPTY_WRITE_DIR = "write=blank"


class LostCheckpointError(RuntimeError):
    """Raised when a new checkpoint resets a stream's batch IDs, so already applied batches cannot be identified."""


class Load(NamedTuple):
    """An idempotency key that ensures a write is applied only once.

    A stream increments ``sequence`` under a fixed ``name`` and passes its checkpoint's ID as ``origin``.
    """

    name: str
    sequence: int = 0
    origin: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    origins: dict[str, str] = field(default_factory=dict)

    def includes(self, load: Load | None) -> bool:
        if load is None:
            return False
        if self.origins.get(load.name, load.origin) != load.origin:
            raise LostCheckpointError(
                f"{load.name} was loaded from another checkpoint; restore it or start anew"
            )
        return self.loads.get(load.name, -1) >= load.sequence


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``. Writes must match ``schema`` or, if none is declared, the existing rows' schema."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    branch: str = "main"

    def draft(self, name: str) -> "Table":
        """Return a staging branch of this table that is not visible to its readers until published."""
        return replace(self, branch=f"draft-{name}")

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the metadata of the given version, by default the latest."""
        if version_number == 0:
            return TableVersion()
        manifest_dir = self._versions()
        filenames = (
            manifest_dir.names()
            if version_number is None
            else [_version_filename(version_number)]
        )
        return (
            TableVersion(**json.loads(manifest_dir.read_text(filenames[-1])))
            if filenames
            else TableVersion()
        )

    def exists(self) -> bool:
        return bool(self._versions().names())

    def has_applied(self, load: Load) -> bool:
        return self.version().includes(load)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a version, by default the latest. A table with a declared schema is empty before its first write."""
        version = self.version(version_number)
        schema = StructType.fromJson(version.schema) if version.schema else self.schema
        if schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if not version.folders:
            return create_local_df(self.spark, [], schema)
        paths = [f"{self.path}/data/{folder}" for folder in version.folders]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(schema.names)

    def register_view(self, name: str) -> None:
        """Register a temporary view that always reads the latest version. Requires a declared schema.

        Spark re-resolves the view's SQL on every query and prunes writes that are not in the latest manifest.
        """
        if not self.exists():
            self.publish()
        # Write an empty file, not listed in any manifest, so that Spark can infer the schema before there is data.
        placeholder_dir = "/".join(
            [
                _EMPTY_WRITE_DIR,
                *(
                    f"{column}=__HIVE_DEFAULT_PARTITION__"
                    for column in self.partition_by
                ),
            ]
        )
        self.read(0).drop(*self.partition_by).write.mode("ignore").parquet(
            f"{self.path}/data/{placeholder_dir}"
        )
        columns = ", ".join(
            f"cast({column.name} as {column.dataType.simpleString()}) as {column.name}"
            for column in self.schema
        )
        active_writes_sql = f"""
            select transform(max(from_json(value, 'number long, folders array<string>')).folders,
                folder -> substring_index(folder, '/', 1))
            from text.`{self._versions().path}`
        """
        self.spark.sql(f"""
            create or replace temporary view {name} as
            select {columns} from parquet.`{self.path}/data` where array_contains(({active_writes_sql}), 'write=' || write)
            """)

    def replace(
        self, df: DataFrame, load: Load | None = None, properties: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``df`` and reset its load history, so earlier loads can be reapplied."""
        current = self.version()
        if not current.includes(load):
            self._write(
                replace(current, loads={}, origins={}), df, [], load, properties
            )

    def replace_files(self, write_files: Callable[[str], None]) -> None:
        """Overwrite the table with the files ``write_files`` creates. They must match its schema and partitioning."""
        self._add_folder(
            replace(self.version(), loads={}, origins={}),
            write_files,
            self.schema,
            [],
            None,
            None,
        )

    def compact(self, df: DataFrame) -> None:
        """Rewrite the table as ``df``, which must hold equivalent data, preserving the load history."""
        self._write(self.version(), df, [], None, None)

    def append(
        self, df: DataFrame, load: Load | None = None, properties: Mapping | None = None
    ) -> None:
        """Append ``df`` without rewriting existing files."""
        current = self.version()
        self._write(current, df, current.folders, load, properties)

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection,
        load: Load | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite with ``df`` the partitions whose first partition column value is in ``values``."""
        current = self.version()
        replaced_suffixes = tuple(
            f"/{self.partition_by[0]}={value}" for value in values
        )
        retained_folders = [
            folder
            for folder in current.folders
            if not folder.endswith(replaced_suffixes)
        ]
        self._write(current, df, retained_folders, load, properties)

    def new_attachment(self) -> str:
        """Return a unique path, relative to the table, for sidecar files referenced by its rows."""
        return f"attachments/{uuid.uuid4().hex}"

    def publish(self, *drafts: "Table") -> None:
        """Replace the table's contents with the union of ``drafts`` in a metadata-only commit."""
        combined = TableVersion(number=self.version().number + 1)
        for draft_version in (draft.version() for draft in drafts):
            combined = TableVersion(
                number=combined.number,
                schema=draft_version.schema or combined.schema,
                folders=combined.folders + draft_version.folders,
                loads=combined.loads | draft_version.loads,
                properties=combined.properties | draft_version.properties,
                origins=combined.origins | draft_version.origins,
            )
        self._commit(combined)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data directories not referenced by the last ``keep_versions`` versions, for retention cleanup.

        This includes the directories of unpublished drafts, so call it only after the table's last job has finished.
        """
        latest_number = self.version().number
        retained_versions = (
            self.version(number)
            for number in range(
                max(latest_number - keep_versions, 0) + 1, latest_number + 1
            )
        )
        referenced = {
            folder for version in retained_versions for folder in version.folders
        }
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        data_dir = Folder(self.spark, f"{self.path}/data")
        candidates = [
            name for name in data_dir.names() if name not in partitioned_writes
        ]
        for name in partitioned_writes:
            candidates += [
                f"{name}/{partition}"
                for partition in Folder(self.spark, f"{data_dir.path}/{name}").names()
            ]
        return [
            f"{data_dir.path}/{folder}"
            for folder in sorted(set(candidates) - referenced - {_EMPTY_WRITE_DIR})
        ]

    def _write(
        self,
        current: TableVersion,
        df: DataFrame,
        retained_folders: list[str],
        load: Load | None,
        properties: Mapping | None,
    ) -> None:
        if current.includes(load):
            return
        schema = self.schema or (
            StructType.fromJson(current.schema) if retained_folders else None
        )
        if schema is not None:
            df = self._conformed(df, schema)
        writer = df.write.options(**self.write_options).partitionBy(*self.partition_by)
        self._add_folder(
            current, writer.parquet, df.schema, retained_folders, load, properties
        )

    def _add_folder(
        self,
        current: TableVersion,
        write_files: Callable[[str], None],
        schema: StructType,
        retained_folders: list[str],
        load: Load | None,
        properties: Mapping | None,
    ) -> None:
        folder = f"write=w{uuid.uuid4().hex}"
        write_files(f"{self.path}/data/{folder}")
        new_folders = [folder]
        if self.partition_by:
            new_folders = [
                f"{folder}/{name}"
                for name in Folder(self.spark, f"{self.path}/data/{folder}").names()
            ]
        self._commit(
            TableVersion(
                number=current.number + 1,
                schema=schema.toNullable().jsonValue(),
                folders=retained_folders + new_folders,
                loads=current.loads | ({load.name: load.sequence} if load else {}),
                properties={**current.properties, **(properties or {})},
                origins=current.origins
                | ({load.name: load.origin} if load and load.origin else {}),
            )
        )

    def _conformed(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Validate ``df`` against ``schema`` and reorder its columns. A null in a required column fails the write."""
        check_schema(df.schema, schema, f"rows for {self.path}")
        return df.select(
            *(
                (
                    column.name
                    if column.nullable
                    else F.coalesce(
                        column.name, F.raise_error(f"{column.name} may not be null")
                    ).alias(column.name)
                )
                for column in schema
            )
        )

    def _commit(self, version: TableVersion) -> None:
        self._versions().create_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions/{self.branch}")


def _version_filename(version_number: int) -> str:
    return f"{version_number:010d}.json"


@dataclass(frozen=True)
class Workspace:
    """The root directory for a deployment's settings, models and results."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Workspace":
        """Create an empty workspace in shared scratch storage, for a run with no prior state."""
        return cls(spark, new_scratch_path(spark, name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name, partition_by=partition_by)
        table.replace(df)
        return table.read()
