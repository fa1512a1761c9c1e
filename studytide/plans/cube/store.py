"""Cube storage: writes, load validation and lookups."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studytide.columns import (
    CONTEXT_IDS,
    CONTEXT_NAMES,
    GRAIN,
    LEVEL,
    NODE_TABLES,
    RATE,
    TENANT,
)
from studytide.functions.periods import period_start
from studytide.operators.joins import broadcast_if_small, spread_join
from studytide.plans.cube.writer import START_QUARTER, CubeStates
from studytide.session import run_concurrently, setting
from studytide.sources.files import Folder
from studytide.sources.replicas import Replicas
from studytide.sources.schemas import CUBE_SCHEMA, DATE, check_schema, build_schema
from studytide.sources.tables import Load, Table, Workspace

RUN_DATE = "data_classificacao"

# The table is partitioned by level, grain and the quarter in which each period starts.
_PARTITIONS = (LEVEL, GRAIN, START_QUARTER)
_OPEN_FILES = 32
_SALTS = 64

# Parquet statistics slow down writes, so enable them only for the columns that readers filter on.
_FILTERED = (TENANT, *CONTEXT_IDS, "data_inicio", "data_fim", RUN_DATE)
_WRITE_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in CUBE_SCHEMA.names
        if name not in _FILTERED
    },
}


class LoadCheckError(RuntimeError):
    """Raised when the rows stored for a run date do not match the input rows."""


@dataclass(frozen=True)
class Lookup:
    """A request to the cube. An omitted id or date filters nothing; a null tenant, level or grain matches no row.

    A value may also be a column of a request table, which lets ``lookup_many`` serve all its rows in one scan.
    """

    tenant: str | Column | None
    level: str | Column | None
    grain: str | Column | None
    environment_id: int | Column | None = None
    course_id: int | Column | None = None
    space_id: int | Column | None = None
    subject_id: int | Column | None = None
    lecture_id: int | Column | None = None
    start: date | None = None
    end: date | None = None

    def condition(self) -> Column:
        predicate = (
            (F.col(TENANT) == self.tenant)
            & (F.col(LEVEL) == self.level)
            & (F.col(GRAIN) == self.grain)
        )
        for name in CONTEXT_IDS:
            if getattr(self, name) is not None:
                predicate &= F.col(name) == getattr(self, name)
        return predicate & is_period_within(self.start, self.end)


def is_period_within(start: date | None, end: date | None) -> Column:
    """Return a predicate for periods that fall entirely within the optional date bounds."""
    start_filter = F.lit(True) if start is None else F.col("data_inicio") >= start
    return start_filter if end is None else start_filter & (F.col("data_fim") <= end)


def lookup(cube_df: DataFrame, request: Lookup) -> DataFrame:
    """Return the cube rows that match a request."""
    return cube_df.filter(request.condition())


def lookup_many(
    cube_df: DataFrame, requests_df: DataFrame, request: Lookup
) -> DataFrame:
    """Return the cube rows that match any row of ``requests_df``, whose columns ``request`` references by name."""
    broadcast_df = broadcast_if_small(requests_df)
    if broadcast_df is not None:
        return cube_df.join(broadcast_df, request.condition(), "left_semi")
    # The data may be skewed toward one course or space, so salt by learner and period and replicate the requests.
    salted_df = requests_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {_SALTS - 1}L))")
    )
    salt_condition = F.expr(f"_salt = pmod(xxhash64(user_id, data_inicio), {_SALTS})")
    return cube_df.join(salted_df, request.condition() & salt_condition, "left_semi")


@dataclass(frozen=True)
class Cube:
    """The table of classified rows: one per learner, node and period."""

    table: Table

    @classmethod
    def at(
        cls, workspace: Workspace, name: str, columns: StructType = CUBE_SCHEMA
    ) -> "Cube":
        table_schema = build_schema(
            **{field.name: field.dataType for field in columns}, **{START_QUARTER: DATE}
        )
        return cls(
            Table(
                workspace.spark,
                workspace.path(name),
                table_schema,
                _PARTITIONS,
                _WRITE_OPTIONS,
            )
        )

    @property
    def columns(self) -> StructType:
        return self.table.schema[:-1]

    def draft(self, name: str) -> "Cube":
        """Return a staging cube that is not visible to readers of this cube until it is published."""
        return Cube(self.table.draft(name))

    def publish(self, *drafts: "Cube") -> None:
        """Atomically replace all rows with those of the drafts."""
        self.table.publish(*(draft.table for draft in drafts))

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the 26 cube columns for periods within the optional date bounds, pruning partitions by quarter."""
        df = self.table.read().filter(is_period_within(start, end))
        if start is not None:
            df = df.filter(
                F.col(START_QUARTER) >= period_start(F.lit(start), "QUARTER")
            )
        if end is not None:
            df = df.filter(F.col(START_QUARTER) <= end)
        return df.drop(START_QUARTER)

    def lookup(self, request: Lookup) -> DataFrame:
        """Return the rows that match a request, pruning partitions by level, grain and quarter."""
        return lookup(self.read(request.start, request.end), request)

    def register_lookup(self, name: str) -> None:
        """Register a session-scoped SQL table function that takes the lookup filters as arguments.

        Each call reads the currently published cube, regardless of which application published it.
        """
        self.table.register_view(f"{name}_rows")
        id_params = ", ".join(
            f"p_{column} bigint default null" for column in CONTEXT_IDS
        )
        id_filter = " and ".join(
            f"(p_{column} is null or {column} = p_{column})" for column in CONTEXT_IDS
        )
        self.table.spark.sql(f"""
            create or replace temporary function {name}(
                p_tenant string, p_level string, p_grain string, {id_params},
                p_start date default null, p_end date default null
            )
            returns table
            return select {", ".join(self.columns.names)} from {name}_rows
            where {TENANT} = p_tenant and {LEVEL} = p_level and {GRAIN} = p_grain and {id_filter}
                and (p_start is null or data_inicio >= p_start and {START_QUARTER} >= trunc(p_start, 'quarter'))
                and (p_end is null or data_fim <= p_end and {START_QUARTER} <= p_end)
            """)

    def replace(self, data: DataFrame | Sequence[CubeStates]) -> None:
        """Overwrite the cube with data that matches its schema exactly. States are expanded into full rows."""
        if isinstance(data, DataFrame):
            self.table.replace(self._stored(data))
        else:
            self.table.replace_files(partial(self._write_states, data))

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        """Append a batch, rejecting it unless its columns and types match the cube's exactly."""
        self.table.append(self._stored(df), load)

    def append_run(self, df: DataFrame, run_date: date) -> None:
        """Append a run idempotently, publishing only if the rows stored for its date match the input.

        A repeated call appends nothing but still runs the validation.
        """
        load = Load(f"run of {run_date}")
        if self.table.has_applied(load):
            self._check_run(df, run_date)
            return
        staging_cube = self.draft(f"run-{run_date}")
        staging_cube.publish(self)
        staging_cube.append(repartition_for_write(df), load)
        staging_cube._check_run(df, run_date)
        self.publish(staging_cube)

    def _check_run(self, input_df: DataFrame, run_date: date) -> None:
        stored_df = self.read().filter(F.col(RUN_DATE) == run_date)
        digest = F.count("*"), F.sum(
            F.xxhash64(F.to_json(F.struct(*self.columns.names))).cast("decimal(38,0)")
        )
        actual, expected = run_concurrently(
            self.table.spark,
            stored_df.select(*digest).first,
            input_df.select(*digest).first,
        )
        if actual != expected:
            raise LoadCheckError(
                f"the rows stored for {run_date} differ from the rows sent"
            )

    def _write_states(self, parts: Sequence[CubeStates], path: str) -> None:
        arrow_target = Folder(self.table.spark, path).create_for_arrow()
        for part in parts:
            validated_df = self._stored(part.rows())
            if arrow_target:
                part.write(*arrow_target, _FILTERED)
            else:
                validated_df.write.options(**_WRITE_OPTIONS).parquet(
                    path, "append", list(_PARTITIONS)
                )

    def _stored(self, df: DataFrame) -> DataFrame:
        check_schema(df.schema, self.columns, "cube rows")
        return df.withColumn(START_QUARTER, period_start("data_inicio", "QUARTER"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per partition to avoid sorting before the write.

    Arrow batches are limited by row count only, since a byte limit makes Spark measure the batch after every row.
    """
    with (
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1),
    ):
        yield


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance cube rows into evenly sized tasks that each cover few partitions and tenants, even under skew."""
    cluster_cols = [*_PARTITIONS, TENANT]
    balanced_df = df.withColumn(
        START_QUARTER, period_start("data_inicio", "QUARTER")
    ).hint("rebalance", *cluster_cols)
    return balanced_df.sortWithinPartitions(
        *cluster_cols, *CONTEXT_IDS, "user_id", "data_inicio"
    ).drop(START_QUARTER)


def history_to_cube(history_df: DataFrame) -> DataFrame:
    """Rename the labelled history's completion rate column to match the cube schema."""
    return history_df.withColumnRenamed(RATE, "conclusion_percent")


def with_names(replicas: Replicas, df: DataFrame) -> DataFrame:
    """Join user and node names by id and select the cube's columns. Unmatched ids get a null name."""
    enriched_df = df
    for table, id_col, name_col in zip(
        ("users", *NODE_TABLES),
        ("user_id", *CONTEXT_IDS),
        ("user_name", *CONTEXT_NAMES),
    ):
        names_df = replicas[table].selectExpr(
            TENANT, f"id as {id_col}", f"name as {name_col}"
        )
        enriched_df = spread_join(
            enriched_df, names_df, [TENANT, id_col], "left", census=df
        )
    return enriched_df.select(CUBE_SCHEMA.names)


def summarize_load(df: DataFrame, run_date: date | None) -> DataFrame:
    """Count total rows and rows with labels and names, per tenant and classification date."""
    return (
        df.groupBy(TENANT, RUN_DATE)
        .agg(
            F.expr("count(*) as total_rows"),
            F.expr("count(categoria_engajamento) as labelled_rows"),
            F.expr("count(user_name) as named_users"),
            F.expr("count(space_name) as named_spaces"),
        )
        .withColumn("appended", F.col(RUN_DATE) == F.lit(run_date).cast("date"))
    )
