"""Publish validated copies of the source tables and quarantine invalid rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import FEED_TENANT, TENANT
from studytide.session import map_concurrently, setting
from studytide.sources.files import materialize
from studytide.sources.replicas import Replicas, read_source, source_path
from studytide.sources.schemas import REPLICA_SCHEMAS, check_schema
from studytide.sources.tables import Workspace

# Rows with a null in any of these columns are quarantined because no downstream job can use them.
REQUIRED_COLUMNS = {
    "courses": ("environment_id",),
    "spaces": ("course_id",),
    "subjects": ("space_id",),
    "lectures": ("subject_id",),
    "user_space_associations": ("user_id", "space_id"),
    "user_environment_associations": ("user_id", "environment_id"),
    "results": ("user_id", "exercise_id", "created_at"),
    "cubo_comentarios": ("user_id", "environment_id", "interaction_date"),
    "statuses": ("type", "statusable_type", "statusable_id"),
}

# Duplicates in these tables come from redelivery. In other tables, repeated rows are meaningful.
TABLES_TO_DEDUPLICATE = ("results", "statuses")


def read_ingested_replicas(workspace: Workspace) -> Replicas:
    """Return the validated tables as a drop-in replacement for the raw sources."""
    return Replicas(lambda table: workspace.table(f"checked/{table}").read())


def _deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate by tenant and id. Duplicate keys are found first so only their rows go through ``dropDuplicates``."""
    key = [TENANT, "id"]
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated"
    )
    deduplicated = df.join(duplicate_keys, key, "left_semi").dropDuplicates(key)
    return (
        df.join(duplicate_keys, key, "left_anti")
        .unionByName(deduplicated)
        .select(df.columns)
    )


def ingest(data_dir: str, workspace: Workspace) -> DataFrame:
    """Overwrite ``checked/<table>`` and ``quarantine/<table>`` for each source and return reconciliation counts.

    Nothing is written unless every source passes schema validation.
    """
    spark = workspace.spark

    def validate_source_schema(table: str) -> None:
        actual_schema = (
            spark.read.option("mergeSchema", True)
            .parquet(source_path(data_dir, table))
            .schema
        )
        check_schema(actual_schema, REPLICA_SCHEMAS[table], table, allow_extra=True)

    def ingest_table(table: str) -> DataFrame:
        source_df = read_source(spark, data_dir, table)
        required_columns = REQUIRED_COLUMNS.get(table, ())
        is_invalid = F.expr(
            " or ".join(f"{name} is null" for name in required_columns) or "false"
        )
        valid_df = source_df.filter(~is_invalid)
        stage_dfs = {"read": source_df}
        stage_dfs["loaded"] = workspace.save(
            f"checked/{table}",
            _deduplicate(valid_df) if table in TABLES_TO_DEDUPLICATE else valid_df,
        )
        if required_columns:
            reason = F.concat_ws(
                ", ",
                *(
                    F.when(F.isnull(name), f"{name} is null")
                    for name in required_columns
                ),
            )
            invalid_df = source_df.filter(is_invalid).withColumn("reason", reason)
            stage_dfs["quarantined"] = workspace.save(f"quarantine/{table}", invalid_df)
        tenant_column = TENANT if TENANT in source_df.columns else FEED_TENANT
        tagged_dfs = (
            df.selectExpr(
                f"'{table}' as source_table",
                f"{tenant_column} as {TENANT}",
                f"'{stage}' as stage",
            )
            for stage, df in stage_dfs.items()
        )
        return reduce(DataFrame.unionByName, tagged_dfs)

    with setting(spark, "spark.sql.parquet.inferTimestampNTZ.enabled", True):
        map_concurrently(spark, validate_source_schema, REPLICA_SCHEMAS)
    return (
        reduce(
            DataFrame.unionByName,
            map_concurrently(spark, ingest_table, reversed(REPLICA_SCHEMAS)),
        )
        .groupBy("source_table", TENANT)
        .agg(
            *(
                F.expr(f"count_if(stage = '{stage}') as rows_{stage}")
                for stage in ("read", "quarantined", "loaded")
            )
        )
        .selectExpr(
            "source_table",
            TENANT,
            "rows_read",
            "rows_quarantined",
            "rows_read - rows_quarantined - rows_loaded as copies_dropped",
            "rows_loaded",
        )
    )
