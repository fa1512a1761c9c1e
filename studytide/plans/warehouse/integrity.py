"""Referential integrity audit of the source tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import FEED_TENANT, TENANT
from studytide.sources.replicas import Replicas

# Source table -> {foreign key column: referenced table}.
REFERENCES = {
    "courses": {"environment_id": "environments"},
    "spaces": {"course_id": "courses"},
    "subjects": {"space_id": "spaces", "parent_id": "subjects"},
    "lectures": {"subject_id": "subjects"},
    "user_space_associations": {"user_id": "users", "space_id": "spaces"},
    "user_environment_associations": {
        "user_id": "users",
        "environment_id": "environments",
    },
    "results": {"user_id": "users"},
    "cubo_comentarios": {"user_id": "users", "lecture_id": "lectures"},
    "statuses": {"user_id": "users", "in_response_to_id": "statuses"},
}


def audit_references(replicas: Replicas) -> DataFrame:
    """Count null, dangling and cross-tenant references per foreign key and tenant.

    Cross-tenant references match only another tenant's rows, so a join that omits the tenant would match them incorrectly.
    """

    def unpivot_foreign_keys(table: str) -> DataFrame:
        df = replicas[table].withColumnRenamed(FEED_TENANT, TENANT)
        stack_args = ", ".join(
            f"'{table}.{column}', '{target}', {column}"
            for column, target in REFERENCES[table].items()
        )
        return df.selectExpr(
            TENANT,
            f"stack({len(REFERENCES[table])}, {stack_args}) as (reference, target, id)",
        )

    def select_ids(table: str) -> DataFrame:
        return replicas[table].selectExpr("id", f"'{table}' as target", TENANT)

    target_tables = sorted(
        {
            target
            for foreign_keys in REFERENCES.values()
            for target in foreign_keys.values()
        }
    )
    target_ids = reduce(DataFrame.unionByName, map(select_ids, target_tables))
    join_keys = ["id", "target"]
    # Aggregate or deduplicate all three inputs before joining to avoid skew from hot keys.
    reference_counts = (
        reduce(DataFrame.unionByName, map(unpivot_foreign_keys, REFERENCES))
        .groupBy(*join_keys, TENANT, "reference")
        .count()
    )
    same_tenant_ids = target_ids.distinct().withColumn("is_own", F.lit(True))
    any_tenant_ids = (
        target_ids.select(join_keys).distinct().withColumn("is_known", F.lit(True))
    )
    return (
        reference_counts.join(same_tenant_ids, [*join_keys, TENANT], "left")
        .join(any_tenant_ids, join_keys, "left")
        .groupBy("reference", TENANT)
        .agg(
            F.expr("sum(count) as total_rows"),
            F.expr("sum(if(id is null, count, 0)) as null_rows"),
            F.expr(
                "sum(if(id is not null and is_own is null, count, 0)) as dangling_rows"
            ),
            F.expr(
                "sum(if(is_known and is_own is null, count, 0)) as other_tenant_rows"
            ),
        )
    )
