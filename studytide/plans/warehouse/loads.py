"""Warehouse load jobs that stage each source, load it and report the outcomes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import TENANT
from studytide.plans.warehouse import entities
from studytide.plans.warehouse.entities import KEY, MAX_TEXT_LENGTH, ORIGIN
from studytide.plans.warehouse.loader import LOADED, Warehouse, origin_column_name
from studytide.session import map_concurrently, run_concurrently
from studytide.sources.replicas import Replicas


def load_hierarchy(warehouse: Warehouse, replicas: Replicas) -> DataFrame:
    """Load the five hierarchy levels top-down so that rejections cascade to descendants."""
    reports = []
    for entity in entities.HIERARCHY:
        staged = replicas[entity.name].withColumnRenamed("id", ORIGIN)
        if entity is entities.SUBJECTS:
            staged = staged.withColumn("is_root", F.isnull("parent_id"))
        parent_key_expr = next(iter(entity.parents), "bigint(null)")
        reports.append(
            warehouse.load(entity, staged).selectExpr(
                f"'{entity.name}' as source_table",
                TENANT,
                ORIGIN,
                "outcome",
                KEY,
                f"if(outcome = '{LOADED}', {parent_key_expr}, null) as parent_warehouse_id",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def upsert_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Upsert a user snapshot, splitting names at the first space, and return the stored rows with their actions."""
    first_name_expr = "substring_index(trim(name), ' ', 1)"
    name_exprs = {
        "first_name": first_name_expr,
        "last_name": f"trim(substring(trim(name), length({first_name_expr}) + 1))",
    }
    name_columns = {
        column: F.expr(f"nullif(left({expr}, {MAX_TEXT_LENGTH}), '')")
        for column, expr in name_exprs.items()
    }
    load_result = warehouse.load(
        entities.USERS,
        users.withColumnRenamed("id", ORIGIN).withColumns(name_columns).drop("name"),
    )
    stored = (
        warehouse.table(entities.USERS)
        .read()
        .join(load_result.select(KEY, "action"), KEY, "left")
    )
    return stored.select(
        TENANT, ORIGIN, KEY, *name_exprs, "login_count", "removed", "action"
    )


def load_interactions(warehouse: Warehouse, replicas: Replicas) -> DataFrame:
    """Deduplicate and load posts, resolving their author, type and parent keys. A reply may precede its parent."""
    statuses = replicas["statuses"]
    interaction_types = (
        statuses.selectExpr(TENANT, f"type as {ORIGIN}", "type as name")
        .dropna()
        .distinct()
    )
    run_concurrently(
        statuses.sparkSession,
        lambda: upsert_users(warehouse, replicas["users"]),
        lambda: warehouse.load(entities.INTERACTION_TYPES, interaction_types),
    )
    staged = statuses.selectExpr(
        TENANT,
        f"id as {ORIGIN}",
        "type as interaction_type",
        "statusable_type as struct_interaction_type",
        "statusable_id as struct_interaction_id",
        "created_at",
        "in_response_to_id",
        "user_id",
        "type as type_interaction_id",
    )
    load_result = warehouse.load(entities.INTERACTIONS, staged.distinct())
    warehouse.check_foreign_keys(entities.INTERACTIONS)

    def lookup_state_sql(column: str) -> str:
        return f"if({origin_column_name(column)} is null, 'none', if({column} is null, 'missing', 'found'))"

    return load_result.selectExpr(
        TENANT,
        ORIGIN,
        "interaction_type",
        "struct_interaction_type",
        "struct_interaction_id",
        f"{lookup_state_sql('in_response_to_id')} as parent_state",
        f"{lookup_state_sql('user_id')} as author_state",
        KEY,
        "in_response_to_id as parent_warehouse_id",
        "user_id as user_warehouse_id",
        "type_interaction_id",
    )


def load_gradebooks(
    warehouse: Warehouse, users: DataFrame, staged: Mapping[str, DataFrame]
) -> DataFrame:
    """Load the grading tables and friendships, then validate their foreign keys.

    ``staged`` is keyed by warehouse table name. Returns the ``row_count`` per table, tenant and outcome.
    """
    spark = users.sparkSession
    gradebook_entities = (
        entities.GRADEBOOKS,
        entities.GRADE_GROUPS,
        entities.ASSIGNMENTS,
    )
    user_dependent_entities = entities.SUBMISSIONS, entities.FRIENDSHIPS

    def load_entity(entity: entities.Entity) -> DataFrame:
        load_result = warehouse.load(entity, staged[entity.name])
        return load_result.select(
            F.lit(entity.name).alias("warehouse_table"), TENANT, "outcome"
        )

    _, reports = run_concurrently(
        spark,
        lambda: upsert_users(warehouse, users),
        lambda: list(map(load_entity, gradebook_entities)),
    )
    reports += map_concurrently(spark, load_entity, user_dependent_entities)
    map_concurrently(
        spark,
        warehouse.check_foreign_keys,
        (*gradebook_entities, *user_dependent_entities),
    )
    outcomes = reduce(DataFrame.unionByName, reports)
    return outcomes.groupBy(outcomes.columns).agg(F.count("*").alias("row_count"))
