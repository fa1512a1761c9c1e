"""Load staged rows into a warehouse table: validate, resolve foreign keys, assign surrogate keys and upsert."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from studytide.columns import TENANT
from studytide.operators.joins import spread_join
from studytide.operators.ranking import with_random_row_number
from studytide.plans.warehouse.entities import ENTITIES, KEY, ORIGIN, Entity
from studytide.session import run_concurrently
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small
from studytide.sources.schemas import LONG, SchemaError
from studytide.sources.tables import Table, Workspace

LOADED = "loaded"

_NATURAL_KEY = [TENANT, ORIGIN]
_LAST_KEY = "last_key"
_KEY_RANGE = "key_range"


class IntegrityError(RuntimeError):
    """Raised when a stored foreign key references a row that does not exist."""


def origin_column_name(foreign_key: str) -> str:
    """Return the name of the column that holds a foreign key's source id in validated rows."""
    return f"{foreign_key}_origem"


class Warehouse:
    """Manages a workspace's warehouse tables and the rows rejected by each table's latest load.

    Tables are partitioned into ranges of ``keys_per_range`` keys, so an update rewrites only the affected partition.
    """

    def __init__(self, workspace: Workspace, keys_per_range: int = 5_000_000):
        self.workspace = workspace
        self.keys_per_range = keys_per_range

    def table(self, entity: Entity) -> Table:
        return self.workspace.table(
            f"warehouse/{entity.name}",
            entity.schema.add(_KEY_RANGE, LONG),
            [_KEY_RANGE],
        )

    def rejects(self, entity: Entity) -> Table:
        return self.workspace.table(f"rejected/{entity.name}")

    def load(self, entity: Entity, staged: DataFrame) -> DataFrame:
        """Upsert staged rows, which must be unique by tenant and ``id_origem`` and use source ids as foreign keys.

        Existing rows keep their surrogate key and new rows get the next available keys, so the load is idempotent.
        Missing and null attributes take their defaults. Returns every staged row with its ``outcome`` (loaded,
        bad_<column> or bad_parent) and, if loaded, its key and ``action`` (inserted, updated or unchanged).
        """
        table = self.table(entity)
        last_key = table.version().properties.get(_LAST_KEY, 0)
        df = skew_source = _cast_and_validate(entity, staged)
        for column, parent in entity.parents.items():
            df = _resolve_foreign_key(
                df, column, self.table(ENTITIES[parent]).read(), skew_source
            )
            is_orphan = f"outcome = '{LOADED}' and {origin_column_name(column)} is not null and {column} is null"
            df = df.withColumn(
                "outcome", F.expr(f"if({is_orphan}, 'bad_parent', outcome)")
            )
        df = _assign_surrogate_keys(entity, df, table.read(), last_key)
        if entity.name in entity.links.values():
            df = skew_source = materialize(df, "keyed")
        new_keys = df.filter(f"{KEY} is not null and _stored is null").select(
            KEY, *_NATURAL_KEY
        )
        for column, target in entity.links.items():
            target_keys = self.table(ENTITIES[target]).read().select(KEY, *_NATURAL_KEY)
            df = _resolve_foreign_key(
                df,
                column,
                (
                    target_keys.unionByName(new_keys)
                    if target == entity.name
                    else target_keys
                ),
                skew_source,
            )

        observation = Observation()
        count_exprs = (
            F.expr(f"count_if(action = '{action}') as {action}")
            for action in ("inserted", "updated")
        )
        df = df.withColumn("action", _upsert_action(entity)).drop("_stored")
        df = materialize(df.observe(observation, *count_exprs), "checked")
        rejected = df.filter(F.col("outcome") != LOADED).drop(
            KEY, "action", *entity.foreign_keys
        )
        with_key_range = df.withColumn(
            _KEY_RANGE, F.expr(f"{KEY} div {self.keys_per_range}")
        )
        run_concurrently(
            table.spark,
            partial(_upsert_rows, table, with_key_range, last_key, **observation.get),
            partial(
                self.rejects(entity).replace,
                rejected.withColumnRenamed("outcome", "reason"),
            ),
        )
        return df

    def check_foreign_keys(self, entity: Entity) -> None:
        """Raise ``IntegrityError`` if the entity's table contains a dangling foreign key."""
        stored = self.table(entity).read()
        dangling = [
            stored.select(F.col(column).alias(KEY))
            .dropna()
            .distinct()
            .join(self.table(ENTITIES[target]).read(), KEY, "left_anti")
            .select(F.lit(column), KEY)
            for column, target in entity.foreign_keys.items()
        ]
        if dangling and (violation := reduce(DataFrame.union, dangling).first()):
            raise IntegrityError(
                f"{entity.name}.{violation[0]} = {violation[1]} names no row"
            )


def _cast_and_validate(entity: Entity, staged: DataFrame) -> DataFrame:
    """Cast staged rows to the entity's types and record the first column that fails validation in ``outcome``."""
    unknown_columns = set(staged.columns) - set(entity.schema.names)
    if unknown_columns:
        raise SchemaError(
            f"{entity.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    missing_fields = [
        field for field in entity.schema if field.name not in staged.columns
    ]
    aligned = staged.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )

    select_exprs = []
    failure_conditions = {name: f"{name} is null" for name in _NATURAL_KEY}
    for name, data_type in entity.attributes.items():
        cast_expr = f"try_cast({name} as {data_type.simpleString()})"
        select_exprs.append(
            f"coalesce({cast_expr}, {entity.defaults.get(name, 'null')}) as {name}"
        )
        failure_conditions[name] = (
            f"{name} is not null and {cast_expr} is null or not ({entity.rules.get(name, 'true')})"
        )
    for name, target in entity.foreign_keys.items():
        select_exprs.append(
            f"cast({name} as {ENTITIES[target].origin_type.simpleString()}) as {origin_column_name(name)}"
        )
    when_clauses = " ".join(
        f"when {condition} then 'bad_{name}'"
        for name, condition in failure_conditions.items()
    )
    return aligned.selectExpr(
        *_NATURAL_KEY,
        *select_exprs,
        f"case {when_clauses} else '{LOADED}' end as outcome",
    )


def _resolve_foreign_key(
    rows: DataFrame, column: str, target_df: DataFrame, census: DataFrame
) -> DataFrame:
    """Add the foreign key ``column`` by looking up the target's surrogate key by tenant and source id."""
    source_id_column = origin_column_name(column)
    key_lookup = target_df.selectExpr(
        TENANT, f"{ORIGIN} as {source_id_column}", f"{KEY} as {column}"
    )
    return spread_join(rows, key_lookup, [TENANT, source_id_column], "left", census)


def _content_struct(entity: Entity) -> Column:
    return F.struct(*entity.attributes, *entity.foreign_keys)


def _assign_surrogate_keys(
    entity: Entity, rows: DataFrame, stored: DataFrame, last_key: int
) -> DataFrame:
    """Assign each valid row its existing surrogate key or a new one, and add any stored values as ``_stored``."""
    joined = rows.join(
        stored.select(*_NATURAL_KEY, KEY, _content_struct(entity).alias("_stored")),
        _NATURAL_KEY,
        "left",
    )
    joined = materialize(
        joined.withColumn(KEY, F.expr(f"if(outcome = '{LOADED}', {KEY}, null)")),
        "known",
    )
    is_new = F.expr(f"outcome = '{LOADED}' and {KEY} is null")
    new_rows = with_random_row_number(
        joined.filter(is_new), (), _NATURAL_KEY
    ).withColumn(KEY, F.col("_position") + last_key)
    return joined.filter(~is_new).union(new_rows.select(joined.columns))


def _upsert_action(entity: Entity) -> Column:
    action = F.when(F.isnull("_stored"), "inserted").when(
        F.col("_stored") == _content_struct(entity), "unchanged"
    )
    return F.when(F.col("outcome") == LOADED, action.otherwise("updated"))


def _upsert_rows(
    table: Table, rows: DataFrame, last_key: int, inserted: int, updated: int
) -> None:
    """Append new rows and rewrite only the key range partitions that contain updated rows."""
    if not inserted and not updated:
        return
    output_df = rows.filter("action != 'unchanged'").select(table.schema.names)
    affected_ranges = []
    if updated:
        stored = table.read()
        updated_keys = rows.filter("action = 'updated'").select(KEY)
        ranges_df = (
            stored.join(updated_keys, KEY, "left_semi").select(_KEY_RANGE).distinct()
        )
        affected_ranges = [row[0] for row in collect_small(ranges_df, "key ranges")]
        output_df = output_df.unionByName(
            stored.filter(F.col(_KEY_RANGE).isin(affected_ranges)).join(
                updated_keys, KEY, "left_anti"
            )
        )
    properties = {_LAST_KEY: last_key + inserted}
    table.replace_partitions(
        output_df.hint("rebalance", _KEY_RANGE), affected_ranges, properties=properties
    )
