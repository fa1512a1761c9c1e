from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studytide.plans.warehouse import entities, loads, sql
from studytide.plans.warehouse.entities import KEY
from studytide.plans.warehouse.ingest import ingest, read_ingested_replicas
from studytide.plans.warehouse.loader import IntegrityError, Warehouse
from studytide.sources.schemas import SchemaError
from tests.awkward import write_tables
from tests.support import (
    to_pandas,
    assert_same_rows_on_expected_columns,
    assert_same_rows,
    run_sql,
    sorted_rows,
)


@pytest.fixture
def warehouse(workspace) -> Warehouse:
    return Warehouse(workspace)


def test_hierarchy_load_cascades_rejections_and_links_parents_by_surrogate_key(
    warehouse, replicas, awkward_dir
):
    report = loads.load_hierarchy(warehouse, replicas).toArrow()
    expected = run_sql(awkward_dir, sql.HIERARCHY_OUTCOMES)
    assert set(expected["outcome"].to_pylist()) == {"loaded", "bad_name", "bad_parent"}
    assert_same_rows_on_expected_columns(report, expected.drop_columns("parent_origem"))

    table_names = [entity.name for entity in entities.HIERARCHY]
    surrogate_keys = {row[:3]: row[4:] for row in sorted_rows(report)}
    for table, tenant, source_id, outcome, parent_source_id in sorted_rows(expected):
        key, parent_key = surrogate_keys[table, tenant, source_id]
        has_parent = outcome == "loaded" and parent_source_id is not None
        assert (key is not None) == (outcome == "loaded")
        assert parent_key == (
            surrogate_keys[
                table_names[table_names.index(table) - 1], tenant, parent_source_id
            ][0]
            if has_parent
            else None
        )
    for entity in entities.HIERARCHY:
        stored_keys = sorted(to_pandas(warehouse.table(entity).read())[KEY])
        assert stored_keys == sorted(
            key
            for (table, *_), (key, _) in surrogate_keys.items()
            if table == entity.name and key
        )
        assert stored_keys == list(range(1, len(stored_keys) + 1))

    versions = [warehouse.table(entity).version() for entity in entities.HIERARCHY]
    assert_same_rows(loads.load_hierarchy(warehouse, replicas), report)
    assert [
        warehouse.table(entity).version() for entity in entities.HIERARCHY
    ] == versions


def test_late_arriving_parent_rewrites_only_key_range_of_its_reply(spark, workspace):
    warehouse = Warehouse(workspace, keys_per_range=10)
    posts_df = spark.range(50).selectExpr(
        "'t' as cliente", "id as id_origem", "if(id = 7, 0L, null) as in_response_to_id"
    )
    warehouse.load(entities.INTERACTIONS, posts_df.where("id_origem > 0"))
    initial_files = set(warehouse.table(entities.INTERACTIONS).read().inputFiles())
    warehouse.load(entities.INTERACTIONS, posts_df)
    updated_df = warehouse.table(entities.INTERACTIONS).read()
    assert (len(initial_files), len(initial_files - set(updated_df.inputFiles()))) == (
        5,
        1,
    )
    assert sorted(to_pandas(updated_df)[KEY]) == list(range(1, 51))
    assert sorted_rows(
        updated_df.select("id_origem", "in_response_to_id").dropna()
    ) == [(7, 50)]


def test_upsert_users_preserves_surrogate_keys_and_is_idempotent(
    warehouse, replicas, awkward_dir
):
    users_df = replicas["users"]
    key_cols = ["cliente", "id_origem", KEY]
    initial_keys = sorted_rows(
        loads.upsert_users(
            warehouse, users_df.where("id < 5").drop("login_count")
        ).select(key_cols)
    )
    merged = loads.upsert_users(warehouse, users_df).toArrow()
    assert_same_rows_on_expected_columns(
        merged, run_sql(awkward_dir, sql.USER_ATTRIBUTES)
    )
    assert set(initial_keys) < set(sorted_rows(merged.select(key_cols)))
    assert to_pandas(merged)[KEY].is_unique
    for row in merged.to_pylist():
        existing_user_action = "updated" if row["login_count"] else "unchanged"
        assert row["action"] == (
            existing_user_action if row["id_origem"] < 5 else "inserted"
        )

    version = warehouse.table(entities.USERS).version()
    assert set(to_pandas(loads.upsert_users(warehouse, users_df)).action) == {
        "unchanged"
    }
    assert warehouse.table(entities.USERS).version() == version


def test_replies_are_linked_to_late_arriving_parents_on_next_load(
    warehouse, replicas, awkward_dir
):
    initial_report = loads.load_interactions(
        warehouse, replicas.replace(statuses=replicas["statuses"].where("id > 60"))
    )
    report = loads.load_interactions(warehouse, replicas)
    key_cols = ["cliente", "id_origem", KEY]
    assert set(sorted_rows(initial_report.select(key_cols))) < set(
        sorted_rows(report.select(key_cols))
    )
    resolve_keys_sql = """
        select f.*, parent.id_origem as parent_origem, author.id_origem as author_origem
        from report f
        join stored using (warehouse_id)
        left join stored parent on parent.warehouse_id = stored.in_response_to_id and parent.cliente = f.cliente
        left join authors author on author.warehouse_id = f.user_warehouse_id and author.cliente = f.cliente
        left join kinds kind on kind.warehouse_id = f.type_interaction_id and kind.cliente = f.cliente
        where kind.name is not distinct from f.interaction_type
            and stored.in_response_to_id is not distinct from f.parent_warehouse_id
    """
    entities_by_alias = {
        "stored": entities.INTERACTIONS,
        "authors": entities.USERS,
        "kinds": entities.INTERACTION_TYPES,
    }
    tables = {
        alias: warehouse.table(entity).read()
        for alias, entity in entities_by_alias.items()
    }
    assert_same_rows_on_expected_columns(
        run_sql(awkward_dir, resolve_keys_sql, report=report, **tables),
        run_sql(awkward_dir, sql.INTERACTION_STATES),
    )


def test_enforces_grade_status_and_key_constraints(spark, warehouse):
    rows = [
        ("t", 1, None, 7.25, "graded"),
        ("t", 2, None, 1000.0, "graded"),
        ("t", 3, None, None, "lost"),
        ("t", 4, 99, None, None),
        ("t", None, None, None, None),
    ]
    staged_df = spark.createDataFrame(
        rows,
        "cliente string, id_origem long, user_id long, grade double, status string",
    )
    warehouse.load(entities.SUBMISSIONS, staged_df)
    table = warehouse.table(entities.SUBMISSIONS)
    assert sorted_rows(table.read().select("id_origem", "grade")) == [
        (1, Decimal("7.25"))
    ]
    rejection_reasons = sorted_rows(
        warehouse.rejects(entities.SUBMISSIONS).read().select("id_origem", "reason")
    )
    assert rejection_reasons == [
        (2, "bad_grade"),
        (3, "bad_status"),
        (4, "bad_parent"),
        (None, "bad_id_origem"),
    ]

    table.replace(table.read().fillna(5, ["user_id"]))
    with pytest.raises(IntegrityError, match="user_id = 5"):
        warehouse.check_foreign_keys(entities.SUBMISSIONS)


def test_ingest_quarantines_invalid_rows_with_reason_and_overwrites_on_rerun(
    tmp_path, workspace
):
    post = {
        "cliente": "t",
        "id": 1,
        "type": "",
        "statusable_type": "User",
        "statusable_id": 1,
        "text": "made up",
    }
    source_dir = write_tables(
        tmp_path,
        {
            "statuses": [
                post,
                post,
                {**post, "id": 2, "type": None, "statusable_id": None},
            ]
        },
    )
    for _ in range(2):
        report = ingest(source_dir, workspace)
    assert sorted_rows(report) == [("statuses", "t", 3, 1, 1, 1)]
    assert sorted_rows(
        read_ingested_replicas(workspace)["statuses"].select("id", "text")
    ) == [(1, "made up")]
    quarantined_df = workspace.table("quarantine/statuses").read()
    assert sorted_rows(quarantined_df.select("id", "reason")) == [
        (2, "type is null, statusable_id is null")
    ]


def test_ingest_writes_nothing_on_source_schema_mismatch(tmp_path, workspace):
    source_dir = write_tables(tmp_path, {})
    pq.write_table(
        pa.table({"id": ["1"], "cliente": ["t"]}), tmp_path / "environments.parquet"
    )
    with pytest.raises(
        SchemaError, match="environments: name is missing; id is string, not bigint"
    ):
        ingest(source_dir, workspace)
    assert not workspace.table("checked/statuses").exists()
