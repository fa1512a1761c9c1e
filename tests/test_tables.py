from pathlib import Path
from urllib.parse import urlparse

import pytest

from studytide.session import map_concurrently, setting
from studytide.sources.files import Folder, materialize, scratch_scope
from studytide.sources.frames import collect_small, create_local_df
from studytide.sources.schemas import LONG, TEXT, SchemaError, build_schema
from studytide.sources.tables import Load
from tests.support import sorted_rows, stopped_at_commit

SCHEMA = build_schema(required=["id"], id=LONG, part=TEXT)


@pytest.fixture
def table(workspace):
    return workspace.table("things", SCHEMA, ["part"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(
        spark, (dict(zip(SCHEMA.names, record)) for record in records), SCHEMA
    )


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    assert table.read().isEmpty()
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(rows((2, "b"), (3, None)))
    assert sorted_rows(snapshot_df) == sorted_rows(table.read(1)) == [(1, "a")]
    assert sorted_rows(table.read()) == [(2, "b"), (3, None)]


def test_append_is_idempotent_after_interrupted_commit(table, rows):
    with stopped_at_commit("things@main"):
        table.append(rows((1, "a")), Load("first"))
    assert not table.exists()
    for _ in range(2):
        table.append(rows((1, "a")), Load("first"))
    assert sorted_rows(table.read()) == [(1, "a")]
    assert len(table.unused_folders()) == 1


def test_replace_partitions_preserves_files_in_other_partitions(table, rows):
    table.replace(rows((1, "a"), (2, "ba")))
    untouched_files = {path for path in table.read().inputFiles() if "part=ba" in path}
    table.replace_partitions(rows((3, "a")), ["a"])
    assert sorted_rows(table.read()) == [(2, "ba"), (3, "a")]
    assert untouched_files and untouched_files < set(table.read().inputFiles())
    assert table.unused_folders(keep_versions=1) == [
        f"{table.path}/data/{table.version(1).folders[0]}"
    ]
    assert table.unused_folders(keep_versions=2) == []


def test_replace_clears_applied_load_ids_and_compaction_preserves_them(table, rows):
    table.append(rows((1, "a")), Load("first"))
    table.compact(table.read())
    assert table.has_applied(Load("first"))
    table.replace(rows((2, "a")))
    assert not table.has_applied(Load("first"))


def test_view_reflects_latest_published_version(spark, table, rows):
    def read_view() -> list[tuple]:
        return sorted_rows(spark.sql("select * from things"))

    table.register_view("things")
    table.draft("unpublished").replace(rows((9, "a")))
    assert read_view() == []
    table.replace(rows((1, "a")))
    table.append(rows((2, None)))
    assert read_view() == [(1, "a"), (2, None)]
    table.replace(rows())
    assert read_view() == []


def test_drafts_are_not_visible_until_published_together(table, rows):
    table.replace(rows((1, "a")))
    table.draft("x").replace(rows((2, "a")))
    table.draft("y").replace(rows((3, "b")))
    assert sorted_rows(table.read()) == [(1, "a")]
    table.publish(table.draft("x"), table.draft("y"))
    assert sorted_rows(table.read()) == [(2, "a"), (3, "b")]


def test_append_rejects_schema_violations(table, rows):
    with pytest.raises(
        SchemaError,
        match="part is missing; id is string, not bigint; other is not declared",
    ):
        table.append(rows((1, "a")).selectExpr("string(id) as id", "part as other"))
    with pytest.raises(Exception, match="id may not be null"):
        table.append(rows((None, "a")))
    assert not table.exists()


def test_second_writer_cannot_overwrite_existing_version_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "ação")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "ação")


def test_scratch_scope_deletes_only_files_created_in_scope(spark, tmp_path):
    def write_scratch_file(_=None) -> Path:
        return Path(
            urlparse(materialize(spark.range(1), "numbers").inputFiles()[0]).path
        )

    existing_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *map_concurrently(spark, write_scratch_file, range(2)),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and not any(path.exists() for path in scoped_paths)


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 rows of numbers"):
        collect_small(spark.range(4), "numbers", limit=3)


def test_setting_restores_session_config_on_exit(spark):
    with setting(spark, "spark.sql.shuffle.partitions", 17), setting(
        spark, "spark.studytide.unset", 1
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "17"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.studytide.unset", None) is None
