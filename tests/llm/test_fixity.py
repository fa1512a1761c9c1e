"""Tests for WARC fixity checks, using synthetic pages and deliberately corrupted archives."""

import gzip
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from studytide.llm import fixity
from studytide.llm.fixity import MerkleTree, find_replica_mismatches
from studytide.llm.warc import read_warc, write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_text,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[Path, list, MerkleTree]:
    base_dir = tmp_path_factory.mktemp("archive")
    pages_df = create_df(
        spark,
        [
            (page_id, f"http://example.org/{page_id}", generate_text(page_id, 400))
            for page_id in range(400)
        ],
        PAGES_SCHEMA,
    )
    catalog_df = write_warc(
        pages_df.coalesce(1), f"{base_dir}/warc", CAPTURED_AT, file_bytes=200_000
    ).orderBy("file", "offset")
    return (
        base_dir / "warc",
        catalog_df.collect(),
        MerkleTree.build(spark, f"{base_dir}/warc", f"{base_dir}/tree"),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, EMBEDDED_WARC_RECORD, generate_text(1, 200_000), "one"]
    pages = [(i % 9, "http://example.org/", html) for i, html in enumerate(bodies)]
    pages += [(None, None, "a"), (1, "a b\r\né", "b")]
    catalog_df = write_warc(
        add_conflicting_columns(create_df(spark, pages * 2, PAGES_SCHEMA)),
        str(tmp_path),
        CAPTURED_AT,
    )
    records_df = read_warc(spark, str(tmp_path))
    normalized_urls = {None: "about:blank", "a b\r\né": "a%20b%0D%0A%C3%A9"}
    expected = [
        (normalized_urls.get(url, url), html or "", True) for _, url, html in pages * 2
    ]
    assert to_multiset(
        records_df.selectExpr("url", "string(block)", "intact")
    ) == to_multiset(expected)
    assert to_multiset(records_df.select("file", "offset", "length")) == to_multiset(
        catalog_df.drop("page_id")
    )
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, pages, PAGES_SCHEMA), str(tmp_path), CAPTURED_AT)


def test_identical_replica_has_same_root_and_no_mismatches(spark, tmp_path, archive):
    archive_dir, _, tree = archive
    replica_tree = MerkleTree.build(
        spark, str(shutil.copytree(archive_dir, tmp_path / "warc")), f"{tmp_path}/tree"
    )
    assert (
        replica_tree.root() == tree.root()
        and find_replica_mismatches(tree, replica_tree).count() == 0
    )


def test_locates_altered_extra_and_missing_records(
    spark, tmp_path, archive, monkeypatch
):
    archive_dir, catalog, tree = archive
    replica_dir = shutil.copytree(
        archive_dir, tmp_path / "warc", ignore=shutil.ignore_patterns(catalog[-1].file)
    )
    file1_rows, file2_rows = (
        [row for row in catalog if row.file == name]
        for name in sorted({row.file for row in catalog})[:2]
    )
    corrupted_bytes = bytearray((replica_dir / file1_rows[0].file).read_bytes())
    for offset in (
        file1_rows[0].offset,
        file1_rows[60].offset + 200,
        file1_rows[90].offset + 4,
    ):
        corrupted_bytes[offset] ^= 1
    (replica_dir / file1_rows[0].file).write_bytes(corrupted_bytes + b"trailing")
    (replica_dir / file2_rows[0].file).write_bytes(
        (archive_dir / file2_rows[0].file).read_bytes()[: file2_rows[-2].offset + 10]
    )

    expected = [
        (row.file, row.offset, "altered", False)
        for row in (file1_rows[0], file1_rows[60], file2_rows[-2])
    ]
    expected += [
        (file1_rows[0].file, file1_rows[90].offset, "altered", True),
        (file1_rows[0].file, len(corrupted_bytes), "extra", False),
    ]
    missing_rows = [
        file2_rows[-1],
        *(row for row in catalog if row.file == catalog[-1].file),
    ]
    expected += [(row.file, row.offset, "missing", None) for row in missing_rows]
    replica_tree = MerkleTree.build(spark, str(replica_dir), f"{tmp_path}/tree")
    for branch_limit in (1000, 0):
        monkeypatch.setattr(fixity, "_NAMED_BRANCHES", branch_limit)
        assert to_multiset(
            find_replica_mismatches(tree, replica_tree).select(
                "file", "offset", "finding", "replica_intact"
            )
        ) == to_multiset(expected)


def test_uncompressed_archive_is_verified_by_block_digests(spark, tmp_path, archive):
    archive_dir, catalog, _ = archive
    uncompressed = gzip.decompress((archive_dir / catalog[0].file).read_bytes())
    body_prefix = generate_text(3, 400)[:30].encode()
    (tmp_path / "plain.warc").write_bytes(
        uncompressed.replace(body_prefix, body_prefix.upper())
    )
    records = read_warc(spark, str(tmp_path)).collect()
    assert sum(row.length for row in records) == len(uncompressed)
    assert [row.url for row in records if not row.intact] == ["http://example.org/3"]


def test_handles_empty_archive(spark, tmp_path, archive):
    _, catalog, tree = archive
    assert (
        write_warc(
            create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/warc", CAPTURED_AT
        ).count()
        == 0
    )
    empty_tree = MerkleTree.build(spark, f"{tmp_path}/warc", f"{tmp_path}/tree")
    assert find_replica_mismatches(empty_tree, empty_tree).count() == 0
    assert to_multiset(find_replica_mismatches(empty_tree, tree).select("finding")) == {
        ("extra",): len(catalog)
    }
