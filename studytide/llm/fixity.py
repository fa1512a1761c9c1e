"""Fixity audits of web archives using Merkle trees.

The leaves are the stored bytes of the records. Their hashes are aggregated in order by offset range, then by file,
and finally into one root. Two replicas with the same root are identical; otherwise the audit traverses only the
mismatched branches, down to the records. Each tree is built where its replica is stored and then persisted, so an
audit reads neither archive, and a replica can also be compared with its own earlier tree.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.llm.warc import read_warc
from studytide.sources.files import materialize_with_count

# A record's node key is <3 hex digits of the file name hash>/<file>/<offset in 12 hex digits>. A parent's key is
# a prefix of its children's. Offset ranges are fixed, so corruption in one range does not affect the others.
_RECORD_NODE = (
    "concat(left(sha2(file, 256), 3), '/', file, '/', lpad(hex(offset), 12, '0'))"
)
_PARENTS = {
    "records": "left(node, length(node) - 4)",
    "ranges_64k": "left(node, length(node) - 2)",
    "ranges_16m": "left(node, length(node) - 7)",
    "files": "left(node, 3)",
    "file_groups": "''",
}
_NAMED_BRANCHES = 1000  # max branches for an IN filter, whose predicate pushdown skips most of a level's files
_DIGEST_OF_CHILDREN = r"sha2(concat_ws('\n', sort_array(collect_list(concat(node, ' ', sha256)))), 256) as sha256"


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored under ``path`` as one Parquet table of (node, parent, sha256) per level."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, spark: SparkSession, archive_dir: str, path: str) -> "MerkleTree":
        """Build a tree covering every byte of the archives in ``archive_dir``, which may be empty."""
        tree = cls(spark, path)
        records = read_warc(spark, archive_dir, blocks=False)
        nodes = records.drop("record_type", "block").withColumn(
            "node", F.expr(_RECORD_NODE)
        )
        for level, parent_expr in _PARENTS.items():
            nodes.withColumn("parent", F.expr(parent_expr)).write.parquet(
                f"{path}/{level}"
            )
            nodes = (
                tree.level(level)
                .groupBy("parent")
                .agg(F.expr(_DIGEST_OF_CHILDREN))
                .toDF("node", "sha256")
            )
        return tree

    def level(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def root(self) -> str:
        return self.level("file_groups").selectExpr(_DIGEST_OF_CHILDREN).first()[0]


def find_replica_mismatches(original: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return one row per file and offset where the replica's bytes differ from the original's.

    ``finding`` is ``altered`` if both have a record or unreadable byte range starting there, ``missing`` if only the
    original does and ``extra`` if only the replica does. ``original_intact`` and ``replica_intact`` indicate which
    side to restore from. Inserted or deleted bytes shift all later records in the file, so those are reported too.
    Identical trees, including empty ones, produce no rows.
    """
    branches = original.spark.range(1).selectExpr("'' as parent")
    num_branches = int(original.root() != replica.root())
    for level in reversed(list(_PARENTS)[1:]):
        if num_branches:
            mismatches = _find_mismatched_children(
                original, replica, level, branches, num_branches
            )
            branches, num_branches = materialize_with_count(
                mismatches.selectExpr("node as parent"), "branches"
            )
    metadata_columns = "file", "offset", "length", "record_id", "url"
    return _find_mismatched_children(
        original, replica, "records", branches, num_branches
    ).selectExpr(
        *(
            f"coalesce(original.{name}, replica.{name}) as {name}"
            for name in metadata_columns
        ),
        "case when replica is null then 'missing' when original is null then 'extra' else 'altered' end as finding",
        "original.intact as original_intact",
        "replica.intact as replica_intact",
    )


def _find_mismatched_children(
    original: MerkleTree,
    replica: MerkleTree,
    level: str,
    branches: DataFrame,
    num_branches: int,
) -> DataFrame:
    """Return the children of ``branches`` at ``level`` that have different hashes or exist in only one tree."""
    parent_keys = (
        [row.parent for row in branches.take(num_branches)]
        if num_branches <= _NAMED_BRANCHES
        else None
    )

    def read_children(tree: MerkleTree, side: str) -> DataFrame:
        nodes = tree.level(level)
        children = (
            nodes.join(branches, "parent", "left_semi")
            if parent_keys is None
            else nodes.filter(nodes.parent.isin(parent_keys))
        )
        return children.select("node", F.struct("*").alias(side))

    joined = read_children(original, "original").join(
        read_children(replica, "replica"), "node", "full"
    )
    return joined.filter("not (original.sha256 <=> replica.sha256)")
