"""Near-duplicate detection using banded min-max hashing (LSH), verified against full shingle sets.

1. Sketch every text in a single pass. Documents with identical shingle sets collapse to one representative.
2. Group buckets that share documents into a *neighbourhood*, so that each text is shuffled about once rather
   than once per band. Documents with no bucket collisions need no further comparison.
3. Verify each neighbourhood's candidate pairs in a task that returns a spanning forest instead of all pairs.
4. Randomly split each *oversized* neighbourhood (larger than one block) into blocks, twice. This connects most
   of a large group at linear cost. Outliers, the documents outside the largest component, are then compared
   with the blocks that could contain a match, based on the number of shingles unique to each document.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.llm.arrays import Lists
from studytide.llm.components import EDGE_SCHEMA, connected_components
from studytide.llm.minhash import SKETCH_SCHEMA, MinMaxHash
from studytide.llm.text import make_text_udf
from studytide.operators.joins import skew_join_with_counts
from studytide.sources.files import materialize, materialize_with_count

BLOCK_BYTES = 2**22
_LEAST_LOAD = (
    2**11
)  # minimum bytes counted per text, which caps the number of documents per block
_TIERS = 32  # more tiers prune more comparisons without changing the result
_ROWS = "count(*) as rows"


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each (doc_id, text) row.

    A text shorter than the shingle width forms a single shingle. Null texts, texts without words and null ids
    never match; rows with a null id are kept. Texts are never truncated. Rows that share an id are treated as one
    document that can match on any of its texts, and each appears in the result. Other columns are ignored.
    A task holds at most about two blocks of ``block_bytes`` of text; the block size does not affect the result.
    """
    docs = docs.select("doc_id", "text")
    sketches = docs.select(
        "doc_id", make_text_udf(hasher.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"), "sketches")
    valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
    agg_exprs = (
        F.min("doc_id").alias("original"),
        F.first("buckets").alias("buckets"),
        F.expr(_ROWS),
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("content").agg(*agg_exprs), "sets"
    )
    duplicate_sets = distinct_sets.filter("rows > 1").drop("buckets")
    copies = skew_join_with_counts(
        valid_sketches.select("content", "doc_id"), duplicate_sets, ["content"], "rows"
    ).drop("content")

    candidates = _group_buckets_by_neighbourhood(
        distinct_sets.selectExpr("original as doc_id", "buckets")
    ).join(docs, "doc_id")
    candidates = candidates.filter("text is not null").withColumn(
        "load", F.greatest(F.octet_length("text"), F.lit(_LEAST_LOAD))
    )
    parents = _find_duplicate_components(
        materialize(candidates, "seats"), copies, hasher, block_bytes
    )
    return sketches.join(parents.toDF("doc_id", "parent"), "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, doc_id) as component_id",
        "parent is null as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each ``find_near_duplicates`` group.

    Ties on that id are broken by text in code point order. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicates(docs, hasher)
        .filter("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids, repeated_id_count = materialize_with_count(
        id_counts.filter("not kept or count > 1"), "duplicates", "kept"
    )

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = join_on_doc_id(duplicate_ids, "left_anti")
    if not repeated_id_count:
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    ranked = join_on_doc_id(duplicate_ids.filter("kept"), "left_semi").select(
        F.struct("*").alias("row"), row_number.alias("place")
    )
    return unique_docs.union(ranked.filter("place = 1").select("row.*"))


def _group_buckets_by_neighbourhood(doc_buckets: DataFrame) -> DataFrame:
    """Return (doc_id, home, buckets), assigning each bucket of two or more documents to exactly one neighbourhood.

    ``home`` is the neighbourhood id: the smallest id that shares any bucket with any of the bucket's documents.
    """
    exploded = doc_buckets.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        exploded.groupBy("bucket")
        .agg(F.min("doc_id").alias("lowest"), F.expr(_ROWS))
        .filter("rows > 1")
    )
    members = (
        skew_join_with_counts(
            exploded, materialize(shared_buckets, "buckets"), ["bucket"], "rows"
        )
        .groupBy("doc_id")
        .agg(F.min("lowest").alias("lowest"), F.collect_list("bucket").alias("buckets"))
    )
    members = materialize(members, "members").select(
        "doc_id", "lowest", F.explode("buckets").alias("bucket")
    )
    neighbourhoods = materialize(
        members.groupBy("bucket").agg(F.min("lowest").alias("home"), F.expr(_ROWS)),
        "homes",
    )
    assignments = skew_join_with_counts(
        members.drop("lowest"), neighbourhoods, ["bucket"], "rows"
    )
    return (
        assignments.repartition("doc_id")
        .groupBy("doc_id", "home")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _confirmed(seats: DataFrame, cell: Sequence[str], hasher: MinMaxHash) -> DataFrame:
    grouped = seats.select(*cell, "component", "buckets", "text").groupBy(*cell)
    return grouped.applyInArrow(
        lambda table: hasher.confirmed_links(table), EDGE_SCHEMA
    )


def _find_duplicate_components(
    seats: DataFrame, copies: DataFrame, hasher: MinMaxHash, block_bytes: int
) -> DataFrame:
    sizes = seats.groupBy("home").agg(
        F.ceil(F.sum("load") / block_bytes).alias("blocks"), F.expr(_ROWS)
    )
    oversized, oversized_count = materialize_with_count(
        sizes.filter("blocks > 1"), "crowds"
    )
    block_assignments = (
        skew_join_with_counts(seats, oversized, ["home"], "rows", "left")
        .selectExpr(
            "*",
            "doc_id as component",
            "explode(if(blocks > 1, array(0, 1), array(0))) as deal",
        )
        .withColumn(
            "block", F.expr("pmod(xxhash64(deal, doc_id), coalesce(blocks, 1))")
        )
    )
    parents = connected_components(
        _confirmed(block_assignments, ["home", "deal", "block"], hasher).union(copies)
    )
    if not oversized_count:
        return parents
    tiered_docs = _with_tiers(
        skew_join_with_counts(seats, oversized.drop("blocks"), ["home"], "rows"), hasher
    )
    tiered_docs = tiered_docs.join(parents.toDF("doc_id", "parent"), "doc_id", "left")
    tiered_docs = materialize(
        tiered_docs.withColumn("component", F.coalesce("parent", "doc_id")).drop(
            "parent"
        ),
        "crowded",
    )
    outlier_edges = _confirmed(
        _build_outlier_block_pairs(tiered_docs, block_bytes),
        ["home", "low_block", "high_block"],
        hasher,
    )
    return connected_components(outlier_edges.union(parents))


def _with_tiers(seats: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Add ``tier``: how much of a document's dissimilarity budget is used by shingles unique in its neighbourhood.

    The tiers of two matching documents sum to at most ``_TIERS``. Documents that exceed the budget on their own are
    dropped. This prunes, at linear cost, oversized neighbourhoods caused by a shared passage or a filled-in template.
    """

    def compute_signed_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = hasher.shingle_sets(texts)
        return Lists(shingle_sets.values.view(np.int64), shingle_sets.bounds).to_arrow()

    seats = seats.withColumn("text_hash", F.xxhash64("text"))
    join_keys = ["home", "doc_id", "text_hash"]
    budget_usage = (
        seats.select(
            *join_keys,
            make_text_udf(compute_signed_shingles, "array<long>")("text").alias(
                "shingles"
            ),
        )
        .selectExpr(
            *join_keys, "size(shingles) as total", "explode_outer(shingles) as shingle"
        )
        .groupBy("home", "shingle")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "text_hash", "total")),
            F.expr(_ROWS),
        )
        .filter("rows = 1")
        .groupBy(*join_keys, "total")
        .agg(F.count("*").alias("own"))
        .selectExpr(
            *join_keys,
            f"{hasher.percent} * own as used",
            f"{100 - hasher.percent} * (total - own) as allowed",
        )
    )
    return (
        seats.join(budget_usage, join_keys, "left")
        .filter("used is null or used <= allowed")
        .withColumn("tier", F.expr(f"int(coalesce({_TIERS} * used div allowed, 0))"))
        .drop("text_hash", "used", "allowed")
    )


def _build_outlier_block_pairs(tiered_docs: DataFrame, block_bytes: int) -> DataFrame:
    """Build block pairs covering every possible match of the documents outside a neighbourhood's largest component.

    Outliers and the largest component are each packed into blocks in tier order, so a document's possible matches
    lie in a prefix of each sequence. Outlier blocks are numbered 1, 2, ... and the largest component's -1, -2, ...
    """
    tier_bounds = range(_TIERS + 2)
    cumulative_bytes = F.array(
        *(F.expr(f"sum(if(tier < {bound}, load, 0))") for bound in tier_bounds)
    ).alias("below")
    component_sizes = tiered_docs.groupBy("home", "component").agg(
        F.sum("load").alias("load"), cumulative_bytes, F.expr(_ROWS)
    )
    tier_offsets = component_sizes.groupBy("home").agg(
        F.expr("max(struct(load, component, below)) as bulk"),
        F.array(*(F.expr(f"sum(below[{bound}])") for bound in tier_bounds)).alias(
            "below"
        ),
        F.expr("sum(rows) as rows"),
    )
    outlier_offsets = F.expr(
        "zip_with(below, bulk.below, (whole, part) -> whole - part) as strays"
    )
    tier_offsets = materialize(
        tier_offsets.filter("below != bulk.below").select(
            "home", "rows", "bulk", outlier_offsets
        ),
        "grids",
    )

    def get_candidate_blocks(offsets_col: str, sign: int) -> Column:
        num_blocks = f"int(({offsets_col}[{_TIERS} - tier + 1] + {block_bytes - 1}) div {block_bytes})"
        return F.expr(f"slice(sequence(0, {sign} * {num_blocks}), 2, {num_blocks})")

    def assign_block(offsets_col: str) -> Column:
        byte_offset = f"{offsets_col}[tier] + pmod(xxhash64(doc_id), {offsets_col}[tier + 1] - {offsets_col}[tier])"
        return F.expr(f"({byte_offset}) div {block_bytes} + 1")

    in_largest = F.expr("component = bulk.component")
    block_id = F.when(in_largest, -assign_block("bulk.below")).otherwise(
        assign_block("strays")
    )
    candidate_blocks = F.concat(
        get_candidate_blocks("strays", 1),
        F.when(in_largest, F.array()).otherwise(get_candidate_blocks("bulk.below", -1)),
    )
    return (
        skew_join_with_counts(tiered_docs, tier_offsets, ["home"], "rows")
        .select("*", block_id.alias("own"), F.explode(candidate_blocks).alias("met"))
        .selectExpr(
            "*", "least(own, met) as low_block", "greatest(own, met) as high_block"
        )
    )
