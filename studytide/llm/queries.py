"""Corpus jobs with default settings, each run on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.llm.corpus import read_table
from studytide.llm.decontamination import contamination_report
from studytide.llm.minhash import MinMaxHash
from studytide.llm.mixing import Recipe, plan_mix
from studytide.llm.near_duplicates import find_near_duplicates
from studytide.llm.quality_ranking import score_quality
from studytide.llm.quality_rules import judge_by_rules
from studytide.llm.sharding import Layout, assign_shards
from studytide.llm.token_store import read_tokens, write_tokens
from studytide.sources.files import new_scratch_path

DEFAULT_MIX_CONFIG = Recipe(weights=(5, 2, 1), budget=1.5, max_epochs=2)
TOKENIZER_NAME, END_ID = "byte_bpe_50k.json", 2


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 = 2")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% three-word shingle similarity, marking each group's smallest id as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinMaxHash(width=3, percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality. A quarter are ``held_out`` from training for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document under the default mix config."""
    return plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item it matches best."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 size-balanced shards, with a checksum of its text (0 for null).

    ``grown_shard`` is null because range partitioning does not guarantee stable assignments when a shard is added.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.expr("crc32(coalesce(text, ''))")
    )
    return assign_shards(docs, Layout(shards=16)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all documents against the default quality rules."""
    return judge_by_rules(read_table(spark, data_dir, "documents"))


def stored_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to the cluster's shared scratch directory, then read it back and return its digests."""
    spark = docs.sparkSession
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    store = write_tokens(
        docs,
        new_scratch_path(spark, "tokens"),
        os.path.join(resolved_dir, TOKENIZER_NAME),
        END_ID,
    )
    tokens_df = read_tokens(spark, store, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into a token store and return each document's offset, token count and checksum."""
    return stored_token_digests(read_table(spark, data_dir, "documents")).drop("copy")
