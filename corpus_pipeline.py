"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes all rows of ``docs``.
All stages but the last return unmodified rows of ``docs`` and preserve its schema. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from studytide.llm.corpus import read_table
from studytide.llm.decontamination import decontaminate
from studytide.llm.mixing import mix_sources
from studytide.llm.near_duplicates import drop_near_duplicates
from studytide.llm.quality_ranking import drop_low_quality
from studytide.llm.queries import DEFAULT_MIX_CONFIG, stored_token_digests
from studytide.sources.files import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the corpus labels. Null text is treated as empty."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id. Texts with no words never match."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Texts with no words are dropped."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates and null texts, to a token store and return their positions and checksums."""
    return stored_token_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
