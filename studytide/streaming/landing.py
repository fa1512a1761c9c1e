"""File source streams over a landing zone, and backfills that replay an existing table through them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from studytide.session import setting, get_fanout_partition_count

# Streaming state never expires, so use RocksDB to let it grow beyond executor memory.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Landing:
    """A directory for incoming Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        df.select(self.schema.names).write.mode("append").parquet(self.path)

    def stream(self, max_files_per_batch: int = 10_000) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return reader.parquet(self.path)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    # Streaming queries cannot coalesce shuffle partitions at runtime, and the count is fixed on first start.
    with (
        setting(
            spark, "spark.sql.shuffle.partitions", get_fanout_partition_count(spark)
        ),
        setting(
            spark,
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        ),
    ):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def backfill(
    landing_zone: Landing,
    batches: Iterable[DataFrame],
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Write each batch to the landing zone in order, restarting the stream to process it."""
    for batch_df in batches:
        landing_zone.deliver(batch_df)
        run_available_now(landing_zone.spark, build_writer(landing_zone.stream()))
