"""Helpers for incrementally processing Parquet files with Structured Streaming."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wildgrid.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000

# Streaming state retains every key seen, so use RocksDB to keep it off the JVM heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the source table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop.

    Progress is checkpointed to ``<output_dir>/checkpoint``, alongside the output.
    """
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, original_provider)
    query.awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
) -> None:
    """Call ``run_available_now`` with a ``foreachBatch`` sink.

    ``process_batch`` must be idempotent, as the last micro-batch may be replayed after a restart.
    """
    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        output_dir,
    )
