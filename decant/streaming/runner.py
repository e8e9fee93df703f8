"""Helpers for running streaming queries that write micro-batches to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from decant.session import default_settings, temporary_checkpoints
from decant.sources.deliveries import get_file_read_settings
from decant.storage import Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a file stream.

    Without an ``interval``, the stream processes all available files and terminates. With one, such as
    ``"1 minute"``, it polls for new files at that interval until stopped.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


def read_feed_stream(
    spark: SparkSession, folder: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Read the Parquet files under a directory as a stream, regardless of file age.

    A file name with brackets or other glob characters makes Spark read its batch twice, like a redelivery.
    """
    options = {
        "maxFileAge": "100000d",
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(schema)
        .options(**{k: v for k, v in options.items() if v})
        .parquet(folder)
    )


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Run the stream, calling ``write_batch`` with each micro-batch and a load ID that is stable across retries.

    The checkpoint is stored in the warehouse because it is only valid together with the warehouse's tables.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(spark):
            write_batch(batch_df, f"{name}-{batch_id:08d}")

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root.path}/checkpoints/{name}")
        .trigger(**trigger)
    )
    with default_settings(spark, get_streaming_conf(spark)):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def get_streaming_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark configuration for streaming, using RocksDB to keep state off the JVM heap."""
    state_store = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return {
        **get_file_read_settings(spark),
        "spark.sql.streaming.stateStore.providerClass": state_store,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
