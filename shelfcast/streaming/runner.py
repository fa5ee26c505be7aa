"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.schemas import STREAM_SCHEMAS
from shelfcast.sources.tables import table_path
from shelfcast.storage import files

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State is unbounded without a watermark, so keep it on disk in RocksDB, checkpoint only each
# micro-batch's changelog, and disable row count tracking to avoid a lookup on every write.
STATE_DEFAULTS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the query processes available files and stops.
    """

    max_files: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a table's files as a stream, using its declared schema."""
    path = table_path(data_dir, table_name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = table_path(data_dir, "{" + table_name + "}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", pace.max_files).parquet(path)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run a streaming query from the checkpoint under ``job_dir`` until it terminates.

    ``STATE_DEFAULTS`` apply to this query only and never override existing session settings.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        **trigger
    )
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def apply_changes(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    job_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and 1-based change ID.

    After a restart, Spark replays the uncommitted micro-batch with the same rows and ID.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    run(stream_df.sparkSession, writer, job_dir, pace)
