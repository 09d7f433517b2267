"""File stream reader and base class for streaming jobs that run until stopped or caught up."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paymart.schema import Table

# State is never evicted, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from `folder` and its subdirectories, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under `folder`, and resumes from there on restart."""

    table: Table
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output. Must be idempotent: Spark replays the last batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last stored batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval `every`, such as ``5 minutes``. If omitted, process available data and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        conf = stream_df.sparkSession.conf
        unset_keys = [
            name for name in _STATE_STORE_SETTINGS if conf.get(name, None) is None
        ]
        try:
            for name in unset_keys:
                conf.set(name, _STATE_STORE_SETTINGS[name])
            return writer.start(checkpointLocation=f"{self.folder}/progress")
        finally:
            for name in unset_keys:
                conf.unset(name)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available new data and block until the query terminates."""
        self.start(stream_df).awaitTermination()
