"""Base class for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.filesystem import FileSystem
from shoptrail.runtime import default_settings, on_one_machine
from shoptrail.sources.stored_table import VersionedTable
from shoptrail.workspace import unique_folder_path

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
_CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Renames are already atomic on POSIX file systems, where the default manager spawns a process for each one.
_POSIX_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one ``folder``.

    A job restarted on the same folder resumes from its checkpoint. Spark may then replay the last
    batch, so ``store`` must be idempotent.
    """

    # The input tables to read as streams, in the order of the arguments of ``transform``.
    inputs: tuple[str, ...]
    # The broker topic to consume. If set, any input with a ``topic`` column is filtered to this topic.
    topic: str | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or unique_folder_path(spark, type(self).__name__)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from the input streams. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def table(self, name: str, schema: str, **options) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, **options)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` ("5 seconds"). If unset, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.transform(*map(self._on_topic, streams)).writeStream
        writer = writer.outputMode(self.output_mode).trigger(**trigger)
        with default_settings(self.spark, self._settings()):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self.store)
                .start()
            )

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(*streams, every=every).awaitTermination()

    def _on_topic(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(stream.topic == self.topic)
            if self.topic and "topic" in stream.columns
            else stream
        )

    def _settings(self) -> dict[str, str]:
        local_config = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        deployment_config = (
            local_config if on_one_machine(self.spark) else _CLUSTER_CONFIG
        )
        return deployment_config | (
            _POSIX_CONFIG if FileSystem(self.spark, self.folder).is_posix() else {}
        )
