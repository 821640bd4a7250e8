"""Base class for streaming jobs, with a folder for tables and checkpoints and support for two trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources import files
from pricetide.sources.scratch import step_scratch
from pricetide.sources.topics import Topic

# Late messages are never dropped, so state is never evicted. Use RocksDB to keep it on disk instead of on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint in its folder, or from the earliest message if there is none."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/progress"

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, epoch: int) -> None:
        """Write one micro-batch. After a failure, this is retried with the same rows and epoch."""

    def has_started(self) -> bool:
        """Return whether the job's folder contains a checkpoint."""
        return bool(files.list_folder(self.spark, self.progress))

    def start(self, topic: Topic, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 second'). If omitted, it stops once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(topic.stream())
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(self.spark, STATE_DEFAULTS):
            return (
                writer.option("checkpointLocation", self.progress)
                .foreachBatch(self._step)
                .start()
            )

    def run(self, topic: Topic, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        query = self.start(topic, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _step(self, batch_df: DataFrame, epoch: int) -> None:
        with step_scratch(self.spark):
            self.write(batch_df, epoch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set missing config keys. A stream copies the session config at startup, so they can then be unset."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
