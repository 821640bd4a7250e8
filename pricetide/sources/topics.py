"""The message topic between scrapers and consumers, backed by Kafka or by a folder.

Both yield rows matching ``schemas.MESSAGES``. The checkpoint folder acts as the consumer group: a stream with a
new checkpoint starts from the earliest message, and a stream with an existing checkpoint resumes from it.
"""

from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas
from pricetide.functions import aliased_columns
from pricetide.sources import files
from pricetide.sources.scratch import (
    new_owned_path,
    rename_owned_folder,
    remove_if_owned,
)

MAX_KAFKA_PARTITIONS = 1 << 14

_SEGMENT_PREFIX = "from-offset-"


class Topic(Protocol):
    """The topic interface used by producers and streaming jobs."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def send(self, messages: DataFrame) -> None:
        """Append rows with ``batch_id`` and ``payload`` after all previously sent messages."""


@dataclass
class FolderTopic:
    """A file-based topic with one Parquet subfolder per ``send``. ``files_per_trigger`` limits micro-batch size.

    Spark reads files in modification time order, so ``send`` assigns modification times that increase with the
    offsets. When ``files_per_trigger`` is set, this order is validated first to cover externally written files.
    """

    spark: SparkSession
    path: str
    files_per_trigger: int | None = None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.MESSAGES).option(
            "recursiveFileLookup", True
        )
        if self.files_per_trigger:
            self._require_offset_order()
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return reader.parquet(self.path)

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(schemas.MESSAGES)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def send(self, messages: DataFrame) -> None:
        """Append a segment atomically. Each task assigns its own offsets, which avoids a shuffle but leaves gaps."""
        start_offset, last_mtime = self._end()
        offset_expr = f"{start_offset}L + monotonically_increasing_id()"
        staging_path = new_owned_path(self.path, "_sending")
        try:
            messages.select(
                *aliased_columns(
                    msg_offset=offset_expr, received_at="localtimestamp()"
                ),
                "payload",
            ).write.parquet(staging_path)
            parts = files.glob_status(self.spark, f"{staging_path}/part-*")
            for part in sorted(
                parts,
                key=lambda part: (
                    int(part.path.rpartition("/")[2].split("-")[1]),
                    part.path,
                ),
            ):
                last_mtime = max(last_mtime + 1, part.modified)
                files.set_modification_time(self.spark, part.path, last_mtime)
            if not rename_owned_folder(
                self.spark,
                staging_path,
                f"{self.path}/{_SEGMENT_PREFIX}{start_offset:019d}",
            ):
                raise RuntimeError(
                    f"another job has sent to {self.path} at the same time"
                )
        finally:
            remove_if_owned(self.spark, staging_path)

    def _end(self) -> tuple[int, int]:
        """Return the next available offset and the latest modification time, reading only the latest segment."""
        names = files.list_folder(self.spark, self.path)
        if not names:
            return 0, 0
        segments = [name for name in names if name.startswith(_SEGMENT_PREFIX)]
        latest_segment = (
            FolderTopic(self.spark, f"{self.path}/{segments[-1]}") if segments else self
        )
        # An empty segment still reserves its base offset, so that the next segment gets a unique name.
        base_offset = (
            int(segments[-1].removeprefix(_SEGMENT_PREFIX)) if segments else -1
        )
        last_offset = (
            latest_segment.read()
            .selectExpr(f"coalesce(max(msg_offset), {base_offset}L)")
            .first()[0]
        )
        return last_offset + 1, max(
            (
                entry.modified
                for entry in files.glob_status(self.spark, f"{latest_segment.path}/*")
            ),
            default=0,
        )

    def _require_offset_order(self) -> None:
        """Check that modification times follow offset order. Collects one row per file, like Spark's file listing."""
        mtime_expr = "unix_millis(_metadata.file_modification_time)"
        by_file = self.read().groupBy(
            "_metadata.file_path", *aliased_columns(time=mtime_expr)
        )
        offset_ranges = sorted(
            by_file.agg(
                *aliased_columns(first="min(msg_offset)", last="max(msg_offset)")
            )
            .drop("file_path")
            .collect()
        )
        if any(
            prev.time == curr.time or prev.last > curr.first
            for prev, curr in pairwise(offset_ranges)
        ):
            raise ValueError(
                f"the file times in {self.path} do not follow the offsets, so it cannot be read in parts"
            )


@dataclass
class KafkaTopic:
    """A Kafka topic. The ``spark-sql-kafka-0-10`` connector must be on the classpath.

    ``options`` are passed through to the connector, e.g. ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def send(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery: a retried task resends its messages."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()


def open_topic(
    spark: SparkSession, uri: str, max_per_trigger: int | None = None
) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, or any other URI as a folder, created if missing.

    ``max_per_trigger`` limits the micro-batch size, in messages for Kafka and in files for a folder.
    """
    if not uri.startswith("kafka://"):
        files.ensure_folder(spark, uri)
        return FolderTopic(spark, uri, max_per_trigger)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {uri!r}")
    return KafkaTopic(
        spark,
        servers,
        name,
        {"maxOffsetsPerTrigger": str(max_per_trigger)} if max_per_trigger else {},
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert to messages, encoding partition and offset as one unique offset that preserves per-partition order."""
    error_expr = (
        f"raise_error('a topic may have at most {MAX_KAFKA_PARTITIONS} partitions')"
    )
    partition_expr = (
        f"IF(`partition` < {MAX_KAFKA_PARTITIONS}, `partition`, {error_expr})"
    )
    return records.select(
        *aliased_columns(
            msg_offset=f"`offset` * {MAX_KAFKA_PARTITIONS} + {partition_expr}",
            received_at="CAST(`timestamp` AS TIMESTAMP_NTZ)",
            payload="try_validate_utf8(CAST(value AS STRING))",
        )
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Key records by batch ID, so an end marker goes to the same partition as its data and is ordered after it."""
    return messages.select(*aliased_columns(key="batch_id", value="payload"))
