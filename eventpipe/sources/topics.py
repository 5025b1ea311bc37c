"""Topics: logs of unkeyed messages that multiple consumers can read independently."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from eventpipe import record
from eventpipe.operators.skew import lookup_small
from eventpipe.session import get_shuffle_partitions
from eventpipe.sources.files import Location, Reader
from eventpipe.sources.tables import Batch, FolderTable, create_empty_df

KAFKA_FORMAT = "kafka"

# Maps each message column to its Kafka source column.
_KAFKA_COLUMNS = {
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
    "msg_value": "value",
}
_MESSAGES_PER_TASK = 500_000
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = 2**33 - 1


class Topic(Protocol):
    """A topic whose messages follow `record.MESSAGE_SCHEMA`."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def read_from(self, start_time: datetime) -> DataFrame:
        """Read each partition from its first message sent at or after ``start_time``, if any.

        All later offsets are included, even if their producer timestamps are earlier.
        """

    def read_stream(self) -> DataFrame:
        """Stream all retained and future messages, starting from the earliest offsets.

        A backlog is processed in bounded micro-batches, with a checkpoint after each one.
        """

    def backlog(self) -> DataFrame:
        """Count the ``retained`` messages per ``msg_partition`` that a stream may read late."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's ``payload`` as an unkeyed message."""

    def publish_batch(self, payloads_df: DataFrame, batch: Batch) -> None:
        """Publish a micro-batch, which the stream replays if it fails before completing."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector; ``options`` are passed through to it.

    Reads of large partitions are split across multiple tasks.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def read_from(self, start_time: datetime) -> DataFrame:
        """Seek to ``start_time`` via the brokers' time index, without reading earlier messages."""
        reader = self.spark.read.options(
            startingTimestamp=round(start_time.timestamp() * 1000),
            startingOffsetsByTimestampStrategy="latest",
        )
        return self._load(reader)

    def read_stream(self) -> DataFrame:
        batch_size = _MESSAGES_PER_TASK * get_shuffle_partitions(self.spark)
        return self._load(
            self.spark.readStream.option("maxOffsetsPerTrigger", batch_size)
        )

    def backlog(self) -> DataFrame:
        """Return no rows, since the connector spreads each micro-batch across all partitions."""
        return create_empty_df(
            self.spark, {"msg_partition": "int", "retained": "bigint"}
        )

    def publish(self, payloads_df: DataFrame) -> None:
        values_df = payloads_df.select(col("payload").cast("binary").alias("value"))
        writer = values_df.write.format(KAFKA_FORMAT).options(
            **self._options(topic=self.name)
        )
        writer.save(mode="append")

    def publish_batch(self, payloads_df: DataFrame, batch: Batch) -> None:
        """Publish at least once. The connector is not transactional, so replays add duplicates."""
        self.publish(payloads_df)

    def _load(self, reader: Reader) -> DataFrame:
        options = self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            maxRecordsPerPartition=str(_MESSAGES_PER_TASK),
        )
        kafka_df = reader.format(KAFKA_FORMAT).options(**options).load()
        return kafka_df.select(
            *(col(source).alias(target) for target, source in _KAFKA_COLUMNS.items())
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Supports only one producer at a time."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self._table().read()

    def read_from(self, start_time: datetime) -> DataFrame:
        messages_df = self.read()
        start_offsets_df = (
            messages_df.filter(col("msg_time") >= start_time)
            .groupBy("msg_partition")
            .agg(F.min("msg_offset").alias("start_offset"))
        )
        return (
            lookup_small(messages_df, start_offsets_df, ["msg_partition"])
            .filter(col("msg_offset") >= col("start_offset"))
            .select(*record.MESSAGE_SCHEMA)
        )

    def read_stream(self) -> DataFrame:
        return self._table().read_stream(self.files_per_batch)

    def backlog(self) -> DataFrame:
        """Count all messages, since files are read oldest first regardless of partition."""
        return self.read().groupBy("msg_partition").agg(count("*").alias("retained"))

    def publish(self, payloads_df: DataFrame) -> None:
        self._table().append(self._as_messages(payloads_df))

    def publish_batch(self, payloads_df: DataFrame, batch: Batch) -> None:
        """Publish a micro-batch idempotently, so that a replay adds no duplicates."""
        self._table().append_once(self._as_messages(payloads_df), batch)

    def _as_messages(self, payloads_df: DataFrame) -> DataFrame:
        """Convert payloads to messages, using one topic partition per task to avoid a shuffle."""
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        return payloads_df.select(
            spark_partition_id().alias("msg_partition"),
            (row_index + self._reserve_offsets()).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            col("payload").alias("msg_value"),
        )

    def _reserve_offsets(self) -> int:
        """Reserve a range of unused offsets and return the first one.

        The topic is scanned only if there is no stored offset counter.
        """
        topic_dir = Location(self.spark, self.path)
        counter_file = topic_dir / "_next_offset"
        if counter_file.exists() and (stored_offset := counter_file.read_text()):
            start_offset = int(stored_offset)
        elif topic_dir.exists():
            start_offset = (
                self.read().agg(coalesce(F.max("msg_offset") + 1, lit(0))).first()[0]
            )
        else:
            start_offset = 0
        counter_file.write_text(str(start_offset + _ROW_IN_TASK_MASK + 1))
        return start_offset

    def _table(self) -> FolderTable:
        return FolderTable(self.spark, self.path, record.MESSAGE_SCHEMA)
