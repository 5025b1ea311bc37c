"""Parquet and Cassandra tables with a common interface for reads, overwrites and appends."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from eventpipe.operators.cleaning import conform_to_schema
from eventpipe.record import Schema, to_ddl
from eventpipe.sources.files import (
    FILE_PREFIX_OPTION,
    Location,
    Reader,
    create_file_stream_reader,
    to_literal_paths,
)

# File name prefix that distinguishes files written by an overwrite from appended files.
OVERWRITE_PREFIX = "whole"

_CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
_BATCH_FOLDER_PATTERN = re.compile(r"(?P<stream>.+)-\d{10}")


class Batch(NamedTuple):
    """A micro-batch identifier. A batch replayed after a failure has the same ID and rows."""

    stream_id: str
    number: int


class Table(Protocol):
    """A table that conforms rows to its schema on write."""

    spark: SparkSession
    schema: Schema

    def read(self) -> DataFrame:
        """Read the current rows."""

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. Use `rewrite` if the new rows are derived from the table itself."""

    def append(self, df: DataFrame) -> None:
        """Append rows."""

    def append_once(self, df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch idempotently, so that a replay adds no duplicates."""


@dataclass(frozen=True)
class FolderTable:
    """A Parquet directory that is read recursively, with one subdirectory per micro-batch.

    An overwrite deletes those subdirectories. To keep replays idempotent, it first records each
    stream's last completed batch in the directory ``PATH_batches``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    overwrite_prefix: str = OVERWRITE_PREFIX
    overwrite_options: Mapping[str, str] = field(default_factory=dict, compare=False)
    # Whether writes partition the rows into subdirectories.
    is_split: ClassVar[bool] = False

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read a subset of the table's ``inputFiles``."""
        if not files:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *to_literal_paths(files)
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all existing and future files, oldest first.

        Without ``files_per_batch``, the batch size is based on the session's shuffle partitions.
        """
        if files_per_batch:
            return self._load(
                self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            )
        return self._load(create_file_stream_reader(self.spark))

    def overwrite(self, df: DataFrame) -> None:
        self._note_last_batches()
        writer = self._writer(df).option(FILE_PREFIX_OPTION, self.overwrite_prefix)
        writer.options(**self.overwrite_options).parquet(self.path, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path, mode="append")

    def append_once(self, df: DataFrame, batch: Batch) -> None:
        batch_name = f"{batch.stream_id}-{batch.number:010d}"
        if (self._replaced_batches() / batch_name).exists():
            # Force evaluation: a stream commits its state only once the rows have been computed.
            df.write.format("noop").save(mode="append")
        else:
            (Location(self.spark, self.path) / batch_name).write_once(
                conform_to_schema(df, self.schema)
            )

    def _note_last_batches(self) -> None:
        table_dir = Location(self.spark, self.path)
        recorded_streams = set()
        for match in filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, reversed(table_dir.names()))
        ):
            if (
                match["stream"] not in recorded_streams
                and (table_dir / match[0]).holds_finished_write()
            ):
                (self._replaced_batches() / match[0]).write_text()
                recorded_streams.add(match["stream"])

    def _replaced_batches(self) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}_batches")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write

    def _load(self, reader: Reader) -> DataFrame:
        return reader.schema(to_ddl(self.schema)).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class CassandraTable:
    """An existing Cassandra table. Requires the Spark Cassandra Connector, which gets ``options``.

    Cassandra writes are upserts, so rows are deduplicated by primary key.
    """

    spark: SparkSession
    keyspace: str
    name: str
    schema: Schema
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return conform_to_schema(self._address(self.spark.read).load(), self.schema)

    def overwrite(self, df: DataFrame) -> None:
        writer = self._address(conform_to_schema(df, self.schema).write)
        writer.option("confirm.truncate", True).save(mode="overwrite")

    def append(self, df: DataFrame) -> None:
        self._address(conform_to_schema(df, self.schema).write).save(mode="append")

    def append_once(self, df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch. Replays are idempotent because they upsert the same keys."""
        self.append(df)

    def _address(self, reader_or_writer):
        builder = reader_or_writer.format(_CASSANDRA_FORMAT)
        return builder.options(keyspace=self.keyspace, table=self.name, **self.options)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(0).select(*columns).limit(0)
