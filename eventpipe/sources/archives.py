"""Archives: long-term storage for the raw body of every event."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    regexp_extract,
    substr,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from eventpipe import record
from eventpipe.functions.text import replace_line_breaks
from eventpipe.functions.utc import utc_day
from eventpipe.operators.cleaning import conform_to_schema
from eventpipe.sources.files import (
    Location,
    Reader,
    create_file_stream_reader,
    to_literal_paths,
)
from eventpipe.sources.tables import FolderTable

PACKED_SCHEMA = {
    "object_key": "string",
    "stored_at": "timestamp",
    "stored_day": "date",
    "body": "string",
}
# Objects written by a repair also record their source message's partition and offset.
TRACED_OBJECT_SCHEMA = record.OBJECT_SCHEMA | record.MESSAGE_ID_SCHEMA

# Event object keys have the form events/N.json, with N starting at 0.
_KEY_PREFIX, _KEY_SUFFIX = "events/", ".json"
_EVENT_KEY_PATTERN = r"\Aevents/[^/]*\.json\z"
_NUMBERED_KEY_PATTERN = r"\Aevents/([0-9]{1,18})\.json\z"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"


class Archive(Protocol):
    def bodies(self) -> DataFrame:
        """Return one row per archived event, with its raw text in ``body``."""


@dataclass(frozen=True)
class JsonLinesArchive:
    """A folder of JSON Lines files, optionally limited to ``events_per_file`` events each.

    ``compression`` applies to new files. Readers accept any mix of compressed and uncompressed files.

    Text readers strip a byte order mark (BOM) at the start of a file. To preserve it, a line that
    starts with a BOM, even after spaces, is escaped with an extra leading space that `bodies` removes.
    """

    spark: SparkSession
    path: str
    events_per_file: int = 0
    compression: str = "none"

    def bodies(self) -> DataFrame:
        line = col("value")
        is_escaped = line.startswith(" ") & _starts_with_bom(line)
        body = when(is_escaped, substr(line, lit(2))).otherwise(line)
        return self.spark.read.text(self.path).select(body.alias("body"))

    def stream_writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Return a writer that archives each ``body`` exactly once, replacing line breaks with spaces."""
        lines_df = events_df.select(_encode_line(coalesce("body", lit("")), " "))
        return lines_df.writeStream.format("text").options(
            path=self.path, **self._file_options()
        )

    def append(self, events_df: DataFrame) -> None:
        """Append bodies from another archive without changing how they are parsed.

        Line breaks become tabs, which JSON also allows between tokens and forbids within strings.
        """
        if (Location(self.spark, self.path) / "_spark_metadata").exists():
            raise ValueError(
                f"A stream writes {self.path}; readers would miss files added to it."
            )
        lines_df = events_df.select(_encode_line(col("body"), "\t"))
        lines_df.write.mode("append").options(**self._file_options()).text(self.path)

    def _file_options(self) -> dict[str, str | int]:
        return {
            "maxRecordsPerFile": self.events_per_file,
            "compression": self.compression,
        }


@dataclass(frozen=True)
class ObjectArchive(ABC):
    """An archive with one object per event, read as rows of `record.OBJECT_SCHEMA`.

    Only keys that match ``events/*.json`` are events; all other objects are ignored.
    """

    spark: SparkSession
    path: str

    def objects(self, since: datetime | None = None) -> DataFrame:
        """Read all events, or only those stored at or after ``since``, skipping older files."""
        events_df = self._load(self.spark.read, since).filter(_is_event())
        return events_df.filter(col("stored_at") >= since) if since else events_df

    def object_stream(self) -> DataFrame:
        """Stream all existing and new events, oldest file first."""
        return self._load(create_file_stream_reader(self.spark), since=None).filter(
            _is_event()
        )

    def bodies(self) -> DataFrame:
        return self.objects().select("body")

    @abstractmethod
    def objects_in(self, files: Collection[str]) -> DataFrame:
        """Read the events from a subset of the ``inputFiles`` of `objects`."""

    @abstractmethod
    def _load(self, reader: Reader, since: datetime | None) -> DataFrame:
        """Load objects regardless of key, including at least those stored at or after ``since``."""


class ObjectFiles(ObjectArchive):
    """Objects stored as individual files in a bucket or folder. Spark does not list empty files."""

    def objects_in(self, files: Collection[str]) -> DataFrame:
        return self._files(self.spark.read, to_literal_paths(files)).filter(_is_event())

    def _load(self, reader: Reader, since: datetime | None) -> DataFrame:
        if since:
            modified_after = since.astimezone(UTC) - timedelta(seconds=1)
            reader = reader.options(
                modifiedAfter=f"{modified_after:%FT%T}", timeZone="UTC"
            )
        return self._files(reader, (Location(self.spark, self.path) / _KEY_PREFIX).path)

    def _files(self, reader: Reader, paths: str | list[str]) -> DataFrame:
        files_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(paths)
        return files_df.select(
            substring_index("path", "/", -2).alias("object_key"),
            col("modificationTime").alias("stored_at"),
            col("content").cast("string").alias("body"),
        )


class PackedObjects(ObjectArchive):
    """Objects stored as Parquet rows, either unpartitioned or partitioned by day after compaction."""

    def table(self) -> FolderTable:
        """Return a table of all objects. Writes keep the existing layout, defaulting to daily partitions."""
        names = Location(self.spark, self.path).names()
        is_unpartitioned = any(name.endswith(".parquet") for name in names)
        return (FolderTable if is_unpartitioned else _DayPartitionedTable)(
            self.spark, self.path, TRACED_OBJECT_SCHEMA
        )

    def objects_in(self, files: Collection[str]) -> DataFrame:
        packed_table = FolderTable(self.spark, self.path, record.OBJECT_SCHEMA)
        return packed_table.read_files(files).filter(_is_event())

    def _load(self, reader: Reader, since: datetime | None) -> DataFrame:
        if not since:
            reader = reader.schema(record.to_ddl(record.OBJECT_SCHEMA))
            return reader.parquet(self.path, recursiveFileLookup=True)
        # stored_day comes from the partition folder name, and is null for unpartitioned files.
        df = reader.schema(record.to_ddl(PACKED_SCHEMA)).parquet(self.path)
        stored_day = col("stored_day")
        return df.filter(
            stored_day.isNull() | (stored_day >= since.astimezone(UTC).date())
        ).drop(stored_day)


class _DayPartitionedTable(FolderTable):
    is_split = True

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        dated_df = conform_to_schema(df, self.schema).withColumn(
            "stored_day", utc_day("stored_at")
        )
        return dated_df.write.partitionBy("stored_day")


def format_event_key(event_number: Column) -> Column:
    """Build the object key for an event number."""
    return concat(lit(_KEY_PREFIX), event_number.cast("string"), lit(_KEY_SUFFIX))


def parse_event_number(key: Column) -> Column:
    """Extract the event number from an object key, or null if it is not a numbered event key."""
    return regexp_extract(key, _NUMBERED_KEY_PATTERN, 1).try_cast("bigint")


def _is_event() -> Column:
    return col("object_key").rlike(_EVENT_KEY_PATTERN)


def _encode_line(body: Column, line_break_replacement: str) -> Column:
    line = replace_line_breaks(body, line_break_replacement)
    needs_escape = body.contains(_BYTE_ORDER_MARK) & _starts_with_bom(line)
    return when(needs_escape, concat(lit(" "), line)).otherwise(line)


def _starts_with_bom(line: Column) -> Column:
    return ltrim(line).startswith(_BYTE_ORDER_MARK)
