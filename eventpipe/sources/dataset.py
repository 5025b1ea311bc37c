"""A single-folder snapshot of the whole pipeline, used as input to the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.sources.archives import PackedObjects
from eventpipe.sources.tables import FolderTable
from eventpipe.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """A read-only snapshot in which each table is a Parquet file or folder named ``NAME.parquet``."""

    spark: SparkSession
    path: str

    def requests(self) -> DataFrame:
        """Read the unvalidated requests."""
        return self._read("pin_requests", record.REQUEST_SCHEMA)

    def request_stream(self) -> DataFrame:
        """Read the unvalidated requests as a stream."""
        return FolderTable(
            self.spark, self._station("pin_requests"), record.REQUEST_SCHEMA
        ).read_stream()

    def topic(self) -> FolderTopic:
        """Return the topic with its retained messages."""
        return FolderTopic(self.spark, self._station("pin_topic"))

    def archive(self) -> PackedObjects:
        """Return the raw archive, with one object per event."""
        return PackedObjects(self.spark, self._station("archive_objects"))

    def raw_pins(self) -> DataFrame:
        """Read the archived events, parsed into columns but not cleaned."""
        return self._read("raw_pins", record.RAW_SCHEMA)

    def served_pins(self) -> DataFrame:
        """Read the serving table, which the batch layer populates."""
        return self._read("served_pins", record.STORED_SCHEMA)

    def speed_pins(self) -> DataFrame:
        """Read the speed table, which the streaming job populates."""
        return self._read("speed_pins", record.STORED_SCHEMA)

    def _read(self, table_name: str, schema: record.Schema) -> DataFrame:
        return FolderTable(self.spark, self._station(table_name), schema).read()

    def _station(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"
