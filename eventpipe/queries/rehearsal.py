"""Temporary sinks for running named queries in isolation."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe.record import Schema
from eventpipe.scratch import create_scratch_folder
from eventpipe.sources.archives import JsonLinesArchive, PackedObjects
from eventpipe.sources.tables import FolderTable
from eventpipe.sources.topics import FolderTopic
from eventpipe.streaming.runner import StreamRun


class Sandbox:
    """File-backed substitutes for the topic, archive and databases in a new scratch folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "rehearsal")

    def path(self, name: str) -> str:
        return (self._folder / name).path

    def topic(self, files_per_batch: int | None = None) -> FolderTopic:
        return FolderTopic(self._spark, self.path("topic"), files_per_batch)

    def archive(self) -> JsonLinesArchive:
        return JsonLinesArchive(self._spark, self.path("archive"))

    def packed_archive(self, holding: PackedObjects) -> PackedObjects:
        """Return a copy of the ``holding`` archive, including all objects regardless of key."""
        archive_copy = PackedObjects(self._spark, self.path("packed"))
        archive_copy.table().overwrite(holding.table().read())
        return archive_copy

    def table(
        self, name: str, schema: Schema, holding: DataFrame | None = None
    ) -> FolderTable:
        """Create a table, either empty or seeded with the rows in ``holding``."""
        if holding is None:
            (self._folder / name).make_folder()
        else:
            holding.write.parquet(self.path(name))
        return FolderTable(self._spark, self.path(name), schema)

    def run(self) -> StreamRun:
        """Return a `StreamRun` that processes all available messages and then stops."""
        return StreamRun(self.path("checkpoint"))
