"""Helpers for folders and small marker files on any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eventpipe.session import get_shuffle_partitions

Reader = DataFrameReader | DataStreamReader

# Writer options that set the output file name prefix and whether a _SUCCESS marker is written.
FILE_PREFIX_OPTION = "mapreduce.output.basename"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_SUCCESS_MARKER = "_SUCCESS"
# File systems where a rename is metadata-only. On an object store it copies each file.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")
_BATCH_BYTES_PER_SHUFFLE_PARTITION = 256 * 2**20


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader whose micro-batch size scales with the shuffle partition count."""
    batch_bytes = get_shuffle_partitions(spark) * _BATCH_BYTES_PER_SHUFFLE_PARTITION
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def to_literal_paths(file_uris: Iterable[str]) -> list[str]:
    """Convert URIs from ``inputFiles`` to sorted, decoded paths with glob characters escaped."""
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in sorted(file_uris)
    ]


@dataclass(frozen=True)
class Location:
    """A path or URI, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._file_system.create(self._path)) as stream:
            stream.write(content)

    def holds_finished_write(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed `write_once`."""
        return (self / _SUCCESS_MARKER).exists()

    def write_once(self, df: DataFrame) -> None:
        """Write the DataFrame here as Parquet, unless an earlier attempt already succeeded.

        The DataFrame is evaluated either way, because a streaming query only commits its state
        when the batch is computed.
        """
        writer = df.write.mode("overwrite")
        if self.holds_finished_write():
            writer.format("noop").save()
        else:
            writer.option(SUCCESS_MARKER_OPTION, True)
            writer.parquet(self.path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A folder created by this process. Only managed folders can be deleted or moved."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def can_move_to(self, target: Location) -> bool:
        """Return whether this folder and ``target`` share a file system with metadata-only renames."""
        source_uri = urlsplit(self.uri())
        target_uri = urlsplit(target.uri())
        is_same_file_system = (source_uri.scheme, source_uri.netloc) == (
            target_uri.scheme,
            target_uri.netloc,
        )
        return is_same_file_system and source_uri.scheme in _ATOMIC_RENAME_SCHEMES

    def move_write(self, subfolder: str, target: Location) -> bool:
        """Move the output of a completed write into ``target``, then add a ``_SUCCESS`` marker there.

        Return False if the first rename fails, as it does across mounts or encryption zones.
        """
        source = self / subfolder
        if not source.holds_finished_write():
            raise FileNotFoundError(source.path)
        names = [name for name in source.names() if name != _SUCCESS_MARKER]
        for name in names:
            try:
                if not self._file_system.rename(
                    (source / name)._path, (target / name)._path
                ):
                    raise OSError(
                        f"Could not move {name} from {source.path} to {target.path}."
                    )
            except (OSError, Py4JJavaError):
                if name == names[0]:
                    return False
                raise
        (target / _SUCCESS_MARKER).write_text()
        self.spark.catalog.refreshByPath(target.path)
        return True
