"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from eventpipe.session import default_settings
from eventpipe.sources.files import Location, ManagedFolder

# Shuffle files are not needed once a table is written, but would remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder accessible to all executors. It is deleted when the application exits."""
    root = Location(spark, _get_scratch_root(spark))
    folder = ManagedFolder(root, f"eventpipe-{label}-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the table is broadcast only if it really is small. The table lasts
    until the application exits, so use this for data that a final result reads, and a `Workspace`
    for intermediate steps.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, label) / "rows"
    )


class Workspace:
    """Scratch tables for a computation's intermediate results, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(
        self, rows: DataFrame, label: str, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like `materialize`, but the table is only readable within the ``with`` block.

        The table is partitioned by the ``split_by`` columns, which allows partition pruning.
        """
        return _write_and_reload(
            rows, self._folder / f"{next(self._numbers)}-{label}", split_by
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within the block, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_and_reload(
    rows: DataFrame, folder: Location, split_by: Sequence[str] = ()
) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder.path, partitionBy=list(split_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventpipe-"))
    return sc.getCheckpointDir()
