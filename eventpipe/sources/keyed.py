"""A Parquet table with one row per key, maintained by streaming upserts."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventpipe.operators.aggregates import latest_per_key
from eventpipe.operators.cleaning import conform_to_schema
from eventpipe.record import Schema, to_ddl
from eventpipe.sources.files import Location, ManagedFolder
from eventpipe.sources.tables import Batch, create_empty_df

# Number of parts, each covering the same number of batches, that are compacted into one.
MERGE_FACTOR = 8

_METADATA_FILE = "_table.json"
_OWNER_PREFIX = "_stream-"
_PART_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


class _Part(NamedTuple):
    """A subdirectory holding the changes from micro-batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010d}-{self.last:010d}"


class KeyedTable:
    """A merge-on-read table that returns the latest row for each key.

    Parquet files are immutable, so each micro-batch writes its changed rows to a new part. Write
    cost therefore scales with the batch size rather than the table size. Compaction keeps the
    number of parts logarithmic. A part becomes visible only once it is fully written, so readers
    never see a partial micro-batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Open a table initialized by `create`. Safe to call while its stream is running."""
        self._folder = Location(spark, path)
        metadata = json.loads((self._folder / _METADATA_FILE).read_text())
        self._schema = metadata["schema"]
        self._key = metadata["key"]
        self._newest_by = metadata["newest_by"]
        self._own_parts: dict[_Part, ManagedFolder] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key_columns: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Create the table if it does not exist and open it, preserving any existing rows.

        For each key, the row with the highest ``newest_by`` is kept. Ties go to the latest batch.
        """
        metadata = json.dumps(
            {"schema": schema, "key": key_columns, "newest_by": newest_by}
        )
        metadata_file = Location(spark, path) / _METADATA_FILE
        existing_metadata = metadata_file.read_text() if metadata_file.exists() else ""
        if not existing_metadata:
            metadata_file.write_text(metadata)
        elif existing_metadata != metadata:
            raise ValueError(f"{path} holds a table with other columns or another key.")
        return cls(spark, path)

    def read(self, before: Batch | None = None) -> DataFrame:
        """Read the current rows, or the snapshot preceding the micro-batch ``before``.

        Filters on key columns are pushed down to the Parquet files before the parts are merged.
        """
        parts = self._parts_before(before.number if before else math.inf)
        return self._merge([self._load(part) for part in parts])

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert a micro-batch. ``df`` must contain at most one row per key."""
        batch_span = 1
        while (batch.number + 1) % (batch_span * MERGE_FACTOR) == 0:
            batch_span *= MERGE_FACTOR
        parts_to_compact = [
            p
            for p in self._parts_before(batch.number)
            if p.last > batch.number - batch_span
        ]
        merged_df = self._merge(
            [*map(self._load, parts_to_compact), conform_to_schema(df, self._schema)]
        )
        merged_df = (
            merged_df.sortWithinPartitions(*self._key) if self._key else merged_df
        )
        self._add(
            merged_df,
            parts_to_compact[0].first if parts_to_compact else batch.number,
            batch,
        )

    def replace(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite the table with a micro-batch's rows."""
        self._add(conform_to_schema(df, self._schema), 0, batch)

    def outdated(self) -> list[str]:
        """Return the paths of parts that are safe to delete, even if the last batch is replayed.

        A stream cleans up the parts written during its current run, but not those of earlier runs.
        """
        current_parts = self._parts_before(math.inf)
        last_batch = current_parts[-1].last if current_parts else 0
        live_parts = {*current_parts, *self._parts_before(last_batch)}
        stale_parts = (
            part
            for part in self._parts()
            if part.last < last_batch and part not in live_parts
        )
        return [(self._folder / part.name).path for part in stale_parts]

    def _add(self, df: DataFrame, first_batch: int, batch: Batch) -> None:
        self._claim_for(batch.stream_id)
        self._remove_superseded_parts(batch)
        part = _Part(first_batch, batch.number)
        part_dir = self._folder / part.name
        if not part_dir.exists():
            self._own_parts[part] = ManagedFolder(self._folder, part.name)
        part_dir.write_once(df)

    def _claim_for(self, stream_id: str) -> None:
        """Bind the table to a single stream, since batch numbers reset with a new checkpoint."""
        owners = [
            name for name in self._folder.names() if name.startswith(_OWNER_PREFIX)
        ]
        if not owners:
            (self._folder / f"{_OWNER_PREFIX}{stream_id}").write_text()
        elif owners != [f"{_OWNER_PREFIX}{stream_id}"]:
            raise ValueError(
                f"{self._folder.path} belongs to a stream with another checkpoint."
            )

    def _remove_superseded_parts(self, batch: Batch) -> None:
        """Delete only parts written by this instance, one batch after they are superseded."""
        if not self._own_parts:
            return
        for part in self._own_parts.keys() - self._parts_before(batch.number):
            if part.last < batch.number:
                self._own_parts.pop(part).remove()

    def _parts(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self._folder.names()))
        return [_Part(int(match[1]), int(match[2])) for match in matches]

    def _parts_before(self, end_batch: float) -> list[_Part]:
        """Return the complete parts covering the batches before ``end_batch``, oldest first."""
        selected_parts = []
        for part in sorted(self._parts(), key=lambda part: part.last, reverse=True):
            if (
                part.last < end_batch
                and (self._folder / part.name).holds_finished_write()
            ):
                selected_parts.insert(0, part)
                end_batch = part.first
        return selected_parts

    def _load(self, part: _Part) -> DataFrame:
        reader = self._folder.spark.read.schema(to_ddl(self._schema))
        return reader.parquet((self._folder / part.name).path)

    def _merge(self, dfs_oldest_first: Sequence[DataFrame]) -> DataFrame:
        if not dfs_oldest_first:
            return create_empty_df(self._folder.spark, self._schema)
        if len(dfs_oldest_first) == 1:
            return dfs_oldest_first[0]
        indexed_dfs = (
            df.withColumn("_part", lit(i)) for i, df in enumerate(dfs_oldest_first)
        )
        changes_df = reduce(DataFrame.unionByName, indexed_dfs)
        return latest_per_key(changes_df, self._key, [*self._newest_by, "_part"]).drop(
            "_part"
        )
