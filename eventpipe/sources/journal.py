"""Crash-safe table rewrites backed by a write-ahead journal."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from eventpipe.operators.cleaning import conform_to_schema
from eventpipe.sources.files import (
    FILE_PREFIX_OPTION,
    SUCCESS_MARKER_OPTION,
    Location,
    ManagedFolder,
)
from eventpipe.sources.tables import (
    OVERWRITE_PREFIX,
    FolderTable,
    Table,
    create_empty_df,
)

NEW_ROWS_DIR = "new"

_OLD_ROWS_DIR = "old"
_APPLIED_MARKER = "_APPLIED"
_ENTRY_NAME_PATTERN = re.compile(r"\d{10}-")


class ConcurrentWriteError(RuntimeError):
    """Raised when rows are appended during a rewrite. No data is lost; it is safe to retry."""


@dataclass(frozen=True)
class Journal:
    """A directory of numbered entries, each staging the ``new`` rows for one rewrite."""

    folder: Location

    def begin(self) -> ManagedFolder:
        entry_ids = (int(name.partition("-")[0]) for name in self._names())
        return ManagedFolder(
            self.folder, f"{max(entry_ids, default=0) + 1:010d}-{uuid.uuid4().hex}"
        )

    def pending(self) -> Location | None:
        """Return the latest complete entry, if unapplied. Each entry supersedes earlier ones."""
        for name in reversed(self._names()):
            if name.endswith(_APPLIED_MARKER):
                break
            if (self.folder / name / NEW_ROWS_DIR).holds_finished_write():
                return self.folder / name
        return None

    def finish(self, entry: ManagedFolder) -> None:
        (self.folder / f"{entry.name}{_APPLIED_MARKER}").write_text()
        entry.remove()

    def _names(self) -> list[str]:
        return list(filter(_ENTRY_NAME_PATTERN.match, self.folder.names()))


def rewrite(
    table: Table, transform: Callable[[DataFrame], DataFrame], journal_path: str
) -> None:
    """Overwrite the table with the result of applying ``transform`` to its rows.

    The new rows are first staged in an entry under ``journal_path``, along with a snapshot of what
    they replace. The table is overwritten only from that complete copy. After a failure, the next
    call starts from `read_with_recovery`, so appends between calls are safe. Appends during a call
    are not; directory-backed tables check for them just before the overwrite.

    Directory-backed tables move the staged files into place when a rename is possible, so rows are
    written only once. Partitioned tables copy them instead, so that tasks do not have to sort rows
    while computing the transformation.
    """
    journal = Journal(Location(table.spark, journal_path))
    tracker = _get_change_tracker(table)
    pending = journal.pending()
    entry = journal.begin()
    current_df = tracker.note(tracker.remains() if pending else table.read(), entry)
    input_df = tracker.recovered(current_df, pending) if pending else current_df
    tracker.stage(transform(input_df), entry)
    tracker.apply(entry)
    journal.finish(entry)


def read_with_recovery(table: Table, journal_path: str) -> DataFrame:
    """Read the table. After an interrupted `rewrite`, return its result plus any later appends."""
    pending = Journal(Location(table.spark, journal_path)).pending()
    tracker = _get_change_tracker(table)
    return tracker.recovered(tracker.remains(), pending) if pending else table.read()


@dataclass(frozen=True)
class _FileChangeTracker:
    """Tracks changes to a directory-backed table by file name.

    A journal entry lists the old files and prefixes the new ones with its own name. Any other file
    was added by another writer.
    """

    table: FolderTable

    def remains(self) -> DataFrame:
        """Read the table, recreating its directory in case an interrupted overwrite deleted it."""
        Location(self.table.spark, self.table.path).make_folder()
        return self.table.read()

    def note(self, current_df: DataFrame, entry: Location) -> DataFrame:
        (entry / _OLD_ROWS_DIR).write_text("\n".join(current_df.inputFiles()))
        return current_df

    def recovered(self, current_df: DataFrame, entry: Location) -> DataFrame:
        """Recover staged and appended rows, unless another job has since overwritten the table."""
        added_files = self._added_files(current_df, entry)
        if any(
            file.rpartition("/")[2].startswith(OVERWRITE_PREFIX) for file in added_files
        ):
            return current_df
        staged_df = _read_rows(entry / NEW_ROWS_DIR, self.table)
        moved_files = self._moved_files(current_df, staged_df, entry)
        return staged_df.union(self.table.read_files(moved_files | added_files))

    def stage(self, df: DataFrame, entry: Location) -> None:
        writer = conform_to_schema(df, self.table.schema).write.option(
            SUCCESS_MARKER_OPTION, True
        )
        writer.option(FILE_PREFIX_OPTION, f"{entry.name}-{NEW_ROWS_DIR}").parquet(
            (entry / NEW_ROWS_DIR).path
        )

    def apply(self, entry: ManagedFolder) -> None:
        if self._added_files(self.table.read(), entry):
            raise ConcurrentWriteError(
                f"Stop what is appending to {self.table.path}, and retry."
            )
        table = replace(self.table, overwrite_prefix=entry.name)
        table_dir = Location(table.spark, table.path)
        if not table.is_split and entry.can_move_to(table_dir):
            table_without_marker = replace(
                table, overwrite_options={SUCCESS_MARKER_OPTION: "false"}
            )
            table_without_marker.overwrite(create_empty_df(table.spark, table.schema))
            if entry.move_write(NEW_ROWS_DIR, table_dir):
                return
        table.overwrite(_read_rows(entry / NEW_ROWS_DIR, table))

    def _moved_files(
        self, current_df: DataFrame, staged_df: DataFrame, entry: Location
    ) -> set[str]:
        """Return the staged files that have been fully moved into the table.

        A move across disks can be interrupted, so files still present in staging are excluded.
        """
        staged_names = {file.rpartition("/")[2] for file in staged_df.inputFiles()}
        target_files = (
            file
            for file in current_df.inputFiles()
            if f"{entry.name}-{NEW_ROWS_DIR}" in file
        )
        return {
            file for file in target_files if file.rpartition("/")[2] not in staged_names
        }

    def _added_files(self, current_df: DataFrame, entry: Location) -> set[str]:
        new_files = set(current_df.inputFiles()).difference(
            (entry / _OLD_ROWS_DIR).read_text().splitlines()
        )
        return {file for file in new_files if entry.name not in file}


@dataclass(frozen=True)
class _RowChangeTracker:
    """Tracks changes to a database table by storing a snapshot of its old rows in the entry.

    Any row beyond the old and new rows is treated as appended. A database does not record row
    provenance, so an appended duplicate of one of those rows goes undetected if the overwrite had
    already removed the original, and another job's overwrite is treated as an append.
    """

    table: Table

    def remains(self) -> DataFrame:
        return self.table.read()

    def note(self, current_df: DataFrame, entry: Location) -> DataFrame:
        (entry / _OLD_ROWS_DIR).write_once(current_df)
        return _read_rows(entry / _OLD_ROWS_DIR, self.table)

    def recovered(self, current_df: DataFrame, entry: Location) -> DataFrame:
        old_df = _read_rows(entry / _OLD_ROWS_DIR, self.table)
        new_df = _read_rows(entry / NEW_ROWS_DIR, self.table)
        return new_df.union(
            current_df.exceptAll(old_df.union(new_df.exceptAll(old_df)))
        )

    def stage(self, df: DataFrame, entry: Location) -> None:
        (entry / NEW_ROWS_DIR).write_once(conform_to_schema(df, self.table.schema))

    def apply(self, entry: Location) -> None:
        self.table.overwrite(_read_rows(entry / NEW_ROWS_DIR, self.table))


def _get_change_tracker(table: Table) -> _FileChangeTracker | _RowChangeTracker:
    return (
        _FileChangeTracker(table)
        if isinstance(table, FolderTable)
        else _RowChangeTracker(table)
    )


def _read_rows(location: Location, table: Table) -> DataFrame:
    return FolderTable(table.spark, location.path, table.schema).read()
