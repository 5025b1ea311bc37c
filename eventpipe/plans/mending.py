"""Backfill of archive gaps after an outage, from messages still retained in the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, is_valid_utf8

from eventpipe import record
from eventpipe.operators.codec import payload_text
from eventpipe.plans.archive import find_unarchived_messages
from eventpipe.plans.topic import assign_event_numbers
from eventpipe.scratch import Workspace
from eventpipe.sources.archives import (
    TRACED_OBJECT_SCHEMA,
    PackedObjects,
    format_event_key,
    parse_event_number,
)
from eventpipe.sources.files import Location
from eventpipe.sources.journal import NEW_ROWS_DIR, Journal
from eventpipe.sources.tables import FolderTable
from eventpipe.sources.topics import Topic

_MESSAGE_ID_COLUMNS = list(record.MESSAGE_ID_SCHEMA)


def backfill_archive(
    topic: Topic, archive: PackedObjects, quarantine: FolderTable, journal_path: str
) -> None:
    """Append each unarchived message as a new object; quarantine those that are not valid UTF-8.

    Objects are numbered in partition and offset order, continuing from the archive's highest event
    number. They are staged in ``journal_path`` first, so a retry after an interruption assigns the
    same numbers. No other writer may assign numbers concurrently. ``stored_at`` is the current
    time, so do not recompact the current day afterwards, as that would overwrite them.
    """
    spark = archive.spark
    journal = Journal(Location(spark, journal_path))
    if pending_entry := journal.pending():
        _append_planned_objects(pending_entry, archive)

    with Workspace(spark, "mending") as workspace:
        missing_ids = workspace.store(
            find_unarchived_messages(topic.read(), archive.bodies()).select(
                *_MESSAGE_ID_COLUMNS
            ),
            "ids",
        )
        missing_messages = workspace.store(
            topic.read().join(missing_ids, _MESSAGE_ID_COLUMNS), "missing"
        )
        is_utf8 = is_valid_utf8(payload_text())
        _append_missing_rows(
            missing_messages.filter(~is_utf8), quarantine, _MESSAGE_ID_COLUMNS
        )

        entry = journal.begin()
        (entry / NEW_ROWS_DIR).write_once(
            _to_archive_objects(missing_messages.filter(is_utf8), archive)
        )
    _append_planned_objects(entry, archive)
    journal.finish(entry)


def _to_archive_objects(messages: DataFrame, archive: PackedObjects) -> DataFrame:
    max_number = (
        archive.objects().agg(F.max(parse_event_number(col("object_key")))).first()[0]
    )
    next_number = 0 if max_number is None else max_number + 1
    return messages.join(assign_event_numbers(messages), _MESSAGE_ID_COLUMNS).select(
        format_event_key(col("seq") + next_number).alias("object_key"),
        current_timestamp().alias("stored_at"),
        payload_text().alias("body"),
        *_MESSAGE_ID_COLUMNS,
    )


def _append_planned_objects(entry: Location, archive: PackedObjects) -> None:
    staged_objects = FolderTable(
        entry.spark, (entry / NEW_ROWS_DIR).path, TRACED_OBJECT_SCHEMA
    ).read()
    _append_missing_rows(staged_objects, archive.table(), ["object_key"])


def _append_missing_rows(df: DataFrame, table: FolderTable, key: list[str]) -> None:
    Location(table.spark, table.path).make_folder()
    if not df.isEmpty():
        table.append(df.join(table.read(), key, "left_anti"))
