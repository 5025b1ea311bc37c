"""Job entry points for the CLI and schedulers, with sources and sinks given as strings."""

import inspect
import textwrap
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.functions.counts import CountParser, standard_count, true_count
from eventpipe.functions.utc import start_of_day
from eventpipe.plans import archive as archive_jobs
from eventpipe.plans import ingest as ingest_jobs
from eventpipe.plans import layers, mending, takedown
from eventpipe.plans import search as search_jobs
from eventpipe.plans import serving as serving_jobs
from eventpipe.plans.export import CategoryExport
from eventpipe.plans.incremental import DailyLoad
from eventpipe.plans.topic import replay_from
from eventpipe.queries.catalog import get_named_queries
from eventpipe.sources.addresses import (
    open_archive,
    open_objects,
    open_packed,
    open_table,
    open_topic,
)
from eventpipe.sources.archives import JsonLinesArchive
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.tables import FolderTable
from eventpipe.streaming import archiving, bursts, closing, features, intake, windows
from eventpipe.streaming import speed as speed_jobs
from eventpipe.streaming.end_to_end import run_end_to_end
from eventpipe.streaming.runner import StreamRun

FEATURES = {
    "category-counts": features.track_category_counts,
    "max-followers": features.track_max_followers,
    "category-leaders": features.track_category_leaders,
    "frequent-tags": features.track_frequent_tags,
    "hourly-counts": windows.track_hourly_counts,
    "sliding-max-followers": windows.track_sliding_max_followers,
    "collection-failures": windows.track_collection_failures,
    "latest-pins": speed_jobs.keep_latest,
    "bursts": bursts.track_bursts,
}


def ingest(spark: SparkSession, requests: str, topic: str, rejected: str) -> None:
    """Validate posted requests, publish the valid ones and write the rest to the rejected table."""
    ingest_jobs.ingest(
        open_table(spark, requests, record.REQUEST_SCHEMA).read(),
        open_topic(spark, topic),
        open_table(spark, rejected, ingest_jobs.REJECTED_SCHEMA),
    )


def ingest_stream(
    spark: SparkSession, requests: str, topic: str, rejected: str, run: StreamRun
) -> None:
    """Ingest requests as they arrive in a directory, resuming from the last checkpoint."""
    intake.ingest_stream(
        FolderTable(spark, requests, record.REQUEST_SCHEMA).read_stream(),
        open_topic(spark, topic),
        open_table(spark, rejected, ingest_jobs.REJECTED_SCHEMA),
        run,
    )


def republish(spark: SparkSession, raw: str, topic: str) -> None:
    """Republish raw records to the topic."""
    ingest_jobs.republish(
        open_table(spark, raw, record.RAW_SCHEMA).read(), open_topic(spark, topic)
    )


def replay(spark: SparkSession, topic: str, start: datetime) -> DataFrame:
    """Replay the topic from a given timestamp."""
    return replay_from(open_topic(spark, topic), start)


def archive_topic(
    spark: SparkSession,
    topic: str,
    archive: str,
    run: StreamRun,
    compress: bool = False,
) -> None:
    """Stream the topic into a JSON Lines archive."""
    jsonl_archive = JsonLinesArchive(
        spark, archive, compression="gzip" if compress else "none"
    )
    archiving.archive_topic(open_topic(spark, topic), jsonl_archive, run)


def refresh(
    spark: SparkSession, archive: str, serving: str, true_counts: bool = False
) -> None:
    """Overwrite the serving table with the cleaned archive. Intended to run daily."""
    schema, count_parser = _get_schema_and_count_parser(true_counts)
    table = open_table(spark, serving, schema)
    serving_jobs.refresh(open_archive(spark, archive), table, count_parser)


def load(spark: SparkSession, archive: str, target: str, day: date) -> None:
    """Incrementally load the archived events due by the 13:09 UTC cutoff on the given day."""
    DailyLoad(spark, target).run(open_objects(spark, archive), day)


def upsert(
    spark: SparkSession, raw: str, serving: str, rejected: str, journal: str
) -> None:
    """Upsert raw records into the serving table by pin id."""
    serving_jobs.upsert(
        open_table(spark, raw, record.RAW_SCHEMA).read(),
        open_table(spark, serving, record.STORED_SCHEMA),
        open_table(spark, rejected, record.RAW_SCHEMA),
        journal,
    )


def compact(
    spark: SparkSession, archive: str, target: str, day: date | None = None
) -> None:
    """Compact an archive of individual objects, or one day of it, into large files."""
    objects = open_objects(spark, archive).objects(
        since=start_of_day(day) if day else None
    )
    archive_jobs.compact(objects, target, day)


def mend_archive(
    spark: SparkSession, topic: str, archive: str, rejected: str, journal: str
) -> None:
    """Backfill the messages missing from a packed archive, assigning new sequence numbers."""
    rejects = FolderTable(spark, rejected, record.MESSAGE_SCHEMA)
    mending.backfill_archive(
        open_topic(spark, topic), open_packed(spark, archive), rejects, journal
    )


def take_down(
    spark: SparkSession,
    images: Sequence[str],
    archive: str,
    raw: str,
    serving: str,
    speed: str,
    journal: str,
    true_counts: bool = False,
) -> None:
    """Delete every pin that used one of the images from both archives and both tables."""
    schema, _ = _get_schema_and_count_parser(true_counts)
    stores = {
        "archive": open_packed(spark, archive).table(),
        "raw": open_table(spark, raw, record.RAW_SCHEMA),
        "serving": open_table(spark, serving, schema),
        "speed": open_table(spark, speed, schema),
    }
    takedown.take_down(images, stores, journal)


def export(spark: SparkSession, serving: str, target: str) -> None:
    """Export the serving table, partitioned by category."""
    CategoryExport(spark, target).write(
        open_table(spark, serving, record.STORED_SCHEMA).read()
    )


def stream(
    spark: SparkSession,
    topic: str,
    speed: str,
    run: StreamRun,
    true_counts: bool = False,
) -> None:
    """Stream cleaned records from the topic into the speed table."""
    schema, count_parser = _get_schema_and_count_parser(true_counts)
    table = open_table(spark, speed, schema)
    speed_jobs.write_speed_table(open_topic(spark, topic), table, run, count_parser)


def stream_distinct(
    spark: SparkSession, topic: str, speed: str, run: StreamRun
) -> None:
    """Stream deduplicated records from the topic into the speed table."""
    table = open_table(spark, speed, record.STORED_SCHEMA)
    speed_jobs.write_deduplicated(open_topic(spark, topic), table, run)


def dead_letters(
    spark: SparkSession, topic: str, table: str, rejected: str, run: StreamRun
) -> None:
    """Stream valid messages into the output table and invalid ones into a dead-letter table."""
    speed_jobs.route_dead_letters(
        open_topic(spark, topic),
        open_table(spark, table, record.MESSAGE_SCHEMA),
        open_table(spark, rejected, speed_jobs.DEAD_LETTER_SCHEMA),
        run,
    )


def compare(
    spark: SparkSession, topic: str, serving: str, table: str, run: StreamRun
) -> None:
    """Compare each streamed pin with the serving table and record the result."""
    speed_jobs.compare_with_serving(
        open_topic(spark, topic),
        open_table(spark, serving, record.STORED_SCHEMA).read(),
        open_table(spark, table, speed_jobs.COMPARISON_SCHEMA),
        run,
    )


def confirm(
    spark: SparkSession, topic: str, archive: str, target: str, run: StreamRun
) -> None:
    """Track which messages were archived within ten minutes."""
    archiving.confirm_archiving(
        open_topic(spark, topic), open_objects(spark, archive), target, run
    )


def closed_hours(
    spark: SparkSession,
    topic: str,
    table: str,
    run: StreamRun,
    rejected: str | None = None,
) -> None:
    """Append finalized hourly category counts, and count late events separately."""
    hourly_table = open_table(spark, table, windows.HOURLY_COUNT_SCHEMA)
    late_table = (
        open_table(spark, rejected, windows.HOURLY_COUNT_SCHEMA) if rejected else None
    )
    closing.publish_closed_hours(
        open_topic(spark, topic), hourly_table, run, late_table
    )


def track(
    spark: SparkSession, feature: str, topic: str, target: str, run: StreamRun
) -> None:
    """Keep a streaming feature up to date in the target directory."""
    FEATURES[feature](open_topic(spark, topic), target, run)


def show(spark: SparkSession, target: str) -> DataFrame:
    """Read the current state of a table maintained by the track or confirm command."""
    return KeyedTable(spark, target).read()


def show_bursts(spark: SparkSession, target: str) -> DataFrame:
    """Read the bursts detected so far by the track command."""
    return bursts.extract_bursts(KeyedTable(spark, target))


def outdated(spark: SparkSession, target: str) -> None:
    """List a keyed table's subdirectories that are no longer needed for reads or restarts."""
    for path in KeyedTable(spark, target).outdated():
        print(path)


def repair(
    spark: SparkSession, speed: str, journal: str, true_counts: bool = False
) -> None:
    """Remove duplicate and empty rows from the speed table."""
    schema, _ = _get_schema_and_count_parser(true_counts)
    layers.repair_speed_table(open_table(spark, speed, schema), journal)


def trim(
    spark: SparkSession,
    speed: str,
    serving: str,
    journal: str,
    true_counts: bool = False,
) -> None:
    """Remove rows from the speed table that are already in the serving table."""
    schema, _ = _get_schema_and_count_parser(true_counts)
    serving_df = open_table(spark, serving, schema).read()
    layers.drop_served_rows(open_table(spark, speed, schema), serving_df, journal)


def end_to_end(
    spark: SparkSession,
    requests: str,
    rejected: str,
    topic: str,
    archive: str,
    serving: str,
    speed: str,
    checkpoint: str,
) -> None:
    """Process new request files through the topic and archive into the serving and speed tables."""
    run_end_to_end(
        FolderTable(spark, requests, record.REQUEST_SCHEMA).read_stream(),
        rejected=open_table(spark, rejected, ingest_jobs.REJECTED_SCHEMA),
        topic=open_topic(spark, topic),
        archive=JsonLinesArchive(spark, archive),
        serving=open_table(spark, serving, record.STORED_SCHEMA),
        speed=open_table(spark, speed, record.STORED_SCHEMA),
        checkpoints=checkpoint,
    )


def sql(
    spark: SparkSession,
    statement: str,
    serving: str,
    speed: str | None = None,
    archive: str | None = None,
    true_counts: bool = False,
) -> DataFrame:
    """Run a SQL query over served_pins and, if provided, speed_pins and archived_events."""
    schema, _ = _get_schema_and_count_parser(true_counts)
    tables = {
        name: open_table(spark, address, schema).read()
        for name, address in (("served_pins", serving), ("speed_pins", speed))
        if address
    }
    if archive:
        bodies = open_archive(spark, archive).bodies()
        tables["archived_events"] = archive_jobs.read_all_fields(
            bodies, named_in=statement
        )
        if "archived_fields" in statement.lower():
            tables["archived_fields"] = archive_jobs.field_values(bodies)
    return serving_jobs.run_sql(spark, statement, tables)


def search(spark: SparkSession, serving: str, words: Sequence[str]) -> DataFrame:
    """Find pins in the serving table whose title, description and tags contain all the words."""
    return search_jobs.search(
        open_table(spark, serving, record.STORED_SCHEMA).read(), words
    )


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a dataset."""
    return get_named_queries()[name](spark, data)


def describe(name: str | None = None) -> None:
    """Print the description of one named query, or of all of them."""
    for query_name, query_fn in get_named_queries().items():
        if name in (None, query_name):
            print(
                query_name,
                textwrap.indent(inspect.getdoc(query_fn), "    "),
                "",
                sep="\n",
            )


def _get_schema_and_count_parser(
    true_counts: bool,
) -> tuple[record.Schema, CountParser]:
    if true_counts:
        return record.STORED_SCHEMA | {"follower_count": "bigint"}, true_count
    return record.STORED_SCHEMA, standard_count
