"""Streaming jobs that archive the topic and verify that messages are archived on time."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    timestamp_micros,
    unix_micros,
)

from eventpipe import record
from eventpipe.functions.digests import digest
from eventpipe.functions.utc import slot
from eventpipe.operators.asof import with_next_event
from eventpipe.operators.codec import payload_text
from eventpipe.operators.skew import lookup
from eventpipe.scratch import cached
from eventpipe.sources.archives import JsonLinesArchive, ObjectArchive
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.tables import Batch
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun, use_rocksdb_state_store

CONFIRMATION_SCHEMA = record.MESSAGE_ID_SCHEMA | {
    "msg_time": "timestamp",
    "confirmed_at": "timestamp",
}

# Schema of the sent-message log. `time` is in epoch microseconds, and `slot` is the time bucket
# that contains it. The bucket width equals the maximum allowed delay.
_SENT_LOG_SCHEMA = (
    {"slot": "bigint"}
    | record.MESSAGE_ID_SCHEMA
    | {"digest": "binary", "time": "bigint"}
)
_JOIN_KEYS = ["digest", "slot"]


def archive_topic(topic: Topic, archive: JsonLinesArchive, run: StreamRun) -> None:
    """Archive each message's text exactly once, unparsed so that bad data cannot fail the job."""
    events_df = topic.read_stream().select(payload_text().alias("body"))
    run.execute(archive.stream_writer(events_df))


def confirm_archiving(
    topic: Topic,
    archive: ObjectArchive,
    path: str,
    run: StreamRun,
    max_delay: timedelta = timedelta(minutes=10),
) -> KeyedTable:
    """Track when each message's payload was first archived, or null if not within ``max_delay``.

    A stream-stream join would match every duplicate message with every duplicate object, and would
    need a watermark to emit unconfirmed messages. Instead, the state holds the timestamps of the
    candidate objects for each digest and slot. New messages are resolved from that state alone,
    however late they arrive. Earlier messages are reread from a log in the checkpoint directory,
    but only for slots that receive a new object.
    """
    arrivals_df = _bucket_arrivals(
        topic.read_stream(), archive.object_stream(), max_delay
    )
    state_df = arrivals_df.groupBy(*_JOIN_KEYS).agg(
        collect_set("stored").alias("all_stored"), count("time").alias("all_sent")
    )
    spark = arrivals_df.sparkSession
    sent_log = KeyedTable.create(
        spark,
        f"{run.checkpoint}/sent",
        _SENT_LOG_SCHEMA,
        ["slot", *record.MESSAGE_ID_SCHEMA],
    )
    table = KeyedTable.create(
        spark, path, CONFIRMATION_SCHEMA, list(record.MESSAGE_ID_SCHEMA)
    )

    def upsert_confirmations(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df), cached(_get_candidate_keys(batch_df)) as keys_df:
            sent_df = batch_df.filter("time IS NOT NULL").select(*_SENT_LOG_SCHEMA)
            sent_log.upsert(sent_df, batch)
            pending_df = sent_df.unionByName(
                _get_matching_messages(sent_log.read(before=batch), keys_df)
            )
            message_state_df = batch_df.filter("all_sent > 0")
            archived_df = message_state_df.select(
                "digest", explode("all_stored").alias("time")
            )
            confirmations_df = with_next_event(
                pending_df, archived_df, "digest", "time", max_delay
            ).select(
                *record.MESSAGE_ID_SCHEMA,
                timestamp_micros("time").alias("msg_time"),
                timestamp_micros("next_event").alias("confirmed_at"),
            )
            table.upsert(confirmations_df, batch)

    with use_rocksdb_state_store(spark):
        run.for_each_batch(
            arrivals_df.unionByName(state_df, allowMissingColumns=True),
            upsert_confirmations,
            "update",
        )
    return table


def _bucket_arrivals(
    messages_df: DataFrame, objects_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Assign each message to its slot, and each object's ``stored`` time to the two it can confirm.

    The final repartition lets downstream branches reuse one shuffle instead of each rereading and
    rehashing the sources. It partitions by message ID or object key to avoid skew from duplicate
    payloads.
    """
    sent_micros = unix_micros("msg_time")
    stored_micros = unix_micros("stored_at")
    sent_df = messages_df.filter(isnotnull("msg_value")).select(
        *record.MESSAGE_ID_SCHEMA,
        digest("msg_value").alias("digest"),
        sent_micros.alias("time"),
        slot(sent_micros, max_delay).alias("slot"),
    )
    archived_df = objects_df.select(
        F.hash("object_key").alias("object"),
        digest("body").alias("digest"),
        stored_micros.alias("stored"),
        explode(
            array(slot(stored_micros, max_delay), slot(stored_micros, max_delay) - 1)
        ).alias("slot"),
    )
    arrivals_df = sent_df.unionByName(archived_df, allowMissingColumns=True)
    return arrivals_df.repartition(*record.MESSAGE_ID_SCHEMA, "object").drop("object")


def _get_candidate_keys(batch_df: DataFrame) -> DataFrame:
    """Return the (digest, slot) keys with both earlier messages and an object in this batch."""
    needs_recheck = expr(
        "count(stored) > 0 AND sum(all_sent) > count(time) AS has_news"
    )
    return batch_df.groupBy(*_JOIN_KEYS).agg(needs_recheck).filter("has_news")


def _get_matching_messages(sent_log_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return logged messages matching the candidate keys, skipping the join if the log is empty."""
    if not sent_log_df.inputFiles():
        return sent_log_df
    return lookup(
        sent_log_df.filter(_build_slot_range_filter(keys_df)),
        keys_df,
        _JOIN_KEYS,
        "left_semi",
    )


def _build_slot_range_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown filter for the keys' slots, with one range per log2 age bucket."""
    age = keys_df.agg(F.max("slot")).scalar() - col("slot")
    age_buckets = keys_df.withColumn("doublings", floor(log2(age + 1))).groupBy(
        "doublings"
    )
    slot_ranges = age_buckets.agg(F.min("slot"), F.max("slot")).collect()
    predicates = (col("slot").between(lower, upper) for _, lower, upper in slot_ranges)
    return reduce(operator.or_, predicates, lit(False))
