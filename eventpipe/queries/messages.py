"""Named queries that read the topic's retained messages in batch."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.operators.codec import decode_messages
from eventpipe.plans import topic
from eventpipe.queries import sql
from eventpipe.sources.dataset import Dataset

REPLAY_START = datetime(2025, 3, 10, 10, tzinfo=UTC)


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the twelve schema fields and flag malformed payloads.

    This shows the streaming jobs' input before cleaning. A type mismatch affects only that field,
    and fields outside the schema are ignored.
    """
    return decode_messages(
        Dataset(spark, data_dir).topic().read(), keep=record.MESSAGE_ID_SCHEMA
    )


DECODE_TOPIC_MESSAGES_SQL = (
    f"SELECT * EXCLUDE (msg_time, payload, doc) FROM {sql.DECODED_MESSAGES}"
)


def number_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a sequence number and an archive object key.

    Offsets have gaps and are unique only within a partition, so they cannot serve as object keys.
    Sequence numbers are contiguous from 0, ordered by partition and then offset.
    """
    return topic.assign_event_numbers(Dataset(spark, data_dir).topic().read())


NUMBER_TOPIC_EVENTS_SQL = """
    SELECT msg_partition, msg_offset,
        row_number() OVER (ORDER BY msg_partition, msg_offset) - 1 AS seq,
        'events/' || seq || '.json' AS object_key
    FROM pin_topic"""


def replay_topic_from_time(
    spark: SparkSession, data_dir: str, start: datetime = REPLAY_START
) -> DataFrame:
    """Return the messages a consumer would read after seeking to a timestamp.

    Use this to see what a consumer would reprocess after an incident that began at ``start``.
    """
    return topic.replay_from(Dataset(spark, data_dir).topic(), start)


REPLAY_TOPIC_FROM_TIME_SQL = f"""
    SELECT * FROM {sql.MESSAGES}
    QUALIFY max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
        >= TIMESTAMP '{REPLAY_START:%Y-%m-%d %H:%M:%S}'"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and late messages for each partition.

    Partition skew shows where consumers will lag, and lateness shows the required watermark delay.
    A message is late if its timestamp is over ten minutes behind that of an earlier offset in the
    same partition.
    """
    return topic.compute_partition_health(Dataset(spark, data_dir).topic().read())


TOPIC_PARTITION_HEALTH_SQL = """
    SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset,
        last_offset - first_offset + 1 - message_count AS missing_offsets,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
        count(*) FILTER (lateness > 600000000) AS late_count,
        max(lateness) // 1000000 AS max_lateness_seconds
    FROM (
        SELECT *, max(epoch_us(msg_time)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            - epoch_us(msg_time) AS lateness
        FROM pin_topic)
    GROUP BY msg_partition"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types seen in the topic and whether they match the schema.

    The decoder silently ignores unknown fields and type mismatches. This report exposes them, and
    ``first_seen`` shows when the producer changed.
    """
    return topic.detect_schema_drift(Dataset(spark, data_dir).topic().read())


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH fields AS (
        SELECT msg_time, member.key AS field_name,
            CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                 WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type
        FROM {sql.with_json_object(sql.MESSAGES, "payload")}, json_each(doc) AS member)
    SELECT field_name, json_type, count(*) AS message_count, min(msg_time) AS first_seen,
        max(msg_time) AS last_seen,
        field_name IN {tuple(record.WIRE_SCHEMA)}
            AND json_type = if(field_name IN ('index', 'downloaded'), 'number', 'string')
            AS expected
    FROM fields GROUP BY field_name, json_type"""
