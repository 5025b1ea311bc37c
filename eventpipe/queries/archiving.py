"""Named queries that load, read, audit and compact the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.plans import archive
from eventpipe.plans.mending import backfill_archive
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset
from eventpipe.streaming.archiving import archive_topic, confirm_archiving


def archive_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new archive and return the archived payloads.

    Topic retention is limited, so the archive is the source for rebuilding every table. Each
    message, valid or not, is written as one line with its line breaks replaced by spaces.
    """
    sandbox = Sandbox(spark)
    archive_topic(Dataset(spark, data_dir).topic(), sandbox.archive(), sandbox.run())
    return sandbox.archive().bodies().toDF("payload")


ARCHIVE_TOPIC_EVENTS_SQL = rf"""
    SELECT regexp_replace(coalesce(payload, ''), '[\r\n]', ' ', 'g') AS payload
    FROM {sql.MESSAGES}"""


def scan_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived event, decoded but not cleaned, with its source object key.

    Use it to trace a suspicious row of the serving table back to its source.
    """
    return archive.read_events(
        Dataset(spark, data_dir).archive().objects(), keep=["object_key"]
    )


SCAN_ARCHIVE_EVENTS_SQL = f"SELECT * EXCLUDE (stored_at, body, doc) FROM {sql.EVENTS}"


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from all archived events.

    Compare the result with the declared schema before a load. Fields with incompatible value types
    are inferred as strings.
    """
    return archive.infer_schema(Dataset(spark, data_dir).archive().bodies())


INFER_ARCHIVE_SCHEMA_SQL = f"""
    SELECT field_name,
        CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND fits) THEN 'bigint'
             WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
             WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
             WHEN bool_and(kind = 'ARRAY') THEN 'array'
             WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS data_type
    FROM (
        SELECT member.key AS field_name, nullif(member.type, 'NULL') AS kind,
            kind IS NULL OR TRY_CAST(member.value::VARCHAR AS BIGINT) IS NOT NULL AS fits
        FROM {sql.with_json_object(sql.OBJECTS, "body")}, json_each(doc) AS member)
    GROUP BY field_name"""


def scan_inferred_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per field value of each archived event, typed by the inferred schema.

    Filter on ``field_name`` to query any field, declared or not. A body that is not a JSON object
    produces a single row with a null ``field_name``.
    """
    return archive.field_values(
        Dataset(spark, data_dir).archive().objects(), keep=["object_key"]
    )


SCAN_INFERRED_ARCHIVE_SQL = f"""
    SELECT object_key, field_name, data_type,
        CASE data_type WHEN 'bigint' THEN text::BIGINT END AS long_value,
        CASE data_type WHEN 'double' THEN text::DOUBLE END AS double_value,
        CASE WHEN data_type NOT IN ('bigint', 'double') THEN text END AS text_value
    FROM (
        SELECT object_key, member.key AS field_name, member.value ->> '$' AS text
        FROM {sql.with_json_object(sql.OBJECTS, "body")}, json_each(doc) AS member
        WHERE member.type <> 'NULL')
    JOIN ({INFER_ARCHIVE_SCHEMA_SQL}) USING (field_name)
    UNION ALL SELECT object_key, NULL, NULL, NULL, NULL, body FROM {sql.EVENTS} WHERE malformed"""


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few large files per day and return the compacted data.

    Listing and opening one object per event costs far more than reading it. Keys, timestamps and
    bodies are preserved, and each day's row count is validated against the source.
    """
    objects = Dataset(spark, data_dir).archive().objects()
    return archive.compact(objects, Sandbox(spark).path("compacted"))


COMPACT_ARCHIVE_SQL = f"""
    SELECT object_key, stored_at, stored_at::DATE AS stored_day, body FROM {sql.OBJECTS}"""


def archive_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of sequence numbers that are missing from the archive.

    Objects are numbered consecutively from 0, so every gap indicates lost events.
    """
    return archive.find_sequence_gaps(Dataset(spark, data_dir).archive().objects())


ARCHIVE_NUMBERING_GAPS_SQL = """
    SELECT lag(n, 1, -1) OVER (ORDER BY n) + 1 AS first_missing, n - 1 AS last_missing,
        n - first_missing AS missing_count
    FROM (
        SELECT DISTINCT regexp_extract(object_key, '[0-9]+')::BIGINT AS n
        FROM archive_objects WHERE regexp_full_match(object_key, 'events/[0-9]{1,18}[.]json'))
    QUALIFY missing_count > 0"""


def unarchived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose payload is missing from the archive.

    These are permanently lost once topic retention expires. Payloads are compared byte for byte,
    regardless of when they were archived.
    """
    dataset = Dataset(spark, data_dir)
    return archive.find_unarchived_messages(
        dataset.topic().read(), dataset.archive().bodies()
    )


UNARCHIVED_MESSAGES_SQL = f"""
    SELECT msg_partition, msg_offset, msg_time, strlen(payload) AS payload_bytes
    FROM {sql.MESSAGES} ANTI JOIN {sql.OBJECTS} ON payload = body
    WHERE payload IS NOT NULL"""


def repair_archive_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing messages into a copy of the archive and return the copy.

    Run it after an archiver outage, before topic retention expires. Backfilled objects get new
    sequence numbers and record their source partition and offset. Existing objects are unchanged.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    archive_copy = sandbox.packed_archive(holding=dataset.archive())
    backfill_archive(
        dataset.topic(),
        archive_copy,
        sandbox.table("aside", record.MESSAGE_SCHEMA),
        sandbox.path("journal"),
    )
    return archive_copy.table().read().drop("stored_at")


REPAIR_ARCHIVE_FROM_TOPIC_SQL = f"""
    WITH numbers AS (
        SELECT regexp_extract(object_key, '[0-9]+')::BIGINT AS n
        FROM archive_objects WHERE regexp_full_match(object_key, 'events/[0-9]{{1,18}}[.]json'))
    SELECT object_key, body, NULL::INTEGER AS msg_partition, NULL::BIGINT AS msg_offset
    FROM archive_objects
    UNION ALL
    SELECT 'events/' || ((SELECT coalesce(max(n), -1) FROM numbers)
            + row_number() OVER (ORDER BY msg_partition, msg_offset)) || '.json',
        payload, msg_partition, msg_offset
    FROM {sql.MESSAGES} ANTI JOIN {sql.OBJECTS} ON payload = body
    WHERE payload IS NOT NULL"""


def hourly_archive_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per hour, messages archived after more than ten minutes or not archived within a day.

    An archiver outage appears as consecutive hours with late or missing messages.
    """
    dataset = Dataset(spark, data_dir)
    return archive.hourly_delays(dataset.topic().read(), dataset.archive().objects())


HOURLY_ARCHIVE_DELAY_SQL = f"""
    SELECT date_trunc('hour', msg_time) AS window_start, count(*) AS message_count,
        count(*) FILTER (delay > 600000000) AS late_count,
        count(*) - count(delay) AS missing_count, max(delay) // 1000000 AS max_delay_seconds
    FROM (
        SELECT msg_time, CASE WHEN stored_at <= msg_time + INTERVAL 1 DAY
            THEN epoch_us(stored_at) - epoch_us(msg_time) END AS delay
        FROM {sql.MESSAGES}
        ASOF LEFT JOIN {sql.OBJECTS} ON payload = body AND msg_time <= stored_at
        WHERE payload IS NOT NULL)
    GROUP BY window_start"""


def stream_archive_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the topic stream to the archive stream and return when each message was archived.

    A null ``confirmed_at`` means that no object with an identical payload was stored within ten
    minutes of the message being sent. Either side may arrive first.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    return confirm_archiving(
        dataset.topic(), dataset.archive(), sandbox.path("table"), sandbox.run()
    ).read()


STREAM_ARCHIVE_CONFIRMATION_SQL = f"""
    SELECT msg_partition, msg_offset, msg_time,
        CASE WHEN stored_at <= msg_time + INTERVAL 10 MINUTE THEN stored_at END AS confirmed_at
    FROM {sql.MESSAGES} ASOF LEFT JOIN {sql.OBJECTS} ON payload = body AND msg_time <= stored_at
    WHERE payload IS NOT NULL"""
