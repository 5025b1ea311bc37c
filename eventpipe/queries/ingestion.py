"""Named queries for request ingestion and publishing."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.operators.codec import decode_json, encode_pins, payload_text
from eventpipe.operators.validation import validate
from eventpipe.plans import ingest
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset
from eventpipe.sources.topics import Topic
from eventpipe.streaming.intake import ingest_stream


def ingest_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid requests to a new topic and return the decoded messages.

    This is the pipeline's entry point: consumers can rely on all eleven fields being present.
    Values are published without cleaning, and rejected requests are stored with their errors.
    """
    sandbox = Sandbox(spark)
    topic = sandbox.topic()
    rejected_table = sandbox.table("rejected", ingest.REJECTED_SCHEMA)
    ingest.ingest(Dataset(spark, data_dir).requests(), topic, rejected_table)
    return _read_published_records(topic)


INGEST_AND_PUBLISH_SQL = f"SELECT * FROM {sql.ACCEPTED_REQUESTS}"


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid requests to a new topic and return the decoded messages.

    Unlike the batch job, it checkpoints its progress, so it can run continuously or be restarted.
    """
    sandbox = Sandbox(spark)
    topic = sandbox.topic()
    rejected_table = sandbox.table("rejected", ingest.REJECTED_SCHEMA)
    ingest_stream(
        Dataset(spark, data_dir).request_stream(), topic, rejected_table, sandbox.run()
    )
    return _read_published_records(topic)


STREAM_INGEST_REQUESTS_SQL = INGEST_AND_PUBLISH_SQL


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and errors.

    This is a dry run of ingestion for debugging clients. ``errors`` is empty for accepted requests.
    """
    validated_df = validate(Dataset(spark, data_dir).requests(), "body")
    return validated_df.select("request_id", "accepted", "errors")


VALIDATE_REQUESTS_SQL = f"""
    SELECT request_id, errors = '' AS accepted, errors FROM {sql.VALIDATED_REQUESTS}"""


def daily_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by day and validation error.

    A spike in one error's share suggests a client change, and ``first_request_id`` gives an
    example to inspect. A request with several errors is counted under each.
    """
    return ingest.rejection_reasons(Dataset(spark, data_dir).requests())


DAILY_REJECTION_REASONS_SQL = f"""
    WITH dated AS (
        SELECT request_id, errors, {sql.to_utc("received_at")}::DATE AS request_day,
            count(*) OVER (PARTITION BY request_day) AS day_total
        FROM {sql.VALIDATED_REQUESTS})
    SELECT request_day, reason, count(*) AS request_count, count(*) / max(day_total) AS share,
        min(request_id) AS first_request_id
    FROM (SELECT *, unnest(string_split(errors, ',')) AS reason FROM dated WHERE errors <> '')
    GROUP BY request_day, reason"""


def encode_pin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw record as an ASCII JSON message.

    Nulls are written explicitly and no cleaning is applied, so records round-trip exactly.
    """
    return encode_pins(Dataset(spark, data_dir).raw_pins(), keep=["event_no"])


def republish_raw_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw records to a new topic and return the decoded messages.

    This backfills a topic whose messages have expired, for example to bootstrap a new consumer.
    """
    topic = Sandbox(spark).topic()
    ingest.republish(Dataset(spark, data_dir).raw_pins(), topic)
    return _read_published_records(topic)


REPUBLISH_RAW_PINS_SQL = f"SELECT {sql.POSTED_COLUMNS} FROM raw_pins"


def _read_published_records(topic: Topic) -> DataFrame:
    return decode_json(topic.read(), payload_text(), record.POSTED_SCHEMA).drop(
        "malformed"
    )
