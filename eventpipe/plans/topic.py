"""Reports on a topic's retained messages. None processes a whole topic partition in one task."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    unix_micros,
    when,
)

from eventpipe import record
from eventpipe.functions.utc import to_micros, slot
from eventpipe.operators.codec import field_json_types, payload_text
from eventpipe.operators.running import with_running_aggregate
from eventpipe.sources.archives import format_event_key
from eventpipe.sources.topics import Topic


def assign_event_numbers(messages: DataFrame) -> DataFrame:
    """Assign sequence numbers and archive object keys to messages in partition and offset order.

    Numbers are consecutive from 0. They are specific to this snapshot and shift as the topic grows.
    """
    running_counts = with_running_aggregate(
        messages.select(*record.MESSAGE_ID_SCHEMA),
        [],
        list(record.MESSAGE_ID_SCHEMA),
        lit(1),
        F.sum,
    )
    seq = coalesce("before", lit(0))
    return running_counts.select(
        *record.MESSAGE_ID_SCHEMA,
        seq.alias("seq"),
        format_event_key(seq).alias("object_key"),
    )


def replay_from(topic: Topic, start_time: datetime) -> DataFrame:
    """Return the payloads a consumer receives after seeking each partition to ``start_time``."""
    messages = topic.read_from(start_time)
    return messages.select(
        *record.MESSAGE_ID_SCHEMA, "msg_time", payload_text().alias("payload")
    )


def compute_partition_health(
    messages: DataFrame, lateness_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute volume, offset gaps and lateness per partition, for sizing consumers and watermarks.

    A message's lateness is how far its timestamp lags the maximum timestamp at any lower offset.
    """
    message_stats = messages.select(
        *record.MESSAGE_ID_SCHEMA,
        unix_micros("msg_time").alias("sent"),
        coalesce(octet_length("msg_value"), lit(0)).alias("bytes"),
    )
    lateness = greatest(col("before") - col("sent"), lit(0))
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = count("*")
    return (
        with_running_aggregate(
            message_stats, ["msg_partition"], ["msg_offset"], col("sent"), F.max
        )
        .groupBy("msg_partition")
        .agg(
            message_count.alias("message_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (message_count - 1)).alias("missing_offsets"),
            F.sum("bytes").alias("payload_bytes"),
            count_if(lateness > to_micros(lateness_threshold)).alias("late_count"),
            slot(F.max(lateness), timedelta(seconds=1)).alias("max_lateness_seconds"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each field and JSON type, when it was seen, and whether it matches the schema."""
    observed_types = field_json_types(messages, payload_text(), keep=["msg_time"])
    json_type = when(col("kind") == "integer", "number").otherwise(col("kind"))
    field_name = col("field_name")
    declared_type = when(field_name.isin(record.TEXT_FIELDS), "string").when(
        field_name.isin(record.INTEGER_FIELDS), "number"
    )
    return (
        observed_types.groupBy("field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("expected", declared_type.eqNullSafe(col("json_type")))
    )
