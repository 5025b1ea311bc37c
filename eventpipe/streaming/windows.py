"""Event-time window aggregations.

No watermark is set, so a late message always updates its window. State grows with the number of
windows rather than the number of messages.
"""

from pyspark.sql.functions import col, count, count_if, greatest, window

from eventpipe import record
from eventpipe.operators.aggregates import max_followers, pin_count
from eventpipe.operators.codec import clean_messages, decode_messages
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun

HOURLY_COUNT_SCHEMA = {
    "window_start": "timestamp",
    "category": "string",
    "pin_count": "bigint",
}


def track_hourly_counts(topic: Topic, path: str, run: StreamRun) -> KeyedTable:
    """Maintain message counts per hour and category."""
    pins_df = clean_messages(topic.read_stream(), ["category"], keep=["msg_time"])
    counts_df = pins_df.groupBy(window("msg_time", "1 hour"), "category").agg(
        pin_count()
    )
    counts_df = counts_df.withColumn("window_start", col("window.start")).select(
        *HOURLY_COUNT_SCHEMA
    )
    return run.maintain(counts_df, ["window_start", "category"], path)


def track_sliding_max_followers(
    topic: Topic,
    path: str,
    run: StreamRun,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> KeyedTable:
    """Maintain the message count and maximum follower count for windows sliding by ``step``."""
    windowed_df = (
        clean_messages(topic.read_stream(), ["follower_count"], keep=["msg_time"])
        .groupBy(window("msg_time", length, step))
        .agg(count("*").alias("message_count"), max_followers())
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "message_count",
            "max_follower_count",
        )
    )
    return run.maintain(windowed_df, ["window_start"], path)


def track_collection_failures(
    topic: Topic, path: str, run: StreamRun, alert_share: float = 0.25
) -> KeyedTable:
    """Count malformed messages and error placeholders hourly; flag rates above ``alert_share``."""
    failure_conditions = {
        "malformed_count": col("malformed"),
        "follower_errors": col("follower_count")
        == record.PLACEHOLDERS["follower_count"],
        "image_errors": col("image_src") == record.PLACEHOLDERS["image_src"],
    }
    hourly_df = (
        decode_messages(
            topic.read_stream(), ["follower_count", "image_src"], keep=["msg_time"]
        )
        .groupBy(window("msg_time", "1 hour"))
        .agg(
            count("*").alias("message_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .select(
            col("window.start").alias("window_start"),
            "message_count",
            *failure_conditions,
        )
        .withColumn(
            "alert", greatest(*failure_conditions) > col("message_count") * alert_share
        )
    )
    return run.maintain(hourly_df, ["window_start"], path)
