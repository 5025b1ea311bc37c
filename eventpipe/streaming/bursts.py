"""Detect bursts of repeated messages for the same pin.

Spark's session windows either need a watermark, which drops late messages, or rewrite every
session in every micro-batch. Instead, this job uses fixed periods as long as the session gap, since
a pin's messages within one period always belong to the same burst. It keeps one time span per pin
and period, which any message updates at constant cost, however late it arrives. Consecutive spans
within the gap are then merged into bursts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lag,
    timestamp_micros,
    unix_micros,
)

from eventpipe.functions.utc import to_micros, slot
from eventpipe.operators.codec import clean_messages
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun, use_rocksdb_state_store


def track_bursts(
    topic: Topic, path: str, run: StreamRun, gap: timedelta = timedelta(minutes=10)
) -> KeyedTable:
    """Maintain the spans in which a pin's messages are at most ``gap`` apart; see `extract_bursts`.

    Each span runs from ``first`` to ``last``, and ``reach`` is the latest time at which a message
    would extend the burst. All three are in epoch microseconds.
    """
    sent_micros = unix_micros("msg_time")
    spans_df = (
        clean_messages(topic.read_stream(), ["unique_id"], keep=["msg_time"])
        .filter(isnotnull("unique_id"))
        .groupBy(slot(sent_micros, gap).alias("period"), "unique_id")
        .agg(
            F.min(sent_micros).alias("first"),
            F.max(sent_micros).alias("last"),
            count("*").alias("message_count"),
        )
        .withColumn("reach", col("last") + to_micros(gap))
    )
    with use_rocksdb_state_store(spans_df.sparkSession):
        return run.maintain(spans_df, ["period", "unique_id"], path)


def extract_bursts(spans_table: KeyedTable, min_messages: int = 2) -> DataFrame:
    """Merge the spans from `track_bursts` into bursts, including those that may be ongoing."""
    pin_window = Window.partitionBy("unique_id").orderBy("period")
    return (
        spans_table.read()
        .withColumn("opens", col("first") > lag("reach").over(pin_window))
        .withColumn("burst_no", count_if("opens").over(pin_window))
        .groupBy("unique_id", "burst_no")
        .agg(
            timestamp_micros(F.min("first")).alias("first_time"),
            timestamp_micros(F.max("last")).alias("last_time"),
            F.sum("message_count").alias("message_count"),
        )
        .filter(col("message_count") >= min_messages)
        .drop("burst_no")
    )
