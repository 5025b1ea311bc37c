"""Publish each hourly window's counts once, after the slowest partition has passed its end.

Spark's watermark follows the fastest partition, so during a backlog it would close windows before
slower partitions have delivered their data. Instead, this job tracks event time per partition,
along with the counts for open windows, in a small state table in the checkpoint directory.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from eventpipe.functions.utc import to_micros, slot
from eventpipe.operators.codec import clean_messages
from eventpipe.scratch import cached
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.tables import Batch, Table
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun

_HOUR = timedelta(hours=1)
_NONE_CLOSED = -(2**62)

# Each row holds the message count for either an open (hour, category) or a partition. Partition
# rows also hold the maximum event time (`clock`, in epoch microseconds) and the first open hour.
_PROGRESS_SCHEMA = {
    "hour": "bigint",
    "category": "string",
    "msg_partition": "int",
    "pin_count": "bigint",
    "clock": "bigint",
    "open_from": "bigint",
}


def publish_closed_hours(
    topic: Topic,
    table: Table,
    run: StreamRun,
    late_table: Table | None = None,
    grace_period: timedelta = timedelta(minutes=10),
    idle_timeout: timedelta = timedelta(days=1),
) -> None:
    """Append each hour's final category counts once, then evict the hour from state.

    An hour closes once every partition has a message sent at least ``grace_period`` after its end.
    A partition is ignored as idle if it has no new messages, has no backlog and lags the fastest by
    more than ``idle_timeout``. Messages for a closed hour are counted in ``late_table``.
    Future-dated messages count toward their own hour, but cannot advance a partition's event time
    beyond the current time.
    """
    sent_micros = unix_micros("msg_time")
    pins_df = clean_messages(
        topic.read_stream(), ["category"], ["msg_partition", "msg_time"]
    ).select(
        "msg_partition",
        "category",
        slot(sent_micros, _HOUR).alias("hour"),
        least(sent_micros, unix_micros(current_timestamp())).alias("clock"),
    )
    key_columns = ["hour", "category", "msg_partition"]
    state_table = KeyedTable.create(
        pins_df.sparkSession, f"{run.checkpoint}/hours", _PROGRESS_SCHEMA, key_columns
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_counts_df = batch_df.groupBy(*key_columns).agg(
            expr("count(*) AS pin_count"), _max_column("clock")
        )
        with cached(
            batch_counts_df.unionByName(
                state_table.read(batch), allowMissingColumns=True
            )
        ) as state_df:
            partitions_df = _aggregate_by_partition(state_df)
            counts_df = (
                state_df.filter("hour IS NOT NULL")
                .groupBy("hour", "category")
                .agg(_sum_pin_count())
            )
            prev_open_from, open_from = _get_first_open_hours(
                partitions_df, backlog_df, grace_period, idle_timeout
            )
            progress_df = partitions_df.withColumn("open_from", lit(open_from))
            hour = col("hour")
            open_counts_df = counts_df.filter(hour >= open_from)
            state_table.replace(
                open_counts_df.unionByName(progress_df, allowMissingColumns=True), batch
            )

            # Use the persisted cutoff, since a replayed batch may see a different backlog.
            open_from = state_table.read().agg(_first_open_hour()).first()[0]
            windows_df = counts_df.withColumn(
                "window_start", timestamp_micros(hour * to_micros(_HOUR))
            )
            table.append_once(
                windows_df.filter(hour.between(prev_open_from, open_from - 1)), batch
            )
            if late_table:
                late_table.append_once(windows_df.filter(hour < prev_open_from), batch)

    with cached(topic.backlog()) as backlog_df:
        run.for_each_batch(pins_df, process_batch)


def _aggregate_by_partition(state_df: DataFrame) -> DataFrame:
    has_new_messages = (count("hour") > 0).alias("is_delivering")
    by_partition = state_df.filter("msg_partition IS NOT NULL").groupBy("msg_partition")
    return by_partition.agg(
        _sum_pin_count(),
        _max_column("clock"),
        _max_column("open_from"),
        has_new_messages,
    )


def _get_first_open_hours(
    partitions_df: DataFrame,
    backlog_df: DataFrame,
    grace_period: timedelta,
    idle_timeout: timedelta,
) -> tuple[int, int]:
    """Return the first open hour before and after this micro-batch."""
    is_active = expr("is_delivering OR retained > ifnull(pin_count, 0)")
    is_recent = col("clock") >= partitions_df.agg(F.max("clock")).scalar() - to_micros(
        idle_timeout
    )
    watermark_hour = coalesce(
        slot(col("clock") - to_micros(grace_period), _HOUR), lit(_NONE_CLOSED)
    )
    return (
        partitions_df.join(backlog_df, "msg_partition", "full")
        .withColumn("holds_open", when(is_active | is_recent, watermark_hour))
        .agg(_first_open_hour(), greatest(_first_open_hour(), F.min("holds_open")))
        .first()
    )


def _first_open_hour() -> Column:
    return coalesce(F.max("open_from"), lit(_NONE_CLOSED))


def _sum_pin_count() -> Column:
    return F.sum("pin_count").alias("pin_count")


def _max_column(column: str) -> Column:
    return F.max(column).alias(column)
