"""Named queries that compute streaming features from the topic and return their final state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.topics import Topic
from eventpipe.streaming import bursts, closing, features, windows
from eventpipe.streaming.runner import StreamRun


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running pin count for each category.

    Every message is counted. Those with a missing or unparseable category are grouped under null.
    """
    return _run_tracking_job(features.track_category_counts, spark, data_dir).read()


STREAM_CATEGORY_COUNTS_SQL = f"""
    SELECT category, count(*) AS pin_count FROM {sql.CLEAN_MESSAGES} GROUP BY category"""


def stream_max_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum follower count seen on the stream.

    Counts are parsed with the standard cleaning rules. The result is a single row whose value is
    null until a valid count arrives.
    """
    return _run_tracking_job(features.track_max_followers, spark, data_dir).read()


STREAM_MAX_FOLLOWERS_SQL = f"""
    SELECT max(follower_count) AS max_follower_count FROM {sql.CLEAN_MESSAGES}"""


def stream_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three streamed pins in each category by follower count.

    This is a live leaderboard. Each pin is ranked once per category, by its maximum count there.
    """
    return _run_tracking_job(features.track_category_leaders, spark, data_dir).read()


STREAM_CATEGORY_LEADERS_SQL = sql.build_top_pins_sql(sql.CLEAN_MESSAGES, 3)


def stream_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for tags that exceed 0.2% of all tag occurrences on the stream.

    Tags are free text, so exact counts would require unbounded state. Some tags between 0.1% and
    0.2% may also be included.
    """
    return _run_tracking_job(features.track_frequent_tags, spark, data_dir).read()


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pins by hour and category, updating the counts as late messages arrive.

    This suits dashboards that refresh historical values. For finalized counts, see
    `stream_closed_hours`.
    """
    return _run_tracking_job(windows.track_hourly_counts, spark, data_dir).read()


STREAM_HOURLY_CATEGORY_COUNTS_SQL = f"""
    SELECT date_trunc('hour', msg_time) AS window_start, category, count(*) AS pin_count
    FROM {sql.CLEAN_MESSAGES} GROUP BY window_start, category"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final category counts for each closed hourly window.

    A window closes once every partition's event time is ten minutes past its end. This suits
    consumers that cannot handle updates. Published windows are evicted to keep the state small,
    and messages that arrive for them afterwards are counted in a separate table.
    """
    sandbox = Sandbox(spark)
    closed_table, late_table = (
        sandbox.table(name, windows.HOURLY_COUNT_SCHEMA) for name in ("closed", "late")
    )
    closing.publish_closed_hours(
        Dataset(spark, data_dir).topic(), closed_table, sandbox.run(), late_table
    )
    return closed_table.read()


STREAM_CLOSED_HOURS_SQL = f"""
    WITH clocks AS (SELECT max(msg_time) AS clock FROM {sql.MESSAGES} GROUP BY msg_partition)
    SELECT * FROM ({STREAM_HOURLY_CATEGORY_COUNTS_SQL})
    WHERE window_start + INTERVAL 70 MINUTE <= (SELECT min(clock) FROM clocks)"""


def stream_sliding_max_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum follower count per one-hour window, sliding every 15 minutes.

    Unlike the all-time maximum, this can decrease, so it shows when large accounts are active.
    """
    return _run_tracking_job(
        windows.track_sliding_max_followers, spark, data_dir
    ).read()


STREAM_SLIDING_MAX_FOLLOWERS_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(back) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end, count(*) AS message_count,
        max(follower_count) AS max_follower_count
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.CLEAN_MESSAGES})
    GROUP BY window_start"""


def stream_placeholder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collection failures per hour and alert when any one type exceeds 25% of messages.

    A failing collector keeps sending messages with error placeholders as values. Cleaning replaces
    these with null, so they are counted beforehand.
    """
    return _run_tracking_job(windows.track_collection_failures, spark, data_dir).read()


STREAM_PLACEHOLDER_ALERTS_SQL = f"""
    SELECT date_trunc('hour', msg_time) AS window_start, count(*) AS message_count,
        count(*) FILTER (malformed) AS malformed_count,
        count(*) FILTER (follower_count = '{record.PLACEHOLDERS["follower_count"]}')
            AS follower_errors,
        count(*) FILTER (image_src = '{record.PLACEHOLDERS["image_src"]}') AS image_errors,
        4 * greatest(malformed_count, follower_errors, image_errors) > message_count AS alert
    FROM {sql.DECODED_MESSAGES} GROUP BY window_start"""


def stream_repost_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of two or more messages for the same pin, using a ten-minute session gap.

    Long bursts indicate a client stuck in a retry loop. A late message may merge two bursts.
    """
    return bursts.extract_bursts(
        _run_tracking_job(bursts.track_bursts, spark, data_dir)
    )


STREAM_REPOST_BURSTS_SQL = f"""
    WITH marked AS (
        SELECT unique_id, msg_time,
            msg_time > lag(msg_time) OVER (PARTITION BY unique_id ORDER BY msg_time)
                + INTERVAL 10 MINUTE AS opens
        FROM {sql.CLEAN_MESSAGES} WHERE unique_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unique_id ORDER BY msg_time) AS burst
        FROM marked)
    SELECT unique_id, min(msg_time) AS first_time, max(msg_time) AS last_time,
        count(*) AS message_count
    FROM numbered GROUP BY unique_id, burst HAVING count(*) >= 2"""


def _run_tracking_job(
    job: Callable[[Topic, str, StreamRun], KeyedTable],
    spark: SparkSession,
    data_dir: str,
) -> KeyedTable:
    sandbox = Sandbox(spark)
    return job(Dataset(spark, data_dir).topic(), sandbox.path("table"), sandbox.run())
