"""Named queries that report pin volume by category and by day."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe.plans import volume
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pin count and maximum follower count for each category.

    This computes the two basic streaming features in batch, for history beyond the topic's retention.
    """
    return volume.compute_category_totals(Dataset(spark, data_dir).raw_pins())


CATEGORY_SUMMARY_SQL = f"""
    SELECT category, count(*) AS pin_count, max(follower_count) AS max_follower_count
    FROM {sql.CLEAN_RAW_PINS} GROUP BY category"""


def daily_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's running pin count and maximum follower count at the end of each day.

    The stream keeps only the current values; this reconstructs their history.
    """
    return volume.build_category_history(Dataset(spark, data_dir).raw_pins())


DAILY_FEATURE_HISTORY_SQL = f"""
    SELECT category, archived_at::DATE AS event_day, count(*) AS pin_count,
        (sum(count(*)) OVER so_far)::BIGINT AS running_count,
        max(max(follower_count)) OVER so_far AS running_max_followers
    FROM {sql.CLEAN_RAW_PINS} GROUP BY category, event_day
    WINDOW so_far AS (PARTITION BY category ORDER BY event_day)"""


def category_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a category's pin count was over twice or under half its prior 7-day average.

    A surge suggests that a source is sending duplicates; a drop suggests a source outage.
    """
    return volume.detect_anomalies(Dataset(spark, data_dir).raw_pins())


CATEGORY_VOLUME_ANOMALIES_SQL = f"""
    WITH pins AS (SELECT category, archived_at::DATE AS day FROM {sql.CLEAN_RAW_PINS}),
    calendar AS (
        SELECT category,
            unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM pins))::DATE
                AS event_day
        FROM (SELECT DISTINCT category FROM pins))
    SELECT calendar.category, event_day, count(day) AS pin_count,
        avg(count(day)) OVER past_week AS baseline,
        CASE WHEN pin_count > 2 * baseline THEN 'surge'
             WHEN 2 * pin_count < baseline THEN 'drop' END AS kind
    FROM calendar
    LEFT JOIN pins ON pins.category IS NOT DISTINCT FROM calendar.category AND day = event_day
    GROUP BY calendar.category, event_day
    WINDOW past_week AS (
        PARTITION BY calendar.category ORDER BY event_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past_week = 7 AND baseline >= 1 AND kind IS NOT NULL"""


def approx_distinct_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct pin and image counts for each category.

    Compared with the exact row count, they show the amount of duplication without shuffling any IDs.
    """
    return volume.estimate_distinct_counts(Dataset(spark, data_dir).raw_pins())


def approx_rolling_distinct_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and all-time distinct pin counts.

    Distinct counts are not additive, but sketches can be merged, so past days are never rescanned.
    """
    sketch_table = Sandbox(spark).table("sketches", volume.DAILY_SKETCH_SCHEMA)
    sketch_table.overwrite(
        volume.build_daily_sketches(Dataset(spark, data_dir).raw_pins())
    )
    return volume.estimate_rolling_distinct(sketch_table.read())
