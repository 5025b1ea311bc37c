"""Reports on pin volume by category and over time, computed from raw records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    unix_date,
    when,
)

from eventpipe.functions.utc import utc_day
from eventpipe.operators.aggregates import max_followers, pin_count, sketch_merge_key
from eventpipe.operators.cleaning import clean
from eventpipe.plans.reposts import has_id
from eventpipe.scratch import materialize

DAILY_SKETCH_SCHEMA = {"event_day": "date", "row_count": "bigint", "sketch": "binary"}

_DAYS_PER_WEEK = 7
# HyperLogLog with 2**14 buckets: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_category_totals(raw_pins: DataFrame) -> DataFrame:
    """Compute the streaming features in batch: pin count and max follower count per category."""
    pins = clean(raw_pins.select("category", "follower_count"))
    return pins.groupBy("category").agg(pin_count(), max_followers())


def build_category_history(raw_pins: DataFrame) -> DataFrame:
    """Compute each category's running pin count and max follower count for each day it had pins."""
    running_window = Window.partitionBy("category").orderBy("event_day")
    return _aggregate_daily(raw_pins).select(
        "category",
        "event_day",
        "pin_count",
        F.sum("pin_count").over(running_window).alias("running_count"),
        F.max("max_follower_count").over(running_window).alias("running_max_followers"),
    )


def detect_anomalies(raw_pins: DataFrame, factor: int = 2) -> DataFrame:
    """Find surges and drops in each category's daily count relative to its prior 7-day mean.

    A surge is above the mean times ``factor``; a drop is below the mean divided by ``factor``.
    Days without pins count as 0. Days with a baseline under one pin per day are skipped, as is
    the table's first week.
    """
    daily_counts = materialize(
        _aggregate_daily(raw_pins).drop("max_follower_count"), "days"
    )
    # Explode each day's count over the next seven days, which also adds rows for days with no pins.
    day_offsets = sequence(lit(0), lit(_DAYS_PER_WEEK))
    exploded = daily_counts.withColumn("ahead", explode(day_offsets))
    same_day_count = when(col("ahead") == 0, col("pin_count")).otherwise(0)
    rolling_counts = exploded.groupBy(
        "category", date_add("event_day", "ahead").alias("event_day")
    ).agg(
        F.sum(same_day_count).alias("pin_count"),
        F.sum(col("pin_count") - same_day_count).alias("past_week"),
    )

    first_day, last_day = (
        daily_counts.agg(agg_fn("event_day")).scalar() for agg_fn in (F.min, F.max)
    )
    weekly_rate = col("pin_count") * _DAYS_PER_WEEK
    past_week_count = col("past_week")
    anomaly_type = when(weekly_rate > past_week_count * factor, "surge").when(
        weekly_rate * factor < past_week_count, "drop"
    )
    return (
        rolling_counts.filter(
            col("event_day").between(date_add(first_day, _DAYS_PER_WEEK), last_day)
        )
        .filter((past_week_count >= _DAYS_PER_WEEK) & anomaly_type.isNotNull())
        .withColumns(
            {"baseline": past_week_count / _DAYS_PER_WEEK, "kind": anomaly_type}
        )
        .drop("past_week")
    )


def estimate_distinct_counts(raw_pins: DataFrame) -> DataFrame:
    """Return each category's row count and approximate distinct pin and image counts."""
    pins = clean(raw_pins.select("category", "unique_id", "image_src"))
    return _build_sketches(pins, "category", ["unique_id", "image_src"]).select(
        "category",
        "row_count",
        hll_sketch_estimate("unique_id").alias("distinct_pins"),
        hll_sketch_estimate("image_src").alias("distinct_images"),
    )


def build_daily_sketches(raw_pins: DataFrame) -> DataFrame:
    """Build one bounded-size HLL sketch per day, to be stored for `estimate_rolling_distinct`."""
    pins_with_day = raw_pins.filter(has_id()).withColumn(
        "event_day", utc_day("archived_at")
    )
    return _build_sketches(pins_with_day, "event_day", ["unique_id"]).toDF(
        *DAILY_SKETCH_SCHEMA
    )


def estimate_rolling_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct pin counts.

    The windows are unpartitioned because the input has only one row per day.
    """
    day_window = Window.orderBy(unix_date("event_day"))

    def estimate_distinct_since(frame_start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(day_window.rangeBetween(frame_start, 0))
        )

    return sketches.select(
        "event_day",
        "row_count",
        hll_sketch_estimate("sketch").alias("day_pins"),
        estimate_distinct_since(1 - _DAYS_PER_WEEK).alias("week_pins"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_pins"),
    )


def _aggregate_daily(raw_pins: DataFrame) -> DataFrame:
    pins_with_day = raw_pins.select(
        utc_day("archived_at").alias("event_day"), "category", "follower_count"
    )
    pins = clean(pins_with_day, keep=["event_day"])
    return pins.groupBy("category", "event_day").agg(pin_count(), max_followers())


def _build_sketches(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and an HLL sketch of each column, under the same name, per key."""
    partial_sketches = (
        hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in columns
    )
    merged_sketches = (hll_union_agg(name).alias(name) for name in columns)
    return (
        df.groupBy(key, sketch_merge_key())
        .agg(count("*").alias("row_count"), *partial_sketches)
        .groupBy(key)
        .agg(F.sum("row_count").alias("row_count"), *merged_sketches)
    )
