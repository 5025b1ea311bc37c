"""Aggregations that reduce rows map-side before the shuffle, so hot keys do not overload a task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

# A frequent-items sketch with M counters has an error of at most 3.5 / M of the total row count.
_SKETCH_ERROR_PER_COUNTER = 3.5
_TASKS_PER_MERGE = 1024


def pin_count() -> Column:
    """Count rows, including duplicates."""
    return count("*").alias("pin_count")


def max_followers() -> Column:
    """Return the maximum follower count, or null if there is none."""
    return F.max("follower_count").alias("max_follower_count")


def frequent_items(item: Column, k: int, relative_error: float) -> Column:
    """Return an array of the top ``k`` values of ``item``, each with its estimated ``count``.

    Uses fixed memory. Each estimate is off by at most ``relative_error`` times the total row count.
    """
    max_items_tracked = max(k, math.ceil(_SKETCH_ERROR_PER_COUNTER / relative_error))
    return call_function("approx_top_k", item, lit(k), lit(max_items_tracked))


def sketch_merge_key() -> Column:
    """Return an extra grouping key for merging sketches in two stages.

    Every task emits a sketch, and a single task cannot merge the output of a million tasks.
    """
    return floor(spark_partition_id() / _TASKS_PER_MERGE).alias("task_group")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any extra aggregates."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_newest")
    grouped = df.groupBy(*key_cols).agg(latest_row, *extra_aggs)
    return grouped.select(
        *(name if name in key_cols else f"_newest.{name}" for name in df.columns),
        *grouped.columns[len(key_cols) + 1 :],
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``position``.

    For limits up to 1,000, Spark applies the limit before the shuffle, so each task emits at most
    ``limit`` rows per group regardless of the group's size.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)
