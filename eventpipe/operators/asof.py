"""A forward as-of join with a time tolerance."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, desc_nulls_last, explode, when

from eventpipe.functions.utc import to_micros, slot
from eventpipe.operators.skew import SALT, HotKeys


def with_next_event(
    df: DataFrame, events: DataFrame, join_key: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Add ``next_event``: the time of the key's first event at or up to ``tolerance`` after the row.

    Both inputs need ``join_key`` and ``time_col``, the latter in epoch microseconds. A direct join
    would be quadratic for a hot key. Instead, the inputs are unioned and sorted within each key,
    time bucket and salt, and a running minimum backfills the next event time.
    """
    time_bucket = slot(col(time_col), tolerance)
    bucketed_rows = df.withColumn("_slot", time_bucket)
    bucketed_events = (
        events.select(join_key, time_col)
        .distinct()
        .withColumn("_event", col(time_col))
        .withColumn("_slot", explode(array(time_bucket, time_bucket - 1)))
    )
    hot_keys = HotKeys.of(bucketed_rows, [join_key, "_slot"])
    backfill_window = (
        Window.partitionBy(join_key, "_slot", SALT)
        .orderBy(desc(time_col), desc_nulls_last("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = col("_next") <= col(time_col) + to_micros(tolerance)
    return (
        hot_keys.scatter(bucketed_rows)
        .unionByName(hot_keys.replicate(bucketed_events), allowMissingColumns=True)
        .withColumn("_next", F.min("_event").over(backfill_window))
        .filter(col("_event").isNull())
        .select(*df.columns, when(within_tolerance, col("_next")).alias("next_event"))
    )
