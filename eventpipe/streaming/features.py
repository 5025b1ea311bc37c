"""Features computed as running aggregates over the entire stream.

Each job maintains a `KeyedTable` at ``path``, which can be read while the job runs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from eventpipe.functions.text import tags
from eventpipe.operators.aggregates import frequent_items, max_followers, pin_count
from eventpipe.operators.codec import clean_messages, decode_messages
from eventpipe.plans.followers import TOP_PINS_SCHEMA, top_pins_by_category
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.tables import Batch
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun


def track_category_counts(topic: Topic, path: str, run: StreamRun) -> KeyedTable:
    """Track the message count per category, treating null as a separate category."""
    pins_df = clean_messages(topic.read_stream(), ["category"])
    return run.maintain(
        pins_df.groupBy("category").agg(pin_count()), ["category"], path
    )


def track_max_followers(topic: Topic, path: str, run: StreamRun) -> KeyedTable:
    """Track the running maximum follower count."""
    pins_df = clean_messages(topic.read_stream(), ["follower_count"])
    return run.publish(pins_df.agg(max_followers()), [], path)


def track_category_leaders(
    topic: Topic, path: str, run: StreamRun, count: int = 3
) -> KeyedTable:
    """Track the top ``count`` pins by follower count in each category.

    A pin that drops out of a ranking can re-enter only with a higher follower count, so the output
    table is the only state needed: each micro-batch is ranked together with the previous top pins.
    """
    columns = ["category", "unique_id", "follower_count"]
    pins_df = clean_messages(topic.read_stream(), columns)
    table = KeyedTable.create(
        pins_df.sparkSession, path, TOP_PINS_SCHEMA, ["category", "position"]
    )

    def update_top_pins(batch_df: DataFrame, batch: Batch) -> None:
        previous_top_df = table.read(before=batch).select(*columns)
        table.replace(
            top_pins_by_category(batch_df.unionByName(previous_top_df), count), batch
        )

    run.for_each_batch(pins_df, update_top_pins)
    return table


def track_frequent_tags(
    topic: Topic, path: str, run: StreamRun, min_share: float = 0.002
) -> KeyedTable:
    """Track the most frequent tags and their approximate counts with a single fixed-size sketch.

    Every tag whose share of all occurrences exceeds ``min_share`` is reported, and none below
    ``min_share / 2``. The count error is at most ``min_share / 4`` of all occurrences.
    """
    relative_error = min_share / 4
    threshold = min_share * 3 / 4
    tags_df = decode_messages(topic.read_stream(), ["tag_list"]).select(
        explode(tags("tag_list")).alias("tag")
    )
    sketch = frequent_items(
        col("tag"), math.ceil(1 / (threshold - relative_error)), relative_error
    )
    frequent_tags_df = (
        tags_df.agg(sketch.alias("leaders"), F.count("*").alias("all_uses"))
        .select(inline("leaders").alias("tag", "estimated_count"), "all_uses")
        .filter(col("estimated_count") >= col("all_uses") * threshold)
        .drop("all_uses")
    )
    return run.publish(frequent_tags_df, ["tag"], path)
