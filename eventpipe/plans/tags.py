"""Reports on tags. A pin's tags are the union across its rows, so duplicate rows have no effect."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    unix_date,
)

from eventpipe.functions.text import tags
from eventpipe.functions.utc import utc_week
from eventpipe.operators.aggregates import top_per_group
from eventpipe.operators.centrality import page_rank
from eventpipe.operators.cooccurrence import frequent_pairs
from eventpipe.operators.itemsets import ItemSets
from eventpipe.operators.similarity import neighbours
from eventpipe.plans.reposts import has_id
from eventpipe.scratch import Workspace


def get_top_tags(pins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top tags by pin count, with the share of its pins using each tag."""
    # Add an empty sentinel tag to every pin. It ranks first and its count is the category total.
    tags_with_sentinel = array_prepend(tags("tag_list"), "")
    tag_counts = (
        pins.filter(isnotnull("unique_id"))
        .withColumn("tag", explode(tags_with_sentinel))
        .groupBy("category", "tag")
        .agg(count_distinct("unique_id").alias("pin_count"))
    )
    category_total = F.max("pin_count").over(Window.partitionBy("category"))
    return (
        top_per_group(tag_counts, ["category"], [desc("pin_count"), "tag"], top_n + 1)
        .withColumns(
            {
                "share": col("pin_count") / category_total,
                "position": col("position") - 1,
            }
        )
        .filter(col("tag") != "")
        .select("category", "position", "tag", "pin_count", "share")
    )


def get_trending_tags(raw_pins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top tags by week-over-week gain in pins, excluding the first week."""
    weekly_counts = (
        raw_pins.filter(has_id())
        .withColumn("week_start", utc_week("archived_at"))
        .withColumn("tag", explode(tags("tag_list")))
        .groupBy("week_start", "tag")
        .agg(count_distinct("unique_id").alias("pin_count"))
    )
    previous_week_window = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    previous_count = coalesce(F.max("pin_count").over(previous_week_window), lit(0))
    first_week = raw_pins.agg(utc_week(F.min("archived_at"))).scalar()
    gain = col("pin_count") - col("previous_count")
    trending = weekly_counts.withColumn("previous_count", previous_count).filter(
        (gain > 0) & (col("week_start") > first_week)
    )
    ranked = top_per_group(trending, ["week_start"], [gain.desc(), "tag"], top_n)
    return ranked.select("week_start", "position", "tag", "pin_count", "previous_count")


def compute_tag_affinities(pins: DataFrame, min_pins: int = 5) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_pins`` pins, with their lift."""
    with _tag_sets(pins) as tag_sets:
        return frequent_pairs(tag_sets, min_pins).toDF(
            "tag_a", "tag_b", "pin_count", "lift"
        )


def compute_tag_pagerank(pins: DataFrame) -> DataFrame:
    """Compute each tag's degree and weighted PageRank (within 1%) in the co-occurrence graph."""
    with _tag_sets(pins) as tag_sets:
        return page_rank(tag_sets).withColumnRenamed("item", "tag")


def find_related_pins(
    pins: DataFrame, top_n: int = 5, min_similarity: float = 0.6, min_tags: int = 3
) -> DataFrame:
    """Find up to ``top_n`` pins with similar tags for each pin, with their Jaccard similarity."""
    with _tag_sets(pins) as tag_sets:
        related_pins = neighbours(tag_sets, min_similarity, top_n, min_tags)
    return related_pins.toDF("unique_id", "related_id", "similarity")


@contextmanager
def _tag_sets(pins: DataFrame) -> Iterator[ItemSets]:
    pins_with_id = pins.filter(isnotnull("unique_id"))
    with Workspace(pins.sparkSession, "tags") as workspace:
        yield ItemSets.of(pins_with_id, "unique_id", tags("tag_list"), workspace)
