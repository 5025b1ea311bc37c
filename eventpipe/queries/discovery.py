"""Named queries for pin discovery: tag analysis, keyword search, classification and clustering."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from eventpipe.plans import models, tags
from eventpipe.plans.search import search
from eventpipe.queries import sql
from eventpipe.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags in each category by number of served pins.

    These summarize a category's content. Tags are trimmed and lowercased before comparison.
    """
    return tags.get_top_tags(Dataset(spark, data_dir).served_pins())


TOP_TAGS_PER_CATEGORY_SQL = f"""
    WITH pins AS (
        SELECT *, count(DISTINCT unique_id) OVER (PARTITION BY category) AS category_pins
        FROM served_pins WHERE unique_id IS NOT NULL)
    SELECT category,
        (row_number() OVER (
            PARTITION BY category ORDER BY count(DISTINCT unique_id) DESC, tag
        ))::INTEGER AS position,
        tag, count(DISTINCT unique_id) AS pin_count, pin_count / max(category_pins) AS share
    FROM (SELECT *, unnest({sql.parse_tags("tag_list")}) AS tag FROM pins)
    GROUP BY category, tag QUALIFY position <= 10"""


def weekly_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten tags by week-over-week increase in pin count.

    Ranking by increase lets new tags outrank consistently popular ones. Weeks start on Monday.
    """
    return tags.get_trending_tags(Dataset(spark, data_dir).raw_pins())


WEEKLY_TRENDING_TAGS_SQL = f"""
    WITH dated AS (
        SELECT *, date_trunc('week', {sql.to_utc("archived_at")})::DATE AS week FROM raw_pins),
    weekly AS (
        SELECT week, tag, count(DISTINCT unique_id) AS pins
        FROM (SELECT *, unnest({sql.parse_tags("tag_list")}) AS tag FROM dated WHERE unique_id <> '')
        GROUP BY week, tag),
    compared AS (
        SELECT this.week AS week_start, this.tag, this.pins AS pin_count,
            coalesce(previous.pins, 0) AS previous_count
        FROM weekly this
        LEFT JOIN weekly previous ON previous.tag = this.tag AND previous.week = this.week - 7)
    SELECT week_start,
        (row_number() OVER (
            PARTITION BY week_start ORDER BY previous_count - pin_count, tag))::INTEGER AS position,
        tag, pin_count, previous_count
    FROM compared WHERE pin_count > previous_count AND week_start > (SELECT min(week) FROM dated)
    QUALIFY position <= 10"""


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for tag pairs that co-occur on at least five pins.

    Lift is the ratio of observed co-occurrence to that expected by chance, which makes it useful
    for suggesting tags.
    """
    return tags.compute_tag_affinities(Dataset(spark, data_dir).served_pins())


TAG_PAIR_AFFINITY_SQL = f"""
    WITH tagged AS (
        SELECT *, count(*) OVER (PARTITION BY tag) AS tag_pins
        FROM (
            SELECT DISTINCT unique_id, unnest({sql.parse_tags("tag_list")}) AS tag
            FROM served_pins WHERE unique_id IS NOT NULL))
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pin_count,
        count(*) * (SELECT count(DISTINCT unique_id) FROM tagged) / max(a.tag_pins * b.tag_pins)
            AS lift
    FROM tagged a JOIN tagged b ON a.unique_id = b.unique_id AND a.tag < b.tag
    GROUP BY tag_a, tag_b HAVING pin_count >= 5"""


def tag_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the tag co-occurrence graph.

    The score is PageRank, weighted by shared pins. High-scoring tags are good starting points for
    browsing.
    """
    return tags.compute_tag_pagerank(Dataset(spark, data_dir).served_pins())


def related_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related pins per pin, with a tag Jaccard similarity of at least 0.6.

    Every match is verified and includes its exact similarity. Pins with fewer than three tags are
    excluded. A pin gets fewer than five matches only if no others qualify.
    """
    return tags.find_related_pins(Dataset(spark, data_dir).served_pins())


def search_pins(
    spark: SparkSession, data_dir: str, search_words: Iterable[str] = ("easy", "ideas")
) -> DataFrame:
    """Return the served pins that contain all the search words.

    Matches whole words in the title, description and tags, ignoring case. Sort by ``hit_count``
    for the best matches.
    """
    return search(Dataset(spark, data_dir).served_pins(), search_words)


SEARCH_PINS_SQL = r"""
    SELECT unique_id,
        max(len(list_filter(words, lambda word: word IN ('easy', 'ideas')))) AS hit_count
    FROM (
        SELECT unique_id, regexp_extract_all(
            lower(concat_ws(' ', title, description, tag_list)), '[\p{L}\p{N}]+') AS words
        FROM served_pins WHERE unique_id IS NOT NULL)
    WHERE list_has_all(words, ['easy', 'ideas']) GROUP BY unique_id"""


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every served pin using a text classifier trained on labelled pins.

    Use the rows whose ``role`` is unlabelled. Accuracy on the held-out pins is logged to indicate
    how reliable the predictions are.
    """
    predictions = models.predict_categories(Dataset(spark, data_dir).served_pins())
    logger.info("Accuracy on the held-out pins: %s", predictions.accuracy)
    return predictions.pins


def discover_pin_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the served pins into forty themes using only their text.

    The category is not used as a feature. It is passed through to reveal categories that overlap
    or span several subjects.
    """
    return models.find_themes(Dataset(spark, data_dir).served_pins())
