"""Named queries that report on follower counts."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe.plans import followers
from eventpipe.queries import sql
from eventpipe.sources.dataset import Dataset


def top_pins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten served pins in each category by follower count.

    Each pin is ranked once per category, by its maximum count there. Ties go to the lowest ID.
    """
    return followers.top_pins_by_category(Dataset(spark, data_dir).served_pins(), 10)


TOP_PINS_PER_CATEGORY_SQL = sql.build_top_pins_sql("served_pins", 10)


def follower_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the served pins by follower count.

    Tied pins share a rank. ``share_below`` is the fraction of ranked pins with fewer followers.
    """
    return followers.rank_pins(Dataset(spark, data_dir).served_pins())


FOLLOWER_RANKING_SQL = """
    SELECT *, rank() OVER (ORDER BY follower_count DESC) AS follower_rank,
        (rank() OVER (ORDER BY follower_count) - 1) / count(*) OVER () AS share_below
    FROM (
        SELECT unique_id, max(follower_count) AS follower_count FROM served_pins
        WHERE unique_id IS NOT NULL AND follower_count IS NOT NULL GROUP BY unique_id)"""


def follower_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of follower counts per category.

    A few very large accounts skew the mean. Each percentile is an observed value, not interpolated.
    """
    return followers.percentiles(Dataset(spark, data_dir).served_pins())


FOLLOWER_PERCENTILES_SQL = """
    SELECT category, n AS value_count, counts[(50 * n + 99) // 100] AS p50,
        counts[(90 * n + 99) // 100] AS p90, counts[(99 * n + 99) // 100] AS p99
    FROM (
        SELECT category, count(follower_count) AS n,
            list(follower_count ORDER BY follower_count NULLS LAST) AS counts
        FROM served_pins GROUP BY category)"""


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the true follower counts in the raw records.

    A single pass gives the full distribution, for example to choose audience tier thresholds.
    """
    return followers.estimated_quantiles(Dataset(spark, data_dir).raw_pins())
