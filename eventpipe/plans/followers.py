"""Rankings and distributions of follower counts.

Exact results are computed from a histogram of the counts, which avoids sorting the pins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from eventpipe.functions.counts import true_count
from eventpipe.operators.aggregates import sketch_merge_key, top_per_group
from eventpipe.operators.running import with_running_aggregate
from eventpipe.operators.skew import lookup

TOP_PINS_SCHEMA = {
    "category": "string",
    "position": "int",
    "unique_id": "string",
    "follower_count": "int",
}

# A KLL sketch of this size takes about 400 kB and has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 2**14


def top_pins_by_category(pins: DataFrame, top_n: int) -> DataFrame:
    """Return the top N distinct pins per category, ranked by each pin's maximum follower count."""
    max_counts = _max_follower_count_by_key(pins, ["category", "unique_id"])
    ranked = top_per_group(
        max_counts, ["category"], [desc("follower_count"), "unique_id"], top_n
    )
    return ranked.select(*TOP_PINS_SCHEMA)


def rank_pins(pins: DataFrame) -> DataFrame:
    """Return each pin's rank by maximum follower count, and the share of pins ranked below it."""
    max_counts = _max_follower_count_by_key(pins, ["unique_id"])
    ranks = _cumulative_histogram(max_counts, []).select(
        "follower_count",
        (col("total") - col("below") - col("count") + 1).alias("follower_rank"),
        (col("below") / col("total")).alias("share_below"),
    )
    # Counts that are hot keys after aggregation are also frequent before it, where sampling is cheaper.
    pins_with_counts = pins.filter(isnotnull("follower_count"))
    ranked = lookup(max_counts, ranks, ["follower_count"], keys_like=pins_with_counts)
    return ranked.select("unique_id", *ranks.columns)


def percentiles(pins: DataFrame, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Compute exact nearest-rank percentiles per category, in columns such as ``p50``."""
    # Keep null counts as zero-weight rows so that categories with only nulls are still reported.
    weighted = pins.select(
        "category",
        coalesce("follower_count", lit(0)).alias("follower_count"),
        col("follower_count").alias("known"),
    )
    histogram = _cumulative_histogram(weighted, ["category"], counting="known")
    cumulative_count = col("below") + col("count")
    percentile_conditions = {
        f"p{percent}": (col("count") > 0)
        & (cumulative_count * 100 >= col("total") * percent)
        for percent in percents
    }
    return histogram.groupBy("category").agg(
        F.sum("count").alias("value_count"),
        *(
            F.min(when(condition, col("follower_count"))).alias(name)
            for name, condition in percentile_conditions.items()
        ),
    )


def estimated_quantiles(raw_pins: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of the true follower counts in a single pass.

    ``percentile_approx`` would round very large counts to doubles; the KLL sketch keeps bigints.
    """
    counts = raw_pins.select(true_count(col("follower_count")).alias("followers"))
    fractions = expr(
        f"array({', '.join(f'{percent}e-2' for percent in range(1, 100))})"
    )
    quantiles = kll_sketch_get_quantile_bigint("sketch", fractions)
    return (
        counts.groupBy(sketch_merge_key())
        .agg(
            kll_sketch_agg_bigint("followers", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            count("followers").alias("value_count"),
        )
        .agg(
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.sum("value_count").alias("value_count"),
        )
        .filter("value_count > 0")
        .select(
            posexplode(quantiles).alias("percentile", "follower_count"), "value_count"
        )
        .withColumn("percentile", col("percentile") + 1)
    )


def _max_follower_count_by_key(pins: DataFrame, key: Sequence[str]) -> DataFrame:
    valid_pins = pins.filter(isnotnull("unique_id") & isnotnull("follower_count"))
    return valid_pins.groupBy(*key).agg(F.max("follower_count").alias("follower_count"))


def _cumulative_histogram(
    pins: DataFrame, group_cols: Sequence[str], counting: str = "*"
) -> DataFrame:
    """Build a per-group follower count histogram with ``count``, cumulative ``below`` and ``total``."""
    histogram = pins.groupBy(*group_cols, "follower_count").agg(
        count(counting).alias("count")
    )
    cumulative = with_running_aggregate(
        histogram, group_cols, ["follower_count"], col("count"), F.sum
    )
    return cumulative.withColumn("below", coalesce("before", lit(0)))
