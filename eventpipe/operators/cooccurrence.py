"""Co-occurrence counts for items that appear in the same sets.

Pairs are generated only within and between chunks of bounded size, and are aggregated map-side
before the shuffle. In a long set, only items that recur in other long sets are paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventpipe.operators.itemsets import ItemSets
from eventpipe.operators.skew import lookup
from eventpipe.scratch import materialize
from eventpipe.session import get_shuffle_partitions

# At or above this size, the shuffle to deduplicate a set is cheap relative to generating its pairs.
_MIN_SIZE_TO_GATHER = 16


def frequent_pairs(sets: ItemSets, min_support: int) -> DataFrame:
    """Return pairs ``a < b`` in at least ``min_support`` sets, with ``set_count`` and ``lift``."""
    pairs = pair_counts(sets.short_sets())
    if sets.has_long_sets:
        pairs = _add_long_set_counts(sets.work.store(pairs, "pairs"), sets, min_support)
    items = sets.work.store(
        item_totals(sets).filter(col("sets") >= min_support), "items"
    )

    support_product = col("of_a.sets").cast("double") * col("of_b.sets")
    lift = col("count").cast("double") * sets.count() / support_product
    frequent = join_item_attributes(
        pairs.filter(col("count") >= min_support), items, sets
    )
    frequent = frequent.select(
        "a", "b", col("count").alias("set_count"), lift.alias("lift")
    )
    return materialize(frequent, "pairs")


def pair_counts(chunks: DataFrame, across_chunks: bool = False) -> DataFrame:
    """Count the chunks (or whole sets, with ``across_chunks``) containing each pair ``a < b``."""
    should_deduplicate = size("items") >= _MIN_SIZE_TO_GATHER
    deduplicated = chunks.filter(should_deduplicate).groupBy("items").count()
    pairs = (
        deduplicated.unionByName(
            chunks.filter(~should_deduplicate).selectExpr("items", "1L AS count")
        )
        .selectExpr("*", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b", "count")
    )
    if across_chunks:
        pairs = pairs.unionByName(_pairs_between_chunks(chunks))
    return pairs.groupBy("a", "b").agg(F.sum("count").alias("count"))


def item_totals(sets: ItemSets) -> DataFrame:
    """Return each item's ``sets`` and ``long_sets`` counts and its total co-occurrence ``weight``.

    ``family`` is a 128-bit hash shared by items that belong to exactly the same long sets.
    """
    is_long = col("chunk_count") > 1
    hashes = (bit_xor(when(is_long, xxhash64(lit(seed), "owner"))) for seed in range(2))
    return (
        sets.chunks.withColumn("item", explode("items"))
        .groupBy("item")
        .agg(
            count("*").alias("sets"),
            count_if(is_long).alias("long_sets"),
            F.sum(col("size") - 1).alias("weight"),
            concat_ws(":", *map(F.hex, hashes)).alias("family"),
        )
    )


def join_item_attributes(
    pairs: DataFrame, items: DataFrame, sets: ItemSets
) -> DataFrame:
    """Inner-join both sides of each pair to ``items``, adding the structs ``of_a`` and ``of_b``."""
    attributes = struct(*items.drop("item").columns)
    for side in ("a", "b"):
        lookup_df = items.select(
            col("item").alias(side), attributes.alias(f"of_{side}")
        )
        occurrences = sets.chunks.select(explode("items").alias(side))
        pairs = lookup(pairs, lookup_df, [side], keys_like=occurrences)
    return pairs


def _add_long_set_counts(
    short_pairs: DataFrame, sets: ItemSets, min_support: int
) -> DataFrame:
    """Add long-set co-occurrences to the count of every pair that could be frequent.

    A pair found in no short set can be frequent only if both items are in at least ``min_support``
    long sets. The remaining short-set pairs are checked against their rarer item's few long sets.
    """
    members = sets.in_long_sets()
    members = sets.work.store(
        lookup(members, members.groupBy("item").count(), ["item"]), "members"
    )
    pruned_chunks = (
        members.filter(col("count") >= min_support)
        .groupBy("owner", "chunk_count", "chunk")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    rare_items = members.filter(col("count") < min_support).select("item", "owner")
    symmetric_pairs = short_pairs.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (item, partner)"
    )
    rare_pairs = (
        lookup(symmetric_pairs, rare_items, ["item"])
        .join(
            members.selectExpr("owner", "item AS partner"),
            ["owner", "partner"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(count_distinct("owner").alias("count"))
    )
    counts = short_pairs.union(rare_pairs).union(
        pair_counts(pruned_chunks, across_chunks=True)
    )
    return counts.groupBy("a", "b").agg(F.sum("count").alias("count"))


def _pairs_between_chunks(chunks: DataFrame) -> DataFrame:
    """Generate cross-chunk item pairs, partitioning by chunk pair to spread a set across tasks."""
    partition_cols = ["owner", "low", "high"]
    chunk_pairs = (
        chunks.withColumn("mate", explode(expr("sequence(0, chunk_count - 1)")))
        .filter("chunk_count > 1 AND chunk <> mate")
        .withColumns({"low": least("chunk", "mate"), "high": greatest("chunk", "mate")})
        .repartition(get_shuffle_partitions(chunks.sparkSession), *partition_cols)
        .groupBy(*partition_cols)
        .agg(collect_list("items").alias("both"))
    )
    return (
        chunk_pairs.selectExpr("explode(get(both, 0)) AS one", "get(both, 1) AS others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b", "1L AS count"
        )
    )
