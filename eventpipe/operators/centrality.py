"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared sets.

Only short sets are expanded into item pairs. Each long set is represented by a virtual hub node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, monotonically_increasing_id

from eventpipe.operators.cooccurrence import (
    join_item_attributes,
    item_totals,
    pair_counts,
)
from eventpipe.operators.fixpoint import LinearSystem, solve
from eventpipe.operators.itemsets import ItemSets
from eventpipe.operators.skew import lookup
from eventpipe.scratch import materialize


def page_rank(
    sets: ItemSets, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``partner_count`` and ``score`` for each ``item`` that co-occurs with another.

    The relative error of each score is at most ``tolerance``.
    """
    connected = item_totals(sets).filter("weight > 0").drop("sets")
    items = sets.work.store(
        connected.withColumn("node", monotonically_increasing_id()), "items"
    )
    pairs = join_item_attributes(pair_counts(sets.short_sets()), items, sets).drop(
        "a", "b"
    )
    edges = sets.work.store(pairs, "pairs").selectExpr(
        "count", "stack(2, of_a, of_b, of_b, of_a) AS (own, partner)"
    )
    totals = items.agg(count("*"), F.sum("weight"), F.sum("long_sets")).first()
    item_count, total_weight, membership_count = (total or 1 for total in totals)

    # An item's coefficient sum is largest when all its sets are long sets of the minimum size.
    max_self_weight = 1 / sets.chunk_size if sets.has_long_sets else 0
    system = LinearSystem(
        _build_page_rank_terms(
            sets, items, edges, damping, teleport=(1 - damping) / item_count
        ),
        node_count=item_count + membership_count // sets.chunk_size,
        max_terms=item_count + edges.count() + 2 * membership_count,
        contraction=damping / (1 - (1 - damping) * max_self_weight),
        hops=2 if sets.has_long_sets else 1,
    )
    solution = solve(system, damping / total_weight, tolerance, sets.work)
    ranked = items.join(solution, "node").join(
        _partner_counts(sets, items, edges), "node"
    )
    ranked = ranked.selectExpr("item", "partner_count", "value * weight AS score")
    return materialize(ranked, "ranks")


def _build_page_rank_terms(
    sets: ItemSets, items: DataFrame, edges: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Build the terms of ``weight * x = teleport + damping * (sum of count * partner's x)``.

    ``x`` is an item's score per unit of weight. A hub holds the mean ``x`` of its set's items. That
    mean includes the item's own ``x``, so the divisor is adjusted to cancel this self-contribution.
    """
    divisor = col("weight") + damping * col("long_sets")
    edges = edges.selectExpr("own.*", "partner.node AS source", "count")
    terms = _select_terms(items, "node", "node", base=teleport / divisor).union(
        _select_terms(edges, "node", "source", factor=damping * col("count") / divisor)
    )
    if not sets.has_long_sets:
        return terms

    owners = sets.chunks.filter("chunk_count > 1").select("owner").distinct()
    hubs = sets.work.store(
        owners.withColumn("hub", -1 - monotonically_increasing_id()), "hubs"
    )
    members = lookup(lookup(sets.in_long_sets(), hubs, ["owner"]), items, ["item"])
    members = members.select("hub", "node", "size", "weight", "long_sets")
    members = sets.work.store(members, "members")
    return (
        terms.union(_select_terms(hubs, "hub", "hub"))
        .union(_select_terms(members, "hub", "node", factor=1 / col("size")))
        .union(
            _select_terms(
                members, "node", "hub", factor=damping * col("size") / divisor
            )
        )
    )


def _select_terms(
    df: DataFrame,
    node_col: str,
    source_col: str,
    factor: Column | float = 0.0,
    base: Column | float = 0.0,
) -> DataFrame:
    terms = df.select(node_col, source_col, lit(factor), lit(base))
    return terms.toDF("node", "source", "factor", "base")


def _partner_counts(sets: ItemSets, items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node``'s degree as ``partner_count``, counting long-set partners by family."""
    if not sets.has_long_sets:
        return edges.groupBy("own.node").agg(count("*").alias("partner_count"))

    members = (
        lookup(sets.in_long_sets(), items, ["item"])
        .select("owner", "family")
        .distinct()
    )
    members = sets.work.store(members, "families")
    family_sets = ItemSets.of(
        members, "owner", array("family"), sets.work, sets.chunk_size
    )
    sizes = items.filter("long_sets > 0").groupBy(col("family").alias("kin")).count()
    family_pairs = (
        pair_counts(family_sets.chunks, family_sets.has_long_sets)
        .selectExpr("stack(2, a, b, b, a) AS (family, kin)")
        .union(sizes.select("kin", "kin"))
    )
    family_pairs = sets.work.store(family_pairs, "kinship")

    totals = (
        lookup(family_pairs, sizes, ["kin"])
        .groupBy("family")
        .agg(F.sum("count").alias("reach"))
    )
    long_counts = lookup(items, totals, ["family"]).selectExpr(
        "node", "reach - 1 AS partners"
    )
    short_edges = edges.selectExpr("own.node", "own.family", "partner.family AS kin")
    short_counts = lookup(
        short_edges, family_pairs, ["family", "kin"], "left_anti"
    ).selectExpr("node", "1L")
    partial_counts = long_counts.union(short_counts)
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partner_count"))
