"""Find a limited number of Jaccard neighbours per set by prefix filtering (Xiao et al., WWW 2008).

With items sorted from rare to common, the overlap of two sets is bounded by the length of either
suffix (``rest``) starting at their first shared item. Sets therefore only need to be joined on
their rarest items, and only if those suffixes are long enough. A bitmap filter then bounds each
pair's overlap before its items are compared. No filter produces false negatives at any set size.

The number of false positives grows quadratically with the number of sets. Short sets therefore
carry their items as integer codes, so two of them can be verified in the join, before any shuffle.

Identical sets are deduplicated before the search. Each item's posting list is read in growing
batches of pages, and a set stops probing once it has enough neighbours, so a large cluster of
similar sets takes linear time.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
)

from eventpipe.operators.aggregates import top_per_group
from eventpipe.operators.itemsets import ItemSets, chunk_count
from eventpipe.operators.running import with_running_aggregate
from eventpipe.operators.skew import lookup
from eventpipe.scratch import materialize

_PAGE_SIZE = 32
_PAGE_GROWTH = 8
_PAIR_COLUMNS = ["id", "size", "copies", "other_id", "other_size", "other_copies"]


def neighbours(
    sets: ItemSets, threshold: float, limit: int, min_size: int = 1
) -> DataFrame:
    """Return up to ``limit`` neighbours (``other``) per ``owner``, with their ``similarity``.

    Fewer are returned only if no more exist. Sets smaller than ``min_size`` are excluded.
    Similarities are exact and at least ``threshold``.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1.")
    owners = sets.work.store(
        _summarize_sets(sets.chunks.filter(col("size") >= min_size)), "owners"
    )
    # Keep one extra, because an owner cannot be its own neighbour.
    representatives = top_per_group(owners, ["content"], ["owner"], limit + 1)
    distinct = representatives.groupBy("content", "size", "bitmap").agg(
        sort_array(collect_list("owner")).alias("owners")
    )
    distinct = sets.work.store(
        distinct.withColumn("id", monotonically_increasing_id()), "sets"
    )

    matches = _SimilaritySearch.of(sets, distinct, threshold, limit).run()
    owner_matches = matches.select("id", "similarity", explode("others").alias("other"))
    top_matches = (
        top_per_group(owner_matches, ["id"], [desc("similarity"), "other"], limit + 1)
        .groupBy("id")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, other, similarity))) AS best"
            )
        )
        .join(distinct.select("id", "content"), "id")
    )
    selected = F.slice(F.filter("best", lambda x: x.other != col("owner")), 1, limit)
    result = lookup(owners, top_matches, ["content"]).select("owner", inline(selected))
    return materialize(result.drop("position"), "neighbours")


@dataclass(frozen=True)
class _SimilaritySearch:
    """A similarity search over the ``distinct`` sets, whose ``chunks`` are keyed by ``id``."""

    sets: ItemSets
    distinct: DataFrame
    chunks: DataFrame
    threshold: float
    count: int

    @classmethod
    def of(cls, sets: ItemSets, distinct: DataFrame, threshold: float, count: int):
        first_owners = distinct.selectExpr(
            "id",
            "bitmap",
            "hash(content) AS lot",
            "size(owners) AS copies",
            "owners[0] AS owner",
        )
        chunks = sets.work.store(
            lookup(sets.chunks, first_owners, ["owner"]).drop("owner"), "chunks"
        )
        return cls(sets, distinct, chunks, threshold, count)

    def run(self) -> DataFrame:
        """Return each ``id`` with the owners (``others``) of that set and of its matches.

        The search for a set stops once it has enough neighbours.
        """
        store = self.sets.work.store
        prefixes = store(self._prefixes(), "prefixes")
        postings = prefixes.selectExpr(
            "item",
            "size AS other_size",
            "rest AS other_rest",
            "lot",
            "struct(id AS other_id, bitmap AS other_bitmap, copies AS other_copies,"
            " codes AS other_codes) AS offer",
        )
        index_keys = ["item", "other_size", "other_rest"]
        page_count = ceil(F.count("*") / _PAGE_SIZE).alias("page_count")
        page_counts = store(postings.groupBy(*index_keys).agg(page_count), "kinds")
        page = pmod("lot", "page_count").alias("page")
        pages = lookup(postings, page_counts, index_keys).groupBy(*index_keys, page)
        pages = store(pages.agg(collect_list("offer").alias("offers")), "pages")

        probes = prefixes.filter(col("copies") <= self.count).drop("lot")
        match_batches, first_page, last_page = [], 0, 0
        while not match_batches or not probes.isEmpty():
            page_batch = pages.filter(col("page").between(first_page, last_page))
            match_batches.append(
                self._similar(store(self._candidates(probes, page_batch), "candidates"))
            )
            matches = reduce(DataFrame.unionByName, match_batches)
            first_page = last_page + 1
            last_page = (last_page + 1) * _PAGE_GROWTH
            probes = store(self._open(probes, matches, page_counts, first_page), "asks")
        return self._named(matches)

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: its rarest items whose suffix (``rest``) can meet the threshold.

        Rows of a short set include the ``codes`` of all its items. Codes are unique per item.
        """
        set_cols = ["id", "size", "bitmap", "lot", "copies"]
        items = self.chunks.select(*set_cols, explode("items").alias("name"))
        counts = items.groupBy("name", F.hash("name").alias("item")).count()
        counts = counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("item"))
        )
        counts = counts.withColumn("code", monotonically_increasing_id())
        items = lookup(items, self.sets.work.store(counts, "counts"), ["name"]).drop(
            "name"
        )
        rank_window = Window.partitionBy("id").orderBy("count", "item")
        set_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_long = col("size") > self.sets.chunk_size
        ranked = items.filter(~is_long).select(
            "*",
            (row_number().over(rank_window) - 1).alias("before"),
            collect_list("code").over(set_window).alias("codes"),
        )
        if self.sets.has_long_sets:
            long_ranked = with_running_aggregate(
                items.filter(is_long), ["id"], ["count", "item"], lit(1), F.sum
            )
            ranked = ranked.unionByName(
                long_ranked.fillna({"before": 0}), allowMissingColumns=True
            )
        suffix_lengths = ranked.selectExpr(
            *set_cols, "codes", "item", "size - before AS rest"
        )
        return suffix_lengths.filter(col("rest") / col("size") >= self.threshold)

    def _open(
        self, probes: DataFrame, matches: DataFrame, page_counts: DataFrame, page: int
    ) -> DataFrame:
        """Return probes that still need neighbours and have compatible postings from ``page`` on.

        Compatibility is checked per index key (item, size and suffix length), so sets that share
        only boilerplate items are never paired.
        """
        store = self.sets.work.store
        match_counts = (
            _deduplicate_pairs(matches)
            .groupBy("id", "copies")
            .agg(F.sum("other_copies").alias("others"))
        )
        completed_ids = match_counts.filter(
            col("copies") + col("others") > self.count
        ).select("id")
        remaining = page_counts.filter(col("page_count") > page).withColumnRenamed(
            "item", "offered"
        )
        join_condition = (col("item") == col("offered")) & self._reaches(
            least("rest", "other_rest")
        )
        # Both sides are materialized, so Spark can split a hot item's probes automatically.
        probes = probes.join(store(remaining, "kinds"), join_condition, "left_semi")
        return lookup(probes, store(completed_ids, "enough"), ["id"], "left_anti")

    def _candidates(self, probes: DataFrame, pages: DataFrame) -> DataFrame:
        """Return verified short-set matches, plus unverified candidates with null ``similarity``.

        Each bit that differs between two bitmaps implies an item that is in only one of the sets.
        """
        max_overlap = expr(
            "(size + other_size - bit_count(bitmap ^ other_bitmap)) div 2"
        )
        overlap = array_size(array_intersect("codes", "other_codes"))
        return (
            lookup(probes, pages, ["item"])
            .filter(self._reaches(least("rest", "other_rest")))
            .select(
                "id",
                "size",
                "bitmap",
                "copies",
                "codes",
                "other_size",
                inline("offers"),
            )
            .filter((col("id") != col("other_id")) & self._reaches(max_overlap))
            .withColumn("similarity", _jaccard(overlap))
            .filter(coalesce(col("similarity") >= self.threshold, lit(True)))
            .select(*_PAIR_COLUMNS, "similarity")
            .distinct()
        )

    def _similar(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that meet the threshold, fetching items only for long-set pairs."""
        store = self.sets.work.store
        scored, unscored = (
            candidates.filter(f("similarity")) for f in (isnotnull, isnull)
        )
        if not self.sets.has_long_sets or unscored.isEmpty():
            return scored
        verified = self._verified(store(unscored.select(*_PAIR_COLUMNS), "unsettled"))
        return scored.unionByName(store(verified, "found"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates chunk by chunk, which distributes a long set across many tasks."""
        num_chunks, other_num_chunks = (
            chunk_count(col(n), self.sets.chunk_size) for n in ("size", "other_size")
        )
        part_ids = sequence(lit(1), greatest(num_chunks, other_num_chunks))
        parts = candidates.withColumn("part", explode(part_ids))
        parts = parts.withColumns(
            {
                "chunk": parts.part % num_chunks,
                "other_chunk": parts.part % other_num_chunks,
            }
        )
        chunks = self.chunks.select("id", "chunk", "items")
        other_chunks = chunks.toDF("other_id", "other_chunk", "other_items")
        overlap = F.sum(size(array_intersect("items", "other_items")))
        return (
            lookup(parts, chunks, ["id", "chunk"])
            .transform(
                lookup, other_chunks, ["other_id", "other_chunk"], keys_like=parts
            )
            .groupBy(*candidates.columns)
            .agg(_jaccard(overlap).alias("similarity"))
            .filter(col("similarity") >= self.threshold)
        )

    def _named(self, matches: DataFrame) -> DataFrame:
        """Resolve each ``id`` to its own owners and those of its matches, as ``others``."""
        self_matches = self.distinct.selectExpr(
            "id", "1D AS similarity", "owners AS others"
        )
        owners = self.distinct.selectExpr("id AS other_id", "owners AS others")
        resolved = lookup(
            _deduplicate_pairs(matches), owners, ["other_id"], keys_like=matches
        )
        return self_matches.unionByName(resolved.select(*self_matches.columns))

    def _reaches(self, overlap: Column) -> Column:
        return _jaccard(overlap) >= self.threshold


def _summarize_sets(chunks: DataFrame) -> DataFrame:
    """Return each ``owner`` with its set ``size``, 128-bit ``content`` hash and ``bitmap``."""
    items = chunks.select("owner", "size", explode("items").alias("item"))
    return items.groupBy("owner", "size").agg(
        expr(
            "struct(bit_xor(xxhash64(0, item)), bit_xor(xxhash64(1, item))) AS content"
        ),
        expr("bit_xor(shiftleft(1L, hash(item))) AS bitmap"),
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, since two sets can match again on a later page of a different item."""
    return pairs.drop("size", "other_size").distinct()


def _jaccard(overlap: Column) -> Column:
    """Compute Jaccard similarity from the overlap and the ``size`` and ``other_size`` columns."""
    return overlap / (col("size") + col("other_size") - overlap)
