"""Sets of items, such as each pin's tags, stored in chunks to keep row size bounded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    length,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace

CHUNK_SIZE = 256


@dataclass(frozen=True)
class ItemSets:
    """Chunked item sets, keyed by owner.

    ``chunks`` has the columns ``owner``, ``size``, ``chunk_count``, ``chunk`` and ``items``.

    A short set is one row of sorted items. A long set is hash-partitioned into a power-of-two
    number of chunks, so each of its chunks can overlap only one chunk of a shorter set. Chunks are
    stored in the workspace, which downstream operators also use for intermediate results.
    """

    chunks: DataFrame
    chunk_size: int
    has_long_sets: bool
    work: Workspace

    @classmethod
    def of(
        cls,
        df: DataFrame,
        owner_col: str,
        items: Column,
        work: Workspace,
        chunk_size: int = CHUNK_SIZE,
    ) -> ItemSets:
        """Merge each owner's ``items`` arrays into one set, dropping owners with no items."""
        item_lists = df.select(col(owner_col).alias("owner"), items.alias("items"))
        large_set_sizes = work.store(_large_sets(item_lists, chunk_size, work), "sizes")

        # Aggregate small sets from whole arrays; explode large sets into single items first.
        pieces_sql = (
            "if(size IS NULL, array(items), transform(items, item -> array(item)))"
        )
        chunks = (
            lookup(item_lists, large_set_sizes, ["owner"], "left")
            .withColumn("chunk_count", chunk_count(col("size"), chunk_size))
            .withColumn("piece", explode(expr(pieces_sql)))
            .filter("size(piece) > 0")
            .withColumn("chunk", pmod(xxhash64("piece"), "chunk_count"))
            .groupBy("owner", "size", "chunk_count", "chunk")
            .agg(
                sort_array(array_distinct(flatten(collect_set("piece")))).alias("items")
            )
            .withColumn("size", coalesce("size", F.size("items")))
        )
        has_long_sets = not large_set_sizes.filter(col("size") > chunk_size).isEmpty()
        return cls(work.store(chunks, "sets"), chunk_size, has_long_sets, work)

    def short_sets(self) -> DataFrame:
        return self.chunks.filter("chunk_count = 1")

    def in_long_sets(self) -> DataFrame:
        """Explode long sets into one row per ``item``, keeping the other chunk columns."""
        long_sets = self.chunks.filter("chunk_count > 1")
        return long_sets.withColumn("item", explode("items")).drop("items")

    def count(self) -> Column:
        """Return the number of sets as a scalar subquery."""
        is_short = col("chunk_count") == 1
        long_set_count = count_distinct(when(~is_short, col("owner")))
        return self.chunks.agg(count_if(is_short) + long_set_count).scalar()


def chunk_count(size: Column, chunk_size: int) -> Column:
    """Return the number of chunks for a set of the given size, or 1 if the size is null."""
    exponent = length(F.bin(ceil(size / chunk_size) - 1))
    return when(size > chunk_size, F.pow(lit(2), exponent)).otherwise(1).cast("long")


def _large_sets(item_lists: DataFrame, chunk_size: int, work: Workspace) -> DataFrame:
    """Return the set ``size`` of owners with over ``chunk_size`` items before deduplication."""
    lengths = item_lists.groupBy("owner").agg(F.sum(F.size("items")).alias("length"))
    owners = work.store(lengths.filter(col("length") > chunk_size), "owners")
    return (
        lookup(item_lists, owners, ["owner"], "left_semi")
        # With a plain explode, Spark would compute every row's items before the join.
        .select("owner", explode_outer("items").alias("item"))
        .groupBy("owner")
        .agg(count_distinct("item").alias("size"))
    )
