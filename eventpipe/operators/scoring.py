"""Find the top-scoring label for each item set, using a sparse weight table of any size.

Joining items to weights yields nearly one row per set and label, because common items have weights
for many labels. Instead, sets are hash-bucketed by owner (``lot``) and weights by label (``band``).
Each task scores one lot against one band's weights for its items and emits only each set's top
label.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from eventpipe.operators.itemsets import ItemSets
from eventpipe.operators.skew import lookup
from eventpipe.shipping import ship_library

BLOCK_SIZE = 2_000_000
# Approximate number of weights and sums held in the working arrays at a time.
_SLICE_SIZE = 2**16


def best_labels(
    sets: ItemSets, weights: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the ``label`` with the highest total weight for each ``owner``.

    Ties go to the greatest label. ``weights`` has at most one integer ``weight`` per ``item`` and
    ``label``. Owners with no items in ``weights`` are dropped. Each task holds about ``block_size``
    items and as many weights.
    """
    ship_library(weights.sparkSession)
    set_groups, weight_groups = (
        df.groupBy("lot", "band")
        for df in _partition_into_blocks(sets, weights, block_size)
    )
    schema = StructType([sets.chunks.schema["owner"], weights.schema["label"]]).add(
        "score", "long"
    )
    candidates = set_groups.cogroup(weight_groups).applyInArrow(
        _best_labels_in_block, schema
    )
    if sets.has_long_sets:
        # Aggregate long sets in Spark so that no task has to hold one in memory.
        long_set_weights = lookup(sets.in_long_sets(), weights, ["item"]).groupBy(
            "owner", "label"
        )
        candidates = candidates.unionByName(
            long_set_weights.agg(F.sum("weight").alias("score"))
        )
    return candidates.groupBy("owner").agg(
        F.max(struct("score", "label")).label.alias("label")
    )


def _partition_into_blocks(
    sets: ItemSets, weights: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return short sets and their items' weights (``votes``), keyed by ``lot`` and ``band``."""
    short_sets = sets.short_sets()
    item_count = short_sets.agg(F.sum("size")).first()[0] or 0
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    owner_bucket = _hash_bucket(
        "owner", max(math.ceil(item_count / block_size), parallelism)
    )
    num_label_buckets = max(math.ceil(weights.count() / block_size), 1)
    label_buckets = explode(sequence(lit(0), lit(num_label_buckets - 1)))
    set_blocks = short_sets.select(
        "owner", "items", owner_bucket.alias("lot"), label_buckets.alias("band")
    )

    bucket_items = short_sets.select(
        owner_bucket.alias("lot"), explode("items").alias("item")
    ).distinct()
    item_weights = weights.groupBy(
        "item", _hash_bucket("label", num_label_buckets).alias("band")
    ).agg(collect_list(struct("label", "weight")).alias("votes"))
    return set_blocks, bucket_items.join(item_weights, "item")


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def _best_labels_in_block(sets: pa.Table, weights: pa.Table) -> pa.Table:
    """Return the top ``label`` and its ``score`` for each set with any weight in the block."""
    entries = pc.list_flatten(weights["votes"].combine_chunks())
    labels = pc.unique(entries.field("label")).sort()
    entry_labels = pc.index_in(entries.field("label"), labels).to_numpy()
    entry_weights = entries.field("weight").to_numpy()
    # Unknown items map to a trailing sentinel with no weights.
    lengths = np.append(pc.list_value_length(weights["votes"]).to_numpy(), 0)
    end_offsets = np.cumsum(lengths)

    item_lists = sets["items"].combine_chunks()
    item_ids = (
        pc.index_in(item_lists.flatten(), weights["item"])
        .fill_null(len(weights))
        .to_numpy()
    )
    set_offsets = np.append(0, np.cumsum(item_lists.value_lengths().to_numpy()))
    entry_counts = np.diff(np.append(0, np.cumsum(lengths[item_ids]))[set_offsets])
    slice_ids = np.cumsum(entry_counts + len(labels)) // _SLICE_SIZE
    slice_bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sets)]

    best_ids, scores = np.zeros((2, len(sets)), np.int64)
    sums = np.zeros(_SLICE_SIZE + len(labels), np.int64)
    for start, stop in itertools.pairwise(slice_bounds):
        slice_items = item_ids[set_offsets[start] : set_offsets[stop]]
        rows = start + np.flatnonzero(entry_counts[start:stop])
        counts = entry_counts[rows]
        row_offsets = np.cumsum(counts) - counts
        entry_ids = np.repeat(
            end_offsets[slice_items] - np.cumsum(lengths[slice_items]),
            lengths[slice_items],
        )
        entry_ids += np.arange(len(entry_ids))
        label_ids = entry_labels[entry_ids]
        flat_indices = np.repeat(np.arange(len(rows)) * len(labels), counts) + label_ids
        np.add.at(sums, flat_indices, entry_weights[entry_ids])
        totals = sums[flat_indices]
        sums[flat_indices] = 0
        scores[rows] = np.maximum.reduceat(totals, row_offsets)
        is_max = totals == np.repeat(scores[rows], counts)
        best_ids[rows] = np.maximum.reduceat(label_ids * is_max, row_offsets)

    rows = np.flatnonzero(entry_counts)
    return pa.table(
        {
            "owner": sets["owner"].take(rows),
            "label": labels.take(best_ids[rows]),
            "score": scores[rows],
        }
    )
