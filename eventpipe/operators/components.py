"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its first neighbour in a pseudo-random order. The graph
shrinks by a constant factor, so even a long chain takes a logarithmic number of iterations, and the
total cost is a small multiple of the first iteration's. Overhead would dominate the final
iterations, so once the remaining edges fit in a single task they are processed in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, least, lit

from eventpipe.operators.skew import HotKeys, lookup
from eventpipe.scratch import Workspace, materialize
from eventpipe.shipping import ship_library

EDGES_PER_TASK = 250_000


def connected_components(
    df: DataFrame, member_col: str, link_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group members connected by shared ``link_col`` values, directly or transitively.

    Returns each member with ``group_id`` (the group's minimum member) and ``group_size``. Null
    links create no edges. Members sharing a value are connected to one anchor rather than pairwise.
    """
    memberships = df.select(col(member_col).alias("node"), link_col)
    linked = memberships.filter(isnotnull(link_col))
    anchors = (
        linked.groupBy(link_col)
        .agg(
            F.min(_priority("node")).alias("first"),
            F.max(_priority("node")).alias("last"),
        )
        .filter("first.node <> last.node")
        .select(link_col, col("first.node").alias("other"))
    )
    with Workspace(df.sparkSession, "groups") as work:
        edges = lookup(linked, work.store(anchors, "anchors"), [link_col]).drop(
            link_col
        )
        labels = materialize(components(edges, work, edges_per_task), "labels")
    groups = labels.groupBy("label").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return (
        memberships.select("node")
        .distinct()
        .join(lookup(labels, groups, ["label"]), "node", "left")
        .select(
            col("node").alias(member_col),
            coalesce("least", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def components(
    edges: DataFrame, work: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` with an edge to some ``other`` node.

    The label is a representative node of the component. The result reads from workspace tables and
    should be materialized if it is used more than once.
    """
    edges = work.store(
        edges.select("node", "other").filter("node <> other").distinct(), "edges"
    )
    if edges.count() <= edges_per_task:
        ship_library(edges.sparkSession)
        output_schema = edges.withColumnRenamed("other", "label").schema
        return edges.coalesce(1).mapInArrow(_label_in_memory, output_schema)

    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    hot_keys = HotKeys.of(symmetric_edges, ["node"])
    parent = least(F.min(_priority("other")), _priority("node"))["node"]
    parents = symmetric_edges.groupBy("node").agg(parent.alias("label"))
    merges = work.store(_relabel(parents, "label", parents, hot_keys), "merges")

    contracted = _relabel(
        _relabel(edges, "node", merges, hot_keys), "other", merges, hot_keys
    )
    labels = work.store(components(contracted, work, edges_per_task), "labels")
    return _relabel(merges, "label", labels, hot_keys)


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each node in the column with its label, if it has one."""
    label_mapping = labels.selectExpr(f"node AS {column}", "label AS _new")
    labelled = HotKeys([column], hot_keys.hashes).join(df, label_mapping, "left")
    return labelled.withColumn(column, coalesce("_new", column)).drop("_new")


def _priority(column: str) -> Column:
    return expr(f"struct(xxhash64({column}) AS rank, {column} AS node)")


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components with a vectorised union-find.

    Attach each root to its smallest adjacent root and compress paths until no edge spans two trees.
    """
    edges = [batch for batch in batches if batch.num_rows]
    if not edges:
        return
    endpoints = [batch[side] for side in ("node", "other") for batch in edges]
    encoded = pa.concat_arrays(endpoints).dictionary_encode()
    pairs = encoded.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(encoded.dictionary))
    while pairs.size:
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        pairs = parent[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    nodes = encoded.dictionary
    yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "label"])
