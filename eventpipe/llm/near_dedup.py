"""Near-duplicate detection using LSH banding, b-bit signature filtering and exact verification.

Connected components only need a spanning set of edges, so buckets are not expanded into all pairs:

1. Each member is compared with its bucket's most central member, which connects most of a cluster
   of edited copies in linear time.
2. Buckets that still span several components are resolved with a `PrefixIndex`, with no loss of
   recall. If that would produce too many pairs, candidates are sampled at an increasing rate.
   Nodes connected in one round do not need to be compared again.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    isnull,
    struct,
)

from eventpipe.llm.corpus import (
    content,
    doc_id_join_key,
    filter_kept_documents,
    text_or_empty,
)
from eventpipe.llm.minhash import SKETCH, SimilarityThreshold, shingles
from eventpipe.llm.prefix_filter import (
    PrefixIndex,
    with_other_prefix,
    with_component_label,
)
from eventpipe.llm.workers import make_batch_udf
from eventpipe.operators.components import components
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace, materialize

PAGE_SIZE = 512

# Per-round growth factor for the candidate pair budget, which starts from the index's row count.
_GROWTH = 4


def find_near_duplicates(
    docs: DataFrame,
    threshold: SimilarityThreshold = SimilarityThreshold(),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Cluster documents that are directly or transitively similar.

    Returns ``doc_id``, ``content``, ``n_shingles``, ``component_id`` and ``kept`` for each row.
    ``component_id`` is the cluster's minimum id (null only if all ids are null), and ``kept`` flags
    the document with that id. Ties between texts are broken by the smallest digest. Duplicate rows
    get the same result. A text without words never matches, even against its exact duplicates.

    There are no false positives. The false negative rate is about 1 in 100,000 for pairs at the
    threshold and drops sharply above it.
    """
    spark = docs.sparkSession
    utf8 = text_or_empty().cast("binary")
    texts = docs.select("doc_id", content().alias("node"), utf8.alias("text"))
    sketch_udf = make_batch_udf(spark, threshold.sketch, SKETCH)
    with Workspace(spark, "near-dedup") as workspace:
        sketches = texts.withColumn("sketch", sketch_udf("text")).select(
            "doc_id", "node", "sketch.*"
        )
        sketches = workspace.store(sketches, "sketches")
        labels = _NearDuplicateLinker.of(texts, sketches, threshold, workspace).labels(
            page_size
        )
        labelled_docs = lookup(
            sketches.select("doc_id", "node", "n_shingles"), labels, ["node"], "left"
        )
        labelled_docs = materialize(
            labelled_docs.withColumn("label", coalesce("label", "node")), "groups"
        )

    canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("first")
    clusters = (
        labelled_docs.filter("n_shingles > 0")
        .groupBy("label")
        .agg(canonical_doc, count("*").alias("size"))
    )
    clusters = materialize(clusters.filter("size > 1"), "firsts")
    return lookup(labelled_docs, clusters, ["label"], "left").selectExpr(
        "doc_id",
        "node AS content",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "first IS NULL OR first.doc_id <=> doc_id AND first.node = node AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: SimilarityThreshold = SimilarityThreshold()
) -> DataFrame:
    """Keep one unmodified row per cluster found by `find_near_duplicates`."""
    return filter_kept_documents(docs, find_near_duplicates(docs, threshold))


@dataclass(frozen=True)
class _NearDuplicateLinker:
    """Links similar texts that share a bucket. Each distinct text is a ``node``, keyed by digest."""

    nodes: DataFrame
    texts: DataFrame
    resemblance: SimilarityThreshold
    work: Workspace

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        sketches: DataFrame,
        threshold: SimilarityThreshold,
        workspace: Workspace,
    ):
        """Build a linker over nodes that share a bucket. ``centrality`` sums those buckets' sizes."""
        distinct_sketches = workspace.store(
            sketches.filter("n_shingles > 0").dropDuplicates(["node"]), "once"
        )
        members = distinct_sketches.select("node", explode("buckets").alias("bucket"))
        shared_buckets = workspace.store(
            members.groupBy("bucket").count().filter("count > 1"), "buckets"
        )
        node_centrality = (
            lookup(members, shared_buckets, ["bucket"])
            .groupBy("node")
            .agg(
                collect_list("bucket").alias("buckets"),
                F.sum("count").alias("centrality"),
            )
        )
        nodes = workspace.store(
            node_centrality.join(distinct_sketches.drop("buckets"), "node"), "nodes"
        )
        # Filter texts by id: ids are much smaller than digests, so many more fit in a broadcast.
        ids = workspace.store(
            nodes.select(doc_id_join_key().alias("id")).distinct(), "ids"
        )
        keyed_texts, keyed_sketches = (
            df.withColumn("id", doc_id_join_key()) for df in (texts, sketches)
        )
        candidate_texts = lookup(
            keyed_texts, ids, ["id"], "left_semi", keys_like=keyed_sketches
        )
        candidate_texts = candidate_texts.select("node", "text").dropDuplicates(
            ["node"]
        )
        return cls(
            nodes, workspace.store(candidate_texts, "texts"), threshold, workspace
        )

    def labels(self, page_size: int) -> DataFrame:
        """Return the connected component ``label`` of each linked node."""
        followers = self._followers()
        signatures = self.nodes.select("node", "bits")
        candidates = _join_pair_attributes(
            self.work.store(followers.drop("bucket").distinct(), "pairs"), signatures
        )
        edges = self._confirm(
            candidates.filter(self.resemblance.is_plausible("bits", "other_bits"))
        )
        labels = self._components(edges)

        unresolved_nodes = self._unsettled(followers, labels)
        if unresolved_nodes.isEmpty():
            return labels
        index = PrefixIndex.of(
            unresolved_nodes, self.texts, self.resemblance, self.work
        )
        pair_budget = index.prefixes.count() + 1
        sample_fraction = 0
        while sample_fraction < 1:
            probes = index.asks(labels)
            pair_budget = pair_budget * _GROWTH
            sample_fraction = min(
                pair_budget / (probes.agg(F.sum("offers")).first()[0] or 1), 1
            )
            edges = self._confirm(
                index.candidates(probes, labels, sample_fraction, page_size)
            )
            if not edges.isEmpty():
                labels = self._components(edges.union(labels))
        return labels

    def _components(self, edges: DataFrame) -> DataFrame:
        return self.work.store(components(edges, self.work), "labels")

    def _followers(self) -> DataFrame:
        """Pair each non-central ``node`` in a ``bucket`` with the most central one, as ``other``."""
        members = self.nodes.select(
            "node", "centrality", explode("buckets").alias("bucket")
        )
        centre = F.max(struct("centrality", "node")).node.alias("other")
        centres = self.work.store(members.groupBy("bucket").agg(centre), "centres")
        followers = lookup(members, centres, ["bucket"]).filter("node <> other")
        return self.work.store(followers.drop("centrality"), "followers")

    def _confirm(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact shingle sets meet the similarity threshold."""
        pairs = self.work.store(
            candidates.select("node", "other").distinct(), "candidates"
        )
        threshold = self.resemblance

        @arrow_udf("boolean")
        def is_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            return pa.array(_verify_pairs(threshold, texts, other_texts), pa.bool_())

        edges = _join_pair_attributes(pairs, self.texts).filter(
            is_similar("text", "other_text")
        )
        return self.work.store(edges.select("node", "other"), "links")

    def _unsettled(self, followers: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the non-central nodes of buckets where those nodes span multiple components."""
        is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
        buckets = (
            with_component_label(followers, labels).groupBy("bucket").agg(is_mixed)
        )
        mixed_buckets = self.work.store(buckets.filter("is_mixed"), "mixed")
        members = lookup(followers, mixed_buckets, ["bucket"], "left_semi")
        unresolved_nodes = self.nodes.join(members, "node", "left_semi")
        return self.work.store(
            unresolved_nodes.select("node", "bits", "n_shingles"), "unsettled"
        )


def _join_pair_attributes(pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join node attributes to both sides of each pair, as ``other_...`` for the ``other`` side."""
    return lookup(
        lookup(pairs, node_attrs, ["node"]),
        with_other_prefix(node_attrs),
        ["other"],
        keys_like=pairs,
    )


def _verify_pairs(
    threshold: SimilarityThreshold, texts: pa.Array, other_texts: pa.Array
) -> list[bool]:
    get_shingles = lru_cache(maxsize=4)(
        partial(shingles, width=threshold.shingle_words)
    )
    set_pairs = (
        (get_shingles(text.as_py()), get_shingles(other.as_py()))
        for text, other in zip(texts, other_texts)
    )
    return [
        threshold.is_reached(len(left & right), len(left), len(right))
        for left, right in set_pairs
    ]
