"""Generate candidate pairs across components using prefix filtering (Xiao et al., WWW 2008).

With shingles sorted from rare to common, the overlap of two texts is bounded by the shorter suffix
length (``rest``), counted from their first shared shingle. Texts therefore only need to be joined
on their rarest shingles, and only when that bound meets the threshold. The bound is checked per
posting group (shingle, set size and suffix length) rather than per pair. Shingles introduced by
edits sort before the original's, so a copy missing too many original shingles is pruned against an
entire group at once. The filter has no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from eventpipe.llm.minhash import SimilarityThreshold, shingle_hashes
from eventpipe.llm.workers import make_text_udf
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace

_PREFIX_GROUP_KEY = ["shingle", "other_n_shingles", "other_rest"]
_LOTS = 2**40


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index of each node's rarest shingles.

    ``prefixes`` holds the postings, and ``kinds`` holds the row count of each posting group.
    """

    prefixes: DataFrame
    kinds: DataFrame
    resemblance: SimilarityThreshold
    work: Workspace

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        texts: DataFrame,
        threshold: SimilarityThreshold,
        workspace: Workspace,
    ) -> PrefixIndex:
        """Build the index for ``nodes``, which must have ``bits`` and ``n_shingles`` columns."""
        width = threshold.shingle_words
        hashes_udf = make_text_udf(
            nodes.sparkSession,
            lambda text: shingle_hashes(text, width).view("int64"),
            "array<bigint>",
        )
        shingle_sets = texts.join(nodes, "node", "left_semi").select(
            "node", hashes_udf("text").alias("hashes")
        )
        postings = workspace.store(shingle_sets, "shingles").select(
            "node", explode("hashes").alias("shingle")
        )
        shared_shingles = workspace.store(
            postings.groupBy("shingle").count().filter("count > 1"), "shared"
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        suffix_length = col("rest")
        prefixes = workspace.store(
            lookup(postings, shared_shingles, ["shingle"])
            .select(
                "shingle",
                "node",
                row_number().over(frequency_window).cast("long").alias("rest"),
            )
            .join(nodes, "node")
            .filter(
                threshold.is_reached(suffix_length, col("n_shingles"), suffix_length)
            ),
            "prefixes",
        )
        group_sizes = (
            with_other_prefix(prefixes, "shingle")
            .groupBy(*_PREFIX_GROUP_KEY)
            .agg(count("*").alias("offers"))
        )
        return cls(
            prefixes, workspace.store(group_sizes, "kinds"), threshold, workspace
        )

    def asks(self, labels: DataFrame) -> DataFrame:
        """Return probes pairing each node with the posting groups it could match.

        ``offers`` is the posting group's size. For each shingle, the largest component is excluded
        from the probe side because the other components already probe its members.
        """
        members = with_component_label(self.prefixes, labels)
        largest_component = expr("max(struct(count, label)).label AS main")
        largest_components = (
            members.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(largest_component)
        )
        largest_components = self.work.store(largest_components, "mains")
        probe_side = lookup(
            members, largest_components, ["shingle"], keys_like=self.prefixes
        )
        could_match = self.resemblance.is_reached(
            least("rest", "other_rest"), col("n_shingles"), col("other_n_shingles")
        )
        probes = lookup(probe_side, self.kinds, ["shingle"], keys_like=self.prefixes)
        return self.work.store(
            probes.filter("label <> main").filter(could_match), "asks"
        )

    def candidates(
        self,
        probes: DataFrame,
        labels: DataFrame,
        sample_fraction: float,
        page_size: int,
    ) -> DataFrame:
        """Join probes to a hash-based sample of nodes and return plausible cross-component pairs.

        The join key is salted with a page number to spread large posting groups over many tasks.
        """
        n_pages = ceil(col("offers") * sample_fraction / page_size)
        hash_bucket = pmod(xxhash64("other"), lit(_LOTS))
        postings = with_other_prefix(
            with_component_label(self.prefixes, labels), "shingle"
        ).filter(hash_bucket < sample_fraction * _LOTS)
        postings = lookup(
            postings,
            self.kinds,
            _PREFIX_GROUP_KEY,
            keys_like=with_other_prefix(self.prefixes, "shingle"),
        )
        postings = postings.withColumn("page", hash_bucket % n_pages).drop("offers")
        probes = probes.withColumn("page", explode(sequence(lit(0), n_pages - 1)))
        return (
            lookup(probes, postings, [*_PREFIX_GROUP_KEY, "page"])
            .filter("other_label = main OR other_label < label")
            .filter(self.resemblance.is_plausible("bits", "other_bits"))
        )


def with_component_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's component ``label``, defaulting to the node itself if it has no edges."""
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def with_other_prefix(df: DataFrame, *excluded_cols: str) -> DataFrame:
    """Rename ``node`` to ``other`` and prefix the rest with ``other_``, except ``excluded_cols``."""
    rename_map = {
        name: f"other_{name}" for name in df.columns if name not in excluded_cols
    }
    return df.withColumnsRenamed(rename_map | {"node": "other"})
