"""Cached token counting, so that no text is tokenised twice by the same tokenizer.

The cache is a folder with one Parquet table of ``(digest, n_tokens)`` per tokenizer version.
It is append-only, and duplicate entries from concurrent runs are harmless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from eventpipe.functions.digests import digest
from eventpipe.llm.corpus import text_or_empty
from eventpipe.llm.tokenizer_files import TokenizerFile
from eventpipe.llm.workers import make_batch_udf
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace, materialize
from eventpipe.sources.files import Location

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, and cache any new counts.

    No special tokens are added, and nothing is truncated. Null text is hashed as empty; no other
    normalisation is applied because it could change a count. Identical texts are encoded once,
    regardless of their ids.
    """
    spark = docs.sparkSession
    cache_table = Location(spark, cache_dir) / f"tokenizer={tokenizer.version}"
    cache_table.make_folder()
    texts = docs.select(
        "doc_id", digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    doc_digests = texts.select(
        "doc_id", "digest", octet_length("text").cast("long").alias("n_bytes")
    )
    doc_digests = materialize(doc_digests, "digests")

    with Workspace(spark, "token-counts") as workspace:
        cache_misses = (
            doc_digests.select("digest")
            .distinct()
            .join(_read(cache_table), "digest", "left_anti")
        )
        cache_misses = workspace.store(cache_misses, "misses")
        if not cache_misses.isEmpty():
            _count_uncached_tokens(texts, cache_misses, tokenizer).write.mode(
                "append"
            ).parquet(cache_table.path)

    counts = (
        _read(cache_table).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup(doc_digests, counts, ["digest"]).drop("digest")


def _read(cache_table: Location) -> DataFrame:
    """Read a snapshot of the cache. Later appends are not visible in the result."""
    return cache_table.spark.read.schema(_CACHE_SCHEMA).parquet(cache_table.path)


def _count_uncached_tokens(
    texts: DataFrame, cache_misses: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Count tokens once for each distinct uncached text.

    Texts are deduplicated map-side before the shuffle. If ``cache_misses`` is small enough to
    broadcast, Spark applies the semi join first, and cached texts are not shuffled at all.
    """
    spark = texts.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    count_udf = make_batch_udf(
        spark,
        lambda batch: broadcast_tokenizer.value.count(batch.to_pylist()),
        "bigint",
    )
    distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
    uncached_texts = distinct_texts.join(cache_misses, "digest", "left_semi")
    return uncached_texts.select("digest", count_udf("text").alias("n_tokens"))
