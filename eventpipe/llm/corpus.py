"""Corpus readers and shared helpers for word counts, content hashes and fold assignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    regexp_count,
    struct,
    substring,
    to_json,
)

from eventpipe.functions.digests import digest
from eventpipe.operators.skew import lookup
from eventpipe.scratch import materialize
from eventpipe.session import estimate_size_bytes

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_WHITESPACE_PATTERN}+"

_CONTENT_HASH_BYTES = 16
_SMALL_TABLE_BYTES = 128 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's ``documents`` table."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's ``labels`` table: ``quality`` and ``toxic`` (0 or 1) per ``doc_id``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file-backed table if it has too few files to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df) <= _SMALL_TABLE_BYTES
        and 2 * len(df.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def content() -> Column:
    """Return a 128-bit content hash of the text."""
    return substring(digest(text_or_empty()), 1, _CONTENT_HASH_BYTES)


def doc_id_join_key() -> Column:
    """Return ``doc_id`` as a non-null join key.

    Null maps to the minimum long. Colliding with a real ID is safe, as IDs need not be unique.
    """
    return coalesce(col("doc_id").cast("long"), lit(-(2**63)))


def assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to one of ``num_folds`` folds. Null hashes as an empty string (fold 0)."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds


def with_row_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add the given columns, nesting existing ones in a ``row`` struct to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *aliased_columns)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``.

    ``decisions`` has one row per input row, keyed by ``doc_id, content``. Rows with the same key
    are deduplicated to the one whose JSON sorts first. Only IDs with a row to drop are joined to
    the documents, so the text is not shuffled as long as those IDs can be broadcast. Kept rows
    with duplicate IDs, if any, are then added back by matching on their content hash as well.
    """
    decisions = decisions.select(
        doc_id_join_key().alias("id"), "doc_id", "content", "kept"
    )
    id_stats = decisions.groupBy("id").agg(
        count("*").alias("copies"), F.max("kept").alias("kept")
    )
    removal_ids = materialize(
        id_stats.filter("copies > 1 OR NOT kept").drop("copies"), "removals"
    )
    keyed_docs = with_row_struct(
        docs, id=doc_id_join_key(), key=struct("doc_id", content().alias("content"))
    )
    kept_docs = lookup(
        keyed_docs, removal_ids, ["id"], "left_anti", keys_like=decisions
    ).select("row")

    duplicate_ids = removal_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        keys = decisions.withColumn("key", struct("doc_id", "content"))
        kept_keys = (
            lookup(keys.filter("kept"), duplicate_ids, ["id"], "left_semi")
            .select("key")
            .distinct()
        )
        candidates = lookup(
            keyed_docs,
            materialize(kept_keys, "shared"),
            ["key"],
            "left_semi",
            keys_like=keys,
        )
        first_row = min_by("row", to_json("row")).alias("row")
        kept_docs = kept_docs.union(
            candidates.groupBy("key").agg(first_row).select("row")
        )
    return kept_docs.select("row.*")
