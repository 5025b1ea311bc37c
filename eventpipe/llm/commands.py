"""Corpus operators exposed as batch jobs for the ``python -m eventpipe.llm`` CLI.

``data`` is a directory with ``documents.parquet`` and, for supervised jobs, ``labels.parquet``.
If a job returns a DataFrame, it is written as Parquet to ``out``, which must be a new directory.
"""

from pyspark.sql import DataFrame, SparkSession

from eventpipe.llm import (
    bpe,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    pii,
    quality,
    sharding,
    token_counts,
    toxicity,
)
from eventpipe.llm.corpus import read_documents, read_labels
from eventpipe.llm.minhash import SimilarityThreshold
from eventpipe.llm.tokenizer_files import TokenizerFile
from eventpipe.sources.files import Location


def drop_copies(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return exact_dedup.drop_exact_duplicates(read_documents(spark, data))


def drop_near_copies(
    spark: SparkSession,
    data: str,
    shingle_words: int = SimilarityThreshold.shingle_words,
    min_percent: int = SimilarityThreshold.min_percent,
) -> DataFrame:
    """Drop near-duplicate documents based on the Jaccard similarity of their word shingles."""
    threshold = SimilarityThreshold(shingle_words, min_percent)
    return near_dedup.drop_near_duplicates(read_documents(spark, data), threshold)


def drop_toxic(
    spark: SparkSession, data: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Keep documents whose predicted toxicity probability is below the threshold."""
    docs = read_documents(spark, data)
    model = toxicity.fit_toxicity(docs, read_labels(spark, data))
    return toxicity.drop_toxic(docs, model, threshold)


def drop_low_quality(
    spark: SparkSession,
    data: str,
    stratum: str = "lang",
    max_false_rejection: float = quality.RetentionGuarantee.max_false_rejection,
) -> DataFrame:
    """Drop low-quality documents while bounding the false rejection rate in each stratum."""
    docs = read_documents(spark, data)
    guarantee = quality.RetentionGuarantee(max_false_rejection)
    assessment = quality.assess_quality(
        docs, read_labels(spark, data), stratum, guarantee
    )
    return quality.drop_low_quality(docs, assessment.cutoffs, stratum)


def sanitise(spark: SparkSession, data: str) -> DataFrame:
    """Mask personal identifiers and the words that disclose them."""
    docs = read_documents(spark, data)
    return pii.sanitise(docs, pii.find_personal_data(docs))


def identify_languages(spark: SparkSession, data: str, examples: str) -> DataFrame:
    """Predict each document's language with a model trained on the examples directory."""
    model = language.fit_languages(read_documents(spark, examples))
    return language.identify_languages(read_documents(spark, data), model)


def mix(
    spark: SparkSession, data: str, weights: str, share: float = 1, seed: int = 0
) -> DataFrame:
    """Sample sources by weight (e.g. web=5,books=2) to a given share of the corpus word count."""
    pairs = (pair.rpartition("=") for pair in weights.split(","))
    source_weight = mixing.weights_by_source(
        {source: float(value) for source, _, value in pairs}
    )
    return mixing.mix_sources(
        read_documents(spark, data), source_weight, share, seed=seed
    )


def count_tokens(
    spark: SparkSession, data: str, tokenizer: str, cache: str
) -> DataFrame:
    """Count tokens per document, using a cache directory to reuse counts across runs."""
    docs = read_documents(spark, data)
    return token_counts.count_tokens(docs, TokenizerFile.load(tokenizer), cache)


def encode(spark: SparkSession, data: str, tokenizer: str) -> DataFrame:
    """Encode each document as token IDs."""
    return bpe.encode_documents(
        read_documents(spark, data), TokenizerFile.load(tokenizer)
    )


def shard_moves(
    spark: SparkSession, shards: str, maps: str, old: int, new: int
) -> DataFrame:
    """Read the rows of existing shards that are reassigned between two slot map versions."""
    store = sharding.SlotMapStore(Location(spark, maps))
    return sharding.moved_rows(
        spark.read.parquet(shards), store.read(old), store.read(new)
    )


def shard(spark: SparkSession, data: str, maps: str, shards: int, out: str) -> None:
    """Write shards of roughly equal size, persisting slot maps in a directory across runs."""
    docs = read_documents(spark, data)
    store = sharding.SlotMapStore(Location(spark, maps))
    sharding.write_shards(docs, sharding.rebalance_slot_map(docs, store, shards), out)
