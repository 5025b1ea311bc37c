"""Named queries for the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and ``labels.parquet``. Every query returns one row per
document. The ``..._SQL`` constants are DuckDB equivalents of a query, or of the part that can be
expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    to_json,
    transform,
)

from eventpipe.llm import (
    bpe,
    exact_dedup,
    identifiers,
    language,
    mixing,
    near_dedup,
    pii,
    quality,
    sharding,
    toxicity,
)
from eventpipe.llm.corpus import assign_fold, read_documents, read_labels
from eventpipe.llm.minhash import SimilarityThreshold
from eventpipe.llm.token_counts import count_tokens
from eventpipe.llm.tokenizer_files import TokenizerFile
from eventpipe.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SHARD_COUNT = 16

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
      FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the document to keep."""
    groups = exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source,
             len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
      FROM documents)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to a corpus-sized mix with 5:2:1 source weights."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), mixing.round_robin_weights(*SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens with a fresh cache and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        TokenizerFile.load(COUNTING_TOKENIZER),
        create_scratch_folder(spark, "token-cache").path,
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out a quarter of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(4) == 2
    model = toxicity.fit_toxicity(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("cues", " ").alias("cues"),
        to_json("evidence").alias("evidence"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes. ``slot`` is the position in the shard."""
    store = sharding.SlotMapStore(create_scratch_folder(spark, "slot-maps"))
    return sharding.assign_shards(
        read_documents(spark, data_dir), store, SHARD_COUNT
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules tuned to reject at most 5% of the good documents in any language."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    return quality.assess_quality(docs, labels).verdicts.selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans (identifiers and disclosures) as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_TYPES
        ),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 85% of their three-word shingles and flag the one to keep."""
    threshold = SimilarityThreshold(shingle_words=3, min_percent=85)
    groups = near_dedup.find_near_duplicates(read_documents(spark, data_dir), threshold)
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's token ids and decoded text for comparison across runs."""
    tokenizer = TokenizerFile.load(ENCODING_TOKENIZER)
    return bpe.encode_documents(
        read_documents(spark, data_dir), tokenizer, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(3) == 1
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
