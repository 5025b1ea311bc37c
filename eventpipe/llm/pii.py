"""Redact PII and the terms that disclose it (Sánchez and Batet, JASIST 2016).

Masking an address is not enough if the text also contains a term, such as the owner's surname, that
rarely occurs elsewhere. A term's disclosure score is its pointwise mutual information with an
entity, divided by the entity's information content, ``-log p(entity)``. The score is 0 if the two
are independent, and 1 if the term only occurs in documents that mention the entity. Probabilities
are estimated as fractions of all documents.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    least,
    log,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from eventpipe.llm.corpus import content, text_or_empty, with_row_struct
from eventpipe.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from eventpipe.llm.workers import prepare_workers, iter_slices, make_text_udf
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace, materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM = re.compile(r"\w+")
_ASCII_FOLDING = {
    code: chr(code).lower() if _TERM.match(chr(code)) else " " for code in range(128)
}
_MENTIONS = """struct<
    spans: array<struct<kind: string, start: int, end: int>>,
    entities: array<bigint>,
    terms: array<bigint>,
    places: array<array<struct<start: int, end: int>>>>"""
# Number of most frequent terms to broadcast (about 1 MB). This does not affect results.
_COMMON_TERMS = 30_000


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure score thresholds for generalising and removing terms.

    A term co-occurs with an entity if a document contains both, at any distance. They must co-occur
    in at least ``min_texts`` distinct texts. A value of 1 favours privacy, since most people are
    mentioned only once; higher values preserve rare words that appear with an identifier by chance.

    If ``window`` is set, a term is only redacted in texts where it appears at least once within
    that many words of an identifier. This does not affect disclosure scores.
    """

    generalise_from: float = 0.9
    remove_from: float = 1.0
    window: int | None = None
    min_texts: int = 1


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``content`` and PII ``spans`` (``kind``, ``start``, ``end``) for each row.

    Spans from `find_identifiers` come first and mark the protected entities. They are followed by
    `GENERALISED` and `REMOVED` spans, one per occurrence of a term that discloses an entity in the
    same document. Documents without identifiers, including null or empty ones, have no spans.
    Identical texts get identical spans. An entity found in every document cannot be disclosed.
    """
    spark = docs.sparkSession
    mentions_udf = make_text_udf(
        spark, partial(_extract_mentions, window=policy.window), _MENTIONS
    )
    prefiltered_text = when(
        col("text").rlike(PREFILTER_PATTERN), col("text")
    ).otherwise("")
    rows = docs.select(
        "doc_id",
        content().alias("content"),
        mentions_udf(prefiltered_text).alias("found"),
    )
    rows = materialize(rows.select("doc_id", "content", "found.*"), "identifiers")
    with Workspace(spark, "disclosure") as workspace:
        disclosing_terms, safe_terms = _find_disclosing_terms(
            docs, rows, policy, workspace
        )
        term_spans = materialize(
            _find_disclosing_spans(rows, disclosing_terms, safe_terms), "terms"
        )
    spans = concat("spans", coalesce("added", array())).alias("spans")
    return lookup(rows, term_spans, ["content"], "left").select(
        "doc_id", "content", spans
    )


def sanitise(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Redact the spans from `find_personal_data`, preserving all other data, including null texts.

    Identifiers are replaced with their kind, such as ``[email]``. Generalised terms become
    ``[name]``, ``[number]`` or ``[word]`` based on word shape, and removed terms are deleted.
    Overlapping spans are merged and use the first span's placeholder. If an ``n_chars`` column
    exists, it is updated for redacted texts.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    redactions = (
        findings.filter("size(spans) > 0").drop("doc_id").dropDuplicates(["content"])
    )
    rows = with_row_struct(docs, content=content())
    rows = lookup(
        rows, materialize(redactions, "edits"), ["content"], "left", keys_like=findings
    )
    redacted_text = redact(when(isnotnull("spans"), col("row.text")), "spans")
    row = col("row").withField("text", coalesce(redacted_text, "row.text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        length = F.length(redacted_text).cast(n_chars_type)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")


def _find_disclosing_terms(
    docs: DataFrame, rows: DataFrame, policy: RedactionPolicy, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the disclosing terms, and the frequent terms that are safe in every text.

    Each disclosing term has a ``kind`` and a ``number``, its index in the terms of its ``content``.
    """
    n_docs = rows.count()

    def compute_disclosure(cooccurrence_count: Column) -> Column:
        information_content = log(n_docs / col("with_entity"))
        return 1 + try_divide(
            log(cooccurrence_count / col("with_term")), information_content
        )

    mentions = _named(
        workspace.store(_aggregate_by_content(rows, "entities"), "mentions"), workspace
    )
    mentions = workspace.store(mentions.filter(col("with_entity") < n_docs), "named")
    max_entity_freqs = mentions.groupBy("content").agg(
        F.max("with_entity").alias("with_entity")
    )
    # Deduplication and this join share a single shuffle of the terms.
    texts = workspace.store(
        _aggregate_by_content(rows, "terms").join(max_entity_freqs, "content"), "texts"
    )
    exploded_terms = texts.select(explode("terms").alias("term"))
    doc_freqs = _document_frequencies(docs).join(
        exploded_terms.distinct(), "term", "left_semi"
    )
    doc_freqs = workspace.store(doc_freqs, "terms")
    common_terms = workspace.store(
        doc_freqs.orderBy(desc("with_term"), "term").limit(_COMMON_TERMS), "common"
    )

    # The co-occurrence count is at most the smaller document frequency. The resulting score bound
    # grows with entity frequency, so prune terms that fail it for a text's most frequent entity.
    could_disclose = (
        compute_disclosure(least("with_term", "with_entity")) >= policy.generalise_from
    )
    indexed_terms = posexplode("terms").alias("number", "term")
    candidates = texts.select("content", "copies", "with_entity", indexed_terms)
    # Common terms account for most rows, so apply the bound to them before the shuffle.
    candidates = candidates.join(broadcast(common_terms), "term", "left")
    candidates = candidates.filter(isnull("with_term") | could_disclose).drop(
        "with_term"
    )
    candidates = lookup(candidates, doc_freqs, ["term"], keys_like=exploded_terms)
    candidates = workspace.store(
        candidates.filter(could_disclose).drop("with_entity"), "rare"
    )
    cooccurrences = workspace.store(
        lookup(candidates, mentions, ["content"]).filter(could_disclose), "meetings"
    )

    scores = cooccurrences.groupBy("entity", "term", "with_entity", "with_term").agg(
        compute_disclosure(F.sum("copies")).alias("disclosure"),
        count("*").alias("texts"),
    )
    scores = scores.filter(col("texts") >= policy.min_texts).select(
        "entity", "term", "disclosure"
    )
    scores = workspace.store(
        scores.filter(col("disclosure") >= policy.generalise_from), "risks"
    )

    kind = when(F.max("disclosure") >= policy.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    disclosing_terms = lookup(cooccurrences, scores, ["entity", "term"])
    disclosing_terms = disclosing_terms.groupBy("content", "number").agg(
        kind.alias("kind")
    )
    safe_terms = common_terms.select("term").join(
        scores.select("term").distinct(), "term", "left_anti"
    )
    return disclosing_terms, safe_terms


def _find_disclosing_spans(
    rows: DataFrame, disclosing_terms: DataFrame, safe_terms: DataFrame
) -> DataFrame:
    """Collect term spans per ``content`` as ``added``, dropping safe terms before the shuffle."""
    indexed_terms = posexplode(arrays_zip("terms", "places")).alias("number", "word")
    return (
        rows.select("content", indexed_terms)
        .select("content", "number", col("word.terms").alias("term"), "word.places")
        .join(broadcast(safe_terms), "term", "left_anti")
        .dropDuplicates(["content", "number"])
        .join(disclosing_terms, ["content", "number"])
        .select("content", "kind", inline("places"))
        .groupBy("content")
        .agg(sort_array(collect_list(struct("kind", "start", "end"))).alias("added"))
    )


def _aggregate_by_content(rows: DataFrame, column: str) -> DataFrame:
    """Deduplicate rows with entities by ``content``, keeping ``column`` and a ``copies`` count."""
    grouped = rows.filter("size(entities) > 0").groupBy("content")
    return grouped.agg(count("*").alias("copies"), first(column).alias(column))


def _named(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``entity`` per ``content``, with its document frequency as ``with_entity``.

    Entities that occur in exactly the same texts have the same disclosure scores, so only one
    representative is kept. Otherwise a long address list would pair every address with every term.
    """
    mentions = texts.select("content", "copies", explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        bit_xor(xxhash64("content")).alias("whereabouts"),
    )
    entities = entities.groupBy("whereabouts", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    entities = workspace.store(entities.drop("whereabouts"), "entities")
    return lookup(mentions.drop("copies"), entities, ["entity"])


def _document_frequencies(docs: DataFrame) -> DataFrame:
    """Compute the document frequency (``with_term``) of every ``term`` in the corpus."""
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_terms, "term bigint, documents bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch[0]):
            counts = Counter()
            for text in batch[0][row_slice].to_pylist():
                counts.update(_distinct_terms(text))
            columns = [
                pa.array(map(_hash_term, counts), "int64"),
                pa.array(counts.values(), "int64"),
            ]
            yield pa.record_batch(columns, names=["term", "documents"])


def _distinct_terms(text: str) -> set[str]:
    """Return the distinct lowercase terms. ASCII text takes a much faster path without regex."""
    if text.isascii():
        return set(text.translate(_ASCII_FOLDING).split())
    return set(map(str.lower, _TERM.findall(text)))


def _extract_mentions(
    text: str, window: int | None
) -> tuple[list[Span], list[int], list[int], list[list]]:
    """Extract identifiers and, if any are found, all terms with their maskable offsets."""
    spans = find_identifiers(text)
    tokens = list(_TERM.finditer(text)) if spans else []
    terms = [token[0].lower() for token in tokens]
    entities, identifier_indices = set(), set()
    maskable_terms = set(terms) if window is None else set()
    for span in spans:
        start_index = bisect_right(tokens, span.start, key=re.Match.end)
        end_index = bisect_left(tokens, span.end, key=re.Match.start)
        entities.add(_hash_term(normalize_identifier(span, text)))
        identifier_indices.update(range(start_index, end_index))
        if window is not None:
            maskable_terms.update(
                terms[max(start_index - window, 0) : end_index + window]
            )

    term_offsets = {term: [] for term in terms}
    for index, term in enumerate(terms):
        if term in maskable_terms and index not in identifier_indices:
            term_offsets[term].append(tokens[index].span())
    return (
        spans,
        list(entities),
        list(map(_hash_term, term_offsets)),
        list(term_offsets.values()),
    )


def _hash_term(value: str) -> int:
    """Hash a term or entity so that scratch tables do not store it in plaintext."""
    return xxhash.xxh3_64_intdigest(value) - 2**63


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for kind, start, end in sorted(
        (Span(**span) for span in spans), key=lambda span: span.start
    ):
        if start >= cursor:
            parts += [text[cursor:start], _redaction_placeholder(kind, text[start:end])]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redaction_placeholder(kind: str, value: str) -> str:
    if kind == REMOVED:
        return ""
    if kind == GENERALISED:
        kind = "number" if value.isdigit() else "name" if value.istitle() else "word"
    return f"[{kind}]"
