"""Toxicity scoring by k-nearest neighbours, using TF-IDF cosine similarity to labelled examples.

Toxic content is often a few words in an otherwise unrelated text, so neighbours over the full
vocabulary only share its topic. Vectors are therefore restricted to cues, the terms that
`select_cues` associates with toxicity, plus one background dimension for the rest of the text.
The score is a similarity-weighted vote of the nearest examples, calibrated on leave-one-out votes.
The nearest examples are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_keys,
    pmod,
    row_number,
    size,
    struct,
    udf,
    when,
    xxhash64,
)

from eventpipe.llm.block_max import BlockMaxIndex, SparseVector
from eventpipe.llm.calibration import Calibration
from eventpipe.llm.corpus import content, text_or_empty
from eventpipe.llm.cue_selection import select_cues, terms
from eventpipe.llm.minhash import SimilarityThreshold
from eventpipe.llm.near_dedup import find_near_duplicates
from eventpipe.llm.workers import make_text_udf
from eventpipe.scratch import Workspace
from eventpipe.session import get_shuffle_partitions

THRESHOLD = 0.3

# The background dimension is keyed by the empty term. Like the L2 norm, its weight grows with the
# square root of the term count, so one cue in a long text is far from many cues in a short one.
# The damping factor keeps it from dominating the cues.
_BACKGROUND_TERM = ""
_BACKGROUND_DAMPING = 0.25
_NEAR_DUPLICATE_THRESHOLD = SimilarityThreshold(shingle_words=3)
_MAX_EVIDENCE_EXAMPLES = 3
_PREDICTION_SCHEMA = """struct<score: double, cues: array<string>,
    evidence: array<struct<doc_id: bigint, similarity: double, toxic: boolean>>>"""


@dataclass(frozen=True)
class ModelLimits:
    """Size limits for the model, which is collected to the driver and then broadcast.

    The examples are a pseudo-random sample of at most ``max_examples`` labelled documents with at
    most ``max_postings`` cue postings in total. The ``max_cues`` most significant cues are used.
    """

    max_examples: int = 50_000
    max_postings: int = 2_000_000
    max_cues: int = 20_000


@dataclass(frozen=True)
class CueVocabulary:
    """The cue terms, with their vector indices and inverse document frequencies."""

    numbers: dict[str, int]
    idf: np.ndarray

    def found_in(self, text: str) -> dict[str, int]:
        """Return cue counts in descending order, then the total term count as the background."""
        all_terms = terms(text)
        counts = Counter(filter(self.numbers.__contains__, all_terms))
        return dict(counts.most_common()) | {_BACKGROUND_TERM: len(all_terms)}

    def vector(self, counts: dict[str, int]) -> SparseVector:
        """Build an L2-normalised vector of sublinear TF-IDF weights and the background weight."""
        cues = [cue for cue in counts if cue != _BACKGROUND_TERM]
        indices = np.array([self.numbers[cue] for cue in cues], int)
        weights = (1 + np.log([counts[cue] for cue in cues])) * self.idf[indices]
        weights = np.append(
            weights, _BACKGROUND_DAMPING * counts[_BACKGROUND_TERM] ** 0.5
        )
        return SparseVector(
            np.append(indices, len(self.numbers)), weights / np.linalg.norm(weights)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model whose index is aligned with ``doc_ids`` and ``toxic``.

    Scores depend on the texts, never on their ids.
    """

    cues: CueVocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    calibration: Calibration = Calibration()

    def judge(self, text: str) -> tuple[float, list[str], list[tuple]]:
        """Return the text's score, matched cues and nearest examples."""
        counts = self.cues.found_in(text)
        cues = sorted(counts.keys() - {_BACKGROUND_TERM})
        if not cues:
            return self.calibration(0), [], []
        indices, similarities = self.index.nearest(
            self.cues.vector(counts), self.neighbours
        )
        evidence = zip(
            self.doc_ids[indices[:_MAX_EVIDENCE_EXAMPLES]],
            similarities,
            self.toxic[indices],
        )
        return self.calibration(self._vote(indices, similarities)), cues, list(evidence)

    def vote_without(self, example_index: int, counts: dict[str, int]) -> float:
        """Return the leave-one-out vote for an indexed example, given its cue counts."""
        indices, similarities = self.index.nearest(
            self.cues.vector(counts), self.neighbours + 1
        )
        others = np.flatnonzero(indices != example_index)[: self.neighbours]
        return self._vote(indices[others], similarities[others])

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic fraction of the neighbours, weighted by squared similarity.

        A non-toxic pseudocount of 1 keeps a few distant neighbours from deciding the result.
        """
        weights = similarities**2
        return float(weights[self.toxic[indices]].sum() / (weights.sum() + 1))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    limits: ModelLimits = ModelLimits(),
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` 1 or 0), with IDF from all documents.

    An id with conflicting labels counts as toxic, and null labels or ids are ignored. With no toxic
    examples every score is 0; with no cues it is the fraction of toxic examples.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            _sample_examples(docs, labels, limits.max_examples, workspace), "examples"
        )
        vocabulary = _compute_cue_idf(
            select_cues(examples, limits.max_cues, workspace), docs
        )
        examples = workspace.store(
            _with_cue_counts(examples, vocabulary, limits.max_postings), "cues"
        )
        indexed = examples.filter("example IS NOT NULL").toArrow().sort_by("example")
        vectors = [
            vocabulary.vector(dict(counts)) for counts in indexed["counts"].to_pylist()
        ]
        model = ToxicityModel(
            vocabulary,
            BlockMaxIndex(vectors, len(vocabulary.numbers) + 1),
            indexed["doc_id"].to_numpy(),
            indexed["toxic"].to_numpy(),
            n_neighbours,
        )
        return replace(model, calibration=_calibrate(model, examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``cues`` and neighbours as ``evidence``.

    A text without cues, such as a null or empty one, has no neighbours and gets no toxic votes.
    Ties between neighbours are broken by text, not by id. Identical texts get identical scores.
    """
    predictions = docs.select(
        "doc_id", _predict_toxicity(docs.sparkSession, model).alias("judgement")
    )
    return predictions.select("doc_id", "judgement.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged and without a shuffle."""
    return docs.filter(_predict_toxicity(docs.sparkSession, model).score < threshold)


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda text: broadcast_model.value.judge(text), _PREDICTION_SCHEMA
    )(text_or_empty())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts, one per id.

    Each near-duplicate cluster contributes one example per label so that it cannot dominate the
    vote. Clusters are based on verified shingle overlap, so a shared passage alone is not enough.
    """
    doc_labels = labels.filter("toxic IN (0, 1)").groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("toxic") == 1).alias("toxic"))
    doc_labels = workspace.store(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    # Pre-filter by hash so that the sort task receives only a small multiple of the sample size.
    sample_key = pmod(xxhash64("doc_id"), lit(max(doc_labels.count(), 1)))
    sample = (
        doc_labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )

    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    first_text = F.min(
        struct(content().alias("content"), text_or_empty().alias("text"))
    )
    texts = texts.groupBy("toxic", "doc_id").agg(first_text.alias("first"))
    texts = workspace.store(texts.select("toxic", "doc_id", "first.*"), "sample")

    members = find_near_duplicates(texts, _NEAR_DUPLICATE_THRESHOLD).join(
        texts.select("doc_id", "toxic"), "doc_id"
    )
    # Texts without words match nothing but are still duplicates, so they share a null cluster id.
    cluster_id = when(col("n_shingles") > 0, col("component_id"))
    representative_id = F.min(struct("content", "doc_id")).doc_id.alias("doc_id")
    representatives = (
        members.groupBy("toxic", cluster_id).agg(representative_id).select("doc_id")
    )
    return texts.join(broadcast(representatives), "doc_id")


def _compute_cue_idf(cues: list[str], docs: DataFrame) -> CueVocabulary:
    """Build the cue vocabulary with smoothed IDF over the whole corpus.

    Every text has the background term, so its document frequency is the corpus size.
    """
    vocabulary = CueVocabulary(
        {cue: index for index, cue in enumerate(cues)}, np.ones(len(cues))
    )
    find_cues_udf = make_text_udf(
        docs.sparkSession, lambda text: [*vocabulary.found_in(text)], "array<string>"
    )
    doc_counts_df = (
        docs.select(explode(find_cues_udf(text_or_empty())).alias("cue"))
        .groupBy("cue")
        .count()
    )
    doc_counts = Counter(dict(doc_counts_df.collect()))
    frequencies = np.array([doc_counts[cue] for cue in cues])
    return replace(
        vocabulary,
        idf=1 + np.log((1 + doc_counts[_BACKGROUND_TERM]) / (1 + frequencies)),
    )


def _with_cue_counts(
    examples: DataFrame, vocabulary: CueVocabulary, max_postings: int
) -> DataFrame:
    """Add cue ``counts`` and, for rows with cues, an ``example`` index ordered by top cue.

    Rows beyond ``max_postings`` are dropped. The unpartitioned windows only process the sample.
    """
    count_cues_udf = make_text_udf(
        examples.sparkSession, vocabulary.found_in, "map<string, int>"
    )
    cue_counts = examples.withColumn("counts", count_cues_udf("text")).drop("text")
    cumulative_postings = F.sum(size("counts")).over(Window.orderBy("content"))
    has_cues = size("counts") > 1
    cue_window = Window.orderBy(~has_cues, map_keys("counts"), "content", "toxic")
    return (
        cue_counts.withColumn("postings", cumulative_postings)
        .filter(col("postings") <= max_postings)
        .withColumn("example", when(has_cues, row_number().over(cue_window) - 1))
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> Calibration:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    @udf("double", useArrow=True)
    def vote_udf(example_index: int | None, counts: dict[str, int]) -> float:
        return (
            0.0
            if example_index is None
            else broadcast_model.value.vote_without(example_index, counts)
        )

    repartitioned = examples.repartition(
        get_shuffle_partitions(examples.sparkSession), "content"
    )
    votes = repartitioned.select(vote_udf("example", "counts").alias("vote"), "toxic")
    votes = votes.toArrow().sort_by([("vote", "ascending"), ("toxic", "ascending")])
    return Calibration.fit(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
