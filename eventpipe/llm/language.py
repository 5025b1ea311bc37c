"""Nearest-prototype language identification using the cosine similarity of text profiles.

A prototype is the combined profile of all texts in a language. Trigram counts and vector sums are
aggregated in Spark, so only one vector per language is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from eventpipe.llm.corpus import text_or_empty
from eventpipe.llm.hypervectors import (
    DIMENSIONS,
    bundle,
    compute_profiles,
    extract_trigrams,
)
from eventpipe.llm.workers import make_batch_udf, prepare_workers, iter_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_DECIMALS = 9


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages`` in code point order, each with a unit-length prototype vector."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        similarities = np.vstack(
            [
                _l2_normalize(batch) @ self.prototypes.T
                for batch in compute_profiles(texts)
            ]
        )
        similarities = similarities.round(_DECIMALS)
        best_matches = zip(
            similarities.argmax(axis=1), similarities.max(axis=1).clip(0, 1), texts
        )
        return [
            (
                (self.languages[index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for index, score, text in best_matches
        ]


def fit_languages(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Fit a model on all rows with a non-null ``lang`` and at least one letter in ``text``.

    Raises ValueError if there are more than ``max_languages`` languages, as the model is broadcast.
    """
    prepare_workers(docs.sparkSession)
    trigram_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(_count_trigrams, "lang string, code bigint, count bigint")
        .groupBy("lang", "code")
        .agg(F.sum("count").alias("count"))
    )
    prototypes = (
        trigram_counts.mapInPandas(_bundle_counts, "lang string, part array<double>")
        .select("lang", posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value"))).value.alias("vector")
        )
        .limit(max_languages + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(prototypes) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    vectors = (
        prototypes["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    return LanguageModel(prototypes["lang"].to_pylist(), _l2_normalize(vectors))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (cosine similarity clipped at 0) per row.

    Predictions use only the text. The result is `UNDETERMINED` with score 0 if the text is null or
    has no letters, or if the model has no languages. Ties resolve to the first language.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_batch_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts.to_pylist()),
        "struct<lang_pred: string, score: double>",
    )
    return docs.select("doc_id", predict_udf(text_or_empty()).alias("best")).select(
        "doc_id", "best.*"
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            for lang, texts in batch[row_slice].to_pandas().groupby("lang")["text"]:
                codes, counts = np.unique(
                    extract_trigrams(texts.tolist())[1], return_counts=True
                )
                columns = [pa.repeat(lang, len(codes)), codes, counts]
                yield pa.record_batch(columns, names=["lang", "code", "count"])


def _bundle_counts(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for table in tables:
        for lang, group in table.groupby("lang"):
            partial_profile = bundle(
                group["code"].to_numpy(), group["count"].to_numpy()[None]
            )
            yield pd.DataFrame({"lang": [lang], "part": list(partial_profile)})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
