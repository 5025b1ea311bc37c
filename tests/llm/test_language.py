import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventpipe.llm import hypervectors, queries
from eventpipe.llm.hashing import mix64
from eventpipe.llm.language import fit_languages, identify_languages
from tests.llm.corpora import (
    collect_dicts,
    make_document,
    create_documents_df,
    make_numbered_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows

HAN_CHARS = "".join(map(chr, range(0x4E00, 0x4E40)))


def letter_vector(letter: str) -> np.ndarray:
    num_words = hypervectors.DIMENSIONS // 64
    bits = np.unpackbits(
        mix64(ord(letter) * num_words + np.arange(num_words)).view(np.uint8)
    )
    return 1 - 2 * bits.astype(int)


def plain_profile(text: str) -> np.ndarray:
    normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    profile = np.zeros(hypervectors.DIMENSIONS)
    for trigram, count in Counter(
        zip(normalised, normalised[1:], normalised[2:])
    ).items():
        first, second, third = map(letter_vector, trigram)
        profile += (
            round(4 * math.sqrt(count))
            * np.roll(first, 128)
            * np.roll(second, 64)
            * third
        )
    return profile


def test_profiles_match_reference_regardless_of_batching(monkeypatch):
    rng = random.Random(18)
    texts = ["", "7", "a", "Ab, ab!  ÉÉ", generate_text(rng, 400, HAN_CHARS)]
    texts += [generate_text(rng, 9) for _ in range(3)]
    expected = np.array(list(map(plain_profile, texts)))
    assert np.array_equal(
        np.vstack(list(hypervectors.compute_profiles(texts))), expected
    )
    monkeypatch.setattr(hypervectors, "_MAX_SHARED_TRIGRAMS", 20)
    assert np.array_equal(
        np.vstack(list(hypervectors.compute_profiles(texts))), expected
    )


def test_predicts_known_language_or_undetermined_for_every_row(spark, any_corpus):
    rows = read_table_rows(any_corpus)
    predictions = collect_dicts(queries.language_predictions(spark, any_corpus))
    expected_undetermined = [
        (row["doc_id"], not any(map(str.isalpha, row["text"] or ""))) for row in rows
    ]
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"] == "und") for row in predictions],
        expected_undetermined,
    )
    assert {row["lang_pred"] for row in predictions} <= {
        "und",
        *(row["lang"] or "und" for row in rows),
    }
    for row in predictions:
        split_key = "" if row["doc_id"] is None else str(row["doc_id"])
        assert 0 <= row["score"] <= 1 and row["held_out"] == (
            zlib.crc32(split_key.encode()) % 3 == 1
        )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    rows = read_table_rows(sample_data)
    predictions = queries.language_predictions(spark, sample_data).toArrow()
    held_out = {
        row["doc_id"]: row["lang_pred"]
        for row in predictions.to_pylist()
        if row["held_out"]
    }
    assert sum(held_out.get(row["doc_id"]) == row["lang"] for row in rows) > 0.98 * len(
        held_out
    )

    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row
        for row in rows[::-1]
    ]
    assert_same_rows(
        queries.language_predictions(spark, write_corpus(tmp_path, masked_rows, [])),
        predictions,
    )


def test_predictions_use_letter_order_and_break_ties_alphabetically(spark):
    samples = {
        "up": "abc abcd bcd",
        "down": "cba dcba dcb",
        "twin-b": "手芸",
        "twin-a": "手芸",
    }
    train_df = create_documents_df(
        spark, [make_document(1, text, lang) for lang, text in samples.items()]
    )
    test_df = create_documents_df(
        spark, make_numbered_documents(["ABCD", "dcba", "手芸"])
    )
    predictions = collect_dicts(
        identify_languages(test_df, fit_languages(train_df)).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in predictions] == ["up", "down", "twin-a"]
    assert predictions[2]["score"] == 1
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_languages(train_df, max_languages=3)
