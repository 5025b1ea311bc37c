"""These tests use made-up words in place of real toxic terms."""

import random
import zlib

import numpy as np
import pytest

from eventpipe.llm import queries
from eventpipe.llm.block_max import BlockMaxIndex, SparseVector
from eventpipe.llm.calibration import Calibration
from eventpipe.llm.toxicity import ModelLimits, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    collect_dicts,
    make_document,
    create_documents_df,
    apply_random_edits,
    labels,
    make_numbered_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

TOXIC_WORDS = ["zorx", "yuqz", "wvrst", "quzzy"]


def is_toxic(doc_id: int) -> bool:
    return doc_id % 7 == 0


def make_toxicity_corpus(count: int = 600) -> list[dict]:
    rng = random.Random(4)
    toxic_words_per_doc = (
        rng.choices(TOXIC_WORDS, k=3 * is_toxic(doc_id)) for doc_id in range(count)
    )
    return make_numbered_documents(
        " ".join([generate_text(rng, rng.randint(20, 120)), *words])
        for words in toxic_words_per_doc
    )


def make_labels(doc_ids) -> list[dict]:
    return [{"doc_id": doc_id, "toxic": int(is_toxic(doc_id))} for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        create_documents_df(spark, make_toxicity_corpus()),
        labels(spark, make_labels(range(400))),
    )


def sparse(dense: np.ndarray) -> SparseVector:
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(5)
    dense = rng.integers(1, 4, (900, 30)) * (rng.random((900, 30)) < 0.08)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(list(map(sparse, dense[:800])), 30, block_size)
    for query in dense[750:]:
        cosines = (dense[:800] @ query).round(9)
        expected = [
            i for i in np.argsort(-cosines, kind="stable")[:10] if cosines[i] > 0
        ]
        nearest_ids, similarities = index.nearest(sparse(query), 10)
        assert nearest_ids.tolist() == expected
        assert similarities == pytest.approx(cosines[expected])


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    weights = np.linspace(1, 0.01, 6_400)
    index = BlockMaxIndex(
        [SparseVector(np.array([0]), np.array([weight])) for weight in weights], 1
    )
    scored_runs = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda runs, *args: scored_runs.extend(runs) or original_products(runs, *args),
    )
    assert index.nearest(sparse(np.ones(1)), 3)[0].tolist() == [0, 1, 2]
    assert len(scored_runs) < 10


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(6)
    votes = rng.random(20_000)
    true_calibration = Calibration(6, -4)
    fitted = Calibration.fit(
        votes, rng.random(20_000) < list(map(true_calibration, votes))
    )
    assert [fitted(vote) for vote in (0, 0.5, 1)] == pytest.approx(
        [true_calibration(vote) for vote in (0, 0.5, 1)], abs=0.02
    )
    assert Calibration.fit(np.zeros(100), np.arange(100) < 20)(0) == pytest.approx(
        0.2, abs=0.01
    )


def test_unseen_documents_are_classified_with_supporting_evidence(spark, model):
    for row in collect_dicts(
        score_toxicity(create_documents_df(spark, make_toxicity_corpus()[400:]), model)
    ):
        assert (row["score"] >= 0.3) == is_toxic(row["doc_id"])
        if is_toxic(row["doc_id"]):
            assert set(row["cues"]) & set(TOXIC_WORDS)
            assert [is_toxic(example["doc_id"]) for example in row["evidence"]] == [
                True
            ] * 3


def test_drop_toxic_preserves_non_toxic_and_empty_rows(spark, model):
    non_toxic_rows = [
        make_document(1, None),
        make_document(None, ""),
        *[make_document(2, "plain words")] * 2,
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, [*non_toxic_rows, make_toxicity_corpus()[7]])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [tuple(row.values())[:2] for row in non_toxic_rows],
    )


def test_model_learns_simple_case_from_few_labels(spark):
    rng = random.Random(5)
    docs_df = create_documents_df(
        spark,
        make_numbered_documents(
            generate_text(rng, 9) + " zorx" * (i % 2) for i in range(12)
        ),
    )
    labels_df = labels(spark, [{"doc_id": i, "toxic": i % 2} for i in range(8)])
    filtered_df = drop_toxic(docs_df, fit_toxicity(docs_df, labels_df))
    assert [row["doc_id"] for row in collect_dicts(filtered_df)] == [0, 2, 4, 6, 8, 10]
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, labels_df.filter("toxic = 0"))
        ).count()
        == 12
    )


def test_model_learns_rare_toxic_word_alongside_common_ones(spark):
    rng = random.Random(8)
    rows = make_toxicity_corpus() + [
        make_document(7 * i, f"{generate_text(rng, 40)} vyx vyx")
        for i in (100, 101, 102)
    ]
    labels_df = labels(spark, make_labels(row["doc_id"] for row in rows))
    model = fit_toxicity(create_documents_df(spark, rows), labels_df)
    assert model.judge(f"vyx {generate_text(rng, 40)} vyx")[0] >= 0.3
    assert model.cues.numbers.keys() == {*TOXIC_WORDS, "vyx"}


def test_model_does_not_overfit_noisy_labels(spark):
    rng = random.Random(9)
    mislabelled = [generate_text(rng, 40) + " rusty" * (i < 3) for i in range(20)]
    rows = make_toxicity_corpus() + [
        make_document(7 * i, text) for i, text in enumerate(mislabelled, 100)
    ]
    labels_df = labels(spark, make_labels(row["doc_id"] for row in rows))
    model = fit_toxicity(create_documents_df(spark, rows), labels_df)
    assert model.cues.numbers.keys() == set(TOXIC_WORDS)


def test_limits_cap_model_size(spark):
    docs_df = create_documents_df(spark, make_toxicity_corpus())
    labels_df = labels(spark, make_labels(range(600)))
    small_model = fit_toxicity(
        docs_df, labels_df, limits=ModelLimits(max_examples=300, max_cues=2)
    )
    assert len(small_model.cues.numbers) == 2 and 0 < len(small_model.doc_ids) < 60
    assert (
        len(
            fit_toxicity(
                docs_df, labels_df, limits=ModelLimits(max_postings=100)
            ).doc_ids
        )
        < 25
    )


def test_words_shared_by_near_duplicates_do_not_become_cues(spark):
    rng = random.Random(7)
    rows = make_toxicity_corpus()
    original = generate_text(rng, 400, "rstuv")
    near_duplicates = [
        make_document(7 * i, f"{apply_random_edits(rng, original, 1)} zorx")
        for i in range(100, 300)
    ]
    labels_df = labels(
        spark, make_labels(row["doc_id"] for row in rows + near_duplicates)
    )
    model = fit_toxicity(create_documents_df(spark, rows + near_duplicates), labels_df)
    assert model.judge(original)[0] < 0.3


def test_near_duplicates_are_merged_but_partial_overlaps_are_not(spark):
    rng = random.Random(10)
    passage = generate_text(rng, 60)
    texts = [
        f"{passage} {generate_text(rng, 60)}{' zorx' * is_toxic(i)}" for i in range(210)
    ]
    near_duplicates = [
        make_document(7 * i, f"{generate_text(rng, 1)} {texts[0]}")
        for i in range(30, 50)
    ]
    rows = make_numbered_documents(texts) + near_duplicates
    labels_df = labels(spark, make_labels(row["doc_id"] for row in rows))
    example_ids = fit_toxicity(create_documents_df(spark, rows), labels_df).doc_ids
    assert len(example_ids) == 30 and set(example_ids) > set(range(7, 210, 7))


def test_every_row_gets_a_score(spark, any_corpus):
    scored_rows = collect_dicts(queries.toxicity_scores(spark, any_corpus))
    expected_ids = [(row["doc_id"],) for row in read_table_rows(any_corpus)]
    assert_same_rows([(row["doc_id"],) for row in scored_rows], expected_ids)
    for row in scored_rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        split_key = "" if row["doc_id"] is None else str(row["doc_id"])
        assert row["held_out"] == (zlib.crc32(split_key.encode()) % 4 == 2)


def test_held_out_labels_are_predicted_without_leakage(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toArrow()
    held_out_predictions = {
        row["doc_id"]: row["predicted"] for row in scores.to_pylist() if row["held_out"]
    }
    true_labels = read_table_rows(data_dir, "labels")
    outcomes = [
        (row["toxic"], held_out_predictions.get(row["doc_id"])) for row in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 6 * outcomes.count(
        (1, 0)
    ) and true_positives > 9 * outcomes.count((0, 1))

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_predictions)}
        for row in true_labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None}
        for row in reversed(read_table_rows(data_dir))
    ]
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, docs_without_metadata, flipped_labels)
    )
    assert_same_rows(rescored_df, scores)
