"""Tests for the pipeline and properties shared by all operators. Toxic words are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from eventpipe.introspection import get_public_functions
from eventpipe.llm import queries
from eventpipe.llm.corpus import read_documents
from eventpipe.scratch import materialize
from tests.llm.corpora import (
    collect_dicts,
    make_document,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

QUERIES = get_public_functions(queries)


@pytest.fixture(scope="module")
def clashing_corpus(spark, awkward_corpus, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("clashing")
    docs_df = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    with_clashing_columns(docs_df).write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.read.parquet(f"{awkward_corpus}/labels.parquet")
    labels_df = labels_df.selectExpr("*", "'x' AS text", "'x' AS lang")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_extra_columns_do_not_affect_results(
    spark, awkward_corpus, clashing_corpus, name
):
    assert_same_rows(
        QUERIES[name](spark, clashing_corpus), QUERIES[name](spark, awkward_corpus)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("name", "shuffles_of_text"),
    [
        ("exact_duplicates", 1),
        ("source_mix", 0),
        ("shard_assignment", 0),
        ("quality_verdicts", 0),
    ],
)
def test_queries_run_in_jvm_with_minimal_text_shuffles(
    spark, data_root, monkeypatch, name, shuffles_of_text
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("eventpipe.llm.corpus.spread", lambda df: df)
    plans.append(get_query_plan(QUERIES[name](spark, str(data_root / "sf0.001"))))
    forbidden_operators = ("Python", "Arrow", "Pandas", "RDD", "Broadcast", "Cartesian")
    assert [
        operator
        for operator in forbidden_operators
        if any(operator in plan for plan in plans)
    ] == []
    (text_scan_plan,) = (plan for plan in plans if "documents.parquet" in plan)
    # Operators are listed in execution order, and the text column is dropped after the window
    # that assigns its block IDs, so only exchanges before that window shuffle text.
    assert (
        text_scan_plan.partition(") Window")[0].count(") Exchange") == shuffles_of_text
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(19)
    clean_docs = [
        make_document(i, generate_text(rng, 120), source="abc"[i % 3])
        for i in range(150)
    ]
    toxic_docs = [
        make_document(i, f"{generate_text(rng, 80)} zorx yuqz zorx")
        for i in range(200, 240)
    ]
    duplicates = [
        make_document(300 + i, clean_docs[i]["text"].replace(" ", "\n"))
        for i in range(10)
    ]
    near_duplicates = [
        make_document(
            400 + i, f"{apply_random_edits(rng, clean_docs[i]['text'], 1)} too"
        )
        for i in range(10)
    ]
    label_rows = [
        {"doc_id": row["doc_id"], "toxic": int(row in toxic_docs)}
        for row in clean_docs + toxic_docs[:30]
    ]
    data_dir = write_corpus(
        tmp_path, clean_docs + toxic_docs + duplicates + near_duplicates, label_rows
    )

    docs_df = read_documents(spark, data_dir)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        outputs.append(collect_dicts(docs_df.orderBy("doc_id")))
    *filtered, mixed, encoded = outputs
    assert filtered == [
        clean_docs + duplicates + near_duplicates,
        clean_docs + near_duplicates,
        clean_docs,
    ]
    words_per_source = Counter(
        row["source"] for row in mixed for _ in split_words(row["text"])
    )
    assert words_per_source == {"a": 11_250, "b": 4_500, "c": 2_250}
    assert_same_rows(
        [
            (row["doc_id"], row["decoded"].replace(" ", "").replace("</w>", " "))
            for row in encoded
        ],
        [(row["doc_id"], f"{row['text']} ") for row in mixed],
    )


@pytest.mark.parametrize("corpus", ["clashing_corpus", "empty_corpus"])
def test_full_pipeline_handles_edge_case_input(spark, request, corpus):
    encoded_df = corpus_pipeline.run(spark, request.getfixturevalue(corpus))
    assert encoded_df.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert encoded_df.isEmpty() == (corpus == "empty_corpus")


def test_resume_reruns_only_failed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        tmp_path, [make_document(i, "a text") for i in range(6)], []
    )
    checkpoint_dir, calls = tmp_path / "stages", []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            # The second stage fails partway through its first write.
            condition = (
                "isnull(raise_error('lost'))"
                if calls == [0, 1]
                else f"doc_id <> {doc_id}"
            )
            return docs_df.filter(condition)

        return f"without-{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3))))
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.resume(spark, data_dir, str(checkpoint_dir))
    (partial_output_dir := checkpoint_dir / "without-1" / "attempt-0").mkdir(
        parents=True
    )
    for _ in range(2):
        remaining_df = corpus_pipeline.resume(spark, data_dir, str(checkpoint_dir))
        assert_same_rows(remaining_df.select("doc_id"), [(3,), (4,), (5,)])
    assert calls == [0, 1, 1, 2] and partial_output_dir.exists()
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.resume(spark, str(tmp_path / "other"), str(checkpoint_dir))
