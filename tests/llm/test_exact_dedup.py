import random

import pytest
from pyspark.sql.functions import lit

from eventpipe.llm import exact_dedup, queries
from eventpipe.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    collect_dicts,
    make_document,
    create_documents_df,
    run_duckdb,
    make_numbered_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


def get_expected_canonical_ids(texts: list[str]) -> list[tuple[int, int]]:
    canonical_ids = {}
    return [
        (doc_id, canonical_ids.setdefault(text, doc_id))
        for doc_id, text in enumerate(texts)
    ]


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    actual = queries.exact_duplicates(spark, any_corpus).toArrow()
    expected = run_duckdb(any_corpus, queries.EXACT_DUPLICATES_SQL)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_distinguishes_texts_with_shared_blocks_by_order_and_length(spark):
    rng = random.Random(2)
    fragments = ["ab", "é", "a"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(2_000)]
    texts += ["abab" * 3] * 1_000 + ["a" * length for length in range(17)]
    result_df = find_exact_duplicates(
        create_documents_df(spark, make_numbered_documents(texts)).repartition(5),
        block_bytes=2,
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id"), get_expected_canonical_ids(texts)
    )
    assert result_df.select("identity").distinct().count() == len(set(texts))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content", lambda: lit(b"all collide"))
    texts = ["one text", "another", "one text", "one test"]
    result_df = find_exact_duplicates(
        create_documents_df(spark, make_numbered_documents(texts)), block_bytes=4
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id"), get_expected_canonical_ids(texts)
    )


def test_normalises_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a \t\r\n\x0b\x0cb", "a\nb", " a b", "a\xa0b", "A b", None, "", " "]
    result_df = find_exact_duplicates(
        create_documents_df(spark, make_numbered_documents(texts))
    ).orderBy("doc_id")
    assert [row["keep_id"] for row in collect_dicts(result_df)] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_keeps_one_row_per_group_and_preserves_columns(spark):
    canonical_rows = [
        make_document(1, "a  b"),
        make_document(1, "b a"),
        make_document(None, "no id"),
        make_document(5, None),
    ]
    duplicate_rows = [
        make_document(1, "a  b"),
        make_document(2, "a b"),
        make_document(None, "a b"),
        make_document(6, ""),
    ]
    deduped_df = drop_exact_duplicates(
        with_clashing_columns(
            create_documents_df(spark, duplicate_rows + canonical_rows)
        )
    )
    expected_df = with_clashing_columns(create_documents_df(spark, canonical_rows))
    assert deduped_df.dtypes == expected_df.dtypes
    assert sorted(map(str, collect_tuples(deduped_df))) == sorted(
        map(str, collect_tuples(expected_df))
    )
