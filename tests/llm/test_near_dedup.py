import itertools
import random
import re
from functools import partial

import pyarrow as pa
import pytest

from eventpipe.llm import near_dedup, queries
from eventpipe.llm.minhash import SimilarityThreshold, estimate_jaccard
from eventpipe.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from eventpipe.operators.components import components
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    apply_random_edits,
    make_numbered_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def shingle_set(text: str | None, width: int) -> set[str]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_near_dedup(
    rows: list[dict], width: int, min_percent: int
) -> list[tuple]:
    shingle_sets = [shingle_set(row["text"], width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for (left_idx, a), (right_idx, b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if a and 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b)):
            if 100 * (overlap := len(a & b)) >= min_percent * (
                len(a) + len(b) - overlap
            ):
                for member in (merged := groups[left_idx] | groups[right_idx]):
                    groups[member] = merged
    return [
        (
            row["doc_id"],
            len(shingles),
            min({rows[i]["doc_id"] for i in group} - {None}, default=None),
        )
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def generate_near_duplicates(num_texts: int, seed: int) -> list[str]:
    """Generate variants of one text with similarities above and below typical thresholds."""
    rng = random.Random(seed)
    original = generate_text(rng, 150)
    return [
        apply_random_edits(rng, original, rng.randint(0, 9)) for _ in range(num_texts)
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    pair_counts = []
    original_confirm = near_dedup._NearDuplicateLinker._confirm

    def count_and_confirm(linker, pairs_df):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_confirm(linker, pairs_df)

    monkeypatch.setattr(near_dedup._NearDuplicateLinker, "_confirm", count_and_confirm)
    return pair_counts


def test_duplicate_groups_match_brute_force(spark, any_corpus):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_near_dedup(read_table_rows(any_corpus), 3, 85)
    ]
    assert_same_rows(queries.near_duplicates(spark, any_corpus), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("width", "percent", "task_edges"), [(3, 85, 10**6), (5, 80, 40)]
)
def test_finds_all_duplicates_in_dense_clusters_and_chains(
    spark, monkeypatch, width, percent, task_edges
):
    monkeypatch.setattr(
        near_dedup, "components", partial(components, edges_per_task=task_edges)
    )
    rng, texts = random.Random(14), generate_near_duplicates(250, seed=15)
    texts += [apply_random_edits(rng, text, 1) for text in texts[:100]] + texts[
        :1
    ] * 150
    chain_words = generate_text(rng, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 6)]
    rng.shuffle(texts)
    rows = make_numbered_documents(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, rows),
        SimilarityThreshold(width, percent),
        page_size=16,
    )
    expected = brute_force_near_dedup(rows, width, percent)
    assert_same_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_finds_duplicates_that_do_not_match_bucket_centre(spark, monkeypatch):
    # With every text in one bucket, only the second step can link the pairs.
    original_followers = near_dedup._NearDuplicateLinker._followers

    def assign_single_bucket(linker):
        centre_hex = original_followers(linker).first().other.hex()
        return linker.nodes.selectExpr(
            "0L AS bucket", "node", f"X'{centre_hex}' AS other"
        )

    monkeypatch.setattr(
        near_dedup._NearDuplicateLinker, "_followers", assign_single_bucket
    )
    rows = make_numbered_documents(
        text for seed in range(6) for text in generate_near_duplicates(30, seed)
    )
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), SimilarityThreshold(3, 85), page_size=4
    )
    assert_same_rows(
        result_df["doc_id", "n_shingles", "component_id"],
        brute_force_near_dedup(rows, 3, 85),
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(16)
    original_words = generate_text(rng, 150).split()
    texts = [
        " ".join(
            generate_text(rng, 1) if rng.random() < edit_rate else word
            for word in original_words
        )
        for edit_rate in [0.005, 0.02, 0.04] * 1_000
    ]
    find_near_duplicates(
        create_documents_df(spark, make_numbered_documents(texts)),
        SimilarityThreshold(3, 85),
    )
    assert sum(compared) < 8 * len(texts)


def test_cluster_without_original_is_connected_with_few_comparisons(spark, compared):
    # Two variants meet the similarity threshold only if they share an edit position.
    rng = random.Random(20)
    original_words = generate_text(rng, 200).split()
    edit_positions = (rng.sample(range(10, 190, 6), 3) for _ in range(2_000))
    texts = [
        " ".join(
            f"own{i}" if pos in positions else word
            for pos, word in enumerate(original_words)
        )
        for i, positions in enumerate(edit_positions)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, make_numbered_documents(texts)),
        SimilarityThreshold(3, 85),
    )
    assert collect_tuples(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(compared) < 50 * len(texts)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{i}" for i in range(start, stop))

    texts = [
        make_text("a", 0, 100),
        make_text("a", 15, 100),
        make_text("b", 0, 101),
        make_text("b", 16, 101),
        "É",
        "é",
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, make_numbered_documents(texts)),
        SimilarityThreshold(1, 85),
    )
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]


def test_jaccard_estimate_corrects_for_random_collisions(spark):
    overlaps = [0, 200, 500, 900, 1_000]
    texts = [
        " ".join(f"w{i}" for i in range(overlap - 1_000, overlap))
        for overlap in overlaps
    ]
    signatures = [
        row[2].tolist()
        for row in SimilarityThreshold(1).sketch(pa.array(texts, pa.binary()))
    ]
    pairs_df = spark.createDataFrame(
        [(signature, signatures[-1]) for signature in signatures],
        "a array<long>, b array<long>",
    )
    expected = [
        (pytest.approx(overlap / (2_000 - overlap), abs=0.1),) for overlap in overlaps
    ]
    assert collect_tuples(pairs_df.select(estimate_jaccard("a", "b"))) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(17), 100)
    canonical_rows = [
        make_document(1, text),
        make_document(2, None),
        make_document(3, None),
        make_document(None, "no id"),
    ]
    duplicate_rows = [
        make_document(1, text),
        make_document(4, f"{text.upper()} more"),
        make_document(None, text),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, duplicate_rows + canonical_rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select(*canonical_rows[0]),
        [tuple(row.values()) for row in canonical_rows],
    )
