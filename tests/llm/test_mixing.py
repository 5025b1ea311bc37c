import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from eventpipe.llm import queries
from eventpipe.llm.mixing import (
    weights_by_source,
    round_robin_weights,
    mix_sources,
    plan_mix,
)
from eventpipe.llm.prefix_sums import with_row_id, with_prefix_sum
from eventpipe.scratch import materialize
from tests.llm.corpora import (
    make_edge_case_documents,
    collect_dicts,
    make_document,
    create_documents_df,
    run_duckdb,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def allocate_with_caps(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    """Allocate by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        rate = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if rate * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def sum_by_source(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def make_skewed_sources() -> list[dict]:
    rng = random.Random(3)
    sources = ["big"] * 300 + ["Small"] * 4 + ["é"] * 40 + ["tiny"] + [None] * 20
    rows = [
        make_document(doc_id, generate_text(rng, rng.randint(1, 40)), source=source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, make_document(900, " ", source="blank")]


def assert_meets_rotating_targets(plan: list[dict]) -> None:
    sizes = sum_by_source(plan, lambda row: row["size"])
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = allocate_with_caps(sizes, weights, sizes.total())
    sampled_sizes = sum_by_source(plan, lambda row: row["taken"])
    for row in plan:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_sizes[row["source"]] - row["target"]) <= 0.5
        assert 0 <= row["taken"] <= 3 * row["size"]
    truncated_counts = sum_by_source(
        plan, lambda row: row["taken"] % max(row["size"], 1) > 0
    )
    assert max(truncated_counts.values(), default=0) <= 1


def test_plan_matches_reference_sizes_and_targets(spark, any_corpus):
    plan_df = queries.source_mix(spark, any_corpus)
    expected_sizes = run_duckdb(any_corpus, queries.SOURCE_SIZES_SQL)
    assert_same_rows(plan_df.select(expected_sizes.column_names), expected_sizes)
    assert_meets_rotating_targets(collect_dicts(plan_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_caps_small_sources_and_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, make_skewed_sources())
    weights = round_robin_weights(5, 2, 1)
    plan_df = plan_mix(docs_df, weights)
    assert_meets_rotating_targets(collect_dicts(plan_df))
    assert_same_rows(plan_mix(docs_df.repartition(7), weights), plan_df)
    reseeded_df = plan_mix(docs_df, weights, seed=1)
    assert set(collect_tuples(reseeded_df["doc_id", "taken"])) != set(
        collect_tuples(plan_df["doc_id", "taken"])
    )


def test_excludes_unweighted_sources_even_when_under_budget(spark):
    rows = make_skewed_sources()
    plan = collect_dicts(
        plan_mix(
            create_documents_df(spark, rows),
            weights_by_source({"Small": 1, None: 2}),
            max_epochs=2,
        )
    )
    sizes = sum_by_source(rows, lambda row: len(split_words(row["text"])))
    assert +sum_by_source(plan, lambda row: row["taken"]) == {
        s: 2 * sizes[s] for s in ("Small", None)
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "rows", [make_skewed_sources(), make_edge_case_documents(), []], ids=len
)
def test_mix_word_counts_match_plan(spark, rows):
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    weights = round_robin_weights(5, 2, 1)
    mixed_df = mix_sources(docs_df, weights)
    assert mixed_df.dtypes == docs_df.dtypes
    planned_counts = Counter()
    actual_counts = Counter()
    for row in collect_dicts(plan_mix(docs_df, weights)):
        planned_counts[row["doc_id"]] += row["taken"]
    for row in collect_dicts(mixed_df):
        actual_counts[row["doc_id"]] += len(split_words(row["text"]))
        originals = (
            doc["text"] or "" for doc in rows if doc["doc_id"] == row["doc_id"]
        )
        assert any(original.startswith(row["text"]) for original in originals)
        assert (row["n_chars"], row["key"]) == (len(row["text"]), "key")
    assert actual_counts == +planned_counts


def test_truncates_only_one_of_several_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [make_document(1, " one two\nthree four ")] * 10
    )
    mixed_df = mix_sources(docs_df, weights_by_source({"web": 1}), share=1.35)
    text_counts = Counter(row["text"] for row in collect_dicts(mixed_df))
    assert text_counts == {" one two\nthree four ": 13, " one two": 1}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_prefix_sums_span_partitions_and_distribute_tied_keys(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 10 = 0, NULL, 'hot') AS source", "0 AS key"
    )
    result_df = with_prefix_sum(
        materialize(with_row_id(df), "rows"), "source", ["key"], lit(2)
    )
    expected = [(None, 2 * i) for i in range(300)] + [
        ("hot", 2 * i) for i in range(2_700)
    ]
    assert_same_rows(result_df.select("source", "before"), expected)
    partition_counts_df = (
        result_df.filter("before >= 0").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in collect_tuples(partition_counts_df)) < 1_800
