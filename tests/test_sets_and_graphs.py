"""Test connected components, co-occurrence and similarity against brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from eventpipe.operators.centrality import page_rank
from eventpipe.operators.components import components, connected_components
from eventpipe.operators.cooccurrence import frequent_pairs
from eventpipe.operators.itemsets import ItemSets
from eventpipe.operators.scoring import BLOCK_SIZE, best_labels
from eventpipe.operators.similarity import neighbours
from eventpipe.operators.skew import HotKeys
from eventpipe.queries.discovery import related_pins, tag_importance
from eventpipe.scratch import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    collect_tuples,
    measure_rows_moved,
)

CHUNK_SIZE = 16
VOCABULARY = [f"tag-{i}" for i in range(400)]


class CountingWorkspace(Workspace):
    """Workspace that tracks stored tables so tests can count their rows by purpose."""

    def __init__(self, spark):
        super().__init__(spark, "test")
        self.tables = []

    def store(self, df, purpose, split_by=()):
        self.tables.append((purpose, super().store(df, purpose, split_by)))
        return self.tables[-1][1]

    def rows(self, *purposes: str) -> int:
        return sum(
            table.count() for purpose, table in self.tables if purpose in purposes
        )


def make_item_sets(spark, sets: brute_force.Sets) -> ItemSets:
    """Build ItemSets from single-item rows, with every input row duplicated."""
    records = [
        {"id": set_id, "item": item} for set_id in sets for item in sorted(sets[set_id])
    ]
    df = create_df(spark, records * 2, {"id": "string", "item": "string"})
    return ItemSets.of(df, "id", array("item"), CountingWorkspace(spark), CHUNK_SIZE)


def generate_mixed_sets(large_count: int) -> brute_force.Sets:
    """Generate small random sets, a star graph, a frequent clique, isolated sets and large sets."""
    rng = random.Random(large_count)
    sets = [set(rng.sample(VOCABULARY[:40], rng.randint(1, 6))) for _ in range(300)]
    sets += [{"hub", f"leaf-{i}"} for i in range(1_500)]
    sets += [{"x", "y", "z"}] * 500 + [{"alone"}, {"just", "two"}]
    for _ in range(large_count):
        sets.append(set(rng.sample(VOCABULARY[:120], rng.randint(17, 70))))
    return {f"pin-{i}": items for i, items in enumerate(sets)}


def assert_ranked_like_brute_force(ranked_df, sets):
    expected = brute_force.page_rank(sets)
    actual = collect_tuples(ranked_df)
    assert sorted(item for item, _, _ in actual) == sorted(expected)
    for item, partner_count, score in actual:
        assert (partner_count, score) == (
            expected[item][0],
            pytest.approx(expected[item][1], 0.01),
        )


def verify_and_compute_recall(neighbours_df, sets, threshold=0.6) -> float:
    """Verify every neighbour against brute force and return recall at five neighbours per set."""
    expected = brute_force.similar_pairs(sets, threshold)
    actual = collect_tuples(neighbours_df)
    assert len({(set_id, neighbour_id) for set_id, neighbour_id, _ in actual}) == len(
        actual
    )
    assert all(
        expected[set_id, neighbour_id] == similarity
        for set_id, neighbour_id, similarity in actual
    )
    assert max(Counter(set_id for set_id, _, _ in actual).values(), default=0) <= 5
    expected_count = sum(
        min(count, 5) for count in Counter(set_id for set_id, _ in expected).values()
    )
    return len(actual) / expected_count if expected_count else 1


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("edges_per_task", [0, 300, 100_000])
def test_connected_components_handles_long_chains_and_hubs(spark, edges_per_task):
    rng = random.Random(4)
    chain = [
        (f"chain-{i:04d}", f"link-{i + step}") for i in range(500) for step in (0, 1)
    ]
    star = [(f"star-{i}", "stock photo") for i in range(1_500)]
    random_edges = [
        (f"pin-{rng.randrange(400)}", f"image-{rng.randrange(400)}") for _ in range(400)
    ]
    edges = (
        chain
        + star
        + random_edges * 2
        + [("alone", None), ("also alone", None), ("star-1", None)]
    )
    df = spark.createDataFrame(edges, "member string, link string")
    components_df = connected_components(df, "member", "link", edges_per_task)
    assert_same_rows(components_df, brute_force.linked_groups(edges))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_detection_runs_once_per_contraction(spark, monkeypatch):
    calls, detect_hot_keys = [], HotKeys.of
    monkeypatch.setattr(
        HotKeys, "of", lambda *args: calls.append(args) or detect_hot_keys(*args)
    )
    chain = spark.range(200).selectExpr("id AS node", "id + 1 AS other")
    workspace = CountingWorkspace(spark)
    assert (
        components(chain, workspace, edges_per_task=10)
        .select("label")
        .distinct()
        .count()
        == 1
    )
    assert (
        len(calls) == [purpose for purpose, _ in workspace.tables].count("merges") > 1
    )


def test_large_sets_are_split_into_chunks_without_loss(spark):
    sets = {"large": set(VOCABULARY), "whole": set(VOCABULARY[:CHUNK_SIZE])}
    chunks = make_item_sets(spark, sets).chunks.collect()
    assert max(len(chunk["items"]) for chunk in chunks) <= 2 * CHUNK_SIZE
    assert sum(chunk.owner == "whole" for chunk in chunks) == 1
    for set_id, items in sets.items():
        set_chunks = [chunk for chunk in chunks if chunk.owner == set_id]
        assert sorted(
            item for chunk in set_chunks for item in chunk["items"]
        ) == sorted(items)
        assert {chunk.size for chunk in set_chunks} == {len(items)}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("large_count", "min_sets"), [(0, 5), (2, 5), (20, 5), (2, 1)])
def test_frequent_pairs_does_not_truncate_large_sets(spark, large_count, min_sets):
    sets = generate_mixed_sets(large_count)
    actual = frequent_pairs(make_item_sets(spark, sets), min_sets)
    assert_same_rows(actual, brute_force.frequent_pairs(sets, min_sets))


def test_frequent_pairs_counts_duplicate_large_sets(spark):
    baskets = (
        [VOCABULARY[:CHUNK_SIZE]] * 50 + [VOCABULARY[10:50]] * 9 + [VOCABULARY[:3]] * 4
    )
    sets = {f"pin-{i}": set(items) for i, items in enumerate(baskets)}
    actual = frequent_pairs(make_item_sets(spark, sets), 5)
    assert_same_rows(actual, brute_force.frequent_pairs(sets, 5))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("large_count", [0, 2, 11])
def test_page_rank_does_not_truncate_large_sets(spark, large_count):
    sets = generate_mixed_sets(large_count)
    assert_ranked_like_brute_force(page_rank(make_item_sets(spark, sets)), sets)


def test_large_sets_of_unshared_items_scale_linearly(spark):
    # Expanding these sets into pairs would produce 625 million rows.
    df = spark.range(250_000).selectExpr(
        "id % 50 AS id", "array(string(id), 'a', 'b') AS items"
    )
    item_sets = ItemSets.of(
        df, "id", col("items"), workspace := CountingWorkspace(spark)
    )
    assert collect_tuples(frequent_pairs(item_sets, 5)) == [("a", "b", 50, 1.0)]
    stats_df = (
        page_rank(item_sets).groupBy("partner_count").agg(F.count("*"), F.sum("score"))
    )
    unshared_stats, shared_stats = sorted(collect_tuples(stats_df))
    assert (unshared_stats[:2], shared_stats[:2]) == ((5_001, 250_000), (250_001, 2))
    assert shared_stats[2] == pytest.approx(0.85 * 2 / 5_001, rel=0.02)
    assert workspace.rows("pairs", "kinship") < 1_000


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("block_size", [1_000, BLOCK_SIZE])
def test_best_labels_matches_brute_force(spark, block_size):
    rng = random.Random(7)
    sets = generate_mixed_sets(5)
    labels = [
        f"{prefix}-{i}"
        for prefix in ("a", "Z", "é", "\uffee", "🌿")
        for i in range(100)
    ]
    weights = {
        item: {label: rng.randint(-2, 3) for label in rng.sample(labels, count)}
        for item, count in [
            ("hub", 500),
            ("x", 1),
            *zip(VOCABULARY[5:100], range(1, 96)),
        ]
    }
    expected = []
    for set_id, items in sets.items():
        scores = Counter()
        for item in items:
            scores.update(weights.get(item, {}))
        if scores:
            expected.append(
                (set_id, max(scores, key=lambda label: (scores[label], label)))
            )

    records = [
        (item, *label_weight)
        for item in weights
        for label_weight in weights[item].items()
    ]
    weights_df = spark.createDataFrame(
        records, "item string, label string, weight long"
    )
    assert_same_rows(
        best_labels(make_item_sets(spark, sets), weights_df, block_size), expected
    )


def test_tag_importance(spark, any_data):
    ranked_df = tag_importance(spark, any_data)
    assert ranked_df.dtypes == [
        ("tag", "string"),
        ("partner_count", "bigint"),
        ("score", "double"),
    ]
    assert_ranked_like_brute_force(ranked_df, brute_force.read_tag_sets(any_data))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_neighbours_has_full_recall_for_small_sets(spark, threshold):
    rng = random.Random(5)
    baskets = [set(rng.sample(VOCABULARY[:18], rng.randint(1, 12))) for _ in range(400)]
    baskets += [{"x", "y", "z"}] * 200 + [
        {"x", "y", "z", f"own-{i}"} for i in range(100)
    ]
    sets = {f"pin-{i}": items for i, items in enumerate(baskets)}
    assert (
        verify_and_compute_recall(
            neighbours(make_item_sets(spark, sets), threshold, 5), sets, threshold
        )
        == 1
    )


def test_neighbours_has_full_recall_for_large_sets(spark):
    rng, baskets = random.Random(6), []
    for cluster_size in [2, 3, 4] * 20 + [60]:
        base_items = rng.sample(VOCABULARY, rng.randint(12, 60))
        baskets += [
            set(rng.sample(base_items, len(base_items) * 4 // 5))
            for _ in range(cluster_size)
        ]
        baskets.append(set(base_items))
    sets = {f"pin-{i}": items for i, items in enumerate(baskets)}
    assert (
        verify_and_compute_recall(neighbours(make_item_sets(spark, sets), 0.6, 5), sets)
        == 1
    )


def test_neighbours_has_full_recall_with_many_pairs_just_below_threshold(spark):
    shared_items = set(VOCABULARY[:14])
    sets = {
        f"pin-{i}-{suffix}": shared_items
        | {f"pair-{i}-{j}" for j in range(2)}
        | {f"own-{i}-{suffix}-{j}" for j in range(4)}
        for i in range(100)
        for suffix in "ab"
    }
    assert (
        verify_and_compute_recall(neighbours(make_item_sets(spark, sets), 0.6, 5), sets)
        == 1
    )


def test_neighbours_has_full_recall_when_many_sets_share_rarest_items(spark):
    # Each set holds common items plus the points of a line in the plane modulo 11. Distinct lines
    # share at most one point, one short of the threshold, so only sets with the same line match.
    lines = [
        {f"{x}/{(slope * x + intercept) % 11}" for x in range(11)}
        for slope in range(11)
        for intercept in range(11)
    ]
    sets = {
        f"pin-{i}-{suffix}": line | set(VOCABULARY[:28])
        for i, line in enumerate(lines)
        for suffix in "ab"
    }
    assert (
        verify_and_compute_recall(neighbours(make_item_sets(spark, sets), 0.6, 5), sets)
        == 1
    )


def test_sets_sharing_only_frequent_items_are_not_candidates(spark):
    rng = random.Random(9)
    baskets = [set(rng.sample(VOCABULARY[:20], rng.randint(8, 18))) for _ in range(60)]
    baskets += [
        {*"boilerplate", *(f"own-{i}-{j}" for j in range(4))} for i in range(1_000)
    ]
    sets = {f"pin-{i}": items for i, items in enumerate(baskets)}
    item_sets = make_item_sets(spark, sets)
    assert verify_and_compute_recall(neighbours(item_sets, 0.6, 5), sets) == 1
    assert item_sets.work.rows("candidates") <= 60 * 60


def test_candidate_generation_stops_early_with_many_similar_sets(spark):
    sets = {f"pin-{i}": {"w", "x", "y", "z", f"own-{i}"} for i in range(3_000)}
    item_sets = make_item_sets(spark, sets)
    assert neighbours(item_sets, 0.6, 5).count() == 5 * len(sets)
    assert item_sets.work.rows("candidates") < 64 * len(sets)


def test_false_positive_candidates_are_neither_shuffled_nor_stored(spark):
    # These sets saturate their bitmaps, and almost every pair shares one of its rarest items.
    rng = random.Random(10)
    baskets = [rng.sample(VOCABULARY, 100) for _ in range(600)]
    baskets += [items[:80] for items in baskets[:20]]
    sets = {f"pin-{i}": set(items) for i, items in enumerate(baskets)}
    df = spark.createDataFrame(
        list(zip(sets, baskets)), "id string, items array<string>"
    )
    item_sets = ItemSets.of(df, "id", col("items"), CountingWorkspace(spark))
    actual, rows_moved = measure_rows_moved(
        spark, lambda: neighbours(item_sets, 0.6, 5)
    )
    assert rows_moved < 5 * sum(map(len, baskets))
    assert verify_and_compute_recall(actual, sets) == 1


def test_neighbours_are_deduplicated_across_pages(spark):
    # Each pair matches on the only page of its pair-specific item, and can match again on any page
    # of the "crowd" item. The large sets make all other items more frequent than "crowd".
    rng = random.Random(11)
    sets = {f"list-{i}": {*VOCABULARY[:60], f"own-{i}"} for i in range(200)}
    for i in range(100):
        shared_items = {f"pair-{i}", "crowd", *rng.sample(VOCABULARY[2:60], 8)}
        sets |= {f"pin-{i}-{item}": shared_items | {item} for item in VOCABULARY[:2]}
    assert (
        verify_and_compute_recall(neighbours(make_item_sets(spark, sets), 0.6, 5), sets)
        == 1
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_similarity_threshold_is_inclusive_for_all_set_sizes(spark):
    sets = {
        f"pin-{size}-{i}-{start}": {
            f"{size}-{i}-{tag}" for tag in range(start, start + size)
        }
        for size in (8, 16, 200)
        for i in range(40)
        for start in (0, size // 4)
    }
    actual = collect_tuples(neighbours(make_item_sets(spark, sets), 0.6, 5))
    assert sorted((pin, similarity) for pin, _, similarity in actual) == [
        (pin, 0.6) for pin in sorted(sets)
    ]


def test_related_pins(spark, any_data):
    sets = {
        pin: tags
        for pin, tags in brute_force.read_tag_sets(any_data).items()
        if len(tags) >= 3
    }
    related_df = related_pins(spark, any_data)
    assert related_df.columns == ["unique_id", "related_id", "similarity"]
    assert verify_and_compute_recall(related_df, sets) == 1
