"""Brute-force reference implementations of the set and graph algorithms."""

import itertools
from collections import Counter, defaultdict

import numpy as np

from tests.support import read_table_rows, parse_tag_set

Sets = dict[str, set[str]]


def read_tag_sets(data_dir: str) -> Sets:
    tag_sets = defaultdict(set)
    for pin in read_table_rows(data_dir, "served_pins"):
        tag_sets[pin["unique_id"]] |= parse_tag_set(pin["tag_list"])
    return {
        pin_id: tags for pin_id, tags in tag_sets.items() if pin_id is not None and tags
    }


def count_pairs(sets: Sets) -> Counter:
    return Counter(
        pair
        for items in sets.values()
        for pair in itertools.combinations(sorted(items), 2)
    )


def frequent_pairs(sets: Sets, min_support: int) -> list[tuple]:
    item_counts = Counter(item for items in sets.values() for item in items)
    return [
        (a, b, count, count * len(sets) / (item_counts[a] * item_counts[b]))
        for (a, b), count in count_pairs(sets).items()
        if count >= min_support
    ]


def page_rank(sets: Sets) -> dict[str, tuple[int, float]]:
    """Return each item's degree and PageRank score in the co-occurrence graph."""
    pairs = count_pairs(sets)
    if not pairs:
        return {}
    node_ids = {
        item: i
        for i, item in enumerate(sorted({item for pair in pairs for item in pair}))
    }
    a, b = (np.array([node_ids[pair[side]] for pair in pairs]) for side in (0, 1))
    source = np.r_[a, b]
    target = np.r_[b, a]
    weight = np.tile(list(pairs.values()), 2)
    transition_prob = weight / np.bincount(source, weight)[source]
    scores = np.full(len(node_ids), 1 / len(node_ids))
    for _ in range(200):
        scores = 0.15 / len(node_ids) + 0.85 * np.bincount(
            target, scores[source] * transition_prob
        )
    return dict(zip(node_ids, zip(np.bincount(source), scores)))


def similar_pairs(sets: Sets, threshold: float) -> dict[tuple[str, str], float]:
    similarities = {}
    for (left_id, left_items), (right_id, right_items) in itertools.combinations(
        sets.items(), 2
    ):
        overlap = len(left_items & right_items)
        jaccard = overlap / (len(left_items) + len(right_items) - overlap)
        if jaccard >= threshold:
            similarities[left_id, right_id] = similarities[right_id, left_id] = jaccard
    return similarities


def linked_groups(node_keys: list[tuple[str, str | None]]) -> list[tuple]:
    components = {node: {node} for node, _ in node_keys}
    first_node_by_key = {}
    for node, key in node_keys:
        neighbor = node if key is None else first_node_by_key.setdefault(key, node)
        if components[node] is not components[neighbor]:
            merged = components[node] | components[neighbor]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]
