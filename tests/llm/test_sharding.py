import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from eventpipe.llm import queries
from eventpipe.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    moved_rows,
    write_shards,
)
from eventpipe.sources.files import Location
from tests.llm.corpora import (
    collect_dicts,
    create_documents_df,
    make_numbered_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture
def store(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(Location(spark, str(tmp_path / "maps")))


def texts(count: int, seed: int = 8) -> list[str]:
    rng = random.Random(seed)
    return [generate_text(rng, rng.randint(1, 30)) for _ in range(count)]


def compute_imbalance(assignments: list[dict], shard_count: int) -> float:
    """Return the maximum relative deviation from the mean shard size."""
    sizes = Counter()
    for row in assignments:
        sizes[row["shard"]] += row["size"]
    return max(
        abs(sizes[shard] * shard_count / sizes.total() - 1)
        for shard in range(shard_count)
    )


def test_every_row_gets_unique_shard_slot(spark, any_corpus):
    assignments_df = queries.shard_assignment(spark, any_corpus)
    encoded = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_table_rows(any_corpus)
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(
        assignments_df["doc_id", "size", "text_crc32", "law", "grown_shard"], expected
    )
    slots_by_shard = defaultdict(list)
    for row in collect_dicts(assignments_df):
        slots_by_shard[row["shard"]].append(row["slot"])
    assert slots_by_shard.keys() <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_and_duplicates_are_colocated(spark, sample_data):
    assignments = collect_dicts(queries.shard_assignment(spark, sample_data))
    assert compute_imbalance(assignments, 16) < 0.01
    hash_shard_pairs = {(row["text_crc32"], row["shard"]) for row in assignments}
    assert (
        len(hash_shard_pairs)
        == len({row["text_crc32"] for row in assignments})
        < len(assignments)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicates_exceeding_shard_size_are_spread_across_shards(spark, store):
    duplicates = ["the same few words, again and again"] * 1_000
    docs_df = create_documents_df(
        spark, make_numbered_documents(texts(2_000) + duplicates)
    )
    assert (
        compute_imbalance(collect_dicts(assign_shards(docs_df, store, 16)), 16) < 0.01
    )
    assert len(store.latest().crowded) == 1


def test_rebalancing_moves_few_rows_and_retains_all_versions(spark, store):
    docs_df = create_documents_df(spark, make_numbered_documents(texts(3_000)))

    def assign_and_check_balance(corpus_df, shard_count):
        assignments = collect_dicts(assign_shards(corpus_df, store, shard_count))
        assert compute_imbalance(assignments, shard_count) < 0.05
        return {row["doc_id"]: row["shard"] for row in assignments}

    initial = assign_and_check_balance(docs_df, 8)
    initial_map = store.latest()
    assert assign_and_check_balance(
        docs_df.repartition(3), 8
    ) == initial and store.versions() == [1]

    resharded = assign_and_check_balance(docs_df, 9)
    move_targets = [
        resharded[doc_id] for doc_id in initial if resharded[doc_id] != initial[doc_id]
    ]
    assert set(move_targets) == {8} and len(move_targets) < len(initial) / 8

    after_append = assign_and_check_balance(
        create_documents_df(
            spark, make_numbered_documents(texts(3_000) + texts(1_000, seed=9))
        ),
        9,
    )
    assert (
        sum(after_append[doc_id] != resharded[doc_id] for doc_id in resharded)
        < len(resharded) / 20
    )
    assign_and_check_balance(docs_df, 4)
    assert store.versions() == [1, 2, 3, 4] and store.read(1) == initial_map


def test_partially_written_version_is_skipped(spark, store):
    (store.folder / "version=1").make_folder()
    assign_shards(
        create_documents_df(spark, make_numbered_documents(texts(10))), store, 2
    )
    assert store.versions() == [2]


def test_written_shards_contain_assigned_rows(spark, store, tmp_path):
    docs_df = with_clashing_columns(
        create_documents_df(spark, make_numbered_documents([*texts(200), None]))
    )
    assignments_df = assign_shards(docs_df, store, 4)
    write_shards(docs_df, store.latest(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("row.doc_id", "shard"),
        assignments_df.select("doc_id", "shard"),
    )
    assert_same_rows(
        written_df.select("row.*").drop("unordered"), docs_df.drop("unordered")
    )


@pytest.mark.parametrize(
    "edited",
    [
        SlotMap(2, (0, 1) * 4, frozenset({3})),
        SlotMap(3, (0, 1, 2, 1, 0, 2, 0, 1), frozenset({3})),
        SlotMap(2, (0, 1) * 4, frozenset({3, 4})),
        SlotMap(2, (0, 1) * 4),
        SlotMap(2, (0, 1, 1)),
    ],
    ids=["unchanged", "grown", "more_crowded", "less_crowded", "other_slots"],
)
def test_moved_rows_match_diff_between_layouts(spark, tmp_path, edited):
    initial_map = SlotMap(2, (0, 1) * 4, frozenset({3}))
    docs_df = with_clashing_columns(
        create_documents_df(spark, make_numbered_documents([*texts(200), None, ""]))
    )

    def write_and_read_shards(slot_map, name):
        write_shards(docs_df, slot_map, str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    before_df = write_and_read_shards(initial_map, "before")
    after_df = write_and_read_shards(edited, "after")
    old_shards = dict(before_df.select("row.doc_id", "shard").collect())
    new_rows = after_df.select("row.doc_id", "virtual_slot", "shard").collect()
    expected = [
        (*row, old_shards[row.doc_id])
        for row in new_rows
        if row.shard != old_shards[row.doc_id]
    ]
    moved_df = moved_rows(before_df, initial_map, edited)
    assert_same_rows(
        moved_df.select("row.doc_id", "virtual_slot", "shard", "old_shard"), expected
    )
    pushed_down = re.search(
        r"PushedFilters: .*(In|EqualTo)\(virtual_slot", get_query_plan(moved_df)
    )
    assert bool(expected) == (edited != initial_map) == bool(pushed_down)
    assert "Exchange" not in get_query_plan(moved_df)


def test_rejects_more_shards_than_slots(spark, store):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_shards(create_documents_df(spark, []), store, 9, slot_count=8)
