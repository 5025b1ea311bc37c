"""Check that skew-safe operators match their naive equivalents and actually split hot keys."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from eventpipe.operators.asof import with_next_event
from eventpipe.operators.running import with_running_aggregate
from eventpipe.operators.skew import HotKeys, lookup, lookup_small
from eventpipe.operators.versions import versions
from tests.support import assert_same_rows, create_df, get_query_plan, settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return rows where one third are duplicates of a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(skewed, even_keys, how):
    assert_same_rows(
        lookup(skewed, even_keys, ["key"], how), skewed.join(even_keys, "key", how)
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(skewed, even_keys):
    joined_df = lookup(skewed, even_keys, ["key"], "left")
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 30_000 / 4


def test_lookup_rejects_join_types_that_duplicate_lookup_rows(skewed, even_keys):
    with pytest.raises(ValueError, match="unmatched"):
        lookup(skewed, even_keys, ["key"], "full")


def test_uniformly_distributed_keys_are_not_hot(even_keys):
    assert not HotKeys.of(even_keys, ["key"])


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    df = spark.range(1_000_000).selectExpr("if(id % 2 = 0, id % 600, id) AS key")
    assert not HotKeys.of(df, ["key"])
    with settings(spark, {"spark.sql.shuffle.partitions": "800"}):
        assert len(HotKeys.of(df, ["key"]).hashes) == 300


@pytest.mark.parametrize(("limit", "is_broadcast"), [(15_000, True), (14_999, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    skewed, even_keys, limit, is_broadcast
):
    joined_df = lookup_small(skewed, even_keys, ["key"], max_broadcast_rows=limit)
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df, skewed.join(even_keys, "key"))


@pytest.mark.parametrize(("data_type", "bits"), [("int", 31), ("bigint", 63)])
@pytest.mark.parametrize(
    ("group", "leading", "combine"), [(["g"], [], F.max), ([], ["g"], F.sum)]
)
def test_running_aggregate_matches_plain_window(
    spark, data_type, bits, group, leading, combine
):
    rng = random.Random(1)
    random_positions = (
        rng.choice([-1, 1]) * rng.getrandbits(rng.randint(1, bits)) for _ in range(900)
    )
    records = [
        {
            "g": rng.choice([None, 1, 2]),
            "place": position,
            "value": rng.randint(-99, 99),
        }
        for position in {-(2**bits), 2**bits - 1, 65_535, 65_536, *random_positions}
    ]
    df = create_df(spark, records, {"g": "int", "place": data_type, "value": "bigint"})
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy(*leading, "place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    assert_same_rows(
        with_running_aggregate(df, group, [*leading, "place"], col("value"), combine),
        df.select(
            "*",
            combine("value").over(preceding_window),
            combine("value").over(group_window),
        ),
    )


@pytest.mark.parametrize("change_rate", [0, 0.002, 0.6])
def test_versions_are_merged_across_hot_key_slices(spark, change_rate):
    rng, value, records = random.Random(2), None, []
    for i in range(6_000):
        value = rng.choice([None, "x", "y"]) if rng.random() < change_rate else value
        key = rng.choice(["hot", "warm", f"cold-{rng.randrange(300)}"])
        records.append({"key": key, "time": i // 2_500, "no": i, "value": value})

    expected = []
    for key, key_records in itertools.groupby(
        sorted(records, key=lambda r: r["key"]), lambda r: r["key"]
    ):
        runs = [
            list(run) for _, run in itertools.groupby(key_records, lambda r: r["value"])
        ]
        end_times = [run[0]["time"] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append(
                (key, version, run[0]["value"], run[0]["time"], end_time, len(run))
            )

    rng.shuffle(records)
    df = create_df(
        spark, records, {"key": "string", "time": "int", "no": "int", "value": "string"}
    )
    assert len(HotKeys.of(df, ["key"]).hashes) == 2
    assert_same_rows(versions(df, "key", "time", "no", ["value"]), expected)


def test_next_event_matches_brute_force(spark):
    rng = random.Random(3)
    schema = {"key": "int", "time": "bigint"}
    probes = [(1, 95)] * 1_000
    probes += [(rng.randrange(4), rng.randint(-60, 200)) for _ in range(900)]
    events = [(1, 105)] * 500 + [
        (rng.randrange(3), rng.randint(-60, 90)) for _ in range(40)
    ]
    expected = []
    for key, time in probes:
        matching_times = [
            ts
            for event_key, ts in set(events)
            if event_key == key and 0 <= ts - time <= 10
        ]
        expected.append((key, time, min(matching_times, default=None)))
    probes_df, events_df = (
        create_df(spark, [dict(zip(schema, pair)) for pair in pairs], schema)
        for pairs in (probes, events)
    )
    actual = with_next_event(
        probes_df, events_df, "key", "time", timedelta(microseconds=10)
    )
    assert_same_rows(actual, expected)
