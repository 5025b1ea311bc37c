"""Tests for physical plan properties that determine how the queries scale."""

import re

import pytest
from pyspark.sql.functions import col, isnotnull

from eventpipe.operators.codec import clean_messages
from eventpipe.plans.serving import build_serving_rows
from eventpipe.sources.dataset import Dataset
from tests.support import QUERIES, get_query_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("validate_requests", 0),
        ("encode_pin_messages", 0),
        ("decode_topic_messages", 0),
        ("clean_raw_pins", 0),
        ("replay_topic_from_time", 0),
        ("category_summary", 1),
        ("cleaning_effect_report", 1),
        ("latest_pin_per_id", 1),
        ("fill_gaps_from_reposts", 1),
        ("search_pins", 1),
        ("serving_quality_checks", 2),
        ("daily_rejection_reasons", 2),
    ],
)
def test_query_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_data, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, sample_data))
    assert (
        count_operators("Scan parquet", plan),
        count_operators("Exchange", plan),
    ) == (1, shuffles)
    assert "EvalPython" not in plan


def test_daily_refresh_does_not_shuffle(spark, sample_data):
    assert (
        count_operators(
            "Exchange",
            get_query_plan(build_serving_rows(Dataset(spark, sample_data).archive())),
        )
        == 0
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_summary", {"category", "follower_count"}),
        ("number_topic_events", {"msg_partition", "msg_offset"}),
        ("archive_numbering_gaps", {"object_key"}),
        ("top_tags_per_category", {"category", "unique_id", "tag_list"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample_data, name, columns):
    scans = get_scanned_columns(get_query_plan(QUERIES[name](spark, sample_data)))
    assert scans and all(scanned_columns == columns for scanned_columns in scans)


def test_messages_are_parsed_once_with_pruned_schema(spark, sample_data):
    pins = clean_messages(
        Dataset(spark, sample_data).topic().read(), ["unique_id", "category"]
    )
    plan = get_query_plan(
        pins.filter(isnotnull("unique_id") & (col("category") != "pottery"))
    )
    assert plan.count("from_json(StructField(unique_id") == 1
    assert "description" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_pins_per_category",
        "top_tags_per_category",
        "weekly_trending_tags",
        "leftover_placeholders",
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(QUERIES[name](spark, sample_data)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "unarchived_messages",
        "merged_layers_view",
        "follower_ranking",
        "category_volume_anomalies",
    ],
)
def test_unbounded_tables_are_not_broadcast(spark, sample_data, name):
    assert not re.search(
        "Broadcast|Cartesian", get_query_plan(QUERIES[name](spark, sample_data))
    )


def test_anomalies_scan_raw_records_only_for_daily_counts(spark, sample_data):
    assert "raw_pins" not in get_query_plan(
        QUERIES["category_volume_anomalies"](spark, sample_data)
    )
