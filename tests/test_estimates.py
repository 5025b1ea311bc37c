"""Tests for sketch error bounds and for model quality and reproducibility."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from eventpipe import record
from eventpipe.plans import followers, models, volume
from eventpipe.queries import sql
from eventpipe.queries.discovery import discover_pin_themes, predict_missing_category
from eventpipe.queries.follower_reports import approx_follower_quantiles
from eventpipe.queries.live_features import stream_frequent_tags
from eventpipe.queries.volume_reports import (
    approx_distinct_by_category,
    approx_rolling_distinct_pins,
)
from eventpipe.sources.dataset import Dataset
from eventpipe.sources.topics import FolderTopic
from eventpipe.streaming.features import track_frequent_tags
from eventpipe.streaming.runner import StreamRun
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_duckdb,
    create_df,
    make_message,
    read_table_rows,
    parse_tag_set,
    collect_tuples,
    measure_rows_moved,
)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def assert_frequent_tags_within_bounds(frequent_tags, tag_lists):
    exact_counts = Counter(
        tag for tag_list in tag_lists for tag in parse_tag_set(tag_list)
    )
    estimates = dict(collect_tuples(frequent_tags))
    total_count = exact_counts.total()
    assert {
        tag for tag, count in exact_counts.items() if count > 0.002 * total_count
    } <= set(estimates)
    for tag, estimate in estimates.items():
        assert (
            exact_counts[tag]
            >= 0.001 * total_count
            >= abs(estimate - exact_counts[tag])
        )


def get_first_categories(data_dir: str) -> dict[str, str | None]:
    statement = """
        SELECT unique_id, min(category) FROM served_pins WHERE unique_id NOT NULL GROUP BY 1"""
    return dict(collect_tuples(run_duckdb(data_dir, statement)))


def test_distinct_pins_and_images_by_category(spark, any_data):
    exact_counts_sql = f"""
        SELECT category, count(*), count(DISTINCT unique_id), count(DISTINCT image_src)
        FROM {sql.CLEAN_RAW_PINS} GROUP BY category"""
    result = {
        row[0]: row[1:]
        for row in collect_tuples(approx_distinct_by_category(spark, any_data))
    }
    assert result == {
        category: (row_count, approx_count(pin_count), approx_count(image_count))
        for category, row_count, pin_count, image_count in collect_tuples(
            run_duckdb(any_data, exact_counts_sql)
        )
    }


def test_rolling_distinct_pins(spark, any_data):
    ids_by_day = defaultdict(list)
    for pin in read_table_rows(any_data, "raw_pins"):
        if pin["unique_id"]:
            ids_by_day[pin["archived_at"].date()].append(pin["unique_id"])

    def get_expected_distinct(last_day, window_days):
        window_dates = [last_day - timedelta(offset) for offset in range(window_days)]
        return approx_count(
            len({pin_id for day in window_dates for pin_id in ids_by_day.get(day, [])})
        )

    result = {
        row[0]: row[1:]
        for row in collect_tuples(approx_rolling_distinct_pins(spark, any_data))
    }
    assert result == {
        day: (
            len(ids),
            get_expected_distinct(day, 1),
            get_expected_distinct(day, 7),
            get_expected_distinct(day, 1_000),
        )
        for day, ids in ids_by_day.items()
    }


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    raw_pins = spark.range(900_000).selectExpr(
        "timestamp_seconds(id div 300000 * 86400) AS archived_at",
        "string(id % 500000) AS unique_id",
    )
    sketches = volume.build_daily_sketches(raw_pins)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    totals = volume.estimate_rolling_distinct(sketches).orderBy("event_day").collect()
    assert [row.total_pins for row in totals] == [
        approx_count(300_000),
        approx_count(500_000),
        approx_count(500_000),
    ]


def test_follower_quantiles(spark, any_data):
    counts = collect_tuples(
        run_duckdb(any_data, f"SELECT {sql.TRUE_COUNT} FROM raw_pins")
    )
    values = sorted(count for (count,) in counts if count is not None)
    quantiles = sorted(collect_tuples(approx_follower_quantiles(spark, any_data)))
    assert [percentile for percentile, _, _ in quantiles] == (
        list(range(1, 100)) if values else []
    )
    for percentile, value, value_count in quantiles:
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        rank_tolerance = len(values) / 1_000 + 1
        assert value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= percentile * len(values) / 100
            <= max_rank + rank_tolerance
        )


def test_follower_quantiles_on_large_input(spark):
    raw_pins = spark.range(1, 500_001, numPartitions=16).selectExpr(
        "string(id) AS follower_count"
    )
    for percentile, value, _ in collect_tuples(followers.estimated_quantiles(raw_pins)):
        assert value == pytest.approx(percentile * 5_000, abs=500)


def test_merges_sketches_across_task_groups(spark, monkeypatch):
    monkeypatch.setattr("eventpipe.operators.aggregates._TASKS_PER_MERGE", 4)
    raw_pins = spark.range(1, 400_001, numPartitions=16).selectExpr(
        "'pottery' AS category",
        "string(id % 150000) AS unique_id",
        "string(NULL) AS image_src",
        "if(id <= 300000, string(id), NULL) AS follower_count",
    )
    assert collect_tuples(volume.estimate_distinct_counts(raw_pins)) == [
        ("pottery", 400_000, approx_count(150_000), 0)
    ]
    assert sorted(collect_tuples(followers.estimated_quantiles(raw_pins))) == [
        (percentile, pytest.approx(percentile * 3_000, abs=300), 300_000)
        for percentile in range(1, 100)
    ]


def test_follower_quantiles_preserve_bigint_precision(spark):
    raw_pins = create_df(spark, [{"follower_count": "9" * 18}], record.RAW_SCHEMA)
    quantiles = collect_tuples(followers.estimated_quantiles(raw_pins))
    assert {value for _, value, _ in quantiles} == {10**18 - 1}


def test_frequent_tags(spark, any_data):
    tag_lists = run_duckdb(any_data, f"SELECT tag_list FROM {sql.DECODED_MESSAGES}")[
        "tag_list"
    ]
    assert_frequent_tags_within_bounds(
        stream_frequent_tags(spark, any_data), tag_lists.to_pylist()
    )


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rng, tag_lists = random.Random(7), []
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    stream_run = StreamRun(str(tmp_path / "progress"))
    for run_index in range(3):
        rare_tags = [[f"rare-{rng.random()}" for _ in range(30)] for _ in range(1_000)]
        common_tags = [
            [f"tag-{int(rng.paretovariate(0.5))}" for _ in range(9)] for _ in rare_tags
        ]
        new_tag_lists = [
            ",".join([*rare, *common, f"run-{run_index}"])
            for rare, common in zip(rare_tags, common_tags)
        ]
        messages = [
            make_message(i, tag_list=tags)
            for i, tags in enumerate(new_tag_lists, len(tag_lists))
        ]
        add_parquet_file(tmp_path / "topic", messages, record.MESSAGE_SCHEMA)
        tag_lists += new_tag_lists
        frequent_tags = track_frequent_tags(
            topic, str(tmp_path / "tags"), stream_run
        ).read()
        assert_frequent_tags_within_bounds(frequent_tags, tag_lists)


def test_every_pin_gets_a_split_and_a_category_from_training_set(spark, any_data):
    result = collect_tuples(predict_missing_category(spark, any_data))
    assert_same_rows(
        [row[:2] for row in result], list(get_first_categories(any_data).items())
    )
    train_categories = {category for _, category, role, _ in result if role == "train"}
    for pin_id, category, role, predicted in result:
        labelled_role = "test" if pin_id.endswith(("0", "1", "2")) else "train"
        assert role == ("unlabelled" if category is None else labelled_role)
        assert predicted in train_categories


def test_predictions_are_accurate_without_label_leakage(spark, sample_data):
    pins = Dataset(spark, sample_data).served_pins()
    predictions = models.predict_categories(pins)
    held_out = predictions.pins.filter("role = 'test'").collect()
    correct_count = sum(row.category == row.predicted_category for row in held_out)
    assert predictions.accuracy == pytest.approx(correct_count / len(held_out))
    assert predictions.accuracy > 0.8

    masked_category = when(col("unique_id").rlike("[012]$"), "hidden").otherwise(
        col("category")
    )
    masked_predictions = models.predict_categories(
        pins.withColumn("category", masked_category).repartition(5)
    )
    prediction_cols = ["unique_id", "predicted_category"]
    assert_same_rows(
        masked_predictions.pins.select(prediction_cols),
        predictions.pins.select(prediction_cols),
    )


@pytest.mark.parametrize(
    ("labelled_id", "choice"), [("pin-0", None), ("pin-9", "pottery")]
)
def test_prediction_with_zero_or_one_training_category(spark, labelled_id, choice):
    rows = [{"unique_id": labelled_id, "category": "pottery"}, {"unique_id": "other"}]
    predictions = models.predict_categories(
        create_df(spark, rows, record.STORED_SCHEMA)
    )
    assert [row.predicted_category for row in predictions.pins.collect()] == [
        choice,
        choice,
    ]


def test_prediction_supports_high_cardinality_categories(spark):
    rows = [
        {
            "unique_id": f"{i}-{suffix}",
            "category": f"kind {i}",
            "title": f"A nice thing{i}",
        }
        for i in range(1_000)
        for suffix in ("0", "9")
    ]
    predictions = models.predict_categories(
        create_df(spark, rows, record.STORED_SCHEMA)
    )
    assert predictions.accuracy == 1
    assert predictions.pins.select("predicted_category").distinct().count() == 1_000


def test_prediction_does_not_shuffle_every_pin_category_pair(spark):
    # One token is associated with half of the 400 categories and appears in every unlabelled pin.
    rows = [
        {
            "unique_id": f"{i}-{suffix}",
            "category": f"kind {i}",
            "title": f"thing{i} half{i % 2}",
        }
        for i in range(400)
        for suffix in "6789"
    ]
    rows += [
        {"unique_id": f"new-{i}", "title": f"thing{i % 400} half0"}
        for i in range(4_000)
    ]
    pins = create_df(spark, rows, record.STORED_SCHEMA)
    predictions, rows_moved = measure_rows_moved(
        spark, lambda: models.predict_categories(pins)
    )
    result = predictions.pins.filter("role = 'unlabelled'").select(
        "unique_id", "predicted_category"
    )
    assert_same_rows(result, [(f"new-{i}", f"kind {i % 400}") for i in range(4_000)])
    assert rows_moved < 30 * len(rows)


def test_theme_clustering_converges_before_max_iterations(
    spark, sample_data, monkeypatch
):
    fitted_models = []
    original_fit = models.KMeans.fit
    monkeypatch.setattr(
        models.KMeans,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    models.find_themes(Dataset(spark, sample_data).served_pins())
    assert 1 < fitted_models[0].summary.numIter < fitted_models[0].getMaxIter()


def test_every_pin_gets_a_theme(spark, any_data):
    result = collect_tuples(discover_pin_themes(spark, any_data))
    assert_same_rows(
        [row[:2] for row in result], list(get_first_categories(any_data).items())
    )
    assert {theme for _, _, theme in result} <= set(range(40))


def test_themes_align_with_categories_regardless_of_partitioning(spark, sample_data):
    pins = Dataset(spark, sample_data).served_pins()
    result = collect_tuples(models.find_themes(pins))
    counts_by_theme = defaultdict(Counter)
    for _, category, theme in result:
        counts_by_theme[theme][category] += category is not None
    majority_count = sum(max(counts.values()) for counts in counts_by_theme.values())
    assert (
        majority_count / sum(counts.total() for counts in counts_by_theme.values())
        > 0.55
    )
    assert_same_rows(models.find_themes(pins.repartition(5)), result)


def test_pins_without_text_get_a_theme(spark):
    pins = create_df(
        spark, [{"unique_id": "a"}, {"unique_id": "b"}], record.STORED_SCHEMA
    )
    assert sorted(collect_tuples(models.find_themes(pins))) == [
        ("a", None, 0),
        ("b", None, 0),
    ]
