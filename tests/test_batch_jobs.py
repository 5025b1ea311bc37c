"""Tests for batch job idempotency and failure recovery."""

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, day

from eventpipe import record
from eventpipe.plans import (
    archive,
    incremental,
    ingest,
    layers,
    mending,
    serving,
    takedown,
)
from eventpipe.plans.export import CategoryExport
from eventpipe.plans.search import search
from eventpipe.sources.archives import ObjectFiles, PackedObjects
from eventpipe.sources.dataset import Dataset
from eventpipe.sources.files import Location
from eventpipe.sources.tables import FolderTable
from eventpipe.sources.topics import FolderTopic
from tests.support import (
    add_parquet_file,
    assert_matches_reference_sql,
    assert_same_rows,
    at_minute,
    create_df,
    make_message,
    make_posted_record,
    get_rows_read,
    collect_tuples,
)

MINUTES_PER_DAY = 24 * 60
DUE_MINUTE = 13 * 60 + 9


class InterruptedTable(FolderTable):
    """Table that fails mid-overwrite, after deleting the old rows and before writing new ones."""

    def overwrite(self, df):
        super().overwrite(df.limit(0))
        raise InterruptedError


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def make_objects_at(*minutes: float) -> list[dict]:
    return [
        {
            "object_key": f"events/{i}.json",
            "stored_at": at_minute(minute),
            "body": json.dumps(make_posted_record()),
        }
        for i, minute in enumerate(minutes)
    ]


def test_ingest_publishes_or_rejects_every_request(spark, odd_data, tmp_path):
    requests = Dataset(spark, odd_data).requests()
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejected = FolderTable(spark, str(tmp_path / "rejected"), ingest.REJECTED_SCHEMA)
    ingest.ingest(requests, topic, rejected)

    values = [row.msg_value for row in topic.read().collect()]
    assert values and all(value.isascii() for value in values)
    assert all(
        list(json.loads(value)) == list(record.POSTED_SCHEMA) for value in values
    )
    assert (
        len(values) + rejected.read().filter("errors <> ''").count() == requests.count()
    )
    assert rejected.read().drop("errors").exceptAll(requests).isEmpty()


def test_refresh_is_idempotent_after_failure(spark, odd_data, tmp_path):
    source = Dataset(spark, odd_data).archive()
    table = FolderTable(spark, str(tmp_path), record.CLEAN_SCHEMA)
    with pytest.raises(InterruptedError):
        serving.refresh(source, InterruptedTable(spark, table.path, table.schema))
    for _ in range(2):
        serving.refresh(source, table)
        assert_matches_reference_sql(table.read(), "daily_serving_refresh", odd_data)


def test_upsert_is_idempotent(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    table = FolderTable(spark, str(tmp_path / "serving"), record.STORED_SCHEMA)
    rejected = FolderTable(spark, str(tmp_path / "aside"), record.RAW_SCHEMA)
    table.overwrite(dataset.served_pins())
    serving.upsert(dataset.raw_pins(), table, rejected, str(tmp_path / "journal"))
    first_result = collect_tuples(table.read())
    serving.upsert(dataset.raw_pins(), table, rejected, str(tmp_path / "journal"))

    assert_same_rows(table.read(), first_result)
    assert_same_rows(
        rejected.read(), dataset.raw_pins().filter("ifnull(unique_id, '') = ''")
    )


def test_interrupted_repair_recovers_without_data_loss(spark, odd_data, tmp_path):
    table = FolderTable(spark, str(tmp_path / "speed"), record.STORED_SCHEMA)
    journal = str(tmp_path / "journal")
    table.overwrite(Dataset(spark, odd_data).speed_pins())
    for _ in range(2):
        with pytest.raises(InterruptedError):
            layers.repair_speed_table(
                InterruptedTable(spark, table.path, table.schema), journal
            )
    layers.repair_speed_table(table, journal)
    assert_matches_reference_sql(table.read(), "dedupe_speed_table", odd_data)

    repaired_count = table.read().count()
    table.append(
        create_df(spark, [{"unique_id": "added later"}] * 2, record.STORED_SCHEMA)
    )
    layers.repair_speed_table(table, journal)
    assert table.read().count() == repaired_count + 1


@pytest.mark.parametrize("job", ["repair", "trim", "upsert"])
def test_retry_preserves_row_appended_after_interruption(
    spark, odd_data, tmp_path, job
):
    dataset = Dataset(spark, odd_data)
    journal = str(tmp_path / "journal")
    rejected = FolderTable(spark, str(tmp_path / "aside"), record.RAW_SCHEMA)
    run_job = {
        "repair": lambda table: layers.repair_speed_table(table, journal),
        "trim": lambda table: layers.drop_served_rows(
            table, dataset.served_pins(), journal
        ),
        "upsert": lambda table: serving.upsert(
            dataset.raw_pins(), table, rejected, journal
        ),
    }[job]
    baseline_table, retried_table = (
        FolderTable(spark, str(tmp_path / name), record.STORED_SCHEMA) for name in "ab"
    )
    for table in (baseline_table, retried_table):
        table.overwrite(dataset.speed_pins())
        if table is retried_table:
            with pytest.raises(InterruptedError):
                run_job(InterruptedTable(spark, table.path, table.schema))
        table.append(
            create_df(spark, [{"unique_id": "added later"}], record.STORED_SCHEMA)
        )
        run_job(table)
    assert retried_table.read().filter("unique_id = 'added later'").count() == 1
    assert_same_rows(retried_table.read(), baseline_table.read())


@pytest.mark.parametrize("by_day", [False, True])
def test_archive_backfill_is_idempotent_after_interruption(
    spark, tmp_path, monkeypatch, by_day
):
    values = [b"archived", b"lost", b"\xff not UTF-8", None, b"lost", b""]
    messages = [
        make_message(9 - i) | {"msg_value": value} for i, value in enumerate(values)
    ]
    add_parquet_file(tmp_path / "topic", messages, record.MESSAGE_SCHEMA)
    existing_objects = [
        make_objects_at(0)[0] | {"object_key": "events/007.json", "body": "archived"}
    ]
    packed_archive = PackedObjects(spark, str(tmp_path / "archive"))
    if by_day:
        archive.compact(
            create_df(spark, existing_objects, record.OBJECT_SCHEMA),
            packed_archive.path,
        )
    else:
        add_parquet_file(tmp_path / "archive", existing_objects, record.OBJECT_SCHEMA)
    initial_files = list_parquet_files(tmp_path / "archive")
    original_append = FolderTable.append
    rejected = FolderTable(spark, str(tmp_path / "aside"), record.MESSAGE_SCHEMA)

    def run_backfill():
        topic = FolderTopic(spark, str(tmp_path / "topic"))
        mending.backfill_archive(
            topic, packed_archive, rejected, str(tmp_path / "journal")
        )

    def append_last_object_then_fail(table, df):
        if table is rejected:
            return original_append(table, df)
        original_append(table, df.filter("msg_offset = 8"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderTable, "append", append_last_object_then_fail)
        run_backfill()
    expected_objects = [
        ("007", "archived", None),
        ("8", "", 4),
        ("9", "lost", 5),
        ("10", "lost", 8),
    ]
    for _ in range(2):
        run_backfill()
        assert_same_rows(
            packed_archive.table().read().select("object_key", "body", "msg_offset"),
            [(f"events/{number}.json", *rest) for number, *rest in expected_objects],
        )
        assert collect_tuples(rejected.read().select("msg_value")) == [(values[2],)]
    assert initial_files < list_parquet_files(tmp_path / "archive")
    assert packed_archive.objects(since=at_minute(-1)).count() == 4


@pytest.mark.parametrize("failing", ["archive", "raw", "speed"])
def test_interrupted_takedown_completes_on_retry(spark, tmp_path, failing):
    def make_pins(*pairs):
        return [
            {"unique_id": pin_id, "image_src": image_src, "title": "stays"}
            for pin_id, image_src in pairs
        ]

    def to_archive_objects(records):
        bodies = [*map(json.dumps, records), '{"image_src": "gone"']
        return [
            {"object_key": "stray", "stored_at": at_minute(0), "body": body}
            for body in bodies
        ]

    pins_to_keep = make_pins(
        ("b", "fine"), ("b", "fine"), ("", "fine"), ("A", "Gone"), (None, None)
    )
    pins_to_delete = make_pins(("a", "fine"), ("c", None), ("", "gone"), (None, "gone"))
    store_specs = {
        "archive": (record.OBJECT_SCHEMA, to_archive_objects, make_pins(("a", "gone"))),
        "raw": (record.RAW_SCHEMA, list, make_pins(("c", "gone"))),
        "speed": (record.STORED_SCHEMA, list, []),
    }
    stores, journal = {}, str(tmp_path / "journal")
    for name, (schema, to_rows, image_matches) in store_specs.items():
        add_parquet_file(
            tmp_path / name,
            to_rows(pins_to_keep + pins_to_delete + image_matches),
            schema,
        )
        stores[name] = FolderTable(spark, str(tmp_path / name), schema)

    failing_table = InterruptedTable(
        spark, stores[failing].path, stores[failing].schema
    )
    with pytest.raises(InterruptedError):
        takedown.take_down(["gone"], stores | {failing: failing_table}, journal)
    takedown.take_down(["gone"], stores, journal)
    for name, (schema, to_rows, _) in store_specs.items():
        assert_same_rows(
            stores[name].read(), create_df(spark, to_rows(pins_to_keep), schema)
        )


def test_takedown_scans_store_at_most_twice(spark, tmp_path):
    pins_to_keep = [
        {"unique_id": pin_id, "image_src": "fine"} for pin_id in ("b", "", None)
    ] * 30 + [{}] * 10
    pins_to_delete = [
        {"unique_id": "a", "image_src": "gone"},
        {"unique_id": "a"},
        {"image_src": "gone"},
    ]
    add_parquet_file(
        tmp_path / "speed", pins_to_keep + pins_to_delete, record.STORED_SCHEMA
    )
    table = FolderTable(spark, str(tmp_path / "speed"), record.STORED_SCHEMA)
    last_stage_id = max(get_rows_read(spark), default=-1)
    takedown.take_down(["gone"], {"speed": table}, str(tmp_path / "journal"))
    rows_read = sum(
        row_count
        for stage_id, row_count in get_rows_read(spark).items()
        if stage_id > last_stage_id
    )
    assert rows_read < 2.1 * len(pins_to_keep + pins_to_delete)
    assert_same_rows(table.read(), create_df(spark, pins_to_keep, record.STORED_SCHEMA))


def test_daily_load_picks_up_late_compacted_object_on_next_run(spark, tmp_path):
    objects = create_df(
        spark,
        make_objects_at(
            -MINUTES_PER_DAY, DUE_MINUTE - 60, DUE_MINUTE - 9, MINUTES_PER_DAY
        ),
        record.OBJECT_SCHEMA,
    )
    source = PackedObjects(spark, str(tmp_path / "archive"))
    target = tmp_path / "loaded"
    table = incremental.DailyLoad(spark, str(target))
    archive.compact(objects.limit(2), source.path)
    table.run(source, date(2025, 3, 10))
    initial_files = list_parquet_files(target)

    (processed_file,) = list_parquet_files(tmp_path / "archive/stored_day=2025-03-09")
    processed_file.write_text(
        "made-up damage that fails any query which opens this file"
    )
    archive.compact(objects.offset(1), source.path)
    for _ in range(2):
        table.run(source, date(2025, 3, 11))
        load_days = table.read().orderBy("object_key").select(day("load_date"))
        assert collect_tuples(load_days) == [(9,), (10,), (10,), (11,)]
    assert initial_files < list_parquet_files(target)


def test_daily_load_picks_up_late_arriving_object_file(spark, tmp_path):
    (tmp_path / "events").mkdir()
    table = incremental.DailyLoad(spark, str(tmp_path / "loaded"))
    for count, name in enumerate(["1", "a [late] 100%"], 1):
        (tmp_path / f"events/{name}.json").write_text("{}")
        os.utime(tmp_path / f"events/{name}.json", (0, at_minute(-count).timestamp()))
        table.run(ObjectFiles(spark, str(tmp_path)), date(2025, 3, 10))
        assert table.read().count() == count


def test_daily_load_writes_only_new_events(spark, tmp_path):
    add_parquet_file(
        tmp_path / "archive",
        make_objects_at(
            DUE_MINUTE - 0.001, DUE_MINUTE, 3 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY
        ),
        record.OBJECT_SCHEMA,
    )
    source = PackedObjects(spark, str(tmp_path / "archive"))
    target = tmp_path / "loaded"

    def run_and_get_load_days(run_date: date) -> list[int]:
        table = incremental.DailyLoad(spark, str(target))
        table.run(source, run_date)
        return sorted(row.load_date.day for row in table.read().collect())

    assert run_and_get_load_days(date(2025, 3, 10)) == [10]
    initial_files = list_parquet_files(target)
    assert run_and_get_load_days(date(2025, 3, 10)) == [10]
    assert run_and_get_load_days(date(2025, 3, 14)) == [10, 11, 13]
    assert run_and_get_load_days(date(2025, 3, 11)) == [10, 11, 13]
    assert initial_files < list_parquet_files(target)


def test_daily_load_writes_no_duplicates_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    add_parquet_file(
        tmp_path / "archive",
        make_objects_at(0, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY),
        record.OBJECT_SCHEMA,
    )
    source = PackedObjects(spark, str(tmp_path / "archive"))
    table = incremental.DailyLoad(spark, str(tmp_path / "loaded"))

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", fail)
        table.run(source, date(2025, 3, 11))
    table.run(source, date(2025, 3, 12))
    assert sorted(row.load_date.day for row in table.read().collect()) == [10, 11, 12]


def test_daily_load_raises_before_scheduled_time(spark, odd_data, tmp_path):
    table = incremental.DailyLoad(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not due"):
        table.run(
            Dataset(spark, odd_data).archive(),
            date(2025, 3, 10),
            now=at_minute(DUE_MINUTE - 1),
        )


def test_recompacting_one_day_leaves_other_partitions_unchanged(spark, tmp_path):
    objects = create_df(
        spark,
        make_objects_at(-0.001, 0, 1, MINUTES_PER_DAY - 0.001, MINUTES_PER_DAY),
        record.OBJECT_SCHEMA,
    )
    compacted_rows = collect_tuples(archive.compact(objects, str(tmp_path)))
    initial_files = list_parquet_files(tmp_path)
    assert len(initial_files) == 3

    assert archive.compact(objects, str(tmp_path), date(2025, 3, 10)).count() == 3
    assert {
        path.parent.name for path in initial_files - list_parquet_files(tmp_path)
    } == {"stored_day=2025-03-10"}
    assert_same_rows(PackedObjects(spark, str(tmp_path)).objects(), objects)
    assert_same_rows(archive.compact(objects, str(tmp_path)), compacted_rows)


def test_compaction_handles_unset_timestamps(spark, tmp_path):
    unset_timestamp = datetime(1, 1, 1, tzinfo=UTC)
    objects = create_df(
        spark,
        [make_objects_at(0)[0] | {"stored_at": unset_timestamp}],
        record.OBJECT_SCHEMA,
    )
    compacted = archive.compact(objects, str(tmp_path))
    assert collect_tuples(compacted.select("stored_at", "stored_day")) == [
        (unset_timestamp, unset_timestamp.date())
    ]


def test_compaction_detects_incomplete_partition(spark, tmp_path, monkeypatch):
    objects = create_df(
        spark, make_objects_at(0, 1, MINUTES_PER_DAY), record.OBJECT_SCHEMA
    )

    def drop_one_object(df, *_):
        return df.filter("object_key <> 'events/1.json'")

    monkeypatch.setattr(type(objects), "hint", drop_one_object)
    with pytest.raises(archive.IncompleteCopyError, match=r"on 2025-03-10\.$"):
        archive.compact(objects, str(tmp_path))


def test_export_overwrites_previous_output(spark, odd_data, tmp_path):
    export = CategoryExport(spark, str(tmp_path))
    export.write(create_df(spark, [{"category": "gone"}], record.STORED_SCHEMA))
    export.write(Dataset(spark, odd_data).served_pins())
    assert_matches_reference_sql(export.read(), "export_serving_by_category", odd_data)

    partition_dirs = {path.parent.name.lower() for path in list_parquet_files(tmp_path)}
    assert all(name.isascii() for name in partition_dirs)
    assert len(partition_dirs) == export.read().select("category").distinct().count()


def test_category_filter_prunes_other_partitions(spark, tmp_path):
    export = CategoryExport(spark, str(tmp_path))
    categories = ["a/b", "pottery", None]
    export.write(
        create_df(
            spark,
            [{"category": name, "ind": 1} for name in categories],
            record.STORED_SCHEMA,
        )
    )
    for path in list_parquet_files(tmp_path):
        if "a-b" not in path.parent.name:
            path.write_text("made-up damage that fails any query which opens this file")
    result = export.read().filter(col("category") == "a/b").select("category", "ind")
    assert collect_tuples(result) == [("a/b", 1)]


def test_run_sql_executes_arbitrary_query_on_named_tables(spark):
    pins = create_df(spark, [{"ind": 1}, {"ind": 2}], record.STORED_SCHEMA)
    statement = """
        SELECT ind, '{braces}' FROM old_pins EXCEPT SELECT ind + 1, '{braces}' FROM new_pins"""
    result = serving.run_sql(spark, statement, {"old_pins": pins, "new_pins": pins})
    assert collect_tuples(result) == [(1, "{braces}")]


def test_search_matches_unicode_terms_case_insensitively(spark):
    rows = [
        {"unique_id": "both", "title": "GRÖSSE ΟΔΟΣ.Α", "tag_list": "οδος"},
        {"unique_id": "split", "title": "grösse"},
        {"unique_id": "split", "title": "οδος"},
        {"unique_id": "across fields", "title": "οδος grö", "description": "sse"},
    ]
    pins = create_df(spark, rows, record.STORED_SCHEMA)
    assert collect_tuples(search(pins, ["Grösse", "ΟΔΟΣ", "grösse"])) == [("both", 3)]
    with pytest.raises(ValueError, match="at least one"):
        search(pins, [])
