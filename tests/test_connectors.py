"""Tests for topic and archive connectors and address parsing.

Kafka and Cassandra are replaced by fake data sources that record the options and rows they receive.
"""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from eventpipe import record
from eventpipe.plans.archive import compact, read_events
from eventpipe.plans.serving import refresh
from eventpipe.sources.addresses import (
    open_archive,
    open_objects,
    open_table,
    open_topic,
)
from eventpipe.sources.archives import JsonLinesArchive, ObjectFiles, PackedObjects
from eventpipe.sources.jdbc import JdbcTable
from eventpipe.sources.tables import Batch, FolderTable
from eventpipe.sources.topics import FolderTopic
from eventpipe.streaming.archiving import archive_topic
from eventpipe.streaming.runner import StreamRun
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at_minute,
    create_df,
    make_message,
    make_posted_record,
    collect_tuples,
)


def register_fake_format(
    spark, format_name: str, log_path: Path, schema: str, rows: list[tuple]
):
    """Register a fake data source yielding `rows` and return a getter for its last logged call."""

    class FakeConnector(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.note = options

        def read(self, partition):
            log_path.write_text(json.dumps(self.note))
            yield from rows

        def write(self, iterator):
            written_rows = [row.asDict() for row in iterator]
            log_path.write_text(
                json.dumps(
                    self.note | {"rows": written_rows}, default=lambda b: b.decode()
                )
            )
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return schema

        def reader(self, schema):
            return FakeConnector(dict(self.options))

        def writer(self, schema, overwrite):
            return FakeConnector({**self.options, "overwrite": overwrite})

    spark.dataSource.register(FakeDataSource)
    return lambda: json.loads(log_path.read_text())


def test_kafka_writes_unkeyed_values_and_reads_from_earliest_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("eventpipe.sources.topics.KAFKA_FORMAT", "broker")
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    get_last_call = register_fake_format(
        spark, "broker", tmp_path / "log", schema, [(None, b"{}", 2, 9, at_minute(0))]
    )
    topic = open_topic(spark, "kafka://one:9092,two:9092/pins?kafka.acks=all")
    options = {"kafka.bootstrap.servers": "one:9092,two:9092", "kafka.acks": "all"}

    topic.publish(spark.sql("SELECT '{}' AS payload, 1 AS event_no"))
    assert get_last_call() == options | {
        "topic": "pins",
        "overwrite": False,
        "rows": [{"value": "{}"}],
    }
    assert collect_tuples(topic.read()) == [(2, 9, at_minute(0), b"{}")]
    assert get_last_call() == options | {
        "subscribe": "pins",
        "startingoffsets": "earliest",
        "maxrecordsperpartition": "500000",
    }
    assert collect_tuples(topic.read_from(at_minute(0))) == [
        (2, 9, at_minute(0), b"{}")
    ]
    replay_options = {
        "startingtimestamp": "1741564800000",
        "startingoffsetsbytimestampstrategy": "latest",
    }
    assert replay_options.items() <= get_last_call().items()
    assert topic.read_stream().isStreaming
    assert topic.read_stream().dtypes == list(record.MESSAGE_SCHEMA.items())


def test_cassandra_truncates_only_on_overwrite(spark, tmp_path):
    format_name = "org.apache.spark.sql.cassandra"
    get_last_call = register_fake_format(
        spark, format_name, tmp_path / "log", "ind int", [(7,)]
    )
    table = open_table(spark, "cassandra://db:9042/shop/pins", {"ind": "bigint"})
    options = {
        "keyspace": "shop",
        "table": "pins",
        "spark.cassandra.connection.host": "db",
        "spark.cassandra.connection.port": "9042",
    }
    expected_write = options | {"rows": [{"ind": 1}]}

    table.overwrite(spark.sql("SELECT 1 AS ind"))
    assert get_last_call() == expected_write | {
        "overwrite": True,
        "confirm.truncate": "true",
    }
    table.append_once(spark.sql("SELECT 1 AS ind"), Batch("stream", 0))
    assert get_last_call() == expected_write | {"overwrite": False}
    assert (collect_tuples(table.read()), get_last_call()) == ([(7,)], options)


def test_address_scheme_selects_connector(spark):
    url = "jdbc:postgresql://db/live?ssl=true"
    options = {"driver": "org.postgresql.Driver", "numPartitions": "4"}
    jdbc_table = open_table(spark, f"{url}#pins?numPartitions=4", record.STORED_SCHEMA)
    assert jdbc_table == JdbcTable(spark, url, "pins", record.STORED_SCHEMA, options)
    assert open_table(spark, "s3a://b/t", record.RAW_SCHEMA) == FolderTable(
        spark, "s3a://b/t", record.RAW_SCHEMA
    )
    assert open_topic(spark, "/topic") == FolderTopic(spark, "/topic")
    assert open_archive(spark, "objects") == JsonLinesArchive(spark, "objects")
    assert open_archive(spark, "objects:s3a://b") == ObjectFiles(spark, "s3a://b")
    assert open_archive(spark, "packed:/days") == PackedObjects(spark, "/days")


def test_rejects_incomplete_addresses(spark):
    for address in ("jdbc:postgresql://db/live", "cassandra://db/shop"):
        with pytest.raises(ValueError, match="is addressed as"):
            open_table(spark, address, record.STORED_SCHEMA)
    with pytest.raises(ValueError, match="is addressed as"):
        open_topic(spark, "kafka://one:9092")
    with pytest.raises(ValueError, match="objects:FOLDER"):
        open_objects(spark, "/lines")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FolderTable(spark, str(tmp_path / "mistyped"), record.RAW_SCHEMA).read()


def test_offsets_increase_across_publishes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for payload in ("first", "second"):
        topic.publish(
            spark.range(0, 10, numPartitions=3).selectExpr(f"'{payload}' AS payload")
        )
    messages = topic.read().orderBy("msg_offset").collect()
    assert [row.msg_value for row in messages] == [b"first"] * 10 + [b"second"] * 10
    assert len({(row.msg_partition, row.msg_offset) for row in messages}) == 20


def test_publish_does_not_rescan_topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    payloads = spark.sql("SELECT '{}' AS payload")
    topic.publish_batch(payloads, Batch("stream", 0))
    (first_file,) = tmp_path.rglob("*.parquet")
    first_file.write_text("made-up damage that fails any query which opens this file")
    topic.publish_batch(payloads, Batch("stream", 1))
    assert (
        spark.read.parquet(str(tmp_path / "stream-0000000001")).first().msg_offset > 0
    )


def test_refresh_loads_object_files_into_serving_table(spark, tmp_path):
    (tmp_path / "events").mkdir()
    for i, body in enumerate(
        [json.dumps(make_posted_record(title=""), indent=1), "{", " \n"]
    ):
        (tmp_path / f"events/{i}.json").write_text(body)
    serving = FolderTable(spark, str(tmp_path / "serving"), record.STORED_SCHEMA)
    refresh(ObjectFiles(spark, str(tmp_path)), serving)
    assert_same_rows(
        serving.read().select("title", "follower_count", "save_location"),
        [(None, 25_000, "/media/pottery"), (None, None, None)],
    )


@pytest.mark.parametrize("events_per_file", [0, 1])
def test_archive_preserves_byte_order_mark_at_any_position(
    spark, tmp_path, events_per_file
):
    bodies = ["\ufeff{}", "\ufeff{}", " \ufeff", "\ufeff\ufeff", " {}", "{}\ufeff"]
    messages = [
        make_message(i) | {"msg_value": body.encode()} for i, body in enumerate(bodies)
    ]
    add_parquet_file(tmp_path / "topic", messages, record.MESSAGE_SCHEMA)
    streamed_archive, copied_archive = (
        JsonLinesArchive(spark, str(tmp_path / name), events_per_file) for name in "ab"
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    archive_topic(topic, streamed_archive, StreamRun(str(tmp_path / "progress")))
    copied_archive.append(streamed_archive.bodies())
    assert_same_rows(copied_archive.bodies(), [(body,) for body in bodies])


def test_object_files_reads_whole_files_and_skips_non_event_keys(spark, tmp_path):
    events = {
        "events/0.json": json.dumps(make_posted_record(), indent=2),
        "events/7.json": "[1, 2]",
    }
    non_events = dict.fromkeys(
        ["events/1.json.tmp", "events/events/2.json", "trial/3.json"], "{}"
    )
    for key, body in (events | non_events).items():
        (tmp_path / "bucket" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bucket" / key).write_text(body)

    archive = ObjectFiles(spark, str(tmp_path / "bucket"))
    assert (
        dict(collect_tuples(archive.objects().select("object_key", "body"))) == events
    )
    assert_same_rows(
        read_events(archive.bodies()).select("category"), [("pottery",), (None,)]
    )
    sink = FolderTable(spark, str(tmp_path / "streamed"), record.OBJECT_SCHEMA)
    stream_run = StreamRun(str(tmp_path / "progress"))
    stream_run.for_each_batch(archive.object_stream(), sink.append_once)
    assert_same_rows(sink.read(), archive.objects())


def test_object_files_prunes_files_by_modification_time(spark, tmp_path):
    (tmp_path / "events").mkdir()
    for i, minute in enumerate([-60, -0.005, 0, 60]):
        (tmp_path / f"events/{i}.json").write_text("{}")
        os.utime(tmp_path / f"events/{i}.json", (0, at_minute(minute).timestamp()))
    recent_objects = ObjectFiles(spark, str(tmp_path)).objects(since=at_minute(0))
    assert_same_rows(
        recent_objects,
        [("events/2.json", at_minute(0), "{}"), ("events/3.json", at_minute(60), "{}")],
    )
    assert not any(path.endswith("/0.json") for path in recent_objects.inputFiles())


def test_compacted_archive_streams_all_rows_and_prunes_old_partitions(spark, tmp_path):
    rows = [
        (f"events/{i}.json", at_minute(minute), "{}")
        for i, minute in enumerate([-1, 4, 5])
    ]
    objects = create_df(
        spark,
        [dict(zip(record.OBJECT_SCHEMA, row)) for row in rows],
        record.OBJECT_SCHEMA,
    )
    archive = PackedObjects(spark, str(tmp_path / "packed"))
    compact(objects, archive.path)
    sink = FolderTable(spark, str(tmp_path / "streamed"), record.OBJECT_SCHEMA)
    stream_run = StreamRun(str(tmp_path / "progress"))
    stream_run.for_each_batch(archive.object_stream(), sink.append_once)
    assert_same_rows(sink.read(), rows)

    (older_file,) = (tmp_path / "packed/stored_day=2025-03-09").glob("*.parquet")
    older_file.write_text("made-up damage that fails any query which opens this file")
    assert collect_tuples(archive.objects(since=at_minute(5))) == rows[2:]


def test_archive_supports_mixed_compression(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = str(tmp_path / "archive")
    for i, compression in enumerate(["none", "gzip"]):
        add_parquet_file(tmp_path / "topic", [make_message(i)], record.MESSAGE_SCHEMA)
        archive = JsonLinesArchive(spark, path, compression=compression)
        archive_topic(topic, archive, StreamRun(str(tmp_path / "progress")))
    assert sorted(file.suffix for file in Path(path).glob("part-*")) == [".gz", ".txt"]
    assert (
        collect_tuples(JsonLinesArchive(spark, path).bodies())
        == [(json.dumps(make_posted_record()),)] * 2
    )


def test_archive_supports_one_event_per_file_and_enforces_single_writer(
    spark, tmp_path
):
    add_parquet_file(
        tmp_path / "topic", [make_message(i) for i in range(3)], record.MESSAGE_SCHEMA
    )
    archive = JsonLinesArchive(spark, str(tmp_path / "archive"), events_per_file=1)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    archive_topic(topic, archive, StreamRun(str(tmp_path / "progress")))
    files = (tmp_path / "archive").glob("part-*")
    assert [json.loads(path.read_text()) for path in files] == [
        make_posted_record()
    ] * 3
    with pytest.raises(ValueError, match="A stream writes"):
        archive.append(archive.bodies())
