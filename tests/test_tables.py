"""Tests for folder tables, keyed tables, and JDBC tables backed by an in-memory Derby database."""

import shutil
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from eventpipe import record
from eventpipe.plans.layers import repair_speed_table
from eventpipe.scratch import cached
from eventpipe.sources.archives import PackedObjects
from eventpipe.sources.dataset import Dataset
from eventpipe.sources.files import Location, ManagedFolder
from eventpipe.sources.jdbc import CREDENTIAL_ENV_VARS, JdbcTable
from eventpipe.sources.journal import ConcurrentWriteError, rewrite, read_with_recovery
from eventpipe.sources.keyed import MERGE_FACTOR, KeyedTable
from eventpipe.sources.tables import Batch, FolderTable
from eventpipe.streaming.runner import StreamRun
from eventpipe.streaming.speed import write_speed_table
from tests.support import (
    add_parquet_file,
    assert_matches_reference_sql,
    assert_same_rows,
    at_minute,
    create_df,
    collect_tuples,
)

SCHEMA = {"name": "string", "amount": "bigint"}


def create_pairs_df(spark, *pairs):
    return create_df(spark, [dict(zip(SCHEMA, pair)) for pair in pairs], SCHEMA)


def read_sorted_rows(table) -> list[tuple]:
    return sorted(collect_tuples(table.read()))


class FailingRenameFileSystem:
    """File system wrapper whose rename fails after a given number of calls."""

    def __init__(self, spark, renames: int):
        self._real = Location(spark, "/")._file_system
        self._renames = renames

    def __getattr__(self, name):
        return getattr(self._real, name)

    def rename(self, source, target) -> bool:
        self._renames -= 1
        return self._renames >= 0 and self._real.rename(source, target)


@pytest.fixture
def database(spark, tmp_path) -> str:
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "jdbc"])
def table(request, spark, tmp_path, database):
    if request.param == "jdbc":
        return JdbcTable(spark, database, "amounts", SCHEMA)
    return FolderTable(spark, str(tmp_path / "amounts"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable.create(spark, str(tmp_path), SCHEMA, ["name"])


def test_overwrite_replaces_and_append_adds(spark, table):
    table.append_once(create_pairs_df(spark, ("old", 0)), Batch("stream", 0))
    table.overwrite(create_pairs_df(spark, ("a", 1)))
    table.append(spark.sql("SELECT 2 AS amount, 'dropped' AS extra, 'b' AS name"))
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_append_once_is_idempotent_per_stream_and_batch(spark, table):
    for batch in [Batch("one", 0), Batch("one", 1), Batch("one", 1), Batch("two", 0)]:
        table.append_once(create_pairs_df(spark, tuple(batch)), batch)
    assert read_sorted_rows(table) == [("one", 0), ("one", 1), ("two", 0)]


def test_append_once_skips_replayed_batch_after_rewrite(spark, table, tmp_path):
    for _ in range(2):
        table.append_once(create_pairs_df(spark, ("a", 1)), Batch("a-stream", 7))
        rewrite(table, lambda df: df, str(tmp_path / "journal"))
    table.append_once(create_pairs_df(spark, ("b", 2)), Batch("a-stream", 8))
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    ("table", "moves"),
    [("folder", True), ("folder", False), ("jdbc", False)],
    indirect=["table"],
)
@pytest.mark.parametrize("rows_written", [None, 0, 1, 2])
def test_recovery_preserves_rows_appended_after_interrupted_rewrite(
    spark, table, tmp_path, monkeypatch, rows_written, moves
):
    monkeypatch.setattr(ManagedFolder, "can_move_to", lambda *_: moves)
    journal_dir = str(tmp_path / "journal")
    original_overwrite = type(table).overwrite
    table.append(create_pairs_df(spark, ("a", 1), ("b", 2), ("stale", 0)))

    def interrupt_overwrite(self, df):
        if rows_written is not None:
            original_overwrite(self, df.limit(rows_written))
        raise InterruptedError

    for new_row in [("c", 3), ("d", 4)]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(type(table), "overwrite", interrupt_overwrite)
            rewrite(table, lambda df: df.filter("amount > 0"), journal_dir)
        table.append(create_pairs_df(spark, new_row))
    expected = [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    assert sorted(collect_tuples(read_with_recovery(table, journal_dir))) == expected
    rewrite(table, lambda df: df, journal_dir)
    assert read_sorted_rows(table) == expected


def test_interrupted_rewrite_does_not_undo_later_overwrite(
    spark, tmp_path, monkeypatch
):
    table = FolderTable(spark, str(tmp_path / "table"), SCHEMA)
    journal_dir = str(tmp_path / "journal")
    table.overwrite(create_pairs_df(spark, ("old", 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FolderTable, "overwrite", lambda *_: 1 / 0)
        rewrite(table, lambda df: df, journal_dir)
    table.overwrite(create_pairs_df(spark, ("refreshed", 2)))
    rewrite(table, lambda df: df, journal_dir)
    assert read_sorted_rows(table) == [("refreshed", 2)]


def test_interrupted_move_does_not_lose_or_duplicate_rows(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "a table"
    journal_dir = tmp_path / "a journal"
    table = FolderTable(spark, str(table_dir), SCHEMA)
    expected = [("a", 1), ("a", 1), ("", 2), (None, 3), (None, None)]
    table.append(create_pairs_df(spark, *expected))

    for new_row in [("b", 4), ("a", 1)]:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="Could not move"
        ):
            patch.setattr(
                ManagedFolder, "_file_system", FailingRenameFileSystem(spark, renames=1)
            )
            rewrite(
                table, lambda df: df.repartitionByRange(3, "amount"), str(journal_dir)
            )
        assert not (table_dir / "_SUCCESS").exists()
        # Simulate an interrupted cross-disk move, which copies a file before deleting the source.
        shutil.copy(max(journal_dir.rglob("*.parquet")), table_dir)
        table.append(create_pairs_df(spark, new_row))
        expected.append(new_row)

    rewrite(table, lambda df: df, str(journal_dir))
    assert_same_rows(table.read(), expected)
    assert (table_dir / "_SUCCESS").exists()


def test_rewrite_preserves_archive_partitioning_by_day(spark, tmp_path):
    table = PackedObjects(spark, str(tmp_path / "archive")).table()
    table.overwrite(
        create_df(
            spark,
            [{"stored_at": at_minute(0)}, {"stored_at": at_minute(24 * 60)}],
            table.schema,
        )
    )
    rewrite(table, lambda df: df, str(tmp_path / "journal"))
    partitions = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert partitions == {"stored_day=2025-03-10", "stored_day=2025-03-11"}


@pytest.mark.parametrize("obstacle", ["other file system", "refused rename"])
def test_rewrite_falls_back_to_copy_when_files_cannot_be_moved(
    spark, tmp_path, monkeypatch, obstacle
):
    if obstacle == "refused rename":
        monkeypatch.setattr(
            ManagedFolder, "_file_system", FailingRenameFileSystem(spark, renames=0)
        )
    else:
        monkeypatch.setattr(
            ManagedFolder, "uri", lambda folder: f"hdfs://elsewhere{folder.path}"
        )
    table = FolderTable(spark, str(tmp_path / "table"), SCHEMA)
    table.append(create_pairs_df(spark, ("a", 1), ("a", 1), (None, 2), ("stale", 0)))
    rewrite(table, lambda df: df.filter("amount > 0"), str(tmp_path / "journal"))
    assert_same_rows(table.read(), [("a", 1), ("a", 1), (None, 2)])


def test_rewrite_refreshes_cached_table(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "table"), SCHEMA)
    table.append(create_pairs_df(spark, ("a", 1), ("stale", 0)))
    with cached(table.read()) as cached_df:
        assert cached_df.count() == 2
        rewrite(table, lambda df: df.filter("amount > 0"), str(tmp_path / "journal"))
        assert read_sorted_rows(table) == [("a", 1)]
        rewrite(table, lambda df: df.filter("amount > 1"), str(tmp_path / "journal"))
        assert read_sorted_rows(table) == []


def test_jdbc_read_uses_multiple_partitions(spark, database):
    table = JdbcTable(spark, database, "amounts", SCHEMA, {"numPartitions": "4"})
    rows = [("a", amount) for amount in [None, -(2**63), 2**40, *range(-20, 20)]]
    table.append(create_pairs_df(spark, *rows))
    assert_same_rows(table.read(), rows)
    assert table.read().selectExpr("spark_partition_id()").distinct().count() == 4


def test_rewrite_aborts_on_concurrent_append(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "a table"), SCHEMA)
    table.append(create_pairs_df(spark, ("a", 1)))
    journal_dir = str(tmp_path / "journal")
    with pytest.raises(ConcurrentWriteError):
        rewrite(
            table,
            lambda df: table.append(create_pairs_df(spark, ("a", 1))) or df,
            journal_dir,
        )
    assert read_sorted_rows(table) == [("a", 1)] * 2
    rewrite(table, lambda df: df, journal_dir)
    assert read_sorted_rows(table) == [("a", 1)] * 2


def test_append_once_replaces_partially_written_batch(spark, tmp_path):
    add_parquet_file(
        tmp_path / "stream-0000000003", [{"name": "a", "amount": 1}], SCHEMA
    )
    table = FolderTable(spark, str(tmp_path), SCHEMA)
    table.append_once(create_pairs_df(spark, ("a", 1), ("b", 2)), Batch("stream", 3))
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_append_once_rolls_back_when_batch_cannot_be_recorded(spark, database):
    table = JdbcTable(spark, database, "amounts", SCHEMA)
    with pytest.raises(Py4JJavaError, match="truncation"):
        table.append_once(create_pairs_df(spark, ("a", 1)), Batch("too long " * 20, 0))
    assert read_sorted_rows(table) == []


def test_jdbc_credentials_are_read_from_environment(spark, database, monkeypatch):
    # Dummy username. Derby creates a user's tables in a schema named after that user.
    monkeypatch.setenv(CREDENTIAL_ENV_VARS["user"], "loader")
    table = JdbcTable(spark, database, "amounts", SCHEMA)
    table.append_once(create_pairs_df(spark, ("a", 1)), Batch("stream", 0))
    monkeypatch.delenv(CREDENTIAL_ENV_VARS["user"])
    assert read_sorted_rows(JdbcTable(spark, database, "loader.amounts", SCHEMA)) == [
        ("a", 1)
    ]


def test_speed_table_supports_jdbc(spark, database, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    speed_table = JdbcTable(spark, database, "speed", record.STORED_SCHEMA)
    speed_table.append(dataset.speed_pins())
    repair_speed_table(speed_table, str(tmp_path / "journal"))
    assert_matches_reference_sql(speed_table.read(), "dedupe_speed_table", odd_data)

    speed_table.overwrite(dataset.speed_pins())
    for _ in range(2):
        write_speed_table(
            dataset.topic(), speed_table, StreamRun(str(tmp_path / "progress"))
        )
        assert_matches_reference_sql(
            speed_table.read(), "stream_to_speed_table", odd_data
        )


def test_upsert_keeps_latest_row_per_key_and_compacts_parts(spark, keyed, tmp_path):
    expected = {}
    for batch_id in range(2 * MERGE_FACTOR + 2):
        updates = {f"key-{batch_id % 5}": batch_id, f"only-{batch_id}": batch_id}
        keyed.upsert(
            create_pairs_df(spark, *updates.items()), Batch("stream", batch_id)
        )
        previous_expected = expected
        expected = expected | updates
    assert read_sorted_rows(KeyedTable(spark, str(tmp_path))) == sorted(
        expected.items()
    )
    assert (
        dict(collect_tuples(keyed.read(before=Batch("stream", batch_id))))
        == previous_expected
    )
    assert len(list(tmp_path.glob("batches-*"))) == 4


def test_newest_by_takes_precedence_over_batch_order(spark, tmp_path):
    table = KeyedTable.create(
        spark, str(tmp_path), SCHEMA, ["name"], newest_by=["amount"]
    )
    for batch_id, amount in enumerate([5, 9, 7]):
        table.upsert(create_pairs_df(spark, ("a", amount)), Batch("stream", batch_id))
    assert read_sorted_rows(table) == [("a", 9)]


def test_read_returns_only_committed_batches(spark, keyed, tmp_path):
    assert read_sorted_rows(keyed) == []
    keyed.upsert(create_pairs_df(spark, ("a", 1)), Batch("stream", 0))
    add_parquet_file(
        tmp_path / "batches-0000000000-0000000001", [{"name": "partial"}], SCHEMA
    )
    assert read_sorted_rows(keyed) == [("a", 1)]
    keyed.replace(create_pairs_df(spark, ("b", 2)), Batch("stream", 1))
    assert read_sorted_rows(keyed) == [("b", 2)]


def test_cleanup_preserves_parts_from_previous_run(spark, keyed, tmp_path):
    keyed.replace(create_pairs_df(spark, ("a", 0)), Batch("stream", 0))
    reopened_table = KeyedTable(spark, str(tmp_path))
    for batch_id in range(1, 5):
        reopened_table.replace(
            create_pairs_df(spark, ("a", batch_id)), Batch("stream", batch_id)
        )
    assert sorted(int(part.name[-10:]) for part in tmp_path.glob("batches-*")) == [
        0,
        3,
        4,
    ]
    assert reopened_table.outdated() == [
        str(tmp_path / "batches-0000000000-0000000000")
    ]


def test_keyed_table_rejects_mismatched_stream_or_key(spark, keyed, tmp_path):
    keyed.upsert(create_pairs_df(spark, ("a", 1)), Batch("one", 0))
    with pytest.raises(ValueError, match="another checkpoint"):
        keyed.upsert(create_pairs_df(spark, ("a", 2)), Batch("two", 0))
    with pytest.raises(ValueError, match="another key"):
        KeyedTable.create(spark, str(tmp_path), SCHEMA, ["amount"])
