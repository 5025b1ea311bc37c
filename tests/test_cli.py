"""In-process tests for the command-line interface."""

import shlex

import pytest

from eventpipe import record
from eventpipe.cli import main
from eventpipe.queries import sql
from eventpipe.sources.tables import FolderTable
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_reference_sql,
    assert_same_rows,
    run_duckdb,
)


@pytest.fixture
def run(spark, odd_data, tmp_path):
    """Return a CLI runner that replaces DATA with the dataset path and OUT with a temp directory."""

    def run_command(command: str) -> None:
        main(
            shlex.split(command.replace("DATA", odd_data).replace("OUT", str(tmp_path)))
        )

    return run_command


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(
        str(tmp_path / name), recursiveFileLookup=True
    )


TOPIC_ARGS = "--topic DATA/pin_topic.parquet --checkpoint OUT/progress"
ARCHIVE_ARGS = "--archive packed:DATA/archive_objects.parquet"
SERVING_ARGS = "--serving DATA/served_pins.parquet"
REPLAY_COMMAND = "replay --topic DATA/pin_topic.parquet"


def test_individual_stages_produce_matching_serving_and_speed_tables(
    run, output, odd_data
):
    run(
        "ingest --requests DATA/pin_requests.parquet --topic OUT/topic --rejected OUT/rejected"
    )
    run(
        "archive-topic --topic OUT/topic --archive OUT/archive --checkpoint OUT/archiver"
    )
    run("refresh --archive OUT/archive --serving OUT/serving --true-counts")
    run(
        "stream --topic OUT/topic --speed OUT/speed --checkpoint OUT/streamer --true-counts"
    )
    assert_same_rows(output("serving"), output("speed"))

    counts_sql = "'SELECT follower_count FROM served_pins'"
    run(
        f"sql --serving OUT/serving --true-counts --statement {counts_sql} --out OUT/counts"
    )
    expected_counts = run_duckdb(
        odd_data, f"SELECT {sql.TRUE_COUNT} FROM {sql.ACCEPTED_REQUESTS}"
    )
    assert_same_rows(output("counts"), expected_counts)


def test_end_to_end_runs_all_stages_idempotently(run, output, odd_data):
    command = (
        "end-to-end --requests DATA/pin_requests.parquet --rejected OUT/rejected --topic OUT/topic"
        " --archive OUT/archive --serving OUT/serving --speed OUT/speed --checkpoint OUT/progress"
    )
    for _ in range(2):
        run(command)
        assert_same_rows(output("serving"), output("speed"))
        assert output("speed").count() == len(
            run_duckdb(odd_data, REFERENCE_SQL["ingest_and_publish"])
        )


@pytest.mark.parametrize(
    ("query", "line"),
    [
        ("search_pins", f"search {SERVING_ARGS} --words IDEAS easy"),
        ("replay_topic_from_time", f"{REPLAY_COMMAND} --start 2025-03-10T10:00"),
        ("replay_topic_from_time", f"{REPLAY_COMMAND} --start 2025-03-10T12:00+02:00"),
    ],
)
def test_report_uses_cli_arguments(run, output, odd_data, query, line):
    run(f"{line} --out OUT/result")
    assert_matches_reference_sql(output("result"), query, odd_data)


@pytest.mark.parametrize(
    ("query", "lines"),
    {
        "republish_raw_pins": [
            "republish --raw DATA/raw_pins.parquet --topic OUT/result"
        ],
        "stream_ingest_requests": [
            "ingest-stream --requests DATA/pin_requests.parquet --topic OUT/result"
            " --rejected OUT/rejected --checkpoint OUT/progress"
        ],
        "incremental_daily_load": [
            f"load {ARCHIVE_ARGS} --target OUT/result --day 2025-04-01"
        ],
        "compact_archive": [f"compact {ARCHIVE_ARGS} --target OUT/result"],
        "export_serving_by_category": [f"export {SERVING_ARGS} --target OUT/result"],
        "stream_drop_repeats": [f"stream-distinct {TOPIC_ARGS} --speed OUT/result"],
        "stream_dead_letters": [
            f"dead-letters {TOPIC_ARGS} --table OUT/valid --rejected OUT/result"
        ],
        "stream_compare_with_serving": [
            f"compare {TOPIC_ARGS} {SERVING_ARGS} --table OUT/result"
        ],
        "stream_closed_hours": [f"closed-hours {TOPIC_ARGS} --table OUT/result"],
        "stream_archive_confirmation": [
            f"confirm {TOPIC_ARGS} {ARCHIVE_ARGS} --target OUT/state",
            "show --target OUT/state --out OUT/result",
        ],
        "stream_repost_bursts": [
            f"track --feature bursts {TOPIC_ARGS} --target OUT/state",
            "show-bursts --target OUT/state --out OUT/result",
        ],
    }.items(),
)
def test_command_row_count_matches_reference_sql(run, output, odd_data, query, lines):
    for command in lines:
        run(command)
    assert (
        output("result").count() == len(run_duckdb(odd_data, REFERENCE_SQL[query])) > 0
    )


def test_repair_and_upsert_update_tables_in_place(
    spark, run, output, odd_data, tmp_path
):
    for name in ("speed_pins", "served_pins"):
        table_copy = FolderTable(spark, str(tmp_path / name), record.STORED_SCHEMA)
        table_copy.overwrite(spark.read.parquet(f"{odd_data}/{name}.parquet"))
    run("repair --speed OUT/speed_pins --journal OUT/repair")
    run(
        "upsert --raw DATA/raw_pins.parquet --serving OUT/served_pins"
        " --rejected OUT/aside --journal OUT/merge"
    )
    assert_matches_reference_sql(output("speed_pins"), "dedupe_speed_table", odd_data)
    expected = run_duckdb(odd_data, REFERENCE_SQL["upsert_serving_table"]).drop_columns(
        "action"
    )
    assert_same_rows(output("served_pins"), expected)


def test_trim_updates_speed_table_in_place(spark, run, output, odd_data, tmp_path):
    spark.read.parquet(f"{odd_data}/speed_pins.parquet").write.parquet(
        str(tmp_path / "speed")
    )
    for _ in range(2):
        run(f"trim --speed OUT/speed {SERVING_ARGS} --journal OUT/journal")
        assert_matches_reference_sql(output("speed"), "trim_speed_table", odd_data)


def test_archive_backfill_and_takedown_update_stores_in_place(
    spark, run, output, odd_data
):
    for name in ("archive_objects", "raw_pins", "served_pins", "speed_pins"):
        run(
            f"sql {SERVING_ARGS} --statement 'FROM parquet.`DATA/{name}.parquet`' --out OUT/{name}"
        )
    archive_args = "--archive packed:OUT/archive_objects"
    topic_args = "--topic DATA/pin_topic.parquet"
    run(
        f"mend-archive {topic_args} {archive_args} --rejected OUT/aside --journal OUT/mending"
    )
    count_after_backfill = len(
        run_duckdb(odd_data, REFERENCE_SQL["repair_archive_from_topic"])
    )
    assert output("archive_objects").count() == count_after_backfill

    run(
        f"take-down --images ftp://x {archive_args} --raw OUT/raw_pins --serving OUT/served_pins"
        " --speed OUT/speed_pins --journal OUT/erasing"
    )
    assert 0 < output("archive_objects").count() < count_after_backfill
    for name in ("raw_pins", "served_pins", "speed_pins"):
        assert (
            output(name).filter("image_src = 'ftp://x' OR unique_id = 'hot'").isEmpty()
        )


def test_sql_can_query_archived_fields_missing_from_schema(run, output, odd_data):
    run(
        f"sql {SERVING_ARGS} {ARCHIVE_ARGS} --statement 'SELECT `a.b` FROM archived_events' --out OUT/values"
    )
    non_null_sql = f"""FROM {sql.EVENTS} WHERE (doc ->> '$."a.b"') IS NOT NULL"""
    assert (
        output("values").toDF("value").dropna().count()
        == len(run_duckdb(odd_data, non_null_sql))
        > 0
    )


def test_prints_result_when_no_output_path_is_given(run, capsys):
    run("query --name serving_quality_checks --data DATA")
    assert "followers_not_negative" in capsys.readouterr().out


def test_describe_prints_one_or_all_queries(run, capsys):
    run("describe --name download_backlog")
    assert capsys.readouterr().out.startswith("download_backlog\n    The images that")
    run("describe")
    assert set(QUERIES) <= set(capsys.readouterr().out.splitlines())


@pytest.mark.parametrize(
    "line", ["", "refresh --archive OUT", "query --name unknown --data DATA"]
)
def test_invalid_arguments_exit_with_usage(run, capsys, line):
    with pytest.raises(SystemExit):
        run(line)
    assert "usage: eventpipe" in capsys.readouterr().err
