"""Helpers that build small inputs and compare results."""

import io
import json
import sys
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from eventpipe import record
from eventpipe.queries.batch_layer import CATEGORY_MEDIA_REPORT_SQL
from eventpipe.queries.catalog import get_named_queries

START = datetime(2025, 3, 10, tzinfo=UTC)

TABLE_SCHEMAS = {
    "pin_requests": record.REQUEST_SCHEMA,
    "pin_topic": record.MESSAGE_SCHEMA,
    "archive_objects": record.OBJECT_SCHEMA,
    "raw_pins": record.RAW_SCHEMA,
    "served_pins": record.STORED_SCHEMA,
    "speed_pins": record.STORED_SCHEMA,
}

QUERIES = get_named_queries()
REFERENCE_SQL = {"serving_adhoc_sql": CATEGORY_MEDIA_REPORT_SQL} | {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_latest_stages(spark, count: int = 200):
    """Return metrics for up to ``count`` of the session's stages, newest first."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return map(stages.apply, range(min(stages.size(), count)))


def get_rows_read(spark) -> dict[int, int]:
    """Return the number of rows each recent stage read from files and caches, by stage ID."""
    return {stage.stageId(): stage.inputRecords() for stage in get_latest_stages(spark)}


def measure_rows_moved(spark, action) -> tuple[object, int]:
    """Run ``action`` and return its result and the number of rows it shuffled or wrote."""
    last_stage_id = max(
        (stage.stageId() for stage in get_latest_stages(spark, 1)), default=-1
    )
    result = action()
    stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, get_latest_stages(spark, 1_000)
    )
    return result, sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    )


def parse_tag_set(tag_list: str | None) -> set[str]:
    return {tag.strip(" ").lower() for tag in (tag_list or "").split(",")} - {""}


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_posted_record(**overrides) -> dict:
    """Build a valid synthetic pin record, then apply any field overrides."""
    return {
        "category": "pottery",
        "index": 1,
        "unique_id": "pin-1",
        "title": "A bowl",
        "description": "Thrown and glazed",
        "follower_count": "25k",
        "tag_list": "Clay,Glaze",
        "is_image_or_video": "image",
        "image_src": "https://pics.example/1.jpg",
        "downloaded": 1,
        "save_location": "Local save in /media/pottery",
    } | overrides


def make_message(
    offset: int, minutes: float = 0, partition: int = 0, **overrides
) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at_minute(minutes),
        "msg_value": json.dumps(make_posted_record(**overrides)).encode(),
    }


def create_arrow_table(rows: list[dict], schema: record.Schema) -> pa.Table:
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_df(spark, rows: list[dict], schema: record.Schema) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), record.to_ddl(schema)
    )


def add_parquet_file(table_dir: Path, rows: list[dict], schema: record.Schema) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, schema), table_dir / f"part-{part_number:05d}.parquet"
    )


def write_dataset(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to every table in a dataset; omitted tables get an empty file."""
    for name, schema in TABLE_SCHEMAS.items():
        add_parquet_file(
            data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(data_dir)


def read_table_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_duckdb(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def to_multiset(data: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to 12 significant digits."""

    def round_if_float(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    rows = data if isinstance(data, list) else collect_tuples(data)
    return Counter(tuple(map(round_if_float, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def assert_matches_reference_sql(
    df: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    """Assert that column names, types and values match the output of the query's reference SQL."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, REFERENCE_SQL[query_name])

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
