"""Named queries that stream the topic into tables of records."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset
from eventpipe.sources.tables import Batch, FolderTable
from eventpipe.streaming import speed

_DRILL_MESSAGE = "crash drill: stopped after writing a micro-batch"


def stream_to_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the speed table, and return the table.

    This is the long-running job that makes pins visible before the next batch refresh. Each message
    appends one cleaned row, which is all null if the message is malformed.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    table = sandbox.table("speed", record.STORED_SCHEMA, holding=dataset.speed_pins())
    speed.write_speed_table(dataset.topic(), table, sandbox.run())
    return table.read()


STREAM_TO_SPEED_TABLE_SQL = f"""
    FROM speed_pins UNION ALL SELECT {sql.STORED_COLUMNS} FROM {sql.CLEAN_MESSAGES}"""


@dataclass(frozen=True)
class _CrashingTable(FolderTable):
    """A sink that fails after the second micro-batch is written but before it is committed."""

    def append_once(self, rows: DataFrame, batch: Batch) -> None:
        super().append_once(rows, batch)
        if batch.number == 1:
            raise RuntimeError(_DRILL_MESSAGE)


def stream_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the speed job in its second micro-batch, restart it, and return the table.

    This demonstrates on the given data that replaying a written but uncommitted batch creates no
    duplicates. Each row includes its message's partition and offset so the result can be verified.
    """
    sandbox = Sandbox(spark)
    messages_df = Dataset(spark, data_dir).topic().read()
    # Capping files at under half the messages gives at least three files, and so three micro-batches.
    max_records_per_file = max((messages_df.count() - 1) // 2, 1)
    messages_df.write.option("maxRecordsPerFile", max_records_per_file).parquet(
        sandbox.topic().path
    )
    file_count = len(sandbox.topic().read().inputFiles())
    topic = sandbox.topic(files_per_batch=max((file_count - 1) // 2, 1))

    table = sandbox.table("speed", speed.TRACED_SCHEMA)
    try:
        speed.write_speed_table(
            topic, _CrashingTable(spark, table.path, table.schema), sandbox.run()
        )
    except StreamingQueryException as exc:
        if _DRILL_MESSAGE not in str(exc):
            raise
    else:
        if file_count > 1:
            raise RuntimeError(
                "The drill proves nothing, as the stream ended without its crash."
            )
    speed.write_speed_table(topic, table, sandbox.run())
    return table.read()


STREAM_CRASH_RECOVERY_SQL = f"SELECT * EXCLUDE (msg_time) FROM {sql.CLEAN_MESSAGES}"


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned, deduplicated records into a new table, and return the table.

    Client retries and unchanged reposts would otherwise inflate every count on the speed table.
    All-null records are also dropped.
    """
    sandbox = Sandbox(spark)
    table = sandbox.table("speed", record.CLEAN_SCHEMA)
    speed.write_deduplicated(Dataset(spark, data_dir).topic(), table, sandbox.run())
    return table.read()


STREAM_DROP_REPEATS_SQL = f"""
    SELECT {sql.CLEAN_COLUMNS} FROM {sql.CLEAN_MESSAGES}
    EXCEPT SELECT {", ".join("NULL" for _ in record.CLEAN_SCHEMA)}"""


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each pin's latest record from the topic into a table, and return the table.

    Records are ordered by producer timestamp, not arrival, so a late message cannot undo an update.
    """
    topic = Dataset(spark, data_dir).topic()
    sandbox = Sandbox(spark)
    return speed.keep_latest(topic, sandbox.path("table"), sandbox.run()).read()


STREAM_UPSERT_LATEST_SQL = f"""
    SELECT {sql.CLEAN_COLUMNS}, msg_time, msg_partition, msg_offset
    FROM {sql.CLEAN_MESSAGES} WHERE unique_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through ingest validation, and return the messages that fail it.

    Some producers bypass ingest. Instead of becoming null rows, their invalid messages go to a
    dead-letter table with their payload and errors, so they can be fixed and replayed.
    """
    sandbox = Sandbox(spark)
    valid_table = sandbox.table("valid", record.MESSAGE_SCHEMA)
    dlq_table = sandbox.table("dead", speed.DEAD_LETTER_SCHEMA)
    speed.route_dead_letters(
        Dataset(spark, data_dir).topic(), valid_table, dlq_table, sandbox.run()
    )
    return dlq_table.read()


STREAM_DEAD_LETTERS_SQL = f"""
    SELECT msg_partition, msg_offset, errors, payload
    FROM {sql.build_validation_sql(sql.MESSAGES, "payload")} WHERE errors <> ''"""


def stream_compare_with_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each streamed pin is in the serving table, and its follower count change.

    This distinguishes new pins from reposts as they arrive. The change is relative to the pin's
    maximum follower count in the serving table.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    table = sandbox.table("compared", speed.COMPARISON_SCHEMA)
    speed.compare_with_serving(
        dataset.topic(), dataset.served_pins(), table, sandbox.run()
    )
    return table.read()


STREAM_COMPARE_WITH_SERVING_SQL = f"""
    SELECT msg_partition, msg_offset, unique_id, follower_count, found IS NOT NULL AS known,
        served_follower_count, follower_count::BIGINT - served_follower_count AS follower_change
    FROM {sql.CLEAN_MESSAGES} LEFT JOIN (
        SELECT unique_id, true AS found, max(follower_count) AS served_follower_count
        FROM served_pins GROUP BY unique_id) USING (unique_id)
    WHERE unique_id IS NOT NULL"""
