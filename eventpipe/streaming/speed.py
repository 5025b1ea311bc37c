"""Speed layer: streaming jobs that decode and clean topic messages and write them to tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnotnull, lit, struct

from eventpipe import record
from eventpipe.functions.counts import CountParser, standard_count
from eventpipe.functions.digests import row_digest
from eventpipe.operators.aggregates import latest_per_key
from eventpipe.operators.cleaning import clean
from eventpipe.operators.codec import clean_messages, decode_messages, payload_text
from eventpipe.operators.skew import lookup
from eventpipe.operators.validation import validate
from eventpipe.scratch import cached
from eventpipe.sources.keyed import KeyedTable
from eventpipe.sources.tables import Batch, Table
from eventpipe.sources.topics import Topic
from eventpipe.streaming.runner import StreamRun, use_rocksdb_state_store

TRACED_SCHEMA = record.MESSAGE_ID_SCHEMA | record.CLEAN_SCHEMA
DEAD_LETTER_SCHEMA = record.MESSAGE_ID_SCHEMA | {
    "errors": "string",
    "payload": "string",
}
COMPARISON_SCHEMA = record.MESSAGE_ID_SCHEMA | {
    "unique_id": "string",
    "follower_count": "int",
    "known": "boolean",
    "served_follower_count": "int",
    "follower_change": "bigint",
}

# Sorting by these columns in ascending order ranks messages from oldest to newest.
MESSAGE_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def write_speed_table(
    topic: Topic,
    table: Table,
    run: StreamRun,
    count_parser: CountParser = standard_count,
) -> None:
    """Append one cleaned row per message to the table, exactly once, without a shuffle.

    Malformed messages produce a row of nulls. A table that uses `TRACED_SCHEMA` also records
    each row's source message.
    """
    decoded_df = decode_messages(topic.read_stream(), keep=record.MESSAGE_ID_SCHEMA)
    run.for_each_batch(
        clean(decoded_df, record.MESSAGE_ID_SCHEMA, count_parser), table.append_once
    )


def write_deduplicated(topic: Topic, table: Table, run: StreamRun) -> None:
    """Append the first occurrence of each cleaned record, dropping duplicates however late.

    The state store holds a running count per digest. A record is new if its running count equals
    its count in the current micro-batch. Unlike streaming ``dropDuplicates``, both steps use
    map-side partial aggregation, so duplicates of a hot key are never all shuffled to one task.
    """
    pins_df = (
        clean_messages(topic.read_stream())
        .dropna(how="all")
        .select(
            row_digest(record.CLEAN_SCHEMA).alias("digest"),
            struct(*record.CLEAN_SCHEMA).alias("pin"),
        )
    )
    pins_and_counts_df = pins_df.unionByName(
        pins_df.groupBy("digest").count(), allowMissingColumns=True
    )

    def append_new_records(batch_df: DataFrame, batch: Batch) -> None:
        is_new = (count("pin") == F.sum("count")).alias("is_new")
        deduped_df = batch_df.groupBy("digest").agg(
            first("pin", ignorenulls=True).alias("pin"), is_new
        )
        table.append_once(deduped_df.filter("is_new").select("pin.*"), batch)

    with use_rocksdb_state_store(pins_df.sparkSession):
        run.for_each_batch(pins_and_counts_df, append_new_records, mode="update")


def keep_latest(topic: Topic, path: str, run: StreamRun) -> KeyedTable:
    """Upsert the latest record for each pin. A late message never overwrites a newer one.

    The table resolves key conflicts in favor of the newer row, so the query is stateless.
    """
    pins_df = (
        clean_messages(topic.read_stream(), keep=MESSAGE_ORDER)
        .filter(isnotnull("unique_id"))
        .select(*record.CLEAN_SCHEMA, *MESSAGE_ORDER)
    )
    key_cols = ["unique_id"]
    table = KeyedTable.create(
        pins_df.sparkSession, path, dict(pins_df.dtypes), key_cols, MESSAGE_ORDER
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert(latest_per_key(batch_df, key_cols, MESSAGE_ORDER), batch)

    run.for_each_batch(pins_df, upsert_batch)
    return table


def route_dead_letters(
    topic: Topic, valid_table: Table, dead_letter_table: Table, run: StreamRun
) -> None:
    """Apply ingest validation, routing messages to the valid or dead-letter table (with errors)."""
    validated_df = validate(
        topic.read_stream().withColumn("payload", payload_text()), "payload"
    )

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            valid_table.append_once(batch_df.filter("accepted"), batch)
            rejected_df = batch_df.filter(~col("accepted")).withColumn(
                "payload", payload_text()
            )
            dead_letter_table.append_once(rejected_df, batch)

    run.for_each_batch(
        validated_df.select(*record.MESSAGE_SCHEMA, "accepted", "errors"), route_batch
    )


def compare_with_serving(
    topic: Topic, serving_df: DataFrame, table: Table, run: StreamRun
) -> None:
    """Record whether each streamed pin is in the serving table, and its follower count change.

    The serving counts are aggregated once and cached, partitioned by ID. Each micro-batch
    semi-joins them to its distinct IDs, so the serving table is not shuffled again.
    """
    pins_df = clean_messages(
        topic.read_stream(), ["unique_id", "follower_count"], record.MESSAGE_ID_SCHEMA
    )
    serving_counts_df = serving_df.groupBy("unique_id").agg(
        F.max("follower_count").alias("served_follower_count"), lit(True).alias("known")
    )
    follower_change = col("follower_count").cast("bigint") - col(
        "served_follower_count"
    )

    def compare_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            ids_df = batch_df.select("unique_id").distinct()
            lookup_df = serving_counts_df.join(ids_df, "unique_id", "left_semi")
            joined_df = lookup(batch_df, lookup_df, ["unique_id"], "left").fillna(
                {"known": False}
            )
            table.append_once(
                joined_df.withColumn("follower_change", follower_change), batch
            )

    with cached(serving_counts_df):
        run.for_each_batch(pins_df.filter(isnotnull("unique_id")), compare_batch)
