"""Reading, auditing and compacting the raw archive."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from eventpipe import record
from eventpipe.functions.digests import digest
from eventpipe.functions.jsontext import parse_map, protect_numbers, restore_numbers
from eventpipe.functions.text import is_blank
from eventpipe.functions.utc import to_micros, slot, start_of_day, utc_day
from eventpipe.operators.asof import with_next_event
from eventpipe.operators.codec import decode_json, field_json_types
from eventpipe.operators.running import with_running_aggregate
from eventpipe.operators.skew import lookup
from eventpipe.scratch import materialize
from eventpipe.sources.archives import PACKED_SCHEMA, parse_event_number


class IncompleteCopyError(RuntimeError):
    """The compacted archive's event counts do not match the source."""


def read_events(bodies: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Decode archived bodies exactly as the stream decodes messages, skipping the blank ones.

    Spark's JSON file source is avoided because it expands a top-level array into zero or more rows.
    """
    body = col("body")
    return decode_json(bodies.filter(~is_blank(body)), body, record.WIRE_SCHEMA, keep)


def infer_schema(bodies: DataFrame) -> DataFrame:
    """Return every top-level field in the archive with the common type of its values."""
    json_types = array_remove(sort_array(collect_list("kind")), "null")
    type_signature = array_join(json_types, "+")
    data_type = (
        when(type_signature == "integer", "bigint")
        .when(type_signature.isin("number", "integer+number"), "double")
        .when(type_signature.isin("boolean", "array"), type_signature)
        .when(type_signature == "object", "struct")
        .otherwise("string")
    )
    observed_types = field_json_types(bodies, col("body")).distinct()
    return observed_types.groupBy("field_name").agg(data_type.alias("data_type"))


def read_all_fields(bodies: DataFrame, named_in: str | None = None) -> DataFrame:
    """Decode bodies like `read_events`, with one column per `infer_schema` field, sorted by name.

    This takes a second pass over the archive. Arrays and objects are returned as JSON strings.
    Invalid events can add any number of fields, so pass the query text as ``named_in`` to limit the
    result to the declared fields and those the query references.
    """
    fields, name = infer_schema(bodies), col("field_name")
    if named_in is not None:
        is_referenced = lit(named_in.replace("``", "`").lower()).contains(lower(name))
        fields = fields.filter(name.isin(list(record.WIRE_SCHEMA)) | is_referenced)
    field_types = {
        name: "string" if dtype in ("array", "struct") else dtype
        for name, dtype in sorted(fields.collect())
    }
    body = col("body")
    events = bodies.filter(~is_blank(body)).select(parse_map(body).alias("event"))
    return events.select(
        *(
            col("event")[name].cast(dtype).alias(name)
            for name, dtype in field_types.items()
        )
    )


def field_values(bodies: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Explode each event into one row per non-null field, for any number of fields.

    The value is in ``long_value``, ``double_value`` or ``text_value``, depending on the field's
    ``data_type`` from `infer_schema`. A malformed body yields one row, with the raw body as text.
    """
    keep = list(keep)
    body = col("body")
    value = expr(restore_numbers("value"))
    fields = (
        bodies.filter(~is_blank(body))
        .withColumn("event", parse_map(protect_numbers(body, {}), "string"))
        .select(*keep, "event", when(isnull("event"), body).alias("unreadable"))
        .select(
            *keep, "unreadable", explode_outer("event").alias("field_name", "value")
        )
        .filter("unreadable IS NOT NULL OR value IS NOT NULL")
    )
    long_value, double_value = (
        when(col("data_type") == dtype, value.try_cast(dtype))
        for dtype in ("bigint", "double")
    )
    schema = materialize(infer_schema(bodies), "schema")
    return lookup(fields, schema, ["field_name"], "left").select(
        *keep,
        "field_name",
        "data_type",
        long_value.alias("long_value"),
        double_value.alias("double_value"),
        when(
            long_value.isNull() & double_value.isNull(), coalesce("unreadable", value)
        ).alias("text_value"),
    )


def find_sequence_gaps(objects: DataFrame) -> DataFrame:
    """Return the ranges of missing event numbers between 0 and the highest archived number."""
    event_numbers = objects.select(
        parse_event_number(col("object_key")).alias("number")
    ).dropna()
    first_missing = coalesce(col("before") + 1, lit(0))
    return (
        with_running_aggregate(event_numbers, [], ["number"], col("number"), F.max)
        .filter(col("number") > first_missing)
        .select(
            first_missing.alias("first_missing"),
            (col("number") - 1).alias("last_missing"),
            (col("number") - first_missing).alias("missing_count"),
        )
    )


def find_unarchived_messages(messages: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return the messages whose payload is missing from the archive. Only digests are shuffled."""
    published = messages.filter(isnotnull("msg_value")).select(
        *record.MESSAGE_ID_SCHEMA,
        "msg_time",
        octet_length("msg_value").cast("bigint").alias("payload_bytes"),
        digest("msg_value").alias("digest"),
    )
    archived_digests = bodies.select(digest("body").alias("digest")).distinct()
    return lookup(published, archived_digests, ["digest"], "left_anti").drop("digest")


def hourly_delays(
    messages: DataFrame,
    objects: DataFrame,
    late_after: timedelta = timedelta(minutes=10),
    missing_after: timedelta = timedelta(days=1),
) -> DataFrame:
    """Report archiving latency, grouped by the hour in which messages were published.

    A message's delay is the time until the next object with an identical payload is stored. An
    archiver outage appears as consecutive hours with many late or missing messages.
    """
    published = messages.filter(isnotnull("msg_value")).select(
        digest("msg_value").alias("digest"), unix_micros("msg_time").alias("time")
    )
    archived = objects.select(digest("body"), unix_micros("stored_at")).toDF(
        *published.columns
    )
    hour = timedelta(hours=1)
    window_start = timestamp_micros(slot(col("time"), hour) * to_micros(hour))
    delay = col("next_event") - col("time")
    return (
        with_next_event(published, archived, "digest", "time", missing_after)
        .groupBy(window_start.alias("window_start"))
        .agg(
            F.count("*").alias("message_count"),
            count_if(delay > to_micros(late_after)).alias("late_count"),
            count_if(delay.isNull()).alias("missing_count"),
            slot(F.max(delay), timedelta(seconds=1)).alias("max_delay_seconds"),
        )
    )


def compact(objects: DataFrame, target_path: str, day: date | None = None) -> DataFrame:
    """Compact all objects, or those of one UTC day, into large Parquet files partitioned by day.

    Only the affected partitions are overwritten. Their event counts are then verified against the
    source, and the rows read back from them are returned.
    """
    if day:
        start = start_of_day(day)
        stored_at = col("stored_at")
        objects = objects.filter(
            (stored_at >= start) & (stored_at < start + timedelta(days=1))
        )
    dated_objects = objects.withColumn("stored_day", utc_day("stored_at"))
    # Rebalance to avoid small files and to split oversized daily partitions.
    writer = dated_objects.hint("rebalance", "stored_day").write.partitionBy(
        "stored_day"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        target_path, mode="overwrite"
    )

    expected_counts = _events_per_day(dated_objects)
    compacted = (
        objects.sparkSession.read.schema(record.to_ddl(PACKED_SCHEMA))
        .parquet(target_path)
        .filter(col("stored_day").cast("string").isin(list(expected_counts)))
    )
    actual_counts = _events_per_day(compacted)
    if mismatched_days := sorted(
        stored_day
        for stored_day, count in expected_counts.items()
        if actual_counts.get(stored_day) != count
    ):
        raise IncompleteCopyError(
            f"Event counts in {target_path} differ on {', '.join(mismatched_days)}."
        )
    return compacted.select(*PACKED_SCHEMA)


def _events_per_day(objects: DataFrame) -> dict[str, int]:
    return dict(objects.groupBy(col("stored_day").cast("string")).count().collect())
