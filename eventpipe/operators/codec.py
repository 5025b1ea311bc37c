"""Conversions between pin records and the JSON payloads of messages and archived events."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from eventpipe import record
from eventpipe.functions import jsontext
from eventpipe.operators.cleaning import clean


def payload_text() -> Column:
    """Decode the message value as a UTF-8 string."""
    return col("msg_value").cast("string")


def encode_pins(pins: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and the posted fields as a single-line ASCII JSON ``payload``."""
    return pins.select(
        *keep, jsontext.to_ascii_json(record.POSTED_SCHEMA).alias("payload")
    )


def decode_json(
    df: DataFrame, json_col: Column, schema: record.Schema, keep: Iterable[str] = ()
) -> DataFrame:
    """Parse JSON, returning the ``keep`` columns, ``malformed`` and one column per schema field.

    Missing fields and type mismatches become null. String fields receive non-string values as JSON
    text, with the original number formatting. If the input is not a single JSON object within the
    parser's limits, the row is retained with ``malformed`` set to true and all fields null.
    """
    keep = list(keep)
    protected = jsontext.protect_numbers(json_col, schema)
    # Use a generator to parse only once; pushdown would inline a plain projection into each filter.
    parsed = explode(array(jsontext.parse_object(protected, schema))).alias("_parsed")
    return (
        df.select(*keep, parsed)
        .withColumn("malformed", jsontext.is_malformed(col("_parsed")))
        .withColumn("_fields", when(~col("malformed"), col("_parsed")))
        .selectExpr(
            *(f"`{name}`" for name in keep),
            "malformed",
            *map(_field_sql, schema.items()),
        )
    )


def decode_messages(
    messages: DataFrame,
    fields: Iterable[str] = record.WIRE_SCHEMA,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Decode topic messages, parsing only the requested fields."""
    return decode_json(
        messages,
        payload_text(),
        {name: record.WIRE_SCHEMA[name] for name in fields},
        keep,
    )


def clean_messages(
    messages: DataFrame,
    fields: Iterable[str] = record.WIRE_SCHEMA,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Decode and clean topic messages. All fields of a malformed message are null."""
    keep = list(keep)
    return clean(decode_messages(messages, fields, keep), keep)


def field_json_types(
    df: DataFrame, json_col: Column, keep: Iterable[str] = ()
) -> DataFrame:
    """Return one row per top-level JSON field, with its ``field_name`` and type (``kind``)."""
    keep = list(keep)
    fields = df.select(
        *keep, explode(jsontext.parse_map(json_col)).alias("field_name", "_value")
    )
    return fields.select(
        *keep, "field_name", jsontext.json_type_of(col("_value")).alias("kind")
    )


def _field_sql(field: tuple[str, str]) -> str:
    name, data_type = field
    value = f"_fields.`{name}`"
    return f"{jsontext.restore_numbers(value) if data_type == 'string' else value} AS `{name}`"
