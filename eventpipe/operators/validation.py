"""Validation of JSON bodies against a schema of required fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from eventpipe import record
from eventpipe.functions import jsontext
from eventpipe.operators.codec import decode_json

MALFORMED = "body:malformed"

# The kinds of value that never fit a text field, with a type that takes only that kind.
_INCOMPATIBLE_JSON_TYPES = {
    "boolean": "boolean",
    "array": "array<string>",
    "object": "struct<>",
}


def validate(
    rows: DataFrame, body: str, schema: record.Schema = record.POSTED_SCHEMA
) -> DataFrame:
    """Add the schema's fields, ``errors`` and ``accepted`` to rows with JSON in column ``body``.

    A text field takes a string or a number. An integer field takes a whole number, quoted or not,
    that fits its type. Unknown fields are ignored. ``errors`` is ``body:malformed``, or the sorted,
    comma-separated ``FIELD:missing`` and ``FIELD:type`` findings, and is empty for a valid body.
    """
    text_fields = [name for name, data_type in schema.items() if data_type == "string"]
    values = {name: _value_sql(name, data_type) for name, data_type in schema.items()}
    findings = ", ".join(
        f"CASE WHEN `{name}` IS NULL THEN '{name}:missing'"
        f" WHEN {values[name]} IS NULL THEN '{name}:type' END"
        for name in sorted(schema, key=lambda name: f"{name}:")
    )
    return (
        decode_json(rows, col(body), dict.fromkeys(schema, "string"), keep=rows.columns)
        .withColumn("_typed", _parse_ambiguous_fields(body, text_fields))
        .selectExpr(
            *(f"`{name}`" for name in rows.columns),
            *(f"{value} AS `{name}`" for name, value in values.items()),
            f"if(malformed, '{MALFORMED}', concat_ws(',', {findings})) AS errors",
        )
        .withColumn("accepted", col("errors") == "")
    )


def _value_sql(name: str, data_type: str) -> str:
    """The field's value, from its JSON text, or null if that does not fit the type."""
    if data_type == "string":
        is_unfit = " OR ".join(
            f"_typed.{kind}.`{name}` IS NOT NULL" for kind in _INCOMPATIBLE_JSON_TYPES
        )
        return f"if({is_unfit}, NULL, `{name}`)"
    return rf"if(`{name}` RLIKE r'\A[+-]?[0-9]+\z', try_cast(`{name}` AS {data_type}), NULL)"


def _parse_ambiguous_fields(body: str, fields: Sequence[str]) -> Column:
    """The fields read as each of the unfit kinds, or null if no field's kind is in doubt.

    As text, a boolean, array or object looks like a string with the same characters. Only the few
    bodies with such a text are parsed again.
    """
    doubts = (
        f"left(`{name}`, 1) IN ('[', '{{') OR `{name}` IN ('true', 'false')"
        for name in fields
    )
    typed = (
        jsontext.parse_object(col(body), dict.fromkeys(fields, data_type)).alias(kind)
        for kind, data_type in _INCOMPATIBLE_JSON_TYPES.items()
    )
    return when(expr(" OR ".join(doubts) or "false"), struct(*typed))
