"""Strict JSON parsing and ASCII-only JSON serialization."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    from_json,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    when,
)

from eventpipe.record import Schema, to_ddl

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_ASCII_WRITE_OPTIONS = {
    "writeNonAsciiCharacterAsCodePoint": "true",
    "ignoreNullFields": "false",
}

# The parser fails on a longer string, losing every field of the enclosing object.
_MAX_STRING_LENGTH = 20_000_000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Numbers that the parser would reformat: decimals, scientific notation and negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)
_LOSSY_NUMBER_PREFILTER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Wraps a number while it is temporarily encoded as a string. Consists of Unicode noncharacters.
_NUMBER_SENTINEL = "\ufdd0\ufdef\ufdd1\ufdee"

# Maps the first three letters of a Spark type name to the corresponding JSON type.
_JSON_TYPE_BY_PREFIX = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


def parse_object(text: Column, schema: Schema) -> Column:
    """Parse top-level JSON fields into a struct. Check it with `is_malformed` before using it."""
    return from_json(
        text,
        to_ddl({**schema, _CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_PARSE_OPTIONS,
    )


def protect_numbers(text: Column, schema: Schema) -> Column:
    """Wrap numbers that parsing would reformat in sentinel strings; see `restore_numbers`.

    Invalid JSON stays invalid. Numeric values of non-string schema fields are left unchanged.
    """
    typed_fields = (
        re.escape(name) for name, data_type in schema.items() if data_type != "string"
    )
    typed_pattern = "".join(rf'"{name}"\s*+:\s*+[-+.\deE]*+|' for name in typed_fields)
    skip_pattern = rf'{typed_pattern}{_STRING_PATTERN}|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\d-][-+.\deE]*+'
    protected = regexp_replace(
        text,
        rf"\G((?:{skip_pattern})*+)({_LOSSY_NUMBER_PATTERN})",
        f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"',
    )
    return when(text.rlike(_LOSSY_NUMBER_PREFILTER), protected).otherwise(text)


def restore_numbers(field_sql: str) -> str:
    """Build SQL that restores protected numbers in a parsed string field to their original form."""
    unquoted = f"""replace(replace({field_sql}, '"{_NUMBER_SENTINEL}'), '{_NUMBER_SENTINEL}"')"""
    restored = f"replace({unquoted}, '{_NUMBER_SENTINEL}')"
    return f"if(contains({field_sql}, '{_NUMBER_SENTINEL}'), {restored}, {field_sql})"


def is_malformed(parsed: Column) -> Column:
    """Check whether a `parse_object` result came from anything but one parseable JSON object.

    The parser reports type mismatches and syntax errors the same way. To distinguish them, only
    the few records flagged as corrupt are reparsed, using an empty schema.
    """
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    too_long = length(corrupt_record) > _MAX_STRING_LENGTH
    reparse_failed = parse_object(corrupt_record, {})[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull()
    return when(corrupt_record.isNotNull(), too_long | reparse_failed).otherwise(
        parsed.isNull()
    )


def parse_map(text: Column, value_type: str = "variant") -> Column:
    """Parse a JSON object into a map of its top-level fields. Returns null for non-objects."""
    return from_json(text, f"map<string, {value_type}>", _STRICT_PARSE_OPTIONS)


def json_type_of(value: Column) -> Column:
    """Return a variant's JSON type: string, integer, number, boolean, array, object or null.

    Integer literals in the signed 64-bit range are ``integer``; all other numbers are ``number``.
    """
    json_types = create_map(
        *(lit(text) for pair in _JSON_TYPE_BY_PREFIX.items() for text in pair)
    )
    return json_types[substring(schema_of_variant(value), 1, 3)]


def to_ascii_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a single-line, ASCII-only JSON object, including null fields."""
    return to_json(struct(*columns), _ASCII_WRITE_OPTIONS)
