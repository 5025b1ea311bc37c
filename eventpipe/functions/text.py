"""Tokenization and normalization of free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    transform,
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_TRIMMED_TAG_PATTERN = r"[^, ](?:[^,]*[^, ])?"


def tags(tag_list: Column | str) -> Column:
    """Split on commas into distinct, trimmed, lowercase tags. Null input gives an empty array."""
    lowercased = lower(coalesce(tag_list, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(_TRIMMED_TAG_PATTERN), 0))


def extract_alphanumeric_tokens(text: Column) -> Column:
    """Extract all maximal sequences of Unicode letters and digits."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def words(*texts: Column | str) -> Column:
    """Extract alphanumeric tokens and lowercase each separately. No token spans two inputs."""
    return transform(
        extract_alphanumeric_tokens(concat_ws(" ", *texts)), lambda token: lower(token)
    )


def replace_line_breaks(text: Column, replacement: str) -> Column:
    """Replace each carriage return and each line feed with ``replacement``."""
    return replace(
        replace(text, lit("\r"), lit(replacement)), lit("\n"), lit(replacement)
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\r\n]")


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, without trimming whitespace."""
    return nullif(text, lit(""))
