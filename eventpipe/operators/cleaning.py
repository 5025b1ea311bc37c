"""Cleaning rules shared by the batch and streaming jobs. They never drop rows or shuffle."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, replace

from eventpipe import record
from eventpipe.functions.counts import CountParser, standard_count
from eventpipe.functions.text import empty_as_null


def clean(
    pins: DataFrame, keep: Iterable[str] = (), read_count: CountParser = standard_count
) -> DataFrame:
    """Return the ``keep`` columns unchanged, followed by the input's other pin fields, cleaned.

    Pass `true_count` as ``read_count`` to preserve counts that the standard parser loses.
    """
    keep = list(keep)
    fields = {
        record.get_stored_name(field): field
        for field in pins.columns
        if field not in keep
    }
    present_fields = (fields[name] for name in record.CLEAN_SCHEMA if name in fields)
    return pins.select(
        *keep, *(_clean_column(field, read_count) for field in present_fields)
    )


@cache
def _clean_column(field: str, read_count: CountParser) -> Column:
    """Build the cleaned column. Cached because Columns are immutable and cost many JVM calls."""
    return _clean_value(field, read_count).alias(record.get_stored_name(field))


def _clean_value(field: str, read_count: CountParser) -> Column:
    if field in record.INTEGER_FIELDS:
        return try_cast_int(field)
    if field == "follower_count":
        return read_count(placeholder_as_null(field))
    if field == "save_location":
        return empty_as_null(strip_location_label(field))
    return empty_as_null(placeholder_as_null(field))


def placeholder_as_null(field: str) -> Column:
    """Replace the field's placeholder with null, using an exact, case-sensitive match."""
    if field not in record.PLACEHOLDERS:
        return col(field)
    return nullif(field, lit(record.PLACEHOLDERS[field]))


def strip_location_label(location: Column | str) -> Column:
    """Remove every occurrence of ``LOCATION_PREFIX`` from the save location."""
    return replace(location, lit(record.LOCATION_PREFIX))


def try_cast_int(field: str) -> Column:
    """Cast the field to a 32-bit integer, returning null if the cast fails."""
    return col(field).try_cast("int")


def conform_to_schema(df: DataFrame, schema: record.Schema) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the schema's types."""
    casts = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    )
    return df.selectExpr(*casts)
