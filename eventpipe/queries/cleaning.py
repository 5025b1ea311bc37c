"""Named queries that apply the cleaning rules, together and individually."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventpipe import record
from eventpipe.functions.counts import standard_count, true_count
from eventpipe.functions.text import empty_as_null
from eventpipe.operators import cleaning
from eventpipe.queries import sql
from eventpipe.sources.dataset import Dataset


def clean_raw_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw records.

    Both layers use these rules: replace placeholders and empty strings with null, parse the
    follower count, and strip the save location prefix. No rows are dropped.
    """
    return cleaning.clean(Dataset(spark, data_dir).raw_pins(), keep=["event_no"])


CLEAN_RAW_PINS_SQL = f"SELECT event_no, {sql.CLEAN_COLUMNS} FROM {sql.CLEAN_RAW_PINS}"


def clean_with_true_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw records, parsing follower counts with `true_count`.

    The result matches the contents of tables loaded with ``--true-counts``.
    """
    return cleaning.clean(Dataset(spark, data_dir).raw_pins(), ["event_no"], true_count)


CLEAN_WITH_TRUE_COUNTS_SQL = (
    f"SELECT * FROM {sql.build_clean_sql('raw_pins', 'event_no,', sql.TRUE_COUNT)}"
)


def parse_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw follower count string with its true numeric value.

    This preserves the plain, fractional and very large counts that standard cleaning loses.
    """
    raw_col = col("follower_count")
    return _select_per_event(
        spark,
        data_dir,
        {"follower_text": raw_col, "follower_count": true_count(raw_col)},
    )


PARSE_FOLLOWER_COUNTS_SQL = f"""
    SELECT event_no, follower_count AS follower_text, {sql.TRUE_COUNT} AS follower_count
    FROM raw_pins"""


def standard_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw follower count string with the value parsed by standard cleaning."""
    raw_col = col("follower_count")
    return _select_per_event(
        spark,
        data_dir,
        {"follower_text": raw_col, "followers": standard_count(raw_col)},
    )


STANDARD_FOLLOWER_COUNTS_SQL = f"""
    SELECT event_no, follower_count AS follower_text, {sql.STANDARD_COUNT} AS followers
    FROM raw_pins"""


def placeholders_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four fields that have a known placeholder, replacing it with null."""
    columns = {name: cleaning.placeholder_as_null(name) for name in record.PLACEHOLDERS}
    return _select_per_event(spark, data_dir, columns)


PLACEHOLDERS_TO_NULL_SQL = "SELECT event_no, {} FROM raw_pins".format(
    ", ".join(
        f"nullif({name}, '{text}') AS {name}"
        for name, text in record.PLACEHOLDERS.items()
    )
)


def empty_text_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text fields with empty strings replaced by null."""
    return _select_per_event(
        spark, data_dir, {name: empty_as_null(name) for name in record.TEXT_FIELDS}
    )


EMPTY_TEXT_TO_NULL_SQL = "SELECT event_no, {} FROM raw_pins".format(
    ", ".join(f"nullif({name}, '') AS {name}" for name in record.TEXT_FIELDS)
)


def strip_location_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the label prefix from each save location."""
    return _select_per_event(
        spark,
        data_dir,
        {"save_location": cleaning.strip_location_label("save_location")},
    )


STRIP_LOCATION_LABELS_SQL = f"""
    SELECT event_no, replace(save_location, '{record.LOCATION_PREFIX}', '') AS save_location
    FROM raw_pins"""


def narrow_integer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the two integer fields to 32 bits and return them under their stored column names."""
    integers_df = (
        Dataset(spark, data_dir).raw_pins().select("event_no", *record.INTEGER_FIELDS)
    )
    return cleaning.clean(integers_df, keep=["event_no"])


NARROW_INTEGER_FIELDS_SQL = """
    SELECT event_no, TRY_CAST("index" AS INTEGER) AS ind,
        TRY_CAST(downloaded AS INTEGER) AS downloaded
    FROM raw_pins"""


def _select_per_event(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return Dataset(spark, data_dir).raw_pins().select("event_no", *aliased_columns)
