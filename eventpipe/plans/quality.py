"""Data quality reports on the cleaning step and its output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    struct,
    when,
    xxhash64,
)

from eventpipe import record
from eventpipe.functions.counts import standard_count, true_count
from eventpipe.functions.text import empty_as_null
from eventpipe.operators.aggregates import max_followers, top_per_group
from eventpipe.operators.cleaning import clean
from eventpipe.operators.skew import lookup
from eventpipe.scratch import materialize

_FREE_TEXT_COLUMNS = ["title", "description", "tag_list", "image_src"]


def profile_cleaning_outcomes(raw_pins: DataFrame) -> DataFrame:
    """Count, per field, the values that cleaning retains and the resulting nulls by cause."""
    cleaned_with_raw = clean(
        raw_pins.withColumn("raw", struct(*record.POSTED_SCHEMA)), keep=["raw"]
    )
    return cleaned_with_raw.agg(
        array(*map(_field_outcome_counts, record.POSTED_SCHEMA)).alias("fields")
    ).select(inline("fields"))


def _field_outcome_counts(name: str) -> Column:
    def count_matches_sql(text: str | None) -> str:
        can_match = text is not None and record.POSTED_SCHEMA[name] == "string"
        return f"count_if(raw.{name} = '{text}')" if can_match else "0L"

    empty_count = count_matches_sql("")
    placeholder_count = count_matches_sql(record.PLACEHOLDERS.get(name))
    raw_count = f"count(raw.{name})"
    clean_count = f"count({record.get_stored_name(name)})"
    return expr(f"""struct(
            '{name}' AS field_name,
            count(*) - {raw_count} AS null_count,
            {empty_count} AS empty_count,
            {placeholder_count} AS placeholder_count,
            {raw_count} - {empty_count} - {placeholder_count} - {clean_count} AS lost_count,
            {clean_count} AS kept_count)""")


def compare_follower_counts(raw_pins: DataFrame) -> DataFrame:
    """Compare the follower counts parsed by `standard_count` and `true_count`, per category."""
    parsed_counts = raw_pins.select(
        empty_as_null("category").alias("category"),
        standard_count(col("follower_count")).alias("standard"),
        true_count(col("follower_count")).alias("exact"),
    )
    standard = col("standard")
    exact = col("exact")
    outcome = (
        when(standard == exact, "same")
        .when(standard != exact, "distorted")
        .when(exact.isNotNull(), "lost")
        .when(standard.isNotNull(), "spurious")
        .otherwise("unknown")
    )
    return parsed_counts.groupBy("category", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), F.max(exact).alias("max_true_count")
    )


def find_placeholder_candidates(pins: DataFrame, top_n: int = 20) -> DataFrame:
    """Find likely placeholders: each field's most common values that span multiple categories.

    Nearly all values occur in a single category, so a first pass over hashes filters those out.
    """
    field_values = (
        pins.unpivot(
            ["unique_id", "category"], _FREE_TEXT_COLUMNS, "field_name", "field_value"
        )
        .filter(isnotnull("field_value"))
        .withColumn("value_hash", xxhash64("field_name", "field_value"))
    )
    cross_category_hashes = (
        field_values.filter(isnotnull("category"))
        .groupBy("value_hash")
        .agg(expr("min(xxhash64(category)) <> max(xxhash64(category)) AS in_several"))
        .filter("in_several")
    )
    candidates = (
        lookup(
            field_values,
            materialize(cross_category_hashes, "hashes"),
            ["value_hash"],
            "left_semi",
        )
        .groupBy("field_name", "field_value")
        .agg(
            count_distinct("unique_id").alias("pin_count"),
            count_distinct("category").alias("category_count"),
        )
        .filter(least("pin_count", "category_count") >= 2)
    )
    ranked = top_per_group(
        candidates, ["field_name"], [desc("pin_count"), "field_value"], top_n
    )
    return ranked.select(
        "field_name", "position", "field_value", "pin_count", "category_count"
    )


def count_rule_violations(pins: DataFrame) -> DataFrame:
    """Count the rows that violate each rule not enforced at ingestion, in a single scan."""
    failure_conditions = {
        "id_present": isnull("unique_id"),
        "downloaded_flag": ~col("downloaded").isin(0, 1),
        "media_kind": ~col("is_image_or_video").isin("image", "video"),
        "image_address": ~col("image_src").rlike(r"\Ahttps?://"),
        "followers_not_negative": col("follower_count") < 0,
    }
    counts_by_id = pins.groupBy("unique_id").agg(
        count("*").alias("total_rows"),
        when(count("unique_id") > 1, count("*")).alias("id_unique"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    check_names = ["id_unique", *failure_conditions]
    return (
        counts_by_id.agg(
            *(F.sum(name).alias(name) for name in ["total_rows", *check_names])
        )
        .fillna(0)
        .unpivot("total_rows", check_names, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
        .withColumn("passed", col("failed_rows") == 0)
    )


def get_pending_downloads(pins: DataFrame) -> DataFrame:
    """Return pending images that no pin has downloaded, with pin count and max follower count."""
    return (
        pins.filter(isnotnull("image_src"))
        .groupBy("image_src")
        .agg(
            count_distinct("unique_id").alias("pin_count"),
            max_followers(),
            F.max(when(col("downloaded").isin(0, 1), col("downloaded"))).alias(
                "fetched"
            ),
        )
        .filter(col("fetched") == 0)
        .drop("fetched")
    )
