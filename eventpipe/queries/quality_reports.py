"""Named queries that report on the data quality of raw and served records."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe import record
from eventpipe.plans import quality
from eventpipe.queries import sql
from eventpipe.sources.dataset import Dataset


def cleaning_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's values by cleaning outcome: null, empty, placeholder, lost or kept.

    This separates values missing at the source from values lost during cleaning. Each field's five
    counts sum to the total row count.
    """
    return quality.profile_cleaning_outcomes(Dataset(spark, data_dir).raw_pins())


_FIELD_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, raw_pins."{name}"::VARCHAR AS raw,
            '{record.PLACEHOLDERS.get(name, "")}' AS placeholder,
            clean.{record.get_stored_name(name)} IS NOT NULL AS kept
        FROM raw_pins JOIN clean USING (event_no)""" for name in record.POSTED_SCHEMA
)
CLEANING_EFFECT_REPORT_SQL = f"""
    WITH clean AS {sql.CLEAN_RAW_PINS}
    SELECT field_name, count(kept) FILTER (raw IS NULL) AS null_count,
        count(*) FILTER (raw = '') AS empty_count,
        count(*) FILTER (raw <> '' AND raw = placeholder) AS placeholder_count,
        count(*) FILTER (raw NOT IN ('', placeholder) AND NOT kept) AS lost_count,
        count(*) FILTER (kept) AS kept_count
    FROM (SELECT unnest({list(record.POSTED_SCHEMA)}) AS field_name)
    LEFT JOIN ({_FIELD_VALUES}) USING (field_name) GROUP BY field_name"""


def follower_parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many follower counts standard cleaning loses or distorts in each category.

    This shows the impact of switching to true counts. ``outcome`` is same, distorted, lost,
    spurious (only the standard parser returns a number) or unknown.
    """
    return quality.compare_follower_counts(Dataset(spark, data_dir).raw_pins())


FOLLOWER_PARSE_LOSS_SQL = f"""
    SELECT category,
        CASE WHEN standard IS NULL AND exact IS NULL THEN 'unknown'
             WHEN standard IS NULL THEN 'lost'
             WHEN exact IS NULL THEN 'spurious' WHEN standard = exact THEN 'same'
             ELSE 'distorted' END AS outcome,
        count(*) AS row_count, max(exact) AS max_true_count
    FROM (
        SELECT nullif(category, '') AS category, {sql.STANDARD_COUNT} AS standard,
            {sql.TRUE_COUNT} AS exact
        FROM raw_pins)
    GROUP BY category, outcome"""


def leftover_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty suspected placeholders per field that the cleaning rules miss.

    Real titles and images rarely repeat across categories. Values that do, on many pins, are
    candidates for a new rule.
    """
    return quality.find_placeholder_candidates(Dataset(spark, data_dir).served_pins())


LEFTOVER_PLACEHOLDERS_SQL = """
    SELECT field_name,
        (row_number() OVER (PARTITION BY field_name ORDER BY pin_count DESC, field_value))::INTEGER
            AS position,
        field_value, pin_count, category_count
    FROM (
        SELECT field_name, field_value, count(DISTINCT unique_id) AS pin_count,
            count(DISTINCT category) AS category_count
        FROM served_pins
        UNPIVOT (field_value FOR field_name IN (title, description, tag_list, image_src))
        GROUP BY field_name, field_value HAVING pin_count >= 2 AND category_count >= 2)
    QUALIFY position <= 20"""


def serving_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six data quality checks on the serving table and count the rows that fail each.

    Ingestion validates only types. These checks validate values: ID presence and uniqueness, the
    download flag, the media type, the image URL and a non-negative follower count.
    """
    return quality.count_rule_violations(Dataset(spark, data_dir).served_pins())


SERVING_QUALITY_CHECKS_SQL = """
    SELECT check_name, failed_rows, total_rows, failed_rows = 0 AS passed
    FROM (
        SELECT count(*) AS total_rows,
            count(*) FILTER (unique_id IS NULL) AS id_present,
            count(*) FILTER (copies > 1) AS id_unique,
            count(*) FILTER (downloaded NOT IN (0, 1)) AS downloaded_flag,
            count(*) FILTER (is_image_or_video NOT IN ('image', 'video')) AS media_kind,
            count(*) FILTER (image_src NOT LIKE 'http://%' AND image_src NOT LIKE 'https://%')
                AS image_address,
            count(*) FILTER (follower_count < 0) AS followers_not_negative
        FROM (SELECT *, count(unique_id) OVER (PARTITION BY unique_id) AS copies FROM served_pins))
    UNPIVOT (failed_rows FOR check_name IN (
        id_present, id_unique, downloaded_flag, media_kind, image_address,
        followers_not_negative))"""


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that are pending download.

    An image is pending if at least one pin marks it as not downloaded and none marks it as
    downloaded. The pin count and maximum follower count help prioritize downloads.
    """
    return quality.get_pending_downloads(Dataset(spark, data_dir).served_pins())


DOWNLOAD_BACKLOG_SQL = """
    SELECT image_src, count(DISTINCT unique_id) AS pin_count,
        max(follower_count) AS max_follower_count
    FROM served_pins WHERE image_src IS NOT NULL GROUP BY image_src
    HAVING count(*) FILTER (downloaded = 0) > 0 AND count(*) FILTER (downloaded = 1) = 0"""
