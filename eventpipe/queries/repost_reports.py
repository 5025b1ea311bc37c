"""Named queries that report on pins posted more than once."""

from pyspark.sql import DataFrame, SparkSession

from eventpipe.plans import reposts
from eventpipe.queries import sql
from eventpipe.sources.dataset import Dataset

_POSTINGS = f"(SELECT * FROM {sql.CLEAN_RAW_PINS} WHERE unique_id IS NOT NULL)"


def latest_pin_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each pin, equivalent to upserting by ID.

    Reposts and retries are deduplicated to one row; ``posting_count`` is the original row count.
    """
    return reposts.get_latest_pins(Dataset(spark, data_dir).raw_pins())


LATEST_PIN_PER_ID_SQL = f"""
    SELECT {sql.CLEAN_COLUMNS}, event_no, archived_at,
        count(*) OVER (PARTITION BY unique_id) AS posting_count
    FROM {_POSTINGS}
    QUALIFY row_number() OVER (
        PARTITION BY unique_id ORDER BY archived_at DESC, event_no DESC) = 1"""


def fill_gaps_from_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each pin, forward-filling nulls from earlier records.

    This prevents a collection error in the latest record from erasing a previously known value.
    """
    return reposts.get_most_complete_pins(Dataset(spark, data_dir).raw_pins())


_NEWEST_FIRST = "ORDER BY archived_at DESC, event_no DESC"
_NEWEST_KNOWN = ", ".join(
    f"first({name} {_NEWEST_FIRST}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in reposts.DETAIL_COLUMNS
)
_FILLED = " + ".join(
    f"(first({name} {_NEWEST_FIRST}) IS NULL AND count({name}) > 0)::INTEGER"
    for name in reposts.DETAIL_COLUMNS
)
FILL_GAPS_FROM_REPOSTS_SQL = f"""
    SELECT {sql.CLEAN_COLUMNS}, filled_columns FROM (
        SELECT unique_id, {_FILLED} AS filled_columns, {_NEWEST_KNOWN}
        FROM {_POSTINGS} GROUP BY unique_id)"""


def conflicting_pin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that have conflicting records, with the columns that differ.

    ID uniqueness is not enforced. Check this report before using the ID as a primary key, as all
    but one record per ID would be overwritten.
    """
    return reposts.find_conflicting_ids(Dataset(spark, data_dir).raw_pins())


_DISPUTED = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(reposts.DETAIL_COLUMNS)
)
CONFLICTING_PIN_IDS_SQL = f"""
    SELECT unique_id, count(*) AS row_count, count(DISTINCT ({sql.CLEAN_COLUMNS})) AS variant_count,
        concat_ws(',', {_DISPUTED}) AS differing_columns
    FROM {_POSTINGS} GROUP BY unique_id HAVING variant_count > 1"""


def pin_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each pin's title, category and follower count.

    This supports point-in-time lookups. ``valid_to`` is null for the current version.
    """
    return reposts.build_change_history(Dataset(spark, data_dir).raw_pins())


PIN_CHANGE_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, (title, category, follower_count) IS DISTINCT FROM
            lag((title, category, follower_count))
                OVER (PARTITION BY unique_id ORDER BY archived_at, event_no) AS changed
        FROM {_POSTINGS}),
    numbered AS (
        SELECT *, count(*) FILTER (changed)
            OVER (PARTITION BY unique_id ORDER BY archived_at, event_no) AS version_no
        FROM marked)
    SELECT unique_id, version_no, title, category, follower_count, min(archived_at) AS valid_from,
        lead(min(archived_at)) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
        count(*) AS posting_count
    FROM numbered GROUP BY unique_id, version_no, title, category, follower_count"""


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pins into connected components linked by shared images.

    A repost often gets a new ID but keeps the image, so counting clusters instead of IDs counts
    only originals. The cluster ID is the lowest pin ID in the cluster.
    """
    return reposts.cluster_pins_by_image(Dataset(spark, data_dir).raw_pins())


REPOST_CLUSTERS_SQL = """
    WITH RECURSIVE images AS (
        SELECT DISTINCT unique_id, image_src FROM raw_pins
        WHERE unique_id <> '' AND starts_with(image_src, 'http')),
    links AS (
        SELECT DISTINCT one.unique_id AS pin, other.unique_id AS neighbour
        FROM images one JOIN images other USING (image_src)),
    reached(unique_id, pin) AS (
        SELECT DISTINCT unique_id, unique_id FROM raw_pins WHERE unique_id <> ''
        UNION SELECT unique_id, neighbour FROM reached JOIN links USING (pin))
    SELECT unique_id, min(pin) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY unique_id"""
