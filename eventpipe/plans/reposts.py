"""Reports on pins that were posted more than once, computed from raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnotnull, when, xxhash64

from eventpipe import record
from eventpipe.functions.digests import row_digest
from eventpipe.operators.aggregates import latest_per_key
from eventpipe.operators.cleaning import clean
from eventpipe.operators.components import connected_components
from eventpipe.operators.versions import versions

# Sort key that orders postings from oldest to newest.
POSTING_ORDER = ["archived_at", "event_no"]

DETAIL_COLUMNS = [name for name in record.CLEAN_SCHEMA if name != "unique_id"]


def has_id() -> Column:
    """Return a predicate for raw records with a non-empty ID. It never evaluates to null."""
    return isnotnull("unique_id") & (col("unique_id") != "")


def get_latest_pins(raw_pins: DataFrame) -> DataFrame:
    """Return the latest record for each pin, cleaned, with the pin's posting count."""
    latest = latest_per_key(
        raw_pins.filter(has_id()).select(*POSTING_ORDER, *record.POSTED_SCHEMA),
        ["unique_id"],
        POSTING_ORDER,
        count("*").alias("posting_count"),
    )
    metadata_columns = ["event_no", "archived_at", "posting_count"]
    # The ID is already clean. Passing it through preserves partitioning for a later join on it.
    return clean(latest, keep=["unique_id", *metadata_columns]).select(
        *record.CLEAN_SCHEMA, *metadata_columns
    )


def get_most_complete_pins(raw_pins: DataFrame) -> DataFrame:
    """Return each pin's latest non-null value per column, and the number of nulls filled."""
    null_count = expr(" + ".join(f"int({name} IS NULL)" for name in DETAIL_COLUMNS))
    return (
        clean(raw_pins.filter(has_id()), keep=POSTING_ORDER)
        .withColumn("own_gaps", null_count)
        .groupBy("unique_id")
        .agg(*map(_latest_non_null, ["own_gaps", *DETAIL_COLUMNS]))
        .select(
            *record.CLEAN_SCHEMA, (col("own_gaps") - null_count).alias("filled_columns")
        )
    )


def _latest_non_null(name: str) -> Column:
    """Aggregate a column to its latest non-null value in posting order."""
    sortable_struct = f"struct({', '.join(POSTING_ORDER)}, {name})"
    return expr(f"max({sortable_struct}) FILTER (WHERE {name} IS NOT NULL)")[
        name
    ].alias(name)


def find_conflicting_ids(raw_pins: DataFrame) -> DataFrame:
    """Find IDs with conflicting cleaned records and list the columns that differ.

    Records are reduced to digests and values to hashes, so the ID is the only text shuffled.
    """
    hashes = (xxhash64(name).alias(name) for name in DETAIL_COLUMNS)
    differing_columns = (
        when(F.min(name) != F.max(name), name) for name in sorted(DETAIL_COLUMNS)
    )
    return (
        clean(raw_pins.filter(has_id()))
        .select("unique_id", row_digest(DETAIL_COLUMNS).alias("variant"), *hashes)
        .groupBy("unique_id", "variant", *DETAIL_COLUMNS)
        .count()
        .groupBy("unique_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variant_count"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .filter(col("variant_count") > 1)
    )


def build_change_history(raw_pins: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each pin's title, category and follower count."""
    tracked_columns = ["title", "category", "follower_count"]
    postings = raw_pins.filter(has_id()).select(
        *POSTING_ORDER, "unique_id", *tracked_columns
    )
    history = versions(
        clean(postings, keep=POSTING_ORDER),
        "unique_id",
        *POSTING_ORDER,
        tracked_columns,
    )
    return history.withColumnRenamed("row_count", "posting_count")


def cluster_pins_by_image(raw_pins: DataFrame) -> DataFrame:
    """Cluster pins that are connected, directly or transitively, by shared image URLs."""
    image_url = when(col("image_src").startswith("http"), col("image_src"))
    images = raw_pins.filter(has_id()).select("unique_id", image_url.alias("image_src"))
    return connected_components(images, "unique_id", "image_src").withColumnsRenamed(
        {"group_id": "cluster_id", "group_size": "cluster_size"}
    )
