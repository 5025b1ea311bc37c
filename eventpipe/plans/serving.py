"""Batch layer jobs that load, upsert into and query the serving table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from eventpipe import record
from eventpipe.functions.counts import CountParser, standard_count
from eventpipe.functions.digests import row_digest
from eventpipe.operators.cleaning import clean, conform_to_schema
from eventpipe.operators.skew import lookup
from eventpipe.plans.archive import read_events
from eventpipe.plans.reposts import has_id, get_latest_pins
from eventpipe.scratch import Workspace
from eventpipe.sources.archives import Archive
from eventpipe.sources.journal import rewrite
from eventpipe.sources.tables import Table

MERGE_RESULT_SCHEMA = record.STORED_SCHEMA | {"action": "string"}


def build_serving_rows(
    archive: Archive, read_count: CountParser = standard_count
) -> DataFrame:
    """Return one cleaned row per archived event."""
    return clean(read_events(archive.bodies()), read_count=read_count)


def refresh(
    archive: Archive, serving_table: Table, read_count: CountParser = standard_count
) -> None:
    """Run the daily full refresh, overwriting the serving table with the cleaned archive.

    The job needs no shuffle and is safe to rerun after a failure.
    """
    serving_table.overwrite(build_serving_rows(archive, read_count))


def preview_refresh(archive: Archive, serving_df: DataFrame) -> DataFrame:
    """Count the rows `refresh` would keep, add and remove per category, including duplicates."""
    digest = row_digest(record.CLEAN_SCHEMA).alias("digest")
    old_digests, new_digests = (
        df.select("category", digest, lit(is_new).alias("new"))
        for df, is_new in ((serving_df, False), (build_serving_rows(archive), True))
    )
    digest_counts = (
        old_digests.unionByName(new_digests)
        .groupBy("category", "digest")
        .agg(count_if(~col("new")).alias("old"), count_if("new").alias("new"))
    )
    old_rows = F.sum("old")
    new_rows = F.sum("new")
    kept_rows = F.sum(least("old", "new"))
    return digest_counts.groupBy("category").agg(
        old_rows.alias("old_rows"),
        new_rows.alias("new_rows"),
        kept_rows.alias("kept_rows"),
        (new_rows - kept_rows).alias("added_rows"),
        (old_rows - kept_rows).alias("removed_rows"),
    )


def upsert(
    raw_pins: DataFrame, serving_table: Table, quarantine_table: Table, journal_dir: str
) -> None:
    """Upsert each pin's latest raw record into the serving table; quarantine records with no ID.

    If the table has the ``action`` column of `MERGE_RESULT_SCHEMA`, it records each row's merge
    action. Every run overwrites ``quarantine_table``. See `rewrite` for ``journal_dir``.
    """
    quarantine_table.overwrite(raw_pins.filter(~has_id()))
    with Workspace(serving_table.spark, "upsert") as workspace:
        updates = workspace.store(
            conform_to_schema(get_latest_pins(raw_pins), record.STORED_SCHEMA),
            "updates",
        )
        rewrite(
            serving_table,
            lambda target: _merge(target.select(*record.STORED_SCHEMA), updates),
            journal_dir,
        )


def _merge(target: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = lookup(target, updates.select("unique_id"), ["unique_id"], "left_anti")
    existing_ids = (
        target.select("unique_id").distinct().withColumn("action", lit("updated"))
    )
    upserted = updates.join(existing_ids, "unique_id", "left").fillna(
        {"action": "inserted"}
    )
    return unchanged.withColumn("action", lit("kept")).unionByName(upserted)


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register the tables as temporary views under the given names and run a Spark SQL query."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
