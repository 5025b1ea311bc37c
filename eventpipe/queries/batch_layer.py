"""Named queries that load, upsert into, export and query the serving table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe import record
from eventpipe.plans import incremental, serving
from eventpipe.plans.export import CategoryExport
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset

# This statement runs unchanged on both Spark and DuckDB.
CATEGORY_MEDIA_REPORT_SQL = """
    SELECT
        CASE 2 * grouping(category) + grouping(is_image_or_video)
            WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'media' ELSE 'total' END AS level,
        category,
        is_image_or_video,
        count(*) AS pin_count,
        count(DISTINCT unique_id) AS distinct_pins,
        count(CASE WHEN downloaded = 1 THEN 1 END) AS downloaded_count,
        avg(follower_count) AS avg_follower_count
    FROM served_pins
    GROUP BY CUBE (category, is_image_or_video)
    HAVING count(*) > 0"""


def daily_serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of the serving table from a JSON file archive and return the table.

    This is the daily job. Each run reprocesses all raw events, so a fix to a cleaning rule applies
    to all historical rows on the next run.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    sandbox.archive().append(dataset.archive().bodies())
    table = sandbox.table("serving", record.CLEAN_SCHEMA, holding=dataset.served_pins())
    serving.refresh(sandbox.archive(), table)
    return table.read()


DAILY_SERVING_REFRESH_SQL = f"SELECT {sql.CLEAN_COLUMNS} FROM {sql.CLEAN_EVENTS}"


def refresh_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the next refresh would keep, add and remove in each category.

    A refresh truncates the table first. A high count of removed rows flags an incomplete archive
    while the refresh can still be postponed.
    """
    dataset = Dataset(spark, data_dir)
    return serving.preview_refresh(dataset.archive(), dataset.served_pins())


REFRESH_CHANGE_PREVIEW_SQL = f"""
    WITH fresh AS ({DAILY_SERVING_REFRESH_SQL}),
    fates AS (
        SELECT category, 'kept' AS fate FROM (FROM served_pins INTERSECT ALL FROM fresh)
        UNION ALL SELECT category, 'added' FROM (FROM fresh EXCEPT ALL FROM served_pins)
        UNION ALL SELECT category, 'removed' FROM (FROM served_pins EXCEPT ALL FROM fresh))
    SELECT category, count(*) FILTER (fate <> 'added') AS old_rows,
        count(*) FILTER (fate <> 'removed') AS new_rows,
        count(*) FILTER (fate = 'kept') AS kept_rows,
        count(*) FILTER (fate = 'added') AS added_rows,
        count(*) FILTER (fate = 'removed') AS removed_rows
    FROM fates GROUP BY category"""


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive in two runs (all earlier dates, then the last date) and return the table.

    The records match a full refresh, but each run's cost scales only with the new events. An
    event's load date is that of the first 13:09 UTC cutoff after it was stored.
    """
    archive = Dataset(spark, data_dir).archive()
    max_load_date = (
        archive.objects().agg(incremental.load_date(F.max("stored_at"))).first()[0]
    )
    last_date = max_load_date or date.today()
    daily_load = incremental.DailyLoad(spark, Sandbox(spark).path("loaded"))
    for run_date in (last_date - timedelta(days=1), last_date):
        daily_load.run(archive, run_date, now=incremental.due_time(run_date))
    return daily_load.read()


INCREMENTAL_DAILY_LOAD_SQL = f"""
    SELECT object_key, stored_at::DATE + (stored_at::TIME >= TIME '13:09:00')::INTEGER AS load_date,
        {sql.CLEAN_COLUMNS}
    FROM {sql.CLEAN_EVENTS}"""


def upsert_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw records into a copy of the serving table by ID and return the table.

    A pin's latest record replaces all its existing rows, and ``action`` indicates whether a row
    was kept, updated or inserted. Records without an ID are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    table = sandbox.table(
        "serving", serving.MERGE_RESULT_SCHEMA, holding=dataset.served_pins()
    )
    quarantine_table = sandbox.table("without_id", record.RAW_SCHEMA)
    serving.upsert(dataset.raw_pins(), table, quarantine_table, sandbox.path("journal"))
    return table.read()


UPSERT_SERVING_TABLE_SQL = f"""
    WITH newest AS (
        SELECT {sql.STORED_COLUMNS} FROM {sql.CLEAN_RAW_PINS} WHERE unique_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY unique_id ORDER BY archived_at DESC, event_no DESC) = 1)
    SELECT *, 'kept' AS action FROM served_pins ANTI JOIN newest USING (unique_id)
    UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN served_pins USING (unique_id)
    UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN served_pins USING (unique_id)"""


def export_serving_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving table partitioned by category and return the exported rows.

    A reader that needs one category then scans only that partition's files.
    """
    export = CategoryExport(spark, Sandbox(spark).path("export"))
    export.write(Dataset(spark, data_dir).served_pins())
    return export.read()


EXPORT_SERVING_BY_CATEGORY_SQL = """
    SELECT * REPLACE (nullif(category, '') AS category) FROM served_pins"""


def serving_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = CATEGORY_MEDIA_REPORT_SQL
) -> DataFrame:
    """Run ad hoc SQL on ``served_pins``; defaults to a cube over category and media type."""
    tables = {"served_pins": Dataset(spark, data_dir).served_pins()}
    return serving.run_sql(spark, statement, tables)
