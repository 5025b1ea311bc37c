"""Named queries that operate on both the serving table and the speed table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventpipe import record
from eventpipe.plans import layers, takedown
from eventpipe.plans.ingest import REJECTED_SCHEMA
from eventpipe.queries import sql
from eventpipe.queries.rehearsal import Sandbox
from eventpipe.sources.dataset import Dataset
from eventpipe.streaming.end_to_end import run_end_to_end

WITHDRAWN_IMAGES = (
    "https://cdn1.pics.example/stock/cover1.png",
    "https://cdn1.pics.example/stock/cover2.png",
)


def requests_to_both_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the requests and return the union of the serving and speed tables.

    ``layer`` identifies each row's source table. Both tables must contain the same rows, so this
    serves as an end-to-end check.
    """
    sandbox = Sandbox(spark)
    serving = sandbox.table("serving", record.CLEAN_SCHEMA)
    speed = sandbox.table("speed", record.CLEAN_SCHEMA)
    run_end_to_end(
        Dataset(spark, data_dir).request_stream(),
        rejected=sandbox.table("rejected", REJECTED_SCHEMA),
        topic=sandbox.topic(),
        archive=sandbox.archive(),
        serving=serving,
        speed=speed,
        checkpoints=sandbox.path("checkpoints"),
    )
    batch_df = serving.read().select(lit("batch").alias("layer"), "*")
    return batch_df.union(speed.read().select(lit("speed"), "*"))


REQUESTS_TO_BOTH_LAYERS_SQL = f"""
    SELECT unnest(['batch', 'speed']) AS layer, * FROM {sql.build_clean_sql(sql.ACCEPTED_REQUESTS)}"""


def merged_layers_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table plus the pins that exist only in the speed table.

    This provides a single up-to-date view of both layers. Duplicate rows and rows with a null ID
    are dropped.
    """
    dataset = Dataset(spark, data_dir)
    return layers.merged_view(dataset.served_pins(), dataset.speed_pins())


MERGED_LAYERS_VIEW_SQL = """
    SELECT *, 'batch' AS layer FROM served_pins WHERE unique_id IS NOT NULL
    UNION
    SELECT *, 'speed' FROM speed_pins ANTI JOIN served_pins USING (unique_id)
    WHERE unique_id IS NOT NULL"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving and speed tables and return each pin's reconciliation status.

    Both layers consume the same events, so a missing or mismatched pin indicates lag, data loss or
    inconsistent rules. Duplicate rows do not affect ``status``.
    """
    dataset = Dataset(spark, data_dir)
    return layers.reconcile(dataset.served_pins(), dataset.speed_pins())


RECONCILE_LAYERS_SQL = """
    WITH unmatched AS (
        (FROM served_pins EXCEPT FROM speed_pins) UNION (FROM speed_pins EXCEPT FROM served_pins))
    SELECT unique_id, count(*) FILTER (batch) AS batch_rows,
        count(*) FILTER (NOT batch) AS speed_rows,
        CASE WHEN speed_rows = 0 THEN 'batch_only' WHEN batch_rows = 0 THEN 'speed_only'
             WHEN unique_id IN (SELECT unique_id FROM unmatched) THEN 'different'
             ELSE 'equal' END AS status
    FROM (
        SELECT unique_id, true AS batch FROM served_pins
        UNION ALL SELECT unique_id, false FROM speed_pins)
    WHERE unique_id IS NOT NULL GROUP BY unique_id"""


def dedupe_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the speed table with duplicate and all-null rows removed.

    A stream restarted without its checkpoint appends the whole topic again. This removes the
    resulting exact duplicates; rows that differ in any column are kept.
    """
    sandbox = Sandbox(spark)
    speed = sandbox.table(
        "speed", record.STORED_SCHEMA, holding=Dataset(spark, data_dir).speed_pins()
    )
    layers.repair_speed_table(speed, sandbox.path("journal"))
    return speed.read()


DEDUPE_SPEED_TABLE_SQL = (
    f"FROM speed_pins EXCEPT SELECT {', '.join('NULL' for _ in record.STORED_SCHEMA)}"
)


def trim_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the speed table without the rows already in the serving table.

    The speed table only needs to retain rows until the next batch refresh. Run this after each one.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    speed = sandbox.table("speed", record.STORED_SCHEMA, holding=dataset.speed_pins())
    layers.drop_served_rows(speed, dataset.served_pins(), sandbox.path("journal"))
    return speed.read()


TRIM_SPEED_TABLE_SQL = (
    "FROM speed_pins speed ANTI JOIN served_pins served ON "
    + " AND ".join(
        f"speed.{name} IS NOT DISTINCT FROM served.{name}"
        for name in record.STORED_SCHEMA
    )
)


def take_down_pins(
    spark: SparkSession, data_dir: str, images: Sequence[str] = WITHDRAWN_IMAGES
) -> DataFrame:
    """Delete pins that used withdrawn images from copies of all four stores and return the rest.

    Deleting them from the tables alone is not enough, because the next refresh or merge would
    restore them from an archive.
    """
    dataset = Dataset(spark, data_dir)
    sandbox = Sandbox(spark)
    stores = {
        "archive_objects": sandbox.packed_archive(holding=dataset.archive()).table(),
        "raw_pins": sandbox.table("raw", record.RAW_SCHEMA, holding=dataset.raw_pins()),
        "served_pins": sandbox.table(
            "serving", record.STORED_SCHEMA, holding=dataset.served_pins()
        ),
        "speed_pins": sandbox.table(
            "speed", record.STORED_SCHEMA, holding=dataset.speed_pins()
        ),
    }
    takedown.take_down(images, stores, sandbox.path("journal"))

    def read_remaining_records(store_name: str) -> DataFrame:
        store_df = takedown.with_pin_fields(stores[store_name].read())
        key_columns = (
            key if key in store_df.columns else lit(None).cast(data_type).alias(key)
            for key, data_type in (("object_key", "string"), ("event_no", "bigint"))
        )
        return store_df.select(
            lit(store_name).alias("store"), *key_columns, "unique_id", "image_src"
        )

    return reduce(DataFrame.union, map(read_remaining_records, stores))


TAKE_DOWN_PINS_SQL = f"""
    WITH records AS (
        SELECT 'archive_objects' AS store, object_key, NULL::BIGINT AS event_no,
            unique_id, image_src
        FROM {sql.build_decode_sql("archive_objects", "body")}
        UNION ALL SELECT 'raw_pins', NULL, event_no, unique_id, image_src FROM raw_pins
        UNION ALL SELECT 'served_pins', NULL, NULL, unique_id, image_src FROM served_pins
        UNION ALL SELECT 'speed_pins', NULL, NULL, unique_id, image_src FROM speed_pins),
    taken_down AS (FROM records WHERE image_src IN {WITHDRAWN_IMAGES} AND unique_id <> '')
    FROM records ANTI JOIN taken_down USING (unique_id)
    WHERE coalesce(image_src NOT IN {WITHDRAWN_IMAGES}, true)"""
