"""Image takedowns: delete the affected pins from every store they could be restored from."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from eventpipe.operators.codec import decode_json
from eventpipe.operators.skew import lookup
from eventpipe.plans.reposts import has_id
from eventpipe.sources.journal import rewrite, read_with_recovery
from eventpipe.sources.tables import FolderTable, Table

_PIN_FIELDS = {"unique_id": "string", "image_src": "string"}


def take_down(
    image_urls: Sequence[str], stores: Mapping[str, Table], journal_dir: str
) -> None:
    """Delete records that use any of the images, and all records of those pins, from every store.

    Pin IDs are persisted to ``journal_dir`` before any deletion, because the records that identify
    them may be gone on a retry. Retry with the same directory and store names. The IDs stay in the
    journal, so later runs also delete reposts of those pins.
    """
    has_blocked_image = coalesce(col("image_src").isin(list(image_urls)), lit(False))
    ids_per_store = (
        with_pin_fields(read_with_recovery(table, f"{journal_dir}/stores/{name}"))
        .filter(has_blocked_image & has_id())
        .select("unique_id")
        for name, table in stores.items()
    )
    pin_ids = reduce(DataFrame.union, ids_per_store).distinct()
    blocklist = FolderTable(
        pin_ids.sparkSession, f"{journal_dir}/ids", {"unique_id": "string"}
    )
    blocklist.append(pin_ids)

    def drop_blocked_records(df: DataFrame) -> DataFrame:
        remaining = with_pin_fields(df).filter(~has_blocked_image)
        return lookup(remaining, blocklist.read(), ["unique_id"], "left_anti")

    for name, table in stores.items():
        rewrite(table, drop_blocked_records, f"{journal_dir}/stores/{name}")


def with_pin_fields(records: DataFrame) -> DataFrame:
    """Add ``unique_id`` and ``image_src`` from the JSON ``body`` column, if there is one."""
    if "body" not in records.columns:
        return records
    return decode_json(records, col("body"), _PIN_FIELDS, keep=records.columns)
