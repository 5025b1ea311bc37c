"""Jobs and reports that span the batch and speed layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, least, lit, when

from eventpipe import record
from eventpipe.functions.digests import row_digest
from eventpipe.operators.skew import lookup
from eventpipe.sources.journal import rewrite
from eventpipe.sources.tables import Table


def merged_view(serving_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Union the distinct serving rows with those of pins that exist only in the speed table."""
    serving_df, speed_df = (
        df.filter(isnotnull("unique_id")) for df in (serving_df, speed_df)
    )
    speed_only_df = lookup(
        speed_df, serving_df.select("unique_id").distinct(), ["unique_id"], "left_anti"
    )
    batch_rows, speed_rows = (
        df.distinct().select(*record.STORED_SCHEMA, lit(layer).alias("layer"))
        for df, layer in ((serving_df, "batch"), (speed_only_df, "speed"))
    )
    return batch_rows.unionByName(speed_rows)


def reconcile(serving_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Report whether each pin exists in both tables and has the same set of rows in each."""
    batch_digests, speed_digests = (
        df.filter(isnotnull("unique_id")).select(
            "unique_id",
            row_digest(record.STORED_SCHEMA).alias("digest"),
            lit(is_batch).alias("batch"),
        )
        for df, is_batch in ((serving_df, True), (speed_df, False))
    )
    digest_counts = (
        batch_digests.unionByName(speed_digests)
        .groupBy("unique_id", "digest")
        .agg(count_if("batch").alias("batch"), count_if(~col("batch")).alias("speed"))
    )
    status = (
        when(F.sum("speed") == 0, "batch_only")
        .when(F.sum("batch") == 0, "speed_only")
        .when(F.min(least("batch", "speed")) > 0, "equal")
        .otherwise("different")
    )
    return digest_counts.groupBy("unique_id").agg(
        F.sum("batch").alias("batch_rows"),
        F.sum("speed").alias("speed_rows"),
        status.alias("status"),
    )


def repair_speed_table(speed_table: Table, journal_path: str) -> None:
    """Drop duplicate and all-null rows from the table. See `rewrite` for how the journal is used."""
    rewrite(speed_table, lambda df: df.dropna(how="all").distinct(), journal_path)


def drop_served_rows(
    speed_table: Table, serving_df: DataFrame, journal_path: str
) -> None:
    """Drop rows that a refresh has loaded into the serving table, to keep the speed table small.

    A row is dropped only if it matches on all columns. See `rewrite` for how the journal is used.
    """
    digest = row_digest(record.STORED_SCHEMA).alias("digest")
    serving_digests = serving_df.select(digest).distinct()

    def exclude_served_rows(df: DataFrame) -> DataFrame:
        return lookup(
            df.select("*", digest), serving_digests, ["digest"], "left_anti"
        ).drop("digest")

    rewrite(speed_table, exclude_served_rows, journal_path)
