"""Export of the serving table, partitioned by category to allow partition pruning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
)

from eventpipe import record
from eventpipe.functions.text import empty_as_null

_PARTITION_COLUMN = "category_folder"
_DIGEST_PREFIX = "sha256+"
# Together these keep partition directory names under the 255-byte file system limit.
_MAX_HEX_ENCODED_BYTES = 96
_READABLE_PREFIX_LENGTH = 32


@dataclass(frozen=True)
class CategoryExport:
    """A Parquet dataset with one partition per category, plus one for uncategorized rows.

    Categories are free text, so they are encoded for use in paths. The partition value is
    ``READABLE.HEX``, which is safe on any file system, or a digest if that would be too long.
    """

    spark: SparkSession
    path: str

    def write(self, pins: DataFrame) -> None:
        """Overwrite any existing export. Large categories are split across tasks and files."""
        (
            pins.withColumn("category", empty_as_null("category"))
            .withColumn(_PARTITION_COLUMN, _folder_name(col("category")))
            .hint("rebalance", _PARTITION_COLUMN)
            .write.partitionBy(_PARTITION_COLUMN)
            .option("partitionOverwriteMode", "static")
            .parquet(self.path, mode="overwrite")
        )

    def read(self) -> DataFrame:
        """Read all rows, decoding the category from the partition value to enable pruning."""
        schema = record.to_ddl(record.STORED_SCHEMA | {_PARTITION_COLUMN: "string"})
        df = self.spark.read.schema(schema).parquet(self.path)
        is_digest = col(_PARTITION_COLUMN).startswith(_DIGEST_PREFIX).eqNullSafe(True)
        decoded_category = unhex(substring_index(_PARTITION_COLUMN, ".", -1)).cast(
            "string"
        )
        decoded_df = df.filter(~is_digest).withColumn("category", decoded_category)
        return decoded_df.unionByName(df.filter(is_digest)).drop(_PARTITION_COLUMN)


def _folder_name(category: Column) -> Column:
    prefix = regexp_replace(
        substring(category, 1, _READABLE_PREFIX_LENGTH), "[^A-Za-z0-9]", "-"
    )
    return when(
        octet_length(category) <= _MAX_HEX_ENCODED_BYTES,
        concat(prefix, lit("."), F.hex(category)),
    ).otherwise(concat(lit(_DIGEST_PREFIX), sha2(category, 256)))
