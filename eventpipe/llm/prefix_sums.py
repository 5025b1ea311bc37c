"""Exact running totals over groups of any size, using range partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
)

from eventpipe.scratch import materialize


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` to distinguish duplicate rows. It is stable once materialized."""
    return df.withColumn("row_no", monotonically_increasing_id())


def with_prefix_sum(
    df: DataFrame, group_col: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group. The group key may be null.

    The input must have ids from `with_row_id` and be materialized. It is range-partitioned evenly,
    so a large group spans many tasks even if all its rows tie. An offset row at the start of each
    partition carries the group's total from the preceding partitions.
    """
    sort_cols = [*order_by, "row_no"]
    partitioned_df = df.repartitionByRange(group_col, *sort_cols).withColumns(
        {"_range": spark_partition_id(), "_value": value.cast("long")}
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    subtotals = partitioned_df.groupBy(group_col, "_range").agg(
        F.sum("_value").alias("_value")
    )
    offsets = subtotals.withColumn("_value", _sum_before([group_col], ["_range"]))
    is_data_row = isnotnull("row_no")
    return (
        partitioned_df.unionByName(offsets, allowMissingColumns=True)
        .withColumn(
            "before", _sum_before([group_col, "_range"], [is_data_row, *sort_cols])
        )
        .filter(is_data_row)
        .drop("_range", "_value")
    )


def _sum_before(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "_value"
    )
