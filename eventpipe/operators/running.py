"""Running aggregates over groups of any size.

A plain window processes each group in a single task. To avoid that, the integer ordering column is
split into blocks, block subtotals are accumulated recursively, and each block's window is seeded
with the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull, shiftright

# Bits of the ordering column consumed at each block level. Regardless of skew, a block holds at
# most 2**16 distinct values or 2**24 subtotals.
_BLOCK_BITS = {"int": (16,), "bigint": (16, 24)}


def with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Add aggregates over the group's preceding rows (``before``) and all its rows (``total``).

    The last ``order_by`` column must be a non-null integer with few or no duplicates; any earlier
    ones must have low cardinality. ``agg_fn`` must be able to merge its own partial results:
    ``F.sum``, ``F.min`` or ``F.max``. ``before`` is null in a group's first row.
    """
    block_bits = _BLOCK_BITS[dict(df.dtypes)[order_by[-1]]]
    accumulated = _accumulate(
        df.withColumn("_value", value), group_by, order_by, agg_fn, block_bits
    )
    return accumulated.select(*df.columns, "before", "total")


def _accumulate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[str], Column],
    block_bits: Sequence[int],
) -> DataFrame:
    if not block_bits:
        window = Window.partitionBy(*group_by)
        preceding = window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                "before": agg_fn("_value").over(preceding),
                "total": agg_fn("_value").over(window),
            }
        )

    *leading_cols, position_col = order_by
    block_cols = [*leading_cols, f"_block_{len(block_bits)}"]
    df = df.withColumn(block_cols[-1], shiftright(position_col, block_bits[0]))
    subtotals = df.groupBy(*group_by, *block_cols).agg(agg_fn("_value").alias("_value"))
    seed_rows = _accumulate(
        subtotals, group_by, block_cols, agg_fn, block_bits[1:]
    ).select(*group_by, *block_cols, col("before").alias("_value"), "total")
    # Each seed row has a null position, so it sorts first and initialises its block's window.
    window = Window.partitionBy(*group_by, *block_cols).orderBy(
        asc_nulls_first(position_col)
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "before": agg_fn("_value").over(preceding),
                "total": F.max("total").over(preceding),
            }
        )
        .filter(isnotnull(position_col))
    )
