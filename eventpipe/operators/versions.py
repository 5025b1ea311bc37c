"""Type 2 slowly changing dimension (SCD2) history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from eventpipe.operators.skew import HotKeys
from eventpipe.scratch import materialize


def versions(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD2 history, with one row per run of a key's consecutive equal tracked values.

    Returns the key, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` and
    ``row_count``. A hot key's rows are range-partitioned into slices, which are collapsed into runs
    in parallel and then merged at the slice boundaries.
    """
    states = df.select(
        key, time_col, tiebreak_col, struct(*tracked_cols).alias("state")
    )
    hot_keys = HotKeys.of(states, [key])
    history = _runs(states.filter(~hot_keys.matches()), [key], time_col, tiebreak_col)
    if hot_keys:
        partitioned = states.filter(hot_keys.matches()).repartitionByRange(
            key, time_col, tiebreak_col
        )
        sliced = partitioned.withColumn("slice", spark_partition_id())
        # Range bounds are sampled, so materialize the runs to give every plan the same slices.
        slice_runs = materialize(
            _runs(sliced, [key, "slice"], time_col, tiebreak_col), "runs"
        )
        history = history.unionByName(_merge_slice_runs(slice_runs, key))
    return history.select(
        key, "version_no", "state.*", "valid_from", "valid_to", "row_count"
    )


def _runs(
    states: DataFrame, group_cols: Sequence[str], time_col: str, tiebreak_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same state into runs within each group."""
    window = Window.partitionBy(*group_cols).orderBy(time_col, tiebreak_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = states.withColumns(
        {
            "row_no": row_number().over(window),
            "end_no": count("*").over(full_window) + 1,
            "previous": lag("state").over(window),
        }
    ).filter(~col("state").eqNullSafe(col("previous")))
    return run_starts.select(
        *group_cols,
        "state",
        row_number().over(window).cast("bigint").alias("version_no"),
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
        (coalesce(lead("row_no").over(window), "end_no") - col("row_no")).alias(
            "row_count"
        ),
    )


def _merge_slice_runs(slice_runs: DataFrame, key: str) -> DataFrame:
    """Merge per-slice runs into per-key runs.

    Only the first and last run of a slice can cross a boundary. Those two runs per slice are merged
    and numbered with a single window; interior runs only need an offset added to their numbers.
    """
    runs = slice_runs.withColumnRenamed("version_no", "run_no")
    is_first = col("run_no") == 1
    is_boundary = is_first | col("valid_to").isNull()

    window = Window.partitionBy(key).orderBy("slice", "run_no")
    is_continuation = col("state").eqNullSafe(lag("state").over(window))
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumns(
            {
                "step": when(is_first, (~is_continuation).cast("int")).otherwise(
                    col("run_no") - 1
                ),
                "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
            }
        )
        .withColumn("version_no", F.sum("step").over(window))
    )
    merged = boundary_runs.groupBy(key, "version_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "slice").alias("valid_to"),
        F.sum("row_count").alias("row_count"),
    )

    # Safe to broadcast: one row per key and slice, bounded by shuffle partitions plus hot keys.
    offsets = boundary_runs.filter(is_first).select(
        key, "slice", (col("version_no") - 1).alias("shift")
    )
    interior_runs = (
        runs.filter(~is_boundary)
        .join(broadcast(offsets), [key, "slice"])
        .withColumn("version_no", col("run_no") + col("shift"))
    )
    return merged.unionByName(interior_runs.select(*merged.columns))
