"""Helpers for running Python UDFs over text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventpipe.shipping import ship_library

# Processing a slice takes roughly 50 times its text size in working memory.
_SLICE_LENGTH = 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at 4 MB unless already configured.

    Each batch has several off-heap copies, and its buffers are retained for reuse. The setting is
    read at execution time, so it must stay set on the session.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * _SLICE_LENGTH)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Chunk texts or lists into slices of about a million bytes or elements. No value is split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // _SLICE_LENGTH, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array | list], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which must return one result per value in a batch."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield pa.array(func(batch[row_slice]), arrow_type)

    return arrow_udf(apply, spark_type)


def make_text_udf(
    spark: SparkSession, func: Callable[[str], object], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each text. See `make_batch_udf`."""
    return make_batch_udf(
        spark, lambda texts: list(map(func, texts.to_pylist())), result_type
    )
