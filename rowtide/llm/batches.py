"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowtide.core.scratch import ship_library

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and lower the Arrow batch size unless it is already configured.

    Spark's default suits short rows. With whole documents, the JVM and every worker would each hold
    several off-heap copies of a 64 MB batch, and their allocators do not release that memory.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_scalar_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap a scalar function in an Arrow UDF that converts input to Python objects one row at a time."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*row) for row in zip(*map(python_values, columns))], arrow_type
        )

    return evaluated_once(F.arrow_udf(apply, result_type))


def python_values(column: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow array to Python objects."""
    if pa.types.is_list(column.type) and not column.null_count:
        items = column.flatten()
        if pa.types.is_integer(items.type) and not items.null_count:
            # NumPy converts a whole list at once, whereas Arrow first creates a scalar object per item.
            values = items.to_numpy()
            offsets = lengths_to_offsets(column.value_lengths().to_numpy())
            return (values[start:stop].tolist() for start, stop in pairwise(offsets))
    return (value.as_py() for value in column)


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF as nondeterministic so the optimizer does not duplicate it in filters on its result."""
    return function.asNondeterministic()


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each totalling at most ``limit`` plus the size of its last row."""
    sizes = sizes.to_numpy(zero_copy_only=False).astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // limit, return_index=True)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
