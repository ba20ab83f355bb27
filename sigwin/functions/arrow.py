"""The bridge between Spark's array columns and NumPy, by Arrow batches and without copying the values."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from sigwin.runtime import limit_arrow_batch_size

AXIS_TYPE = pa.list_(pa.float64())
SIGNAL_TYPE = pa.list_(AXIS_TYPE)
EMBEDDING_TYPE = pa.list_(pa.float32())

_EXPANDED_BATCH_ROWS = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of arrays of one shape, nested or not, as a matrix with a row each."""
    cells = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    while pa.types.is_nested(cells.type):
        cells = cells.flatten()
    return cells.to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_values(column: pa.Array | pa.ChunkedArray) -> list[Any]:
    """A column row by row. Arrays become NumPy views with NaN for null, and nested arrays lists of those."""
    if not pa.types.is_nested(column.type):
        return column.to_pylist()
    if isinstance(column, pa.ChunkedArray):
        return [row for chunk in column.chunks for row in to_values(chunk)]
    inner = column.flatten()
    elements = (
        to_values(inner)
        if pa.types.is_nested(inner.type)
        else inner.to_numpy(zero_copy_only=False)
    )
    lengths = column.value_lengths().to_pylist()
    bounds = pairwise(np.cumsum([0, *(length or 0 for length in lengths)]))
    return [
        None if length is None else elements[start:stop]
        for length, (start, stop) in zip(lengths, bounds)
    ]


def _apply_rowwise(
    function: Callable[..., Any], columns: Sequence[pa.Array], result: pa.DataType
) -> pa.Array:
    rows = zip(*map(to_values, columns))
    return pa.array(
        [None if row[0] is None else function(*row) for row in rows], type=result
    )


def signal_udf(
    function: Callable[..., Any], result: pa.DataType
) -> Callable[..., Column]:
    """Lift a NumPy function of one row's signals to columns. A null first argument gives null.

    Spark runs nested calls of such functions in one Python worker, so intermediate signals never reach the JVM.
    Rows come in batches of a few megabytes, so a worker's memory does not grow with its partition.
    """
    limit_arrow_batch_size(SparkSession.active())

    def on_batch(*columns: pa.Array) -> pa.Array:
        return _apply_rowwise(function, columns, result)

    on_batch.__name__ = getattr(function, "__name__", type(function).__name__)
    return arrow_udf(on_batch, from_arrow_type(result))


def expanding_signal_udf(
    function: Callable[..., Any], result: pa.DataType
) -> Callable[..., Column]:
    """Like :func:`signal_udf`, for a function of several columns whose result is far larger than its arguments."""

    def on_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), _EXPANDED_BATCH_ROWS):
                yield _apply_rowwise(
                    function,
                    [column.slice(start, _EXPANDED_BATCH_ROWS) for column in columns],
                    result,
                )

    on_batches.__name__ = function.__name__
    return arrow_udf(on_batches, from_arrow_type(result))
