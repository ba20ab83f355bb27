"""Helpers for embeddings quantized to integer vectors, which allow exact scoring."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, isnotnull, transform, when


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize components to ``floor(scale * x)``. Return null for a null vector or a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def select_valid_vectors(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``extra_cols``, dropping rows with a null id, vector or component."""
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>"), *extra_cols
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def pad_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to ``width`` components."""
    lengths = np.minimum(vectors.value_lengths().to_numpy(), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = (
        pc.list_slice(vectors, 0, width).flatten().to_numpy()
    )
    return matrix


def to_int64(scores: np.ndarray) -> np.ndarray:
    """Cast exact scores to 64-bit integers, raising ``OverflowError`` if any is out of range."""
    try:
        return scores.astype(np.int64, copy=False)
    except OverflowError:
        raise OverflowError(
            "A score does not fit a long; quantize the vectors in coarser steps."
        ) from None
