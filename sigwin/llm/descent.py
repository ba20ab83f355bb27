"""Full-batch gradient descent for small classifiers trained on a bounded sample."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def run_adagrad(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run AdaGrad and return the final weights. AdaGrad needs no tuning for rare features or non-smooth objectives."""
    weights = initial_weights.astype(float)
    sum_squared_grads = np.full(len(initial_weights), 1e-12)
    for _ in range(num_steps):
        grad = gradient_fn(weights)
        sum_squared_grads += grad**2
        weights -= learning_rate * grad / np.sqrt(sum_squared_grads)
    return weights


def hash_sample(
    df: DataFrame,
    sample_key: Column,
    stratum_size: Column | int,
    target_size: float,
    max_rows: int,
) -> DataFrame:
    """Sample about ``target_size`` rows per stratum and at most ``max_rows`` in total, independent of partitioning."""
    scaled_hash = (xxhash64(sample_key) / 2.0**64 + 0.5) * stratum_size
    return df.filter(scaled_hash <= target_size).orderBy(scaled_hash).limit(max_rows)
