"""Load and serialize model checkpoints as a table of tensors named ``<model>.<block>.<layer>.<kind>``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    size,
    substring_index,
    when,
)

from sigwin.functions.arrow import to_values
from sigwin.learning.layers import Tensors
from sigwin.learning.network import Architecture, Encoder
from sigwin.schemas import TABLE_SCHEMAS

# Weights are sent to every task, so size limits are enforced on read.
MAX_TENSORS = 1024
MAX_TENSOR_CELLS = 1 << 20


class MissingWeightsError(KeyError):
    """Raised when a model or one of its required tensors is missing from the weights table."""


class _ModelTensors(dict):
    """One model's tensors by name. A missing key raises an error that identifies both the model and the tensor."""

    def __init__(self, model: str) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, name: str) -> np.ndarray:
        raise MissingWeightsError(f"Model '{self.model}' lacks the tensor {name}.")


def load_tensors(weights: DataFrame, *models: str) -> list[Tensors]:
    """Load the tensors for each of ``models``, stripping the model prefix from the tensor names."""
    size_error = raise_error(
        concat(lit(f"Over {MAX_TENSOR_CELLS} cells in tensor "), "tensor")
    )
    checked_cells = when(size("cells") > MAX_TENSOR_CELLS, size_error).otherwise(
        col("cells")
    )
    model_weights = weights.filter(substring_index("tensor", ".", 1).isin(*models))
    table = (
        model_weights.select("tensor", "shape", checked_cells)
        .limit(MAX_TENSORS + 1)
        .toArrow()
    )
    if len(table) > MAX_TENSORS:
        raise ValueError(
            f"Expected at most {MAX_TENSORS} tensors in {', '.join(models)}."
        )

    tensors_by_model = {model: _ModelTensors(model) for model in models}
    for qualified_name, shape, values in zip(*map(to_values, table.columns)):
        model, _, name = qualified_name.partition(".")
        tensors_by_model[model][name] = values.reshape(shape).copy()
    if missing_models := [model for model in models if not tensors_by_model[model]]:
        raise MissingWeightsError(
            f"The weights table has no model {', '.join(missing_models)}."
        )
    return [tensors_by_model[model] for model in models]


def load_encoders(
    weights: DataFrame, architecture: Architecture = Architecture(), **models: str
) -> dict[str, Encoder]:
    """Load encoders keyed by signal type, e.g. ``load_encoders(weights, vel="vel", pos="pos")``."""
    tensors = load_tensors(weights, *models.values())
    return {
        signal: Encoder(model, architecture) for signal, model in zip(models, tensors)
    }


def to_weights_table(models: dict[str, Tensors]) -> pa.Table:
    """Convert tensors keyed by model to an Arrow weights table with one row per tensor."""
    params = {
        f"{model}.{name}": values
        for model, tensors in models.items()
        for name, values in tensors.items()
    }
    columns = {
        "tensor": pa.array(list(params), pa.string()),
        "shape": pa.array(
            [values.shape for values in params.values()], pa.list_(pa.int32())
        ),
        "cells": pa.array(
            [values.astype(np.float32).ravel() for values in params.values()],
            pa.list_(pa.float32()),
        ),
    }
    return pa.table(columns)


def to_weights_dataframe(spark: SparkSession, models: dict[str, Tensors]) -> DataFrame:
    """Convert tensors keyed by model to a weights DataFrame; the inverse of :func:`load_tensors`."""
    return spark.createDataFrame(
        to_weights_table(models), TABLE_SCHEMAS["model_weights"]
    )
