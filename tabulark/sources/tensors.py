"""Model weights stored as a table with one row per tensor: `tensor_name`, `shape` and row-major `weights`.

A table can hold several models, so each tensor name is prefixed with `<model_name>.`.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.runtime import MAX_BROADCAST_BYTES

# Weights are sent to every task, so a model must fit within the broadcast size limit.
MAX_WEIGHTS = MAX_BROADCAST_BYTES // 4


def read_tensors(df: DataFrame, model_name: str) -> dict[str, np.ndarray]:
    """Collect one model's tensors as NumPy arrays, keyed by name without the model prefix."""
    prefix = f"{model_name}."
    model_df = df.where(F.col("tensor_name").startswith(prefix)).select(
        "tensor_name", "shape", "weights"
    )
    if (model_df.agg(F.sum(F.size("weights"))).first()[0] or 0) > MAX_WEIGHTS:
        raise ValueError(f"the model has more than {MAX_WEIGHTS:,} weights")
    tensors = {}
    for name, shape, weights in zip(*model_df.toArrow().columns):
        if math.prod(shape.as_py()) != len(weights):
            raise ValueError(
                f"tensor {name} has {len(weights)} values, which do not fill its shape {shape.as_py()}"
            )
        tensors[name.as_py().removeprefix(prefix)] = weights.values.to_numpy().reshape(
            shape.as_py()
        )
    return tensors


def tensors_to_df(
    spark: SparkSession, models: Mapping[str, Mapping[str, np.ndarray]]
) -> DataFrame:
    """Convert the tensors of the given models to a DataFrame with float32 weights."""
    tensors = {
        f"{model}.{name}": tensor
        for model, params in models.items()
        for name, tensor in params.items()
    }
    columns = {
        "tensor_name": pa.array(list(tensors), pa.string()),
        "shape": pa.array(
            [tensor.shape for tensor in tensors.values()], pa.list_(pa.int32())
        ),
        "weights": pa.array(
            [tensor.astype(np.float32).ravel() for tensor in tensors.values()],
            pa.list_(pa.float32()),
        ),
    }
    return spark.createDataFrame(pa.table(columns))
