"""Convert network weights to and from a table with one row per output unit: ``(model, layer, unit, bias, weights)``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelspark.functions.matrices import to_lists, to_matrix
from pixelspark.models.layers import Weights
from pixelspark.operators.lookup import collect_bounded

MAX_UNITS = 50_000
MAX_MODEL_BYTES = 512 << 20


def load_weights(weights_df: DataFrame, model: str) -> Weights:
    """Load a model as ``[kernel, bias, ...]`` in layer order. Each kernel has shape ``(weights per unit, units)``."""
    units = collect_bounded(
        weights_df.filter(col("model") == model), MAX_UNITS, f"model {model!r}"
    ).sort_by("unit")
    if not len(units):
        raise ValueError(f"there are no weights for model {model!r}")
    weights = []
    for layer_index in np.unique(units["layer"].to_numpy()):
        layer = units.filter(pc.equal(units["layer"], layer_index))
        kernel = to_matrix(layer["weights"], len(layer["weights"][0])).T
        weights += [np.ascontiguousarray(kernel), layer["bias"].to_numpy()]
    check_model_size(weights)
    return weights


def to_conv_filter(kernel: np.ndarray, size: int) -> np.ndarray:
    """Reshape a loaded kernel from flattened (channel, row, column) order to ``(size, size, channels, units)``."""
    return np.ascontiguousarray(
        kernel.reshape(-1, size, size, kernel.shape[1]).transpose(1, 2, 0, 3)
    )


def weights_to_df(spark: SparkSession, model: str, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame. This is the inverse of `load_weights` and `to_conv_filter`."""
    layers = []
    for layer_index, (kernel, bias) in enumerate(zip(weights[::2], weights[1::2])):
        channels_first = kernel.transpose(2, 0, 1, 3) if kernel.ndim == 4 else kernel
        columns = {
            "model": pa.repeat(model, len(bias)),
            "layer": np.full(len(bias), layer_index, np.int32),
            "unit": np.arange(len(bias), dtype=np.int32),
            "bias": bias.astype(np.float64),
            "weights": to_lists(
                channels_first.reshape(-1, len(bias)).T.astype(np.float64)
            ),
        }
        layers.append(pa.table(columns))
    return spark.createDataFrame(pa.concat_tables(layers))


def count_parameters(weights: Weights) -> int:
    return sum(param.size for param in weights)


def check_model_size(weights: Weights) -> int:
    """Return the model size in bytes, raising ValueError if it is too large to broadcast."""
    model_bytes = sum(param.nbytes for param in weights)
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {model_bytes} bytes is too large to send to every task"
        )
    return model_bytes
