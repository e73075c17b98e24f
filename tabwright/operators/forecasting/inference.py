"""Batch inference on multivariate time series windows using a saved model, which may be trained externally."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from tabwright.functions.columns import column
from tabwright.operators.series.frame import Series
from tabwright.operators.series.transforms import with_history
from tabwright.sources.files import distribute_file, write_bytes

# Maps a tensor of shape (windows, time steps, variables), oldest step first, to one prediction per window.
WindowFunction = Callable[[np.ndarray], np.ndarray]
ModelLoader = Callable[[str], WindowFunction]


def save_network(
    spark: SparkSession, path: str, layers: Sequence[tuple[np.ndarray, np.ndarray]]
) -> None:
    """Write each layer's weights and biases to a new NumPy archive.

    The first layer's weights have shape (time steps, variables, units).
    """
    archive = io.BytesIO()
    np.savez(
        archive, *(np.asarray(param, float) for layer in layers for param in layer)
    )
    write_bytes(spark, path, archive.getvalue())


def load_network(path: str) -> WindowFunction:
    """Load a network from a local :func:`save_network` archive and return its prediction function.

    The network applies tanh between layers. Pickle is disabled, so loading never executes stored code.
    """
    with np.load(path, allow_pickle=False) as archive:
        input_weights, input_biases, *remaining_params = archive.values()

    def predict(windows: np.ndarray) -> np.ndarray:
        outputs = np.tensordot(windows, input_weights, axes=2) + input_biases
        for weights, biases in zip(remaining_params[::2], remaining_params[1::2]):
            outputs = np.tanh(outputs) @ weights + biases
        return outputs

    return predict


def score_with_saved_model(
    series: Series,
    path: str,
    window_size: int,
    loader: ModelLoader = load_network,
    batch_size: int = 4_096,
) -> DataFrame:
    """Return a ``prediction`` per row from the preceding ``window_size`` rows of all value columns.

    Rows without a full window are skipped. ``path`` can be any location Spark can read. Each executor fetches the
    file once, and ``loader`` is called with the local path once per Python worker, so it can also open an ONNX
    session or any other runtime.
    """
    file_name = distribute_file(series.rows.sparkSession, path)

    def make_predict_fn() -> WindowFunction:
        model = loader(SparkFiles.get(file_name))
        return lambda windows: np.asarray(model(windows), float).reshape(len(windows))

    shapes = [[window_size, len(series.values)]]
    predict = predict_batch_udf(
        make_predict_fn,
        return_type=DoubleType(),
        batch_size=batch_size,
        input_tensor_shapes=shapes,
    )
    df = with_history(series, window_size, list(map(column, series.values))).rows.where(
        col("row_index") >= window_size
    )
    actual = column(series.target).alias("actual")
    return df.select(
        *series.keys,
        "ts",
        "window_start",
        actual,
        predict("window").alias("prediction"),
    )
