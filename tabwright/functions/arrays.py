"""Moving between Arrow list columns and NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ELEMENT_TYPES = {
    "int": np.int32,
    "double": np.float64,
    "array<int>": np.int32,
    "array<double>": np.float64,
}


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix; null elements become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def apply_to_matrix(
    function: Callable[[np.ndarray], np.ndarray], vectors: Column, returns: str
) -> Column:
    """Apply a NumPy function to batches of an array column; it gives a number or a vector for each row."""
    element_type = _ELEMENT_TYPES[returns]

    def apply(batch: pa.Array) -> pa.Array:
        result = np.asarray(function(to_matrix(batch)), dtype=element_type)
        return (
            to_lists(result)
            if returns.startswith("array")
            else pa.array(result.reshape(len(batch)))
        )

    return arrow_udf(apply, returns)(vectors)
