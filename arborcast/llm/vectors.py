"""Columns of vectors: which rows hold a usable one, and their values as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(vector: Column | str) -> Column:
    """The components as doubles."""
    return (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")


def all_finite(vector: Column | str) -> Column:
    """Whether there is a vector and none of its components is null, NaN or infinite."""
    finite = F.forall(as_doubles(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """The lists of a column as rows of a matrix; all have the same length and no nulls."""
    flat = np.asarray(column.flatten(), dtype)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
