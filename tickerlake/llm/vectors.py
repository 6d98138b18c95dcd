"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def width(vectors: DataFrame, column: str) -> int:
    """The number of components of the longest vector."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, columns: int) -> np.ndarray:
    """A row of doubles for each vector; shorter vectors end in zeros."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    array = array.chunk(0) if isinstance(array, pa.ChunkedArray) else array
    values = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = array.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == columns).all():
        return values.reshape(len(array), columns)
    found = np.zeros((len(array), columns))
    found[np.arange(columns) < sizes[:, None]] = values
    return found


def directions(column: pa.Array | pa.ChunkedArray, columns: int) -> np.ndarray:
    """The vectors at length one."""
    rows = matrix(column, columns)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
