"""Vector columns as NumPy matrices, and which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers, at least one."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def common_length(rows: DataFrame, vector_column: str) -> int:
    """The length that most vectors have, the smaller one if equally many; 0 without rows."""
    first = rows.groupBy(F.size(vector_column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return first["n"] if first else 0


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def packed_matrix(data, columns: int) -> np.ndarray:
    """A matrix of doubles that was stored as its bytes."""
    return np.frombuffer(data, np.float64).reshape(-1, columns)
