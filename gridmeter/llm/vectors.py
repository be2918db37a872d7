"""Vectors as matrices of integers, for operators whose results must not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components stay below this, so that sums of squared differences fit in 64 bits.
LIMIT = 1 << 27


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of finite vectors of one length, a row for each vector."""
    width = len(column.flatten()) // max(len(column), 1)
    if (np.diff(column.offsets.to_numpy()) != width).any():
        raise ValueError("all vectors must have the same length")
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= LIMIT:
        raise ValueError(f"scaled components must stay below {LIMIT}")
    return values.astype(np.int64).reshape(len(column), width)
