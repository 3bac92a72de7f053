"""Vector columns as matrices, and which vectors take part in comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers; never null."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(real, F.lit(False))


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of doubles, short ones filled up with zeros, and their lengths."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = array.offsets.to_numpy()
    sizes = np.diff(offsets)
    flat = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = max(width, int(sizes.max(initial=0)))
    if len(sizes) and (sizes == width).all():
        return flat.reshape(len(sizes), width), sizes
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows, sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
