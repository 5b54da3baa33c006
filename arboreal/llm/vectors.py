"""Number vectors as table columns: which ones count, and their values as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str | Column) -> Column:
    """True when the vector and all its entries are present and finite; never null."""
    number = F.forall(F.col(vector) if isinstance(vector, str) else vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(number, F.lit(False))


def usual_length(table: DataFrame, vector_col: str) -> int:
    """The most frequent number of entries among non-empty vectors; 0 when there are none."""
    return table.where(F.size(vector_col) > 0).agg(F.mode(F.size(vector_col), deterministic=True)).first()[0] or 0


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """The vectors of an Arrow list column as the lines of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
