"""Whitening of embeddings: centred, turned onto their main components and scaled to unit variance.

The tasks add up what the covariance needs, each over its own rows; only sums
of the size of one vector, and of its square, reach Spark's driver.  There the
components are extracted, and the tasks project every row onto them.  How far
the result is from white is measured on the projected rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboreal.llm.common import cut
from arboreal.llm.eigen import leading_eigenvectors
from arboreal.llm.vectors import as_matrix, is_finite, usual_length

#: Rows turned into a matrix at a time.
_ROWS_AT_ONCE = 8192


def fixed_point(vector: str, scale: int, offset: int = 0) -> Column:
    """The vector's entries times ``scale``, rounded down, plus ``offset``; null unless all are finite."""
    return F.when(is_finite(vector), F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset))


def _add_up(vectors: DataFrame, length: int, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``add`` over slices of all vectors; each task sends its own sum, and they are added entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = add(as_matrix(batch.column(0).slice(start, _ROWS_AT_ONCE), length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "part": total.ravel()})

    parts = vectors.mapInArrow(run, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    return np.array([total for _, total in sorted(parts.collect())])


def _exact_squares(rows: np.ndarray) -> pa.Array:
    """Sum of squares of each row of whole numbers, exact however large."""
    if rows.shape[1] * float(np.abs(rows).max(initial=0)) ** 2 < 2.0**62:
        return pa.array((rows * rows).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in rows.tolist()], pa.decimal128(38, 0))


def whiten(table: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Whitened vectors: (id, n, deviation, whitened, explained, identity_error), one row per vector.

    ``vector_col`` holds whole numbers, so that sums over all rows are exact
    in any order (``fixed_point`` makes them).  ``whitened`` lists the values
    along the components with the most variance, largest first, each with mean
    0 and variance 1; ``explained`` lists each component's share of the total
    variance.  ``deviation`` is the exact squared distance from the mean, times
    n squared.  ``identity_error`` is the largest difference between the
    covariance of the whitened vectors and the identity.

    Vectors that are null, hold a null or have another length than most are
    left out, and so are components without variance: equal vectors give empty
    lists.  Repeated rows each count and are each returned.  A table without
    vectors gives no rows.  Other columns are ignored, whatever their names.
    """
    picked = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    length = usual_length(picked, "vector")
    rows = picked.where((F.size("vector") == length) & is_finite("vector"))
    schema = f"id {table.schema[id_col].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    vectors = rows.select("vector")
    sums = _add_up(vectors, length, "bigint", lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(sums):
        sums = np.zeros(1, np.int64)
    total, n = sums[:-1], int(sums[-1])

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def products(x: np.ndarray) -> np.ndarray:
        d = centred(x)
        return d.T @ d

    covariance = _add_up(vectors, length, "double", products).reshape(len(total), len(total)) / max(n, 1)
    variances, directions = leading_eigenvectors((covariance + covariance.T) / 2, components) if n else (np.zeros(0), None)
    turn = directions / np.sqrt(variances) if n else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(start, _ROWS_AT_ONCE)
                x = as_matrix(batch.column(1), length)
                white = centred(x) @ turn
                ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
                columns = [batch.column(0), _exact_squares(n * x - total), pa.ListArray.from_arrays(ends, white.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    white = cut(rows.mapInArrow(project, schema))
    k = len(variances)
    error = 0.0
    if k:
        # With a leading 1, one matrix of products holds the number, the sums and the squares.
        moments = _add_up(white.select("whitened"), k, "double", lambda w: (one := np.insert(w, 0, 1.0, axis=1)).T @ one).reshape(k + 1, k + 1) / n
        error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(k)).max())
    explained = F.lit((variances / max(np.trace(covariance), 1e-300)).tolist()).cast("array<double>") if k else F.array().cast("array<double>")
    return white.select(F.col("id").alias(id_col), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
