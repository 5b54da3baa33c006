"""Near-duplicate embeddings by binary codes with error bounds.

Vectors are turned by a random rotation and coded by their signs.  With each
code goes a factor: the code's inner product with the vector it stands for.
Dividing by it gives an unbiased estimate of any inner product with that
vector, and a bound on the error.  Pairs whose upper bound stays below the
threshold are dropped, and the cosine of the others is computed in double
precision.

Pairs are sought through cells.  Every vector lies in the cell of the random
direction it is closest to, and looks for partners there and in the cells of
its next closest directions.  A pair is found from either side and counted
once for both.  The number of cells grows with the square root of the number
of vectors, so the share of pairs that are compared falls as the table grows.
Cells are split into blocks, so one crowded cell becomes many tasks, and a
block returns counts and a few links that hold its groups together, never its
pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import cut, read_table, sized_broadcast
from arboreal.llm.components import connected_components

MIN_COSINE = 0.9

#: Share of the pairs right at the lowest cosine that is to be found; of closer pairs more are.
RECALL = 0.995

#: Vectors in a block that ask and that lie there, and the width of the error bound in standard deviations.
ASKERS, OTHERS, SPREAD = 2048, 1024, 5.0

#: Cells up to which their table of sizes is broadcast.
BROADCAST_CELLS = 1_000_000

_SEED = 7

#: Pairs drawn to learn how many cells a vector must search, and numbers held at a time while cells are chosen.
_TRIALS, _NUMBERS_AT_ONCE = 4000, 1 << 22


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # so that squares of huge or tiny numbers stay finite
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def cell_count(vectors: int) -> int:
    """Number of cells for a table: a power of two near the root of eight times its vectors."""
    return 2 ** round(math.log2(max(1, 8 * vectors)) / 2)


@functools.cache
def _directions(dims: int, cells: int) -> np.ndarray:
    return _unit(np.random.default_rng(_SEED).standard_normal((cells, dims)))


@functools.cache
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(_SEED + 1).standard_normal((dims, dims)))[0]


@functools.cache
def probe_count(dims: int, cells: int, min_cosine: float) -> int:
    """How many cells each vector must search so that one of two finds the other in ``RECALL`` of all cases.

    Measured on random pairs with just the lowest cosine.
    """
    if dims == 1:
        return 1
    rng = np.random.default_rng(_SEED + 2)
    directions = _directions(dims, cells).T
    ranks = []
    for start in range(0, _TRIALS, max(1, _NUMBERS_AT_ONCE // cells)):
        n = min(_TRIALS - start, max(1, _NUMBERS_AT_ONCE // cells))
        a, across = _unit(rng.standard_normal((n, dims))), rng.standard_normal((n, dims))
        across = _unit(across - (across * a).sum(axis=1, keepdims=True) * a)
        near, far = a @ directions, (min_cosine * a + math.sqrt(1 - min_cosine**2) * across) @ directions
        rows = np.arange(n)
        ranks.append(np.minimum((near > near[rows, far.argmax(axis=1)][:, None]).sum(axis=1), (far > far[rows, near.argmax(axis=1)][:, None]).sum(axis=1)))
    return 1 + int(np.quantile(np.concatenate(ranks), RECALL, method="higher"))


def closest_directions(units: np.ndarray, cells: int, count: int) -> np.ndarray:
    """The numbers of each unit vector's closest random directions, closest first."""
    out = np.empty((len(units), count), np.int32)
    step = max(1, _NUMBERS_AT_ONCE // cells)
    for start in range(0, len(units), step):
        near = units[start : start + step] @ _directions(units.shape[1], cells).T
        top = np.argpartition(-near, count - 1, axis=1)[:, :count]
        out[start : start + step] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, axis=1), axis=1, kind="stable"), axis=1)
    return out


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed sign bits of each turned unit vector, and the code's inner product with the vector."""
    turned = units @ _rotation(units.shape[1])
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def close_pairs(
    askers: np.ndarray, others: np.ndarray, codes: np.ndarray, factors: np.ndarray, min_cosine: float = MIN_COSINE
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs, one from each side, with a cosine of at least ``min_cosine``.

    ``codes`` and ``factors`` are those of the others, see ``encode``.
    """
    dims = askers.shape[1]
    a, b = _unit(askers), _unit(others)
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    estimate = (a @ _rotation(dims)).astype(np.float32) @ signs.T / (factors * math.sqrt(dims)).astype(np.float32)
    error = SPREAD * np.sqrt(np.maximum(0, 1 - factors**2)) / factors / math.sqrt(max(1, dims - 1))
    i, j = np.nonzero(estimate + error.astype(np.float32) + 1e-5 >= min_cosine)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[s : s + 65536]], b[j[s : s + 65536]]) for s in range(0, len(i), 65536)] or [np.zeros(0)])
    sure = exact >= min_cosine
    return i[sure], j[sure]


def _held_together(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """At most one link per id that connects the same ids as all links (a, b) do."""
    ids, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[: len(a)], places[len(a) :]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == root).all():
            return zip(ids.tolist(), ids[root].tolist(), strict=True)
        root = new


def _blocks(vectors: DataFrame, dims: int, min_cosine: float) -> DataFrame:
    """Each vector in its own cell and, as one that asks, in all cells it searches, dealt to the cells' blocks.

    One that lies in its cell brings its code and the cells it searches itself; one that asks, its own cell.
    """
    cells = cell_count(vectors.count())
    probes = min(cells, probe_count(dims, cells, min_cosine)) if dims else 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _unit(_matrix(batch.column(2), dims))
                near = closest_directions(units, cells, probes)
                codes, factors = encode(units)
                column = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * probes, near.ravel())
                packed = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, column, packed, pa.array(factors)], names=["id", "copies", "vector", "cells", "code", "factor"])

    schema = "id long, copies long, vector array<float>, cells array<int>, code binary, factor double"
    placed = cut(vectors.select("id", "copies", "vector").mapInArrow(place, schema))
    common = ["id", "copies", "vector"]
    lies = placed.select(F.col("cells")[0].alias("cell"), F.lit(False).alias("asks"), *common, "cells", "code", "factor")
    asks = placed.select(
        F.explode("cells").alias("cell"), F.lit(True).alias("asks"), *common, F.array(F.col("cells")[0]).alias("cells"), F.lit(None).alias("code"), F.lit(None).alias("factor")
    )
    rows = lies.union(asks)
    counts = rows.groupBy("cell").agg(F.count_if("asks").alias("askers"), F.count_if(~F.col("asks")).alias("others"))
    parts = cut(counts.select("cell", F.ceil(F.col("askers") / ASKERS).alias("p"), F.ceil(F.col("others") / OTHERS).alias("q")).where("q > 0"))
    rows = rows.join(sized_broadcast(parts, BROADCAST_CELLS), "cell")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("p")).otherwise(F.col("q")))
    across = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("asks"), F.col("q")).otherwise(F.col("p")) - 1))
    rows = rows.withColumn("own", own).withColumn("across", across)
    first = F.when(F.col("asks"), F.col("own")).otherwise(F.col("across"))
    second = F.when(F.col("asks"), F.col("across")).otherwise(F.col("own"))
    return rows.select("cell", first.alias("p"), second.alias("q"), "asks", *common, "cells", "code", "factor")


def link_vectors(
    table: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links and groups of near-duplicate vectors: (id, n_links, component_id).

    n_links counts the other vectors with a cosine of at least ``min_cosine``;
    component_id is the smallest id reachable by links.  Vectors that are null,
    zero, of another length than most, or hold null or non-finite numbers have
    no links.  Equal vectors are searched once and counted as often as they
    occur; an empty table gives no rows.
    """
    number = F.col(vector_col).cast("array<float>")
    rows = table.select(F.col(id_col).alias("id"), number.alias("vector"))
    dims = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.size("vector") == dims) & finite & F.exists("vector", lambda x: x != 0)
    key = F.when(usable, F.struct(F.xxhash64("vector").alias("h"), F.xxhash64("vector", F.lit(1)).alias("g")))
    rows = cut(rows.select("id", "vector", key.alias("key")))
    equal = rows.where("key is not null").groupBy("key")
    classes = cut(equal.agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    blocks = _blocks(classes.select(F.col("first_id").alias("id"), "copies", "vector"), dims, min_cosine)

    def link(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        here, there = np.flatnonzero(asks), np.flatnonzero(~asks)
        out: dict[int, list[int]] = {}
        if len(here) and len(there):
            ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
            vectors = _matrix(block.column("vector"), dims)
            others = block.take(pa.array(there))
            codes = np.frombuffer(b"".join(others.column("code").to_pylist()), np.uint8).reshape(len(there), -1)
            i, j = close_pairs(vectors[here], vectors[there], codes, others.column("factor").to_numpy(), min_cosine)
            other = ids[here[i]] != ids[there[j]]
            i, j = i[other], j[other]
            # The other one counts this pair itself if it searches the asker's cell; else it is told here.
            homes = block.take(pa.array(here)).column("cells").combine_chunks().flatten().to_numpy()
            searched = _matrix(others.column("cells"), len(others.column("cells")[0]))
            told = np.concatenate([~(searched[j[s : s + 65536]] == homes[i[s : s + 65536], None]).any(axis=1) for s in range(0, len(i), 65536)] or [np.zeros(0, bool)])
            i, j = here[i], there[j]
            out = {a: [a, b, 0] for a, b in _held_together(ids[i], ids[j])}
            counts = np.bincount(i, copies[j], len(ids)) + np.bincount(j[told], copies[i[told]], len(ids))
            for at in np.flatnonzero(counts):
                out[int(ids[at])][2] += int(counts[at])
        a, b, n = zip(*out.values(), strict=True) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    found = cut(blocks.groupBy("cell", "p", "q").applyInArrow(link, "a long, b long, n long"))
    roots = connected_components(found)
    counted = found.groupBy("a").agg(F.sum("n").alias("n"))
    known = classes.select("key", "first_id", "copies").join(counted, F.col("first_id") == F.col("a"), "left").join(roots, F.col("first_id") == F.col("node"), "left")
    known = cut(known.select("key", "first_id", "copies", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("root", "first_id").alias("root")))
    least = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = cut(known.join(least, "root").select("key", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component_id"))
    joined = rows.select("id", "key").join(known, "key", "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def run_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and verdict of every embedding; the first vector of each group is kept."""
    return link_vectors(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
