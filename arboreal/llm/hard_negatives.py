"""Hard negatives for contrastive training, found with exact whole-number products.

An anchor's positives are the rows of its own label that score highest against
it.  The hard negatives of a positive are rows of other labels that score
almost as high.  Both are sought among all rows: anchors and rows are dealt to
blocks, and each pair of blocks is one group of bounded size.

Scores are inner products of vectors rounded down to fixed-point numbers.  A
double holds whole numbers of up to 53 bits exactly, room for several scores
side by side.  The entries of several rows are therefore made non-negative and
packed into separate bit fields of one number; one multiplication per anchor
entry then serves all of them, and the sums are cut apart again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arboreal.llm.common import cut
from arboreal.llm.vectors import as_matrix, is_finite, usual_length

#: Anchors and rows per block, and anchors whose scores are held at a time.
BLOCK_ANCHORS, BLOCK_ROWS, ANCHORS_AT_ONCE = 16_384, 16_384, 256

#: Bits that a double holds exactly.
_EXACT_BITS = 53


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor with every row; both hold whole numbers as doubles.

    Raises ValueError if even a single product may need more than 53 bits.
    """
    bias = max(0.0, -rows.min(initial=0))
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(rows.max(initial=0) + bias)
    width = largest.bit_length() + 1
    fields = _EXACT_BITS // width
    if not fields:
        raise ValueError("vector entries are too large for exact products: scale them down")
    lanes = -(-len(rows) // fields)
    spread = np.zeros((fields * lanes, rows.shape[1]))
    spread[: len(rows)] = rows + bias
    wide = np.tensordot(2.0 ** (width * np.arange(fields)), spread.reshape(fields, lanes, rows.shape[1]), 1)
    # A field's sum may be negative; half a field added to each keeps them from borrowing.
    half = 1 << (width - 1)
    sums = (anchors @ wide.T).astype(np.int64) + sum(half << (width * k) for k in range(fields))
    cut_apart = [((sums >> (width * k)) & ((1 << width) - 1)) - half for k in range(fields)]
    return np.concatenate(cut_apart, axis=1)[:, : len(rows)] - (bias * anchors.sum(axis=1)).astype(np.int64)[:, None]


def _first_of_each(line: np.ndarray, count: int) -> np.ndarray:
    """Marks the first ``count`` entries of every run of equal numbers in a sorted list."""
    return np.arange(len(line)) - np.searchsorted(line, line) < count


def _one_per_id(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row numbers in order of id, one for each; of several rows, that of the smallest label and vector."""
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    return order[_first_of_each(ids[order], 1)]


def _grid(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every anchor together with every row, as groups (p, q) of one anchor block and one row block."""
    p = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    q = max(1, -(-rows.count() // BLOCK_ROWS))
    own, every = (lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    asking = anchors.select(own(p).alias("p"), every(q).alias("q"), F.lit(True).alias("asks"), "id", "label", "vector", "positives")
    asked = rows.select(every(p).alias("p"), own(q).alias("q"), F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).alias("positives"))
    return asking.union(asked)


def _sides(block: pa.Table, length: int, scale: int) -> tuple[tuple, tuple]:
    """(row numbers, ids, label numbers, fixed-point vectors) of a block's anchors and of its rows."""
    asks = block.column("asks").to_numpy()
    ids = block.column("id").to_numpy()
    labels = np.unique(block.column("label").to_numpy(), return_inverse=True)[1]
    vectors = np.floor(as_matrix(block.column("vector"), length).astype(np.float64) * scale)
    sides = []
    for at in (np.flatnonzero(asks), np.flatnonzero(~asks)):
        at = at[_one_per_id(ids[at], labels[at], vectors[at])]
        sides.append((at, ids[at], labels[at], vectors[at]))
    return sides[0], sides[1]


def _candidates(anchors: tuple, rows: tuple) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(anchors, scores, same label) for some anchors at a time against all rows of the block."""
    for start in range(0, len(anchors[0]), ANCHORS_AT_ONCE):
        some = slice(start, start + ANCHORS_AT_ONCE)
        yield some, packed_products(anchors[3][some], rows[3]), anchors[2][some, None] == rows[2]


def _sorted_places(fits: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) where ``fits``, by anchor, then highest score, then row."""
    line, place = np.nonzero(fits)
    order = np.lexsort((place, -scores[line, place], line))
    return line[order], place[order], scores[line[order], place[order]]


def _top(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key by falling score, then by id, numbered from 1 in ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(row))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which the condition ``anchors`` holds.  Scores are
    inner products of the vectors' entries times ``scale``, rounded down.  An
    anchor's positives are the ``positives`` highest-scoring other rows of its
    label.  For each, the result lists the ``negatives`` highest-scoring rows
    of other labels whose score is at most the positive's and at least
    ``least_percent`` of it; equal scores are ordered by id.

    Rows without id, label or vector, with a null or non-finite entry, or with
    another number of entries than most take no part.  Of rows with the same
    id, the one with the smallest label and vector counts.  An anchor without
    positives or negatives gives no rows, nor does an empty table.  Other
    columns are ignored, whatever their names.  Scores of 53 bits and more
    raise an error.
    """
    picked = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchors.alias("is_anchor"))
    length = usual_length(picked, "vector")
    rows = picked.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == length) & is_finite("vector"))
    key = table.schema[id_col].dataType.simpleString()
    asking = rows.where("is_anchor")

    def find_positives(block: pa.Table) -> pa.Table:
        ours, theirs = _sides(block, length, scale)
        out: list[tuple] = [(ours[1][:0], theirs[1][:0], np.zeros(0, np.int64))]
        for some, scores, alike in _candidates(ours, theirs):
            line, place, score = _sorted_places(alike & (ours[1][some, None] != theirs[1]), scores)
            first = _first_of_each(line, positives)
            out.append((ours[1][some][line[first]], theirs[1][place[first]], score[first]))
        return pa.table(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    no_positives = F.lit(None).cast(f"array<struct<other:{key},score:bigint>>").alias("positives")
    near = _grid(asking.select("*", no_positives), rows).groupBy("p", "q").applyInArrow(find_positives, f"id {key}, other {key}, score long")
    chosen = _top(near, ["id"], "score", "other", positives).groupBy("id").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    informed = cut(asking.join(chosen, "id"))

    def find_negatives(block: pa.Table) -> pa.Table:
        ours, theirs = _sides(block, length, scale)
        known = block.column("positives").take(pa.array(ours[0])).to_pylist()
        out: list[tuple] = [(ours[1][:0], ours[1][:0], np.zeros(0, np.int64), theirs[1][:0], np.zeros(0, np.int64))]
        for some, scores, alike in _candidates(ours, theirs):
            pairs = [(i, p["other"], p["score"]) for i, listed in enumerate(known[some]) for p in listed]
            at, others, limits = (np.array(column) for column in zip(*pairs, strict=True))
            highest, lowest = np.full(len(scores), np.iinfo(np.int64).min), np.full(len(scores), np.iinfo(np.int64).max)
            np.maximum.at(highest, at, limits)
            np.minimum.at(lowest, at, limits)
            wanted = ~alike & (scores <= highest[:, None]) & (100 * scores >= least_percent * lowest[:, None])
            line, place, score = _sorted_places(wanted, scores)
            starts, ends = np.searchsorted(line, at), np.searchsorted(line, at, side="right")
            for i, other, limit, start, end in zip(at, others, limits, starts, ends, strict=True):
                # Scores fall within an anchor's stretch, so those in reach of one positive lie together.
                falling = -score[start:end]
                first = start + np.searchsorted(falling, -limit)
                last = start + np.searchsorted(falling, -least_percent * limit // 100, side="right")
                last = min(last, first + negatives)
                n = max(0, last - first)
                out.append((np.full(n, ours[1][some][i]), np.full(n, other), np.full(n, limit), theirs[1][place[first:last]], score[first:last]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out, strict=True)), strict=True)))

    schema = f"anchor_id {key}, positive_id {key}, positive_score long, negative_id {key}, negative_score long"
    close = _grid(informed, rows).groupBy("p", "q").applyInArrow(find_negatives, schema)
    best = _top(close, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
