"""Hard negatives and whitening against plain matrix arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arboreal.llm import hard_negatives
from arboreal.llm.eigen import count_above, leading_eigenvectors
from arboreal.llm.hard_negatives import mine_hard_negatives, packed_products
from arboreal.llm.whitening import fixed_point, whiten

NAN = float("nan")


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 3, 200, 40_000]), st.integers(0, 9), st.integers(0, 9), st.integers(1, 40))
def test_packed_products_are_exact(seed, size, anchors, rows, length):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(-size, size + 1, (anchors, length)), rng.integers(-size, size + 1, (rows, length))
    assert (packed_products(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_products_beyond_exact_doubles_are_refused():
    with pytest.raises(ValueError):
        packed_products(np.full((1, 4), 2.0**30), np.full((1, 4), 2.0**30))


def _negatives_by_hand(rows, anchor_every, positives=5, negatives=5):
    """Every anchor's hard negatives from plain loops over all rows."""
    fixed = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = set()
    for a in (i for i in fixed if i % anchor_every == 0):
        score = {i: sum(x * y for x, y in zip(fixed[a][1], v, strict=True)) for i, (_, v) in fixed.items()}
        order = sorted(fixed, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and fixed[i][0] == fixed[a][0]][:positives]:
            near = [i for i in order if fixed[i][0] != fixed[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("block", [16, 1000])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 3 * block)
    rng = np.random.default_rng(1)
    # Coarse numbers make many equal scores.
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(-1, 3, 4) / 4]) for i in range(150)]
    odd = [(900, None, [1.0] * 4), (901, 1, None), (902, 1, [1.0, None, 1.0, 1.0]), (903, 1, [NAN] * 4), (904, 1, [1.0, float("inf"), 0.0, 0.0]), (905, 1, [1.0]), (None, 1, [1.0] * 4), (906, 1, [])]
    table = spark.createDataFrame(rows + odd + rows[:40], "vec_id long, label int, embedding array<float>")
    table = table.withColumns({"id": F.lit("x"), "rank": F.lit(0), "positives": F.lit(None)})
    got = mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == _negatives_by_hand(rows, 5)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.lit(True)).collect() == []


def _matrix(eigenvalues, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues), len(eigenvalues))))[0]
    return turn @ np.diag(eigenvalues) @ turn.T


@pytest.mark.parametrize(
    "eigenvalues",
    [np.arange(1.0, 41.0), np.ones(20), np.r_[np.full(12, 5.0), np.ones(20)], np.r_[1e6, 1.0, 1e-3, np.zeros(9)], np.array([2.0]), np.linspace(0.9, 1.1, 64)],
)
def test_leading_eigenvectors(eigenvalues):
    matrix = _matrix(eigenvalues)
    largest = np.sort(eigenvalues[eigenvalues > 0])[::-1][:8]
    values, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 8)
    assert np.allclose(values, largest, rtol=1e-9, atol=1e-9 * largest[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(largest)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * largest[0])


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 30):
        matrix = rng.standard_normal((n, n))
        matrix += matrix.T
        for bound in (-3.0, 0.0, 1.0):
            assert count_above(matrix, bound) == (np.linalg.eigvalsh(matrix) > bound).sum()
    # No diagonal entry can serve as a pivot here.
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitening(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate((rng.standard_normal((400, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype(np.float32))]
    odd = [(900, None), (901, [NAN] * 6), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [1.0]), (904, [])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    got = whiten(table.select("*", fixed_point("embedding", 1024, 100_000).alias("vector")), components=4).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows + rows[:3]])
    n = len(x)
    assert sorted(r.vec_id for r in got) == sorted([*range(400), 0, 1, 2])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    total = x.sum(axis=0)
    for r in got:
        assert r.n == n
        assert int(r.deviation) == sum(int(n * a - s) ** 2 for a, s in zip(x[r.vec_id], total, strict=True))
        assert np.allclose(np.abs(r.whitened), np.abs(white[r.vec_id]), atol=1e-8)
        assert np.allclose(r.explained, values[::-1][:4] / values.sum())
        assert r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    equal = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<bigint>")
    assert [(r.vec_id, r.deviation, r.whitened, r.explained) for r in whiten(equal).orderBy("vec_id").collect()] == [(1, 0, [], []), (2, 0, [], [])]
    assert whiten(equal.limit(0)).collect() == []
    # Squares of these distances need more than 64 bits.
    far = spark.createDataFrame([(1, [0, 0]), (2, [10**12, 0])], "vec_id long, vector array<bigint>")
    assert {int(r.deviation) for r in whiten(far).collect()} == {10**24}
