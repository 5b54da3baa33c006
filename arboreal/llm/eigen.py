"""Leading eigenvectors of a symmetric matrix by contour integration.

Solving with the matrix shifted to points on a circle around part of the
spectrum, and adding the solutions up with quadrature weights, keeps of any
vector what lies along the eigenvectors inside the circle and damps the rest.
Rayleigh-Ritz then separates the eigenvectors within the space that is left.
How many there must be is known beforehand: by Sylvester's law of inertia, the
pivots of a shifted matrix have the signs of its eigenvalues.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the half circle, and filter steps before more columns are taken.
POINTS, STEPS = 8, 12

#: Eigenvalues below this share of the matrix norm count as zero; residuals must fall below the second.
_ZERO, _SETTLED = 1e-12, 1e-13


def count_above(matrix: np.ndarray, bound: float) -> int:
    """Number of eigenvalues above ``bound``: the positive pivots of the matrix shifted by it."""
    rest = matrix - bound * np.eye(len(matrix))
    positive = 0
    while rest.any():
        diagonal = np.abs(np.diagonal(rest))
        off = np.abs(rest - np.diag(np.diagonal(rest)))
        i, (r, s) = int(diagonal.argmax()), np.unravel_index(off.argmax(), off.shape)
        # Where no diagonal entry is large enough, a 2 x 2 pivot keeps the elimination stable; it has one eigenvalue of each sign.
        pivot = [i] if diagonal[i] >= 0.64 * off[r, s] else [int(r), int(s)]
        positive += 1 if len(pivot) == 2 else int(rest[i, i] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _top_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that ends above all eigenvalues and holds at least ``wanted``, and how many it holds.

    Eigenvalues that count as zero are left out, so it may hold fewer.
    """
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    low, high = _ZERO * top, top
    inside = count_above(matrix, low)
    while inside > 2 * wanted and high - low > 1e-6 * top:
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= wanted:
            low, inside = middle, above
        else:
            high = middle
    return low, top, inside


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer are returned if fewer are above zero.  Each vector's largest entry is positive.
    """
    size = len(matrix)
    if not matrix.any():
        return np.zeros(0), np.zeros((size, 0))
    low, top, inside = _top_interval(matrix, wanted)
    centre, radius = (low + top) / 2, (top - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (nodes + 1))
    columns = min(size, 2 * inside)
    while True:
        basis = np.random.default_rng(size).standard_normal((size, columns))
        for _ in range(STEPS):
            solved = [w * (t * np.linalg.solve((centre + t) * np.eye(size) - matrix, basis)).real for t, w in zip(turns, weights, strict=True)]
            space = np.linalg.qr(sum(solved))[0]
            values, mix = np.linalg.eigh(space.T @ matrix @ space)
            basis = space @ mix
            found = np.flatnonzero(values > low)[::-1]
            error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
            if len(found) == inside and error <= _SETTLED * top:
                vectors = basis[:, found[:wanted]]
                signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
                return values[found[:wanted]], vectors * signs
        if columns == size:
            raise ArithmeticError(f"{inside} eigenvalues lie above {low}, {len(found)} were found, with an error of {error}")
        columns = min(size, 2 * columns)
