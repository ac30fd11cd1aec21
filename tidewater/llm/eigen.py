"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

For an interval of eigenvalues, solves with complex shifts on a circle around
it project random vectors onto the space of the eigenvectors wanted; a small
eigenproblem within that space (Rayleigh-Ritz) separates them, and the result
starts the next pass.  Sylvester's law of inertia says how many eigenvalues an
interval holds, so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half of the circle.
POINTS = 8
#: Passes after which a subspace that has not settled is given up.
PASSES = 50


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = np.array(matrix, float)
    side = np.zeros(max(0, len(a) - 1))
    for k in range(len(a) - 1):
        v = a[k + 1:, k].copy()
        side[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= side[k]
        length = np.linalg.norm(v)
        if length:
            v /= length
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            w = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
    return a.diagonal().copy(), side


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, found = np.ones_like(shifts), np.zeros(len(shifts), int)
    for d, e in zip(diagonal, np.r_[0.0, side]):
        pivot = d - shifts - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def _values(diagonal: np.ndarray, side: np.ndarray, bound: float) -> np.ndarray:
    """All eigenvalues from the largest down, halving intervals by their inertia counts."""
    place = np.arange(1, len(diagonal) + 1)
    low, high = np.full(len(place), -bound), np.full(len(place), bound)
    for _ in range(40):
        middle = (low + high) / 2
        inside = count_above(diagonal, side, middle) >= place
        low, high = np.where(inside, middle, low), np.where(inside, high, middle)
    return (low + high) / 2


def largest(matrix: np.ndarray, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns (fewer for a smaller matrix)."""
    n, k = len(matrix), min(k, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(n)[:, :k]
    diagonal, side = tridiagonal(matrix)
    values = _values(diagonal, side, 1.01 * scale)
    # The interval ends in the widest gap below the k-th value; without one it takes in everything.
    gaps = -np.diff(np.r_[values, -scale])[k - 1:4 * k]
    inside = k + int(gaps.argmax()) if gaps.max() > 1e-6 * scale else n
    low, high = np.r_[values, -scale][inside - 1:inside + 1].mean(), values[0] + 0.01 * scale
    expected = int(count_above(diagonal, side, np.array([low]))[0])
    size = min(n, 2 * expected + 8)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(-0.5j * np.pi * (nodes - 1))
    basis = np.random.default_rng(seed).standard_normal((n, size))
    for _ in range(PASSES):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(n) - matrix, basis)
            projected += weight / 2 * (radius * turn * solved).real
        space = np.linalg.qr(projected)[0]
        ritz, small = np.linalg.eigh(space.T @ matrix @ space)
        basis = (space @ small)[:, ::-1]
        found, vectors = ritz[::-1][:expected], basis[:, :expected]
        settled = np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * scale
        if settled and (found > low).all() and (ritz > low).sum() == expected:
            return found[:k], vectors[:, :k]
    raise ArithmeticError(f"the eigenvectors above {low} did not settle in {PASSES} passes")
