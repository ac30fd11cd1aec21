"""Contour eigensolver and whitening against dense solvers, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import eigen, whitening

SCHEMA = "vec_id long, v array<long>, n string, component int"


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [5.0] * 12 + [1.0] * 20, [1.0] * 30, 2.0 ** -np.arange(40), [4.0, 3.0, 1.0] + [0.0] * 30,
    np.linspace(1, 2, 90), [0.0] * 5])
def test_largest_eigenvalues_of_known_matrices(values):
    values = np.array(values, float)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = eigen.largest((matrix + matrix.T) / 2, 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_inertia_counts():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    shifts = np.linspace(-12, 12, 25)
    found = eigen.count_above(*eigen.tridiagonal(matrix), shifts)
    assert (found == (np.linalg.eigvalsh(matrix)[:, None] > shifts).sum(axis=0)).all()


def _whitened(spark, vectors, k=8):
    rows = [(i, v, "x", 1) for i, v in vectors]
    return whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), k).toPandas()


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 12)) * np.arange(1, 13) * 9).astype(int) + 100_000
    x[7] = x[8]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    found = _whitened(spark, [*vectors, (900, [1, 2]), (901, [])])
    apart = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / 300)
    expected = (apart @ axes / np.sqrt(values))[:, ::-1][:, :8]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table), np.abs(expected), atol=1e-9)
    assert np.allclose(table.T @ table / 300, np.eye(8), atol=1e-9) and found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:8] / values.sum())
    sums = x.sum(axis=0)
    exact = {i: sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    assert dict(zip(found["vec_id"], found["deviation"])) == exact and set(found["n"]) == {300}


def test_defined_results_of_odd_inputs(spark):
    assert len(_whitened(spark, [])) == 0
    assert len(_whitened(spark, [(1, [])])) == 0
    assert len(_whitened(spark, [(1, [5, 6]), (2, [5, 6])])) == 0
    line = _whitened(spark, [(1, [0, 0]), (1, [0, 0]), (2, [3, 3]), (3, [3, 3])])
    assert line["component"].tolist() == [1] * 4 and np.allclose(np.abs(line["whitened"]), 1)
    huge = _whitened(spark, [(1, [0]), (2, [10 ** 10])])
    assert huge["deviation"].isna().all() and np.allclose(np.abs(huge["whitened"]), 1)
