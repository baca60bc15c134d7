"""Whitening against exact fractions and numpy's own eigenvectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordpairs.llm import whitening


def _matrix(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T, turn


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(9, 1, 24),
        np.r_[5.0, 5 - 1e-9, 5 - 2e-9, 3, 3 - 1e-7, np.linspace(1, 0.1, 11)],
        np.r_[4.0, 4.0, 4.0, 1.0, 1e-6, 0.0],
        np.geomspace(1e9, 1e-3, 20),
        np.zeros(3),
    ],
)
def test_refined_eigenvectors(values):
    matrix, turn = _matrix(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    size = max(abs(values).max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-14 * size * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * size * len(values)


def test_separate_vectors_are_right_to_double_precision():
    values = np.linspace(9, 1, 16)
    matrix, turn = _matrix(values)
    _, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(np.abs((vectors * turn).sum(axis=0)) - 1).max() < 1e-14


def made_vectors() -> list[tuple]:
    """Vectors made up for the test, many of them copies, with odd rows among them."""
    rng = np.random.default_rng(3)
    mix = rng.normal(size=(6, 6))
    plain = (rng.normal(size=(300, 6)) @ mix).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(plain + [plain[0]] * 200)]
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [0.0] * 5]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, plain[1], "y")]


def test_whitening_matches_plain_version(spark):
    rows = made_vectors()
    # Other columns carry names that the operator uses itself.
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, x string, n int")
    got = whitening.whiten(table.repartition(3), "vec_id", "embedding", 4).collect()
    kept = [(i, v) for i, v, _ in rows if v and len(v) == 6 and all(e is not None and np.isfinite(e) for e in v)]
    grid = {i: [int(np.floor(64 * e)) + 1_000_000 for e in v] for i, v in kept}
    fit = sorted(set(map(tuple, grid.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[float(Fraction(n * e - s, n)) for e, s in zip(x, sums)] for x in fit])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(got) == 4 * len(kept)
    assert {r.vec_id for r in got} == set(grid)
    signs = {}
    for r in got:
        x, e, v = grid[r.vec_id], values[-r.component], vectors[:, -r.component]
        assert (r.n, int(r.deviation)) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
        want = float(np.dot([float(Fraction(n * a - s, n)) for a, s in zip(x, sums)], v) / np.sqrt(e))
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.explained == pytest.approx(e / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9


def test_squares_beyond_64_bits():
    rows = np.array([[2**62, -(2**62), 3], [-5, 0, 2**40 + 1]])
    assert whitening._squared_length(rows) == [sum(int(e) ** 2 for e in row) for row in rows]


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table, "vec_id", "embedding").count() == 0
    assert whitening.whiten(table.where("false"), "vec_id", "embedding").count() == 0
    assert whitening.whiten(table.withColumn("embedding", F.lit(None).cast("array<float>")), "vec_id", "embedding").count() == 0
