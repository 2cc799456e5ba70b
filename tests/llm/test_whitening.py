"""Whitening against plain linear algebra in exact fractions and doubles."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from marketlens.llm.exact_eigen import characteristic_polynomial, largest_roots, leading_components
from marketlens.llm.whitening import whiten

KIND = "vec_id long, embedding array<float>, n long"


def plain_polynomial(matrix: np.ndarray) -> list[int]:
    """Lowest coefficient first, by traces of powers in exact fractions."""
    size, part, out = len(matrix), np.eye(len(matrix), dtype=int).astype(object), [1]
    for k in range(1, size + 1):
        part = matrix @ part
        out.append(Fraction(-int(part.trace()), k))
        part = part + np.eye(size, dtype=int).astype(object) * out[-1].numerator
    return [int(c) for c in reversed(out)]


def test_polynomial_roots_and_vectors_are_exact():
    draw = np.random.default_rng(5)
    for size in (1, 2, 3, 7):
        half = draw.integers(-9, 9, (size, max(size - 1, 1))).astype(object)
        matrix = half @ half.T * 10**20
        assert characteristic_polynomial(matrix) == plain_polynomial(matrix)
        values, vectors = leading_components(matrix, size)
        expected = np.linalg.eigvalsh(matrix.astype(float))[::-1]
        assert np.allclose([float(v) for v in values], expected[:len(values)])
        assert len(values) == np.linalg.matrix_rank(matrix.astype(float))
        assert np.allclose(matrix.astype(float) @ vectors, vectors * [float(v) for v in values])
    # Two roots that differ by a part in 10 ** 24, one that occurs twice, and zeros.
    near = np.diag([10**24, 10**24 + 1, 7, 7, 0, 0]).astype(object)
    assert [(round(r), n) for r, n in largest_roots(characteristic_polynomial(near), 9)] == [(10**24 + 1, 1), (10**24, 1), (7, 2)]
    assert np.allclose(np.abs(leading_components(near, 2)[1][:2]), [[0, 1], [1, 0]])


def test_all_vectors_are_whitened(spark):
    draw = np.random.default_rng(8)
    good = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 30).astype(np.float32)
    good[:5] = good[5]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(good)]
    odd = [(1000, None, 1), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1002, [math.nan] * 6, 1), (1003, [math.inf] * 6, 1)]
    got = whiten(spark.createDataFrame(rows + odd, KIND).repartition(5), components=4).collect()
    x = np.floor(64 * good.astype(float)).astype(int)
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert sorted((r.vec_id, r.component) for r in got) == [(k, c) for k in range(n) for c in (1, 2, 3, 4)]
    found = np.zeros((n, 4))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected)


def test_odd_tables(spark):
    def run(*vectors):
        return whiten(spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors)], KIND)).collect()

    assert run() == run(None) == run([]) == run([1.0, 2.0]) == run([1.0], [1.0]) == []
    assert [(r.vec_id, r.deviation, r.whitened ** 2) for r in run([0.5], [1.5])] == [(0, 64**2, 1.0), (1, 64**2, 1.0)]
    assert {r.component for r in run([0.5, 1.0], [1.5], [0.5, 9.0])} == {1, 2}
    huge = run([3e38, 1.0], [-3e38, 0.0], [0.0, 5.0])
    assert {r.deviation for r in huge if r.vec_id < 2} == {None} and all(math.isfinite(r.whitened) for r in huge)
