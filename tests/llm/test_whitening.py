"""Components from the exact polynomial against direct linear algebra on small made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tillroll.llm import whitening
from tillroll.llm.whitening import largest_roots, polynomial_modulo, whiten


def determinant(matrix: list[list[int]]) -> int:
    rows, sign, total = [[Fraction(v) for v in r] for r in matrix], 1, Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], sign = rows[pivot], rows[k], -sign
        total *= rows[k][k]
        for i in range(k + 1, len(rows)):
            f = rows[i][k] / rows[k][k]
            rows[i] = [a - f * b for a, b in zip(rows[i], rows[k])]
    return int(sign * total)


def test_polynomial_has_the_values_of_the_determinant(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(-50, 50, (9, 6))
    x[:, 4] = 0
    matrix = (x.T @ x).astype(object)
    found = whitening.characteristic_polynomial(spark, matrix)
    for t in (-7, 0, 1, 12345):
        expected = determinant([[t * (i == j) - int(matrix[i, j]) for j in range(6)] for i in range(6)])
        assert sum(c * t ** (6 - k) for k, c in enumerate(found)) == expected
    p = 2**31 - 1
    assert polynomial_modulo(matrix, p).tolist() == [c % p for c in found]


def test_roots_are_isolated_however_close_they_lie():
    roots = [0, 3, 10**15, 10**15 + 1, 10**15 + 1, 10**18]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip([*polynomial, 0], [0, *polynomial])]
    found = [Fraction(a, 2**bits) for a, bits in largest_roots(polynomial, 8)]
    assert [round(r) for r in found] == sorted(roots, reverse=True)[:5]
    assert all(abs(f - round(f)) < Fraction(1, 10**5) for f in found)


def check(spark, vectors: dict[int, list[float]], rows: list, expected_components: int) -> None:
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, white int").repartition(3)).collect()
    ids = [k for k, v, *_ in rows if k in vectors]
    x = np.array([[int(np.floor(1024 * np.float64(np.float32(c)))) + 100_000 for c in vectors[k]] for k in ids], object)
    n, sums = len(x), x.sum(0)
    deviation = dict(zip(ids, ((n * x - sums) ** 2).sum(1)))
    assert len(found) == len(ids) * expected_components
    covariance = np.cov(x.T.astype(float), bias=True).reshape(x.shape[1], -1)
    values, axes = np.linalg.eigh(covariance)
    place = dict(zip(ids, x.astype(float) - sums.astype(float) / n))
    for r in found:
        value, axis = values[-r.component], axes[:, -r.component]
        assert r.n == n and int(r.deviation) == deviation[r.vec_id]
        assert abs(r.explained - value / values.sum()) < 1e-9 and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - abs(place[r.vec_id] @ axis) / np.sqrt(value)) < 1e-6


def test_whitened_vectors_with_odd_rows(spark):
    draw = np.random.default_rng(5)
    vectors = {k: (draw.normal(size=12) * np.arange(1, 13)).tolist() for k in range(90)}
    nan, inf = float("nan"), float("inf")
    odd = [(100, None), (101, [nan] * 12), (102, [inf] * 12), (103, [None] * 12), (104, [1.0, 2.0]), (105, []), (7, vectors[7])]
    check(spark, vectors, [(k, v, "x", 1) for k, v in [*vectors.items(), *odd]], 8)


def test_vectors_in_few_directions_and_none_at_all(spark):
    line = {k: [float(k), 2.0 * k, 5.0] for k in range(10)}
    check(spark, line, [(k, v, None, None) for k, v in line.items()], 1)
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<float>")
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0


def test_exact_sums_of_large_numbers():
    x = np.array([[2**29 * 1024, -3], [5, 2**29 * 1024 - 1]], float)
    whole = x.astype(np.int64).astype(object)
    assert (whitening.exact_products(x) == whole.T @ whole).all()
    apart = whitening.centred(x, 10**6, [7, 9])
    assert whitening.square_sums(apart) == [sum((10**6 * int(v) - s) ** 2 for v, s in zip(row, (7, 9))) for row in whole]
    wide = np.array([[2**40 + 3, -(2**39) - 5]])
    assert whitening.square_sums(wide) == [(2**40 + 3) ** 2 + (2**39 + 5) ** 2]
