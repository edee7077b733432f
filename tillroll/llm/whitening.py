"""Whiten vectors with principal components found from an exact characteristic polynomial.

Components are taken to whole numbers first, so the scatter matrix of any
number of vectors is a matrix of exact integers, whatever the order in which
tasks add it up. Its characteristic polynomial is computed modulo many primes
(each by a Hessenberg reduction, as tasks of their own) and put together by
Chinese remaindering. All its roots are real, so counting sign changes after a
shift tells exactly how many lie above a point; halving intervals on that
count isolates the largest ones. Each component is the null vector of the
scatter less its root, found by inverse iteration in long decimals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from tillroll.llm.storage import materialise
from tillroll.llm.vectors import all_below, matrices

LARGEST_ENTRY = 2.0**30
EXACT = 2**53  # doubles hold all whole numbers up to here
DIGITS = 60
ROOT_BITS = 80


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors)


def exact_products(x: np.ndarray) -> np.ndarray:
    """x transposed times x, for whole numbers held as doubles, without rounding."""
    rows = int(EXACT // max(1.0, float(np.abs(x).max(initial=0)) ** 2))
    if rows:
        total = np.zeros((x.shape[1],) * 2, object)
        for at in range(0, len(x), rows):
            part = x[at : at + rows]
            total += (part.T @ part).astype(np.int64)
        return total
    whole = np.array([[int(v) for v in row] for row in x], object)
    return whole.T @ whole


def scatter_of(vectors: DataFrame, scale: int) -> tuple[int, list[int], np.ndarray]:
    """Row count n, sums S and n * (sum of x x') - S S' of the vectors of the commonest length.

    Tasks add up their own rows and send one matrix each; entries are summed
    by place, so what reaches the driver is one matrix.
    """
    number = DecimalType(38, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, rows in matrices(batch, "vector"):
                x = np.column_stack([np.ones(len(rows)), whole_numbers(rows, scale)])
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + exact_products(x)
        for length, total in totals.items():
            i, j = np.triu_indices(length + 1)
            values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), length)), pa.array(i), pa.array(j), values], ["length", "i", "j", "value"])

    schema = StructType().add("length", "long").add("i", "long").add("j", "long").add("value", number)
    parts = vectors.select("vector").mapInArrow(run, schema)
    sums = materialise(parts.groupBy("length", "i", "j").agg(F.sum("value").cast(number).alias("value")), "scatter")
    commonest = sums.where("i = 0 AND j = 0").orderBy(F.desc("value"), "length").first()
    if commonest is None:
        return 0, [], np.zeros((0, 0), object)
    total = np.zeros((commonest.length + 1,) * 2, object)
    for r in sums.where(F.col("length") == commonest.length).collect():
        total[r.i, r.j] = total[r.j, r.i] = int(r.value)
    n, s = total[0, 0], total[0, 1:]
    return n, list(s), n * total[1:, 1:] - np.outer(s, s)


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number under 2^32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(
        pow(base, odd, n) == 1 or any(pow(base, odd << k, n) == n - 1 for k in range(twos)) for base in (2, 7, 61)
    )


def primes_over(bound: int) -> list[int]:
    """Primes under 2^31, from the largest down, whose product is over `bound`."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime p, highest power first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        if pivot != m:
            h[[m, pivot]] = h[[pivot, m]]
            h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(1)) % p
    # By size of the leading block; row k holds that block's polynomial, lowest power first.
    made = np.zeros((d + 1, d + 1), np.int64)
    made[0, 0] = 1
    for k in range(1, d + 1):
        weights, chain = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        made[k, 1:] = made[k - 1, :-1]
        made[k] = (made[k] - (weights[:, None] * made[:k] % p).sum(0)) % p
    return made[d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix), highest power first, for an integer matrix without negative eigenvalues.

    Such a matrix bounds its own coefficients: the k-th symmetric sum of the
    eigenvalues is at most C(d, k) (trace / d)^k. The primes are dealt out to tasks.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    primes = primes_over(max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo(matrix, p).tolist()])], ["p", "found"])

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    values, product = [0] * (d + 1), 1
    for p, found in dealt.mapInArrow(run, "p long, found array<long>").collect():
        inverse = pow(product, -1, p)
        # The k-th coefficient has the sign of (-1)^k, so sizes alone are put together.
        values = [v + product * (((-c if k % 2 else c) - v) * inverse % p) for k, (v, c) in enumerate(zip(values, found))]
        product *= p
    return [-v if k % 2 else v for k, v in enumerate(values)]


def _value(polynomial: list[int], at: int, bits: int) -> int:
    """The polynomial at `at` / 2^bits, times a power of two."""
    total = 0
    for k, c in enumerate(polynomial):
        total = total * at + (c << (bits * k))
    return total


def roots_above(polynomial: list[int], at: int, bits: int) -> int:
    """How many roots of a polynomial with only real roots lie above `at` / 2^bits."""
    c = [v << (bits * k) for k, v in enumerate(polynomial)]
    for end in range(len(c), 1, -1):
        for k in range(1, end):
            c[k] += at * c[k - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots, falling, as (numerator, bits) of numerator / 2^bits, to ROOT_BITS significant bits.

    A root that occurs several times is listed as often.
    """
    found: list[tuple[int, int]] = []
    open_parts = [(0, -polynomial[1] + 1, 0, roots_above(polynomial, 0, 0), 0)] if len(polynomial) > 1 else []
    while open_parts and len(found) < wanted:
        low, high, bits, over_low, over_high = open_parts.pop()
        count = over_low - over_high
        if not count:
            continue
        if (high - low) << ROOT_BITS <= high:
            found += [(high, bits)] * count
            continue
        if high - low < 2:
            low, high, bits = low << 8, high << 8, bits + 8
        middle = (low + high) // 2
        if count == 1:  # one root only: the sign of the value tells its side
            value = _value(polynomial, middle, bits)
            over = over_high if value == 0 or (value > 0) == (over_high % 2 == 0) else over_low
        else:
            over = roots_above(polynomial, middle, bits)
        open_parts += [(low, middle, bits, over_low, over), (middle, high, bits, over, over_high)]
    return found[:wanted]


def _solver(matrix: np.ndarray):
    """Gaussian elimination with row exchange, on decimals; returns a function that solves for a right-hand side."""
    a, d, steps = matrix.copy(), len(matrix), []
    tiny = max(map(abs, a.ravel())) * Decimal(10) ** -(DIGITS - 5)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        factors = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(factors, a[k, k + 1 :])
        steps.append((pivot, factors))

    def solve(b: np.ndarray) -> np.ndarray:
        b = b.copy()
        for k, (pivot, factors) in enumerate(steps):
            b[[k, pivot]] = b[[pivot, k]]
            b[k + 1 :] -= factors * b[k]
        for k in range(d - 1, -1, -1):
            b[k] = (b[k] - (a[k, k + 1 :] @ b[k + 1 :] if k + 1 < d else 0)) / a[k, k]
        return b

    return solve


def null_vectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """Unit eigenvectors of an integer matrix for its roots, one per row, at right angles to each other."""
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        found: list[np.ndarray] = []
        for number, (root, bits) in enumerate(roots):
            shifted = exact.copy()
            shifted[np.diag_indices(len(matrix))] -= Decimal(root) / Decimal(2**bits)
            solve = _solver(shifted)
            v = np.array([Decimal(1 + (i * 7 + number * 5) % 11) for i in range(len(matrix))], object)
            for _ in range(3):
                v = solve(v)
                for _ in range(2):
                    for other in found:
                        v = v - (v @ other) * other
                    v = v / (v @ v).sqrt()
            found.append(v)
        return np.array([[float(x) for x in v] for v in found]).reshape(len(found), len(matrix))


@dataclass(frozen=True)
class Whitening:
    """What a fit found: row count, sums and components of the whole numbers, with eigenvalues and their shares."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, scale: int, components: int) -> Whitening:
    """Fit on all rows of column `vector`; directions without any spread have no component."""
    n, sums, scatter = scatter_of(vectors, scale)
    trace = int(np.trace(scatter)) if n else 0
    if not trace:
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    spread = [(root, n * n << bits, trace << bits) for root, bits in roots]
    return Whitening(n, sums, null_vectors(scatter, roots), np.array([a / b for a, b, _ in spread]), np.array([a / c for a, _, c in spread]))


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums as exact whole numbers."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    if largest < 2**63:
        return n * x.astype(np.int64) - np.array(sums, np.int64)
    return n * np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) - np.array(sums, object)


def square_sums(x: np.ndarray) -> list[int]:
    """Exact sums of squares of each row of whole numbers."""
    if len(x) and int(np.abs(x).max(initial=0)) ** 2 * x.shape[1] >= 2**63:
        high, low = x >> 24, x & (2**24 - 1)
        if x.dtype == object or int(np.abs(high).max()) >= 2**24:
            return [sum(int(v) ** 2 for v in row) for row in x]
        parts = ((high * high).sum(1), (high * low).sum(1), (low * low).sum(1))
        return [(int(a) << 48) + (int(b) << 25) + int(c) for a, b, c in zip(*parts)]
    return (x * x).sum(1).tolist()


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 8, scale: int = 1024) -> DataFrame:
    """Project every vector on the largest principal components, each scaled to unit variance.

    An entry c counts as the whole number x = floor(scale * c). Returns a row
    per vector and component: vec_id, component (from 1, by falling variance),
    n (vectors fitted), deviation (sum over entries of (n x - S)^2, where S are
    the sums of all x; an exact decimal), whitened, explained (the component's
    share of all variance) and identity_error (the largest absolute entry of
    the covariance of `whitened` less the identity, measured on the result).

    Every vector takes part in the fit, repeated rows included. Vectors that are
    null, hold null, NaN or infinite entries or entries of 2^30 or more in size,
    or differ from the commonest length are left out. There are fewer
    components when the vectors span fewer directions, and no rows at all when
    the table is empty or all vectors are equal.
    """
    rows = vectors.where(all_below(F.col(embedding), LARGEST_ENTRY)).select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
    fit = fit_whitening(rows, scale, components)
    found = len(fit.eigenvalues)
    axes = fit.components.T / np.sqrt(fit.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, values in matrices(batch, "vector"):
                if values.shape[1] != len(fit.sums) or not found:
                    continue
                apart = centred(whole_numbers(values, scale), fit.n, fit.sums)
                white = (apart.astype(float) / fit.n) @ axes
                ends = pa.array(np.arange(len(white) + 1, dtype=np.int32) * found)
                yield pa.RecordBatch.from_arrays(
                    [own.column("vec_id"), pa.array(list(map(Decimal, square_sums(apart))), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                    ["vec_id", "deviation", "white"],
                )

    schema = StructType([rows.schema["vec_id"]]).add("deviation", DecimalType(38, 0)).add("white", ArrayType(DoubleType()))
    made = materialise(rows.mapInArrow(run, schema), "whitened")
    pairs = [(i, j) for i in range(found) for j in range(i, found)]
    error = None
    if pairs:
        covariance = made.agg(*(F.covar_pop(F.col("white")[i], F.col("white")[j]) for i, j in pairs)).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))
    shares = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return made.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
