"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, from exact arithmetic.

The characteristic polynomial is computed modulo many primes, one small Spark task each, and
put together by Chinese remaindering.  All its roots are real, so the sign changes of the
polynomial shifted to a point count the roots beyond that point exactly; halving intervals
isolates each root, repeated ones included, to any precision.
"""

from __future__ import annotations

from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bits after the point to which roots are isolated, relative to the largest.
ROOT_BITS = 90


def primes_below(start: int, bits: float) -> list[int]:
    """Primes from just below ``start`` (under 2^32) down, whose product has over ``bits`` bits."""
    found, have, n = [], 0.0, start - 1 | 1
    while have <= bits:
        n -= 2
        # These four bases decide for every number below 3.2 * 10^9.
        if n % 3 and n % 5 and all(_passes(n, a) for a in (2, 3, 5, 7)):
            found.append(n)
            have += log2(n)
    return found


def _passes(n: int, base: int) -> bool:
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, n)
    return x == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Characteristic polynomial modulo a prime below 2^31, lowest power first.

    The matrix is brought to Hessenberg form by similar eliminations; the polynomials of its
    leading blocks then follow from one another.
    """
    h, d = matrix.copy() % prime, len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        if pivot != k:
            h[[k, pivot]] = h[[pivot, k]]
            h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % prime).sum(axis=1)) % prime
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - int(h[k - 1, k - 1]) * blocks[k - 1]) % prime
        chain = 1
        for j in range(k - 1, 0, -1):
            chain = chain * int(h[j, j - 1]) % prime
            if not chain:
                break
            blocks[k] = (blocks[k] - chain * int(h[j - 1, k - 1]) % prime * blocks[j - 1]) % prime
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(xI - matrix), lowest power first, for a positive semidefinite matrix."""
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient exceeds the product of (1 + root), which is largest for equal roots.
    primes = primes_below(1 << 31, d * log2(1 + trace / d) + 2)

    def run(batches):
        for batch in batches:
            for prime in batch.column(0).to_pylist():
                residues = polynomial_modulo(np.array([[v % prime for v in row] for row in matrix], np.int64), prime)
                yield pa.RecordBatch.from_arrays([pa.array([prime]), pa.array([residues.tolist()])], names=["prime", "residues"])

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 64))
    product, value = 1, [0] * (d + 1)
    for row in tasks.mapInArrow(run, "prime long, residues array<long>").toLocalIterator():
        prime = row["prime"]
        inverse = pow(product, -1, prime)
        value = [v + product * ((r - v) * inverse % prime) for v, r in zip(value, row["residues"])]
        product *= prime
    return [v - product if v > product // 2 else v for v in value]


def _roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots of a real-rooted polynomial exceed a point: the sign changes after a shift."""
    shifted = polynomial[::-1]
    for stop in range(len(shifted), 1, -1):
        for k in range(1, stop):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, largest: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling and with repetitions, times a power of two.

    ``largest`` is a bound on the roots.  The second value is that power's exponent.
    """
    shift = max(0, ROOT_BITS - largest.bit_length())
    degree = len(polynomial) - 1
    scaled = [c << shift * (degree - k) for k, c in enumerate(polynomial)]
    roots: list[int] = []
    for k in range(min(count, _roots_beyond(scaled, 0))):
        low, high = 0, (largest << shift) + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_beyond(scaled, middle) > k else (low, middle)
        roots.append(high)
    return roots, shift


def eigenvectors(matrix: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """Orthonormal eigenvectors, one row for each root, to double precision.

    Inverse iteration finds the null space of the matrix less a root.  Corrections computed
    from exact residuals then remove the rounding error of the factorisation, which matters
    where two roots are close.
    """
    exact = np.array(matrix, dtype=object)
    d, unit = len(matrix), float(max(sum(abs(v) for v in row) for row in matrix)) or 1.0
    plain = np.array([[v / unit for v in row] for row in matrix], dtype=float)
    found = np.zeros((0, d))
    for root in dict.fromkeys(roots):
        m = roots.count(root)
        value = root / 2**shift / unit
        space = np.linalg.qr(np.random.default_rng(0).standard_normal((d, m)))[0]
        # A root that is exact in floating point would leave nothing to solve.
        shifted = plain - (value * (1 + 1e-14) + 1e-300) * np.eye(d)
        for _ in range(4):
            space = np.linalg.qr(np.linalg.solve(shifted, space))[0]
        bordered = np.block([[plain - value * np.eye(d), space], [space.T, np.zeros((m, m))]])
        fixed = np.array([[int(v * 2**100) for v in row] for row in space], dtype=object)
        for _ in range(4):
            residual = exact.dot(fixed) * (1 << shift) - root * fixed
            error = np.array([[v / unit / 2**shift / 2**100 for v in row] for row in residual], dtype=float)
            change = np.linalg.solve(bordered, np.vstack([-error, np.zeros((m, m))]))[:d]
            fixed = fixed + np.array([[int(v * 2**100) for v in row] for row in change], dtype=object)
        refined = np.array([[v / 2**100 for v in row] for row in fixed], dtype=float)
        found = np.vstack([found, np.linalg.qr(refined)[0].T])
    return found
