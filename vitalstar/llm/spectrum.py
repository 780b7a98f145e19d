"""Eigenvalues and eigenvectors of an integer matrix by exact arithmetic.

The characteristic polynomial of a symmetric integer matrix is found modulo many
primes, each by a Hessenberg reduction in a Spark task, and put together by the
Chinese remainder theorem. All its roots are real, so Descartes' rule of signs counts
the roots above any point exactly; bisection on that count isolates them, multiple
roots included. Components span the null space of the matrix less a root, found by inverse iteration
in fixed-point integers, so that close eigenvalues don't blur their components.
The cost depends on the matrix alone, not on the rows that it was gathered from.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Primes of one task; the arrays of a task hold one matrix for each.
PRIMES_AT_ONCE = 16
#: Roots are found to this many binary digits of the matrix's trace.
ROOT_BITS = 128


def primes_below(limit: int, product_bits: float) -> list[int]:
    """The largest primes below ``limit`` (at most 2**31) whose product has more than ``product_bits`` bits."""
    sieve = np.ones(int(limit ** 0.5) + 2, dtype=bool)
    sieve[:2] = False
    for k in range(2, int(len(sieve) ** 0.5) + 1):
        sieve[k * k::k] = False
    small = np.flatnonzero(sieve)
    found, bits, candidate = [], 0.0, limit
    while bits <= product_bits:
        candidate -= 1
        if np.all(candidate % small):
            found.append(candidate)
            bits += np.log2(candidate)
    return found


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial modulo each prime, constant term first.

    ``matrix`` has whole numbers of any size. Similar row and column steps bring it to
    Hessenberg form modulo all primes at once, from which the polynomial follows by recurrence.
    """
    d, b = len(matrix), np.arange(len(primes))
    p1 = np.asarray(primes, np.int64)[:, None]
    p2 = p1[:, :, None]
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    for m in range(1, d - 1):
        at = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[b, at], h[:, m] = h[:, m].copy(), h[b, at].copy()
        h[b, :, at], h[:, :, m] = h[:, :, m].copy(), h[b, :, at].copy()
        inverse = np.array([pow(int(x), int(p) - 2, int(p)) for x, p in zip(h[:, m, m - 1], primes, strict=True)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p1
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, None, m] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p2).sum(axis=2)) % p1
    found = np.zeros((len(primes), d + 1, d + 1), dtype=np.int64)  # of the leading blocks of each size
    found[:, 0, 0] = 1
    below = np.ones((len(primes), 0), dtype=np.int64)  # products of the entries below the diagonal, up to column k
    for k in range(d):
        if k:
            below = np.column_stack([below, np.ones_like(p1)]) * h[:, k, k - 1][:, None] % p1
        weight = np.column_stack([below * h[:, :k, k] % p1, h[:, k, k]])
        found[:, k + 1, 1:] = found[:, k, :-1]
        found[:, k + 1] = (found[:, k + 1] - (weight[:, :, None] * found[:, :k + 1] % p2).sum(axis=1)) % p1
    return found[:, d]


def _polynomial_task(matrix: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for primes in batch.column("primes").to_pylist():
            found = polynomials_modulo(matrix, np.array(primes))
            yield pa.RecordBatch.from_arrays([pa.array(primes, pa.int64()), pa.array(list(found), pa.list_(pa.int64()))], ["prime", "polynomial"])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)``, constant term first, for a positive semidefinite integer matrix."""
    d, trace = len(matrix), int(matrix.trace())
    # Sums of products of k eigenvalues are largest when all eigenvalues are equal.
    primes = primes_below(2**31, d * float(np.log2(1 + trace / d)) + 3)
    blocks = [(primes[k:k + PRIMES_AT_ONCE],) for k in range(0, len(primes), PRIMES_AT_ONCE)]
    rows = (spark.createDataFrame(blocks, "primes array<long>").repartition(len(blocks))
            .mapInArrow(partial(_polynomial_task, matrix), "prime long, polynomial array<long>").collect())
    whole = 1
    for r in rows:
        whole *= r.prime
    total = [0] * (d + 1)
    for r in rows:
        rest = whole // r.prime
        unit = rest * pow(rest, -1, r.prime)
        total = [t + c * unit for t, c in zip(total, r.polynomial, strict=True)]
    return [t - whole if 2 * t > whole else t for t in (t % whole for t in total)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than ``x``, multiple ones counted each time; all roots must be real."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, k - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _positive(polynomial: list[int], x: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return value > 0


def largest_roots(polynomial: list[int], most: int, shift: int) -> list[tuple[int, int]]:
    """The largest positive roots times ``2**shift``, falling, with how often each occurs.

    Of a polynomial with real roots only, constant term first. The last of the roots may
    make them more than ``most``.
    """
    d = len(polynomial) - 1
    scaled = [c << (shift * (d - k)) for k, c in enumerate(polynomial)]
    top = 1 - scaled[-2] if d else 1  # the sum of the roots, and 1
    found, taken = [], 0
    open_ = [(0, top, roots_above(scaled, 0), 0)]
    while open_ and taken < most:
        low, high, above_low, above_high = open_.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:
            sign = _positive(scaled, low)
            if sign != _positive(scaled, high):
                while high - low > 1:
                    middle = (low + high) // 2
                    low, high = (middle, high) if _positive(scaled, middle) == sign else (low, middle)
        if high - low == 1:
            found.append((high, inside))
            taken += inside
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: int, shift: int, size: int) -> np.ndarray:
    """``size`` orthonormal rows that ``matrix`` multiplies by ``root / 2**shift``."""
    d, bits = len(matrix), shift + 64
    a = matrix.astype(object) * (1 << bits)
    a[range(d), range(d)] -= root << (bits - shift)
    rng = np.random.Generator(np.random.PCG64(d))
    # Any vectors that aren't at right angles to the null space will do.
    right = rng.integers(-2**40, 2**40, (d, size)).astype(object) * (1 << bits)
    a = np.column_stack([a, right])
    for k in range(d):
        at = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, at]] = a[[at, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] * (1 << bits)) // a[k, k]
        a[k + 1:, k:] -= (factor[:, None] * a[k, k:]) >> bits
    solved = np.zeros((d, size), dtype=object)
    for k in range(d - 1, -1, -1):
        known = (a[k, k + 1:d, None] * solved[k + 1:]).sum(axis=0) >> bits if k < d - 1 else 0
        solved[k] = ((a[k, d:] - known) * (1 << bits)) // a[k, k]
    out: list[np.ndarray] = []
    for column in solved.T:
        peak = max(map(abs, column)) or 1
        v = np.array([float(Fraction(int(x), int(peak))) for x in column])
        for _ in range(2):
            v = v - sum((u * (u @ v) for u in out), np.zeros(d))
            v = v / np.linalg.norm(v)
        out.append(v * np.sign(v[np.argmax(np.abs(v))]))
    return np.array(out)


def _component_task(matrix: np.ndarray, shift: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            found = null_space(matrix, int(row["root"]), shift, row["size"])
            yield pa.RecordBatch.from_arrays([pa.array([row["place"]] * len(found), pa.int32()), pa.array(list(found), pa.list_(pa.float64()))],
                                             ["place", "component"])


def principal_components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[np.ndarray, list[Fraction]]:
    """Unit eigenvectors, as rows, of the largest positive eigenvalues, and these eigenvalues, falling."""
    if not len(matrix) or not matrix.trace():
        return np.zeros((0, len(matrix))), []
    shift = max(0, ROOT_BITS - int(matrix.trace()).bit_length())
    roots = largest_roots(characteristic_polynomial(spark, matrix), most, shift)
    wanted = spark.createDataFrame([(k, str(root), size) for k, (root, size) in enumerate(roots)], "place int, root string, size int")
    rows = (wanted.repartition(len(roots), "place")
            .mapInArrow(partial(_component_task, matrix, shift), "place int, component array<double>").collect())
    # A sort by place alone keeps the vectors of one root as their task gave them.
    ordered = sorted(rows, key=lambda r: r.place)[:most]
    return np.array([r.component for r in ordered]), [Fraction(roots[r.place][0], 1 << shift) for r in ordered]
