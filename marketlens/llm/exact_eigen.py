"""Eigenvalues and eigenvectors of integer matrices from their exact
characteristic polynomial.

The polynomial is computed modulo many primes at once, by reduction to
Hessenberg form, and put together by Chinese remaindering. As all roots of a
symmetric matrix are real, sign changes in the shifted polynomial count the
roots above any point exactly, which isolates them however close they lie. An
eigenvector is then found by inverse iteration next to its root.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import islice

import numpy as np

DIGITS = 80  # decimal digits that inverse iteration works with
ROOT_BITS = 110  # roots are found to so many bits of the largest one


def primes():
    """Primes below 2 ** 31, largest first."""
    for n in range((1 << 31) - 1, 2, -2):
        odd, twos = n - 1, 0
        while not odd & 1:
            odd, twos = odd >> 1, twos + 1
        # These four bases decide for every number below 3 * 10 ** 9.
        if all((x := pow(a, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1)) for a in (2, 3, 5, 7)):
            yield n


def modular_polynomials(matrix: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial, lowest first, modulo each prime."""
    size, count = len(matrix), len(moduli)
    p = moduli[:, None]
    h = np.stack([(matrix % int(m)).astype(np.int64) for m in moduli])
    each = np.arange(count)
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(1)
        h[each, pivot], h[:, m] = h[:, m].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, m] = h[:, :, m].copy(), h[each, :, pivot]
        inverse = np.array([pow(int(a), int(q) - 2, int(q)) for a, q in zip(h[:, m, m - 1], moduli)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m, None]) % p[:, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p[:, None]).sum(2)) % p
    # Each leading block's polynomial follows from those of the smaller blocks.
    blocks = np.zeros((size + 1, count, size + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, size + 1):
        q = np.roll(blocks[k - 1], 1, 1) - h[:, k - 1, k - 1, None] * blocks[k - 1] % p
        below = np.ones(count, np.int64)
        for i in range(k - 2, -1, -1):
            below = below * h[:, i + 1, i] % moduli
            q -= (h[:, i, k - 1] * below % moduli)[:, None] * blocks[i] % p
        blocks[k] = q % p
    return blocks[size]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients, lowest first, for a square matrix of Python ints."""
    radius = max((int(sum(abs(v) for v in row)) for row in matrix), default=0)
    bits = len(matrix) * (radius + 1).bit_length() + 2
    moduli = list(islice(primes(), bits // 30 + 1))
    residues = modular_polynomials(matrix, np.array(moduli))
    product = 1
    for m in moduli:
        product *= m
    parts = [product // m * pow(product // m, -1, m) for m in moduli]
    whole = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in residues.T]
    return [c - product if 2 * c > product else c for c in whole]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots exceed `point`."""
    shifted = list(polynomial)
    for done in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, done - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[tuple[Fraction, int]]:
    """The `most` largest positive roots of a polynomial with only real roots,
    in falling order, each with how often it occurs."""
    degree = len(polynomial) - 1
    bound = abs(polynomial[-2]) + 1 if degree else 1  # the sum of the roots; none is negative
    shift = max(ROOT_BITS - bound.bit_length(), 0)
    fine = [c << shift * (degree - k) for k, c in enumerate(polynomial)]

    def is_above(point: int, odd: int) -> bool:
        """Whether the only root of an interval exceeds a point in it; `odd`
        tells whether an odd number of roots lie beyond the interval."""
        value = 0
        for c in reversed(fine):
            value = value * point + c
        return value != 0 and (value < 0) != odd

    found, waiting = [], [(0, bound << shift, roots_above(fine, 0), 0)]
    while waiting:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high or above_high >= most:
            continue
        if above_low - above_high == 1:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if is_above(middle, above_high % 2 == 1) else (low, middle)
        if high - low == 1:
            found.append((Fraction(2 * high - 1, 2 << shift), above_low - above_high))
            continue
        middle = (low + high) // 2
        above = roots_above(fine, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]  # the upper half comes next
    return found


def null_vectors(matrix: np.ndarray, root: Fraction, count: int) -> list[np.ndarray]:
    """Orthogonal unit vectors that the matrix only stretches, by `root`."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        shifted = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(size, size)
        shifted[np.diag_indices(size)] -= Decimal(root.numerator) / Decimal(root.denominator)
        tiny = max(abs(shifted).max(), Decimal(1)).scaleb(-DIGITS)
        # Start vectors with no pattern in common with the matrix.
        starts = np.array([[Decimal(pow(3, (k + 1) * (i + 7), 10007) - 5003) for k in range(count)] for i in range(size)], object)
        order = np.arange(size)
        for k in range(size):
            best = k + int(abs(shifted[k:, k]).argmax())
            shifted[[k, best]], order[[k, best]] = shifted[[best, k]], order[[best, k]]
            shifted[k, k] = shifted[k, k] or tiny
            shifted[k + 1:, k] /= shifted[k, k]
            shifted[k + 1:, k + 1:] -= shifted[k + 1:, k, None] * shifted[k, k + 1:]
        vectors: list[np.ndarray] = []
        for start in starts.T:
            for _ in range(3):
                v = start[order]
                for k in range(size):
                    v[k + 1:] -= shifted[k + 1:, k] * v[k]
                for k in range(size - 1, -1, -1):
                    v[k] = v[k] / shifted[k, k]
                    v[:k] -= shifted[:k, k] * v[k]
                for _ in range(2):
                    v = v / (v @ v).sqrt()
                    for other in vectors:
                        v = v - other * (v @ other)
                start = v / (v @ v).sqrt()
            vectors.append(start)
        return [v.astype(float) for v in vectors]


def leading_components(matrix: np.ndarray, most: int) -> tuple[list[Fraction], np.ndarray]:
    """The largest positive eigenvalues of a positive semidefinite matrix of
    Python ints, in falling order, and their unit eigenvectors as columns."""
    values: list[Fraction] = []
    vectors: list[np.ndarray] = []
    for root, count in largest_roots(characteristic_polynomial(matrix), most):
        values += [root] * count
        vectors += null_vectors(matrix, root, count)
    return values[:most], np.array(vectors[:most]).reshape(len(values[:most]), len(matrix)).T
