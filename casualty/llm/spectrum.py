"""Largest eigenvalues and eigenvectors of an integer matrix, from its exact characteristic polynomial.

The matrix is symmetric and has no negative eigenvalue. Modulo a prime, its
polynomial follows from a Hessenberg form; enough primes together give the exact
coefficients (Chinese remainders). All roots being real, the signs of a shifted
polynomial's coefficients count the roots above any number, which isolates each
root; inverse iteration at the root then finds the null space.
"""

from __future__ import annotations

from decimal import Context, Decimal, localcontext
from math import isqrt

import numpy as np

#: Digits carried while solving for eigenvectors, and bits to which roots are found, relative to the largest.
DIGITS, ROOT_BITS = 60, 120


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes below 2^31 whose product exceeds twice any coefficient of the characteristic polynomial.

    The coefficients' sizes add up to det(1 + matrix), which is at most (1 + mean of the diagonal)^n.
    """
    n = len(matrix)
    least = 2 * (2 + sum(matrix[i][i] for i in range(n)) // max(1, n)) ** n
    found, product, candidate = [], 1, 2**31 - 1
    small = [p for p in range(3, isqrt(2**31) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    odd = np.array(small)
    while product <= least:
        if (candidate % odd).all():
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials (constant term first), one row for each prime, of ``matrix`` given modulo each.

    ``matrix`` has the shape (primes, n, n) and is overwritten.
    """
    h, p = matrix, primes.astype(np.int64)
    count, n = h.shape[:2]
    every, p1, p2 = np.arange(count), p[:, None], p[:, None, None]

    def inverse(x: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(x, p, strict=True)], np.int64)

    for k in range(n - 2):
        # a row with an entry to divide by comes up, and its column moves along
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1].copy()
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1].copy()
        factor = h[:, k + 2 :, k] * inverse(h[:, k + 1, k])[:, None] % p1
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p2).sum(2)) % p1
    # the polynomial of each leading block, from those of the smaller ones
    blocks = np.zeros((n + 1, count, n + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, n + 1):
        new = np.zeros((count, n + 1), np.int64)
        new[:, 1:] = blocks[k - 1, :, :-1]
        new = (new - h[:, k - 1, k - 1, None] * blocks[k - 1] % p1) % p1
        below = np.ones(count, np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            new = (new - (h[:, i - 1, k - 1] * below % p)[:, None] * blocks[i - 1] % p1) % p1
        blocks[k] = new
    return blocks[n]


def combine(remainders: list[list[int]], primes: list[int]) -> list[int]:
    """The integers with these remainders, each below half the primes' product in size."""
    product = 1
    for p in primes:
        product *= p
    parts = [product // p * pow(product // p, -1, p) for p in primes]
    sums = (sum(r * part for r, part in zip(column, parts, strict=True)) % product for column in zip(*remainders, strict=True))
    return [s - product if 2 * s > product else s for s in sums]


def _above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes of the polynomial shifted there, exact as all roots are real."""
    shifted = polynomial[:]
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def _sign(polynomial: list[int], at: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * at + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], most: int) -> list[Decimal]:
    """The positive roots, largest first and at most ``most``, repeated as often as they occur.

    An interval is halved until it holds one root, and then further by the sign of the polynomial alone.
    """
    degree = len(polynomial) - 1
    most = min(most, _above(polynomial, 0))
    if not most:
        return []
    high = -polynomial[-2]  # the sum of all roots
    scale = max(0, ROOT_BITS - high.bit_length())
    scaled = [c << scale * (degree - i) for i, c in enumerate(polynomial)]
    roots = []
    for k in range(most):
        low, top, n_low, n_top = 0, (high << scale) + 1, degree, 0
        while top - low > 1:
            middle = (low + top) // 2
            if n_low - n_top == 1 and _sign(scaled, low) * _sign(scaled, top) < 0:
                sign = _sign(scaled, middle)
                low, top = (middle, top) if sign == _sign(scaled, low) else (low, middle)
                continue
            above = _above(scaled, middle)
            low, n_low, top, n_top = (middle, above, top, n_top) if above > k else (low, n_low, middle, above)
        with localcontext(Context(prec=DIGITS + 40)):
            roots.append(Decimal(top) / (1 << scale))
    return roots


def eigenvectors(matrix: list[list[int]], roots: list[Decimal], rounds: int = 3) -> np.ndarray:
    """Unit eigenvectors, one row for each root, by inverse iteration with ``DIGITS`` digits.

    Equal or nearly equal roots get vectors at right angles. The first clear entry of each vector is positive.
    """
    n, found = len(matrix), []
    with localcontext(Context(prec=DIGITS)):
        whole = np.array([[Decimal(v) for v in row] for row in matrix], object).reshape(n, n)
        for k, root in enumerate(roots):
            a, order = whole.copy(), np.arange(n)
            a[np.arange(n), np.arange(n)] -= root
            for i in range(n):
                pivot = i + max(range(n - i), key=lambda j: abs(a[i + j, i]))
                a[[i, pivot]], order[[i, pivot]] = a[[pivot, i]], order[[pivot, i]]
                a[i, i] = a[i, i] or roots[0].scaleb(-DIGITS)  # singular at the root itself
                a[i + 1 :, i] /= a[i, i]
                a[i + 1 :, i + 1 :] -= np.multiply.outer(a[i + 1 :, i], a[i, i + 1 :])
            start = np.random.default_rng(k).integers(1, 1000, n)
            v = np.array([Decimal(int(x)) for x in start], object)
            for _ in range(rounds):
                v = v[order]
                for i in range(1, n):
                    v[i] -= a[i, :i] @ v[:i]
                for i in range(n - 1, -1, -1):
                    v[i] = (v[i] - (a[i, i + 1 :] @ v[i + 1 :] if i + 1 < n else 0)) / a[i, i]
                v = v / max(abs(x) for x in v)
                for other in found:
                    v = v - (v @ other) * other
                v = v / (v @ v).sqrt()
            found.append(v if next(x for x in v if abs(x) > Decimal("1e-9")) > 0 else -v)
    return np.array(found, float).reshape(len(found), n)
