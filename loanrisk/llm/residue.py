"""Exact integer matrix products from float32 products modulo small primes.

A float32 product is exact while its sums stay below 2^24.  Each matrix is therefore
reduced modulo several primes, multiplied once for each of them, and the signed result put
together by Chinese remaindering, so whole numbers of any size use fast matrix hardware.
"""

from __future__ import annotations

import numpy as np

#: The largest primes below 512; more of them are used for larger results.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
#: Terms whose sum is exact: 256 * 254 * 254 < 2^24.
TERMS = 256


def _reduce(values: np.ndarray, prime: int) -> np.ndarray:
    """Signed remainders, in place; at most one beyond half of the prime."""
    values -= np.rint(values * np.float32(1 / prime)) * np.float32(prime)
    return values


class ResidueMatrix:
    """Rows of whole numbers (held as float64) and their remainders."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.norm = float(np.sqrt((rows * rows).sum(axis=1).max(initial=0)))
        self._parts: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._parts:
            rest = np.mod(self.rows, prime)
            self._parts[prime] = np.where(rest > prime // 2, rest - prime, rest).astype(np.float32)
        return self._parts[prime]


def inner_products(left: ResidueMatrix, right: ResidueMatrix) -> np.ndarray:
    """Exact inner products (int64) of all rows of two matrices.

    Raises OverflowError if one could pass 2^62.
    """
    bound = left.norm * right.norm * 1.001 + 1000
    if not bound < 2**62:
        raise OverflowError("inner products of these vectors do not fit into 64 bits")
    used, span = 0, 1
    while used < 2 or span < 4 * bound:
        span *= PRIMES[used]
        used += 1
    digits: list[np.ndarray] = []
    for prime in PRIMES[:used]:
        a, b = left.modulo(prime), right.modulo(prime)
        rest = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], TERMS):
            rest += _reduce(a[:, at:at + TERMS] @ b[:, at:at + TERMS].T, prime)
            _reduce(rest, prime)
        for known, digit in zip(PRIMES, digits):
            inverse = pow(known, -1, prime)
            rest -= digit
            rest = _reduce(_reduce(rest, prime) * np.float32(inverse - prime * (inverse > prime // 2)), prime)
        digits.append(rest)
    total = digits[-1].astype(np.int64)
    for prime, digit in zip(PRIMES[used - 2::-1], digits[-2::-1]):
        total *= prime
        total += digit.astype(np.int64)
    return total
