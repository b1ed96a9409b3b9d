"""Words and shingles of whole texts, hashed in NumPy inside Arrow batches.

Texts are taken as UTF-8 bytes.  A batch is cut between rows into pieces of
about ``PIECE_BYTES``, so memory follows the longest text, not the batch.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: Bytes that separate words when only white space does: space and \t \n \v \f \r.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII upper case to lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_MULT = np.uint64(0x9E3779B97F4A7C15)
_SEED = np.random.default_rng(7)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 2 * len(_POWERS)), _MULT, np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows of a string column."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """Words of consecutive rows: hash, byte span, and the rows' first words."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # rows + 1 offsets into the words


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = WHITE) -> Words:
    """Lower-cased (A-Z) words between separator bytes; no word spans two rows."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~separator[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = end - start
    at = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=at[1:])
    place = np.arange(at[-1]) - np.repeat(at[:-1], size)
    value = _BYTE[LOWER[data[inside]]] * _powers(int(size.max(initial=1)))[place]
    code = np.add.reduceat(value, at[:-1]) if len(size) else np.empty(0, np.uint64)
    return Words(mix(code + size.astype(np.uint64)), start, end, np.searchsorted(start, offsets))


def shingle_sets(found: Words, n_words: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``n_words`` words.

    A row with fewer words gives its whole sequence as one shingle; a row
    without words gives none.
    """
    h = found.hash

    def runs(lo: int, hi: int, k: int) -> np.ndarray:
        code = np.full(hi - lo - k + 1, np.uint64(k))
        for i in range(k):
            code = mix(code * _MULT + h[lo + i:hi - k + 1 + i])
        return code

    full = runs(0, len(h), n_words) if len(h) >= n_words else np.empty(0, np.uint64)
    for lo, hi in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if hi - lo >= n_words:
            yield np.unique(full[lo:hi - n_words + 1])
        elif hi > lo:
            yield runs(lo, hi, hi - lo)
        else:
            yield np.empty(0, np.uint64)
