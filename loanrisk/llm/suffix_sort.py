"""Sorted suffixes of many aligned strings, in external memory.

The strings are aligned at a common text inside them.  The order of all suffixes
that start one byte further left follows from the order already known: they are
pushed in that order into a priority queue keyed by their first byte.  The queue
carries each suffix's common prefix with the one before it.  It keeps its tuples
on disk once they pass a limit, and the strings lie on disk column by column, so
a shard may be far larger than memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

#: Suffix tuples handled at once, and kept in memory before a queue goes to disk.
BLOCK = 1 << 19

_FAR = np.iinfo(np.int32).max


class SuffixQueue:
    """Priority queue of (string, common prefix), smallest first byte first.

    Equal bytes leave in the order in which they came.
    """

    def __init__(self, block: int = BLOCK):
        self.block, self.size, self.runs, self.file = block, 0, [], None
        self.since = np.full(256, -1, np.int64)  # least common prefix since the byte's last suffix; -1: none yet

    def push(self, byte: np.ndarray, who: np.ndarray, common: np.ndarray) -> None:
        """Suffixes in the order of their rests; ``common``: with the rest before."""
        n = len(byte)
        order = np.argsort(byte, kind="stable")
        key = byte[order]
        start = np.searchsorted(key, np.arange(257))
        # least of common over (a, b], for suffixes a < b that follow each other under one byte
        table = [common]
        while 2 << (len(table) - 1) <= n:
            last, step = table[-1], 1 << (len(table) - 1)
            table.append(np.minimum(last[:-step], last[step:]))
        a, b = order[:-1] + 1, order[1:]
        same = key[1:] == key[:-1]
        a, b = a[same], b[same]
        level = np.frexp((b - a + 1).astype(float))[1] - 1
        least = np.empty(len(a), common.dtype)
        for k in np.unique(level):
            at = level == k
            least[at] = np.minimum(table[k][a[at]], table[k][b[at] - (1 << k) + 1])
        out = np.zeros(n, common.dtype)
        out[1:][same] = least + 1
        present = np.flatnonzero(np.diff(start))
        first, last = start[present], start[present + 1] - 1
        before = np.minimum.accumulate(common)[order[first]]
        out[first] = np.where(self.since[present] < 0, 0, np.minimum(self.since[present], before) + 1)
        self.since = np.where(self.since < 0, -1, np.minimum(self.since, common.min()))
        after = np.append(np.minimum.accumulate(common[::-1])[::-1], _FAR)
        self.since[present] = after[order[last] + 1]
        run = np.stack([who[order].astype(np.int32), out.astype(np.int32)])
        self.size += n
        if self.size > self.block:  # this and later runs go to disk
            self.file = self.file or tempfile.TemporaryFile()
            offset = self.file.seek(0, 2)
            self.file.write(run.tobytes())
            run = (offset, n)
        self.runs.append((start, run))

    def _part(self, run, lo: int, hi: int) -> np.ndarray:
        if isinstance(run, np.ndarray):
            return run[:, lo:hi]
        offset, n = run
        rows = []
        for row in (0, 1):
            self.file.seek(offset + 4 * (row * n + lo))
            rows.append(np.frombuffer(self.file.read(4 * (hi - lo)), np.int32))
        return np.stack(rows)

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(strings, common prefixes) in order, in blocks."""
        if len(self.runs) == 1:
            yield tuple(self._part(self.runs[0][1], 0, self.size))
        else:
            held, n = [], 0
            for byte in range(256):
                for start, run in self.runs:
                    if start[byte + 1] > start[byte]:
                        held.append(self._part(run, start[byte], start[byte + 1]))
                        n += held[-1].shape[1]
                        if n >= self.block:
                            yield tuple(np.concatenate(held, axis=1))
                            held, n = [], 0
            if held:
                yield tuple(np.concatenate(held, axis=1))


class Columns:
    """Strings stored column by column around their common text."""

    def __init__(self, block: int = BLOCK):
        self.parts, self.block = [], block
        self.left, self.right = [], []

    def add(self, data: np.ndarray, offsets: np.ndarray, left: np.ndarray) -> None:
        """More strings; ``left``: bytes before the common text of each."""
        size = np.diff(offsets)
        right = size - left
        far_left, far_right = int(left.max(initial=0)), int(right.max(initial=0))
        grid = np.zeros((far_left + far_right, len(size)), np.uint8)
        row = np.repeat(np.arange(len(size)), size)
        grid[np.arange(len(data)) - offsets[row] - left[row] + far_left, row] = data
        if sum(map(len, self.left)) + len(size) > self.block >> 4:
            file = tempfile.TemporaryFile()
            file.write(grid.tobytes())
            file.flush()
            grid = np.memmap(file, np.uint8, "r", shape=grid.shape)
        self.parts.append((far_left, grid))
        self.left.append(left)
        self.right.append(right)

    def column(self, at: int) -> np.ndarray:
        """Byte of each string at a place relative to the common text."""
        return np.concatenate([
            grid[at + far_left] if 0 <= at + far_left < len(grid) else np.zeros(grid.shape[1], np.uint8)
            for far_left, grid in self.parts])


def repeated_starts(strings: Columns, length: int, block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places where a string of ``length`` bytes starts that another of the
    strings has at the same place: (string, first start, last start), each
    start counted from the string's own first byte."""
    if not strings.parts:
        return
    left, right = np.concatenate(strings.left), np.concatenate(strings.right)
    n = len(left)
    since = np.full(n, -1, np.int64)  # last start of the run of repeated starts that is open
    entering = np.argsort(-right, kind="stable")
    enters = -right[entering]
    queue: SuffixQueue | None = None
    for at in range(int(right.max()) - 1, -int(left.max()) - 1, -1):
        byte = strings.column(at)
        new = entering[np.searchsorted(enters, -at - 1):np.searchsorted(enters, -at - 1, "right")]
        following, queue = queue, SuffixQueue(block)
        for i in range(0, len(new), block):  # their rest is empty, so it sorts first
            part = new[i:i + block]
            queue.push(byte[part], part, np.zeros(len(part), np.int32))
        fresh = len(new) > 0
        gone = _FAR  # least common prefix over strings that have ended
        for who, common in following.drain() if following else ():
            if fresh:
                common = common.copy()
                common[0], fresh = 0, False
            keep = np.flatnonzero(left[who] >= -at)
            if not len(keep):
                gone = min(gone, int(common.min(initial=_FAR)))
                continue
            starts = np.concatenate(([0], keep[:-1] + 1))
            least = np.minimum.reduceat(common[:keep[-1] + 1], starts)
            least[0] = min(int(least[0]), gone)
            gone = int(common[keep[-1] + 1:].min(initial=_FAR))
            queue.push(byte[who[keep]], who[keep], least)
        found = np.zeros(n, bool)
        if at <= int(right.max()) - length:
            prior = None
            for who, common in queue.drain():
                same = common >= length
                found[who[same]] = True
                found[who[:-1][same[1:]]] = True
                if prior is not None and same[0]:
                    found[prior] = True
                prior = who[-1]
            found &= (left >= -at) & (at <= right - length)
        opened, closed = found & (since < 0), ~found & (since >= 0)
        if closed.any():
            who = np.flatnonzero(closed)
            yield who, at + 1 + left[who], since[who]
            since[who] = -1
        since[opened] = at + left[opened]
    who = np.flatnonzero(since >= 0)
    yield who, np.zeros(len(who), np.int64), since[who]
