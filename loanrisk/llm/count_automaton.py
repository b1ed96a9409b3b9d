"""Weighted acyclic automata that count n-grams.

An automaton reads up to ``DEPTH`` words; the weight of the last arc read is how often that
sequence of words occurs.  It is built from sorted n-grams, level by level from the ends:
a register keeps one state for all prefixes that continue alike, so the many rare
continuations of a shard share their states.  Words are 64-bit codes; 0 ends a shorter n-gram.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loanrisk.llm.text import mix

DEPTH = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def sum_grams(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams and the sums of their counts."""
    if not len(grams):
        return grams, counts
    order = np.lexsort(grams.T[::-1])
    grams = grams[order]
    first = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]).any(axis=1)))
    return grams[first], np.add.reduceat(counts[order], first)


@dataclass
class _Level:
    """Arcs by state and word; state ``i`` has the arcs from ``first[i]`` to ``first[i + 1]``, state 0 has none."""

    first: np.ndarray
    word: np.ndarray  # place in the automaton's sorted words
    weight: np.ndarray
    target: np.ndarray  # state of the next level


class CountAutomaton:
    def __init__(self, words: np.ndarray, levels: list[_Level]):
        self.words, self.levels = words, levels

    @classmethod
    def of_grams(cls, grams: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From n-grams as ``sum_grams`` returns them."""
        words, place = np.unique(grams, return_inverse=True)
        place = place.reshape(grams.shape)
        # rows at which a prefix of so many words begins
        new = np.ones((DEPTH + 1, len(grams)), bool)
        new[0, 1:] = False
        for k in range(DEPTH):
            new[k + 1, 1:] = new[k, 1:] | (grams[1:, k] != grams[:-1, k])
        levels, below = [], np.zeros(len(grams), np.int64)
        for k in reversed(range(DEPTH)):
            at = np.flatnonzero(new[k + 1])
            arc = grams[at, k] != 0
            parent = (np.cumsum(new[k]) - 1)[at][arc]
            word, weight, target = place[at, k][arc], np.add.reduceat(counts, at)[arc] if len(at) else counts, below[arc]
            code = mix(mix(weight.astype(np.uint64) * _FACTOR + target.astype(np.uint64)) + words[word])
            alike = np.zeros(int(new[k].sum()), np.uint64)
            np.add.at(alike, parent, code)
            size = np.bincount(parent, minlength=len(alike))
            # the register: one state for all prefixes with the same arcs
            _, kept, state = np.unique(np.where(size > 0, alike, 0), return_index=True, return_inverse=True)
            kept = kept[size[kept] > 0]
            number = np.zeros(len(alike), np.int64)
            number[kept] = np.arange(1, len(kept) + 1)
            shown = np.zeros(state.max(initial=-1) + 1, np.int64)
            shown[state[kept]] = number[kept]
            begin = np.cumsum(size) - size
            arcs = _spans(begin[kept], size[kept])
            levels.append(_Level(np.cumsum([0, 0, *size[kept]]), word[arcs], weight[arcs], target[arcs]))
            below = shown[state]
        return cls(words, levels[::-1])

    def grams(self, least: int = 1, prefixes: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All n-grams with their counts, without arcs of a weight below ``least``.

        With ``prefixes``, every sequence that occurs ``least`` times, whether words
        follow it or not; else each occurrence is counted once, at its full length.
        """
        path, own = np.zeros((1, 0), np.int64), np.zeros(1, np.int64)
        state = np.full(1, len(self.levels[0].first) - 2)
        found = []
        for k in range(DEPTH + 1):
            if k < DEPTH:
                level = self.levels[k]
                begin, size = level.first[state], level.first[state + 1] - level.first[state]
                arc, parent = _spans(begin, size), np.repeat(np.arange(len(state)), size)
                parent, arc = parent[level.weight[arc] >= least], arc[level.weight[arc] >= least]
                below = np.zeros(len(state), np.int64)
                np.add.at(below, parent, level.weight[arc])
            else:
                below = np.zeros(len(state), np.int64)
            shown = own if prefixes else own - below
            if k:
                whole = np.zeros((len(path), DEPTH), np.uint64)
                whole[:, :k] = self.words[path]
                found.append((whole[shown > 0], shown[shown > 0]))
            if k < DEPTH:
                path = np.column_stack([path[parent], level.word[arc]])
                own, state = level.weight[arc], level.target[arc]
        return np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found])

    def counts(self, phrases: np.ndarray) -> np.ndarray:
        """How often each phrase occurs: all are read at once, one word after the other."""
        place = np.minimum(np.searchsorted(self.words, phrases), max(len(self.words) - 1, 0))
        state = np.full(len(phrases), len(self.levels[0].first) - 2)
        weight = np.zeros(len(phrases), np.int64)
        reading = np.ones(len(phrases), bool)
        for k, level in enumerate(self.levels):
            reading &= phrases[:, k] != 0
            key = np.repeat(np.arange(len(level.first) - 1), np.diff(level.first)) << 32 | level.word
            wanted = state << 32 | place[:, k]
            arc = np.minimum(np.searchsorted(key, wanted), max(len(key) - 1, 0))
            known = (key[arc] == wanted) & (self.words[place[:, k]] == phrases[:, k]) if len(key) else np.zeros(len(phrases), bool)
            weight = np.where(reading, np.where(known, level.weight[arc] if len(key) else 0, 0), weight)
            reading &= known
            state = np.where(reading, level.target[arc] if len(key) else 0, 0)
        return weight

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.CompressedOutputStream(sink, "zstd") as out:
            for array in (self.words, *(a for x in self.levels for a in (x.first, x.word, x.weight, x.target))):
                small = array.astype(np.min_scalar_type(int(array.max(initial=0))))
                plain = io.BytesIO()
                np.save(plain, small)
                out.write(plain.getvalue())
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        plain = io.BytesIO(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read())
        words = np.load(plain).astype(np.uint64)
        return cls(words, [_Level(*(np.load(plain).astype(np.int64) for _ in range(4))) for _ in range(DEPTH)])


def _spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for ``size[0]`` places, then from begin[1], and so on."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(begin - (end - size), size)
