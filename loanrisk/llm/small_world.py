"""Hierarchical navigable small-world graph over one shard of vectors.

Each layer is a flat array of neighbours per node; the upper layers hold ever
fewer nodes.  Searches and insertions run for many vectors at once.
"""

from __future__ import annotations

import numpy as np

#: Neighbours per node on the upper layers; the lowest has twice as many.
DEGREE = 16
#: Nearest nodes kept while a node is inserted.
BUILD_WIDTH = 80
_BATCH = 128


class SmallWorld:
    """``layers[l]`` is (nodes, 2 * DEGREE or DEGREE) neighbours, -1 where free;
    ``top`` is the entry node, on the highest layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, top: int = 0):
        self.vectors = vectors.astype(np.float32)
        self.layers, self.top = layers or [], top
        if layers is None:
            self._build()

    def _distance(self, query: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        difference = self.vectors[nodes] - query[:, None]
        return np.einsum("qnd,qnd->qn", difference, difference)

    def _beam(self, query: np.ndarray, entry: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found per query, nearest first; -1 pads."""
        links, rows = self.layers[layer], np.arange(len(query))[:, None]
        seen = np.zeros((len(query), len(self.vectors) + 1), bool)
        nodes = np.full((len(query), width), -1)
        far = np.full((len(query), width), np.inf, np.float32)
        done = np.ones((len(query), width), bool)
        nodes[:, 0], far[:, :1], done[:, 0] = entry, self._distance(query, entry[:, None]), False
        seen[rows[:, 0], entry] = True
        seen[:, -1] = True
        active = np.arange(len(query))
        while len(active):
            # the two nearest nodes not looked at yet
            at = np.argsort(np.where(done[active], np.inf, far[active]), axis=1)[:, :2] if width > 1 else np.zeros((len(active), 1), int)
            here = active[:, None]
            fresh = ~done[here, at]
            done[here, at] = True
            near = np.where(fresh[:, :, None], links[nodes[here, at]], -1).reshape(len(active), -1)
            near = np.where(seen[here, near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[here, near] = True
            distance = np.where(near >= 0, self._distance(query[active], near), np.inf)
            both = np.concatenate([far[active], distance], axis=1)
            order = np.argsort(both, axis=1, kind="stable")[:, :width]
            mine = np.arange(len(active))[:, None]
            far[active] = both[mine, order]
            nodes[active] = np.concatenate([nodes[active], near], axis=1)[mine, order]
            done[active] = np.concatenate([done[active], near < 0], axis=1)[mine, order]
            active = active[~done[active].all(axis=1)]
        return nodes, far

    def _spread(self, node: int, near: np.ndarray, distance: np.ndarray, most: int) -> np.ndarray:
        """Neighbours that are nearer to ``node`` than to each other, nearest
        first, then the nearest of the rest: links lead out of dense groups."""
        order = np.argsort(distance, kind="stable")
        near, distance = near[order], distance[order]
        if len(near) <= most:
            return near
        points = self.vectors[near]
        square = np.einsum("nd,nd->n", points, points)
        between = square[:, None] + square - 2 * points @ points.T
        blocked = np.zeros(len(near), bool)
        kept = []
        for i in range(len(near)):
            if not blocked[i]:
                kept.append(i)
                if len(kept) == most:
                    break
                blocked |= between[i] < distance
        kept += [i for i in range(len(near)) if i not in set(kept)][:most - len(kept)]
        return near[kept]

    def _build(self) -> None:
        n = len(self.vectors)
        level = np.minimum((-np.log(1 - np.random.default_rng(0).random(n)) / np.log(DEGREE)).astype(int), 8)
        order = np.argsort(-level, kind="stable")  # upper layers first, so that every layer is entered from above
        self.top = int(order[0])
        self.layers = [np.full((n, 2 * DEGREE if at == 0 else DEGREE), -1, np.int32) for at in range(int(level.max()) + 1)]
        inserted = 0
        while inserted < n:
            batch = order[inserted:inserted + max(1, min(_BATCH, inserted))]
            batch = batch[level[batch] == level[batch[0]]]
            if inserted:
                self._insert(batch, int(level[batch[0]]))
            inserted += len(batch)

    def _insert(self, batch: np.ndarray, level: int) -> None:
        query, entry = self.vectors[batch], np.full(len(batch), self.top)
        among = self._distance(query, np.tile(batch, (len(batch), 1)))
        np.fill_diagonal(among, np.inf)
        for at in range(len(self.layers) - 1, -1, -1):
            if at > level:
                entry = self._beam(query, entry, at, 1)[0][:, 0]
                continue
            found, distance = self._beam(query, entry, at, BUILD_WIDTH)
            entry, links = found[:, 0], self.layers[at]
            most = links.shape[1]
            for i, node in enumerate(batch):
                others = np.argsort(among[i])[:DEGREE]
                others = others[np.isfinite(among[i][others])]
                known = found[i] >= 0
                near = self._spread(node, np.concatenate([found[i][known], batch[others]]),
                                    np.concatenate([distance[i][known], among[i][others]]), DEGREE)
                links[node, :len(near)] = near
            for node in batch:
                for other in links[node][links[node] >= 0]:
                    self._link_back(links, int(other), int(node), most)

    def _link_back(self, links: np.ndarray, node: int, new: int, most: int) -> None:
        row = links[node]
        if new in row:
            return
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        near = np.append(row, new)
        difference = self.vectors[near] - self.vectors[node]
        row[:] = self._spread(node, near, np.einsum("nd,nd->n", difference, difference), most)

    def search(self, query: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` near nodes per query, nearest first; -1 pads."""
        query, found = query.astype(np.float32), []
        for i in range(0, len(query), _BATCH):
            part = query[i:i + _BATCH]
            entry = np.full(len(part), self.top)
            for at in range(len(self.layers) - 1, 0, -1):
                entry = self._beam(part, entry, at, 1)[0][:, 0]
            found.append(self._beam(part, entry, 0, width)[0])
        return np.concatenate(found)
