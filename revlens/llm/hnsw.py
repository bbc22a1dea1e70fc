"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches.

Every node has links to near and diverse neighbours; upper layers hold ever fewer nodes and lead a
search quickly to the right region. Many vectors are inserted or searched at once with numpy.
"""

from __future__ import annotations

import io

import numpy as np


def _diverse(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` neighbours from each row of candidates (best first, -1: none).

    A candidate is taken if it is nearer to the row's vector than to every neighbour taken before;
    free places go to the best of the others.
    """
    rows, width = ids.shape
    near = vectors[ids]
    among = np.matmul(near, near.transpose(0, 2, 1))
    valid = ids >= 0
    taken = np.zeros((rows, width), dtype=bool)
    closest = np.full((rows, width), -np.inf, dtype=np.float32)
    for c in range(width):
        take = valid[:, c] & (sims[:, c] > closest[:, c]) & (taken.sum(axis=1) < links)
        taken[:, c] = take
        closest = np.where(take[:, None], np.maximum(closest, among[:, :, c]), closest)
    order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(np.where(valid, ids, -1), order, axis=1)


class Graph:
    """``vectors``: float32 rows of length one, no two equal. ``links`` a node, twice that at the bottom."""

    def __init__(self, vectors: np.ndarray, links: int = 12, beam: int = 48, batch: int = 512, seed: int = 7):
        self.vectors, self.links, self.beam = vectors, links, beam
        n = len(vectors)
        heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int)
        order = np.argsort(-heights, kind="stable")  # the highest first: each layer is a prefix
        self.layers = []  # from the bottom: an array of neighbours for each node of the layer
        self.order = order
        self.ranked = np.ascontiguousarray(vectors[order])
        sizes = [int((heights >= h).sum()) for h in range(heights.max(initial=0) + 1)]
        for height, size in enumerate(sizes):
            self.layers.append(np.full((size, links * (2 if height == 0 else 1)), -1, dtype=np.int32))
        start = 0
        while start < n:
            end = min(n, start + min(batch, max(32, start)))
            self._insert(start, end)
            start = end

    def _insert(self, start: int, end: int) -> None:
        new = self.ranked[start:end]
        within = new @ new.T
        np.fill_diagonal(within, -np.inf)
        entry = np.zeros(end - start, dtype=np.int32)
        for height in reversed(range(len(self.layers))):
            layer = self.layers[height]
            there = min(end, len(layer)) - start  # new nodes that reach this layer
            if start:
                ids, sims = self._walk(new, entry, layer, self.beam if there > 0 else 1, start)
                entry = ids[:, 0].copy()
            if there <= 0:
                continue
            peers = min(self.beam // 2, there)
            best = np.argpartition(-within[:there, :there], peers - 1, axis=1)[:, :peers]
            peer_sims = np.take_along_axis(within[:there, :there], best, axis=1)
            best = np.where(np.isfinite(peer_sims), best + start, -1).astype(np.int32)
            if start:
                best, peer_sims = np.hstack([ids[:there], best]), np.hstack([sims[:there], peer_sims])
            rank = np.argsort(-peer_sims, axis=1)[:, : self.beam]
            best, peer_sims = np.take_along_axis(best, rank, axis=1), np.take_along_axis(peer_sims, rank, axis=1)
            chosen = _diverse(self.ranked, best, peer_sims, self.links)
            layer[start:start + there, : chosen.shape[1]] = chosen
            self._link_back(layer, start, chosen)

    def _link_back(self, layer: np.ndarray, start: int, chosen: np.ndarray) -> None:
        """Give the chosen neighbours links to the new nodes, keeping the diverse best."""
        source = np.repeat(np.arange(start, start + len(chosen)), chosen.shape[1])
        target = chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        rank = np.lexsort((-np.einsum("ij,ij->i", self.ranked[source], self.ranked[target]), target))
        source, target = source[rank], target[rank]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        extra = np.full((len(nodes), min(int(count.max()), 2 * layer.shape[1])), -1, dtype=np.int32)
        fits = place < extra.shape[1]
        extra[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[fits]
        both = np.hstack([layer[nodes], extra])
        both = np.where((both[:, :, None] == both[:, None, :])[:, :, :].argmax(axis=2) == np.arange(both.shape[1]), both, -1)
        sims = np.where(both >= 0, np.einsum("ij,ikj->ik", self.ranked[nodes], self.ranked[both]), -np.inf)
        rank = np.argsort(-sims, axis=1)
        both, sims = np.take_along_axis(both, rank, axis=1), np.take_along_axis(sims, rank, axis=1)
        layer[nodes] = _diverse(self.ranked, both, sims, layer.shape[1])[:, : layer.shape[1]]

    def _walk(self, queries, entry, layer, beam, known):
        """The ``beam`` best nodes found for each query, best first, walking from ``entry``."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), known + 1), dtype=bool)  # the last column stands for no node
        seen[:, known] = True
        seen[rows, entry] = True
        ids = np.full((len(queries), beam), -1, dtype=np.int32)
        sims = np.full((len(queries), beam), -np.inf, dtype=np.float32)
        open_ = np.zeros((len(queries), beam), dtype=bool)
        ids[:, 0], sims[:, 0], open_[:, 0] = entry, np.einsum("ij,ij->i", queries, self.ranked[entry]), True
        step = min(max(4, beam // 8), beam)  # nodes opened at once
        live = rows
        while len(live):
            waiting = np.where(open_[live], sims[live], -np.inf)
            pick = np.argpartition(-waiting, step - 1, axis=1)[:, :step] if step < beam else np.broadcast_to(np.arange(beam), waiting.shape)
            ready = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
            going = ready.any(axis=1)
            live, pick, ready = live[going], pick[going], ready[going]
            if not len(live):
                break
            open_[live[:, None], pick] &= ~ready
            nodes = np.where(ready, ids[live[:, None], pick], -1)
            near = np.where(nodes[:, :, None] >= 0, layer[nodes], -1).reshape(len(live), -1)
            near = np.sort(np.where(near < known, near, -1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            fresh = ~seen[live[:, None], near]
            near = np.where(fresh, near, -1)
            seen[live[:, None], near] = True
            found = np.where(fresh, np.einsum("ij,ikj->ik", queries[live], self.ranked[near]), -np.inf)
            all_sims = np.hstack([sims[live], found])
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            sims[live] = np.take_along_axis(all_sims, best, axis=1)
            ids[live] = np.take_along_axis(np.hstack([ids[live], near]), best, axis=1)
            open_[live] = np.take_along_axis(np.hstack([open_[live], fresh]), best, axis=1)
        rank = np.argsort(-sims, axis=1)
        return np.take_along_axis(ids, rank, axis=1), np.take_along_axis(sims, rank, axis=1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers in ``vectors`` and cosines of the ``beam`` best found for each query."""
        entry = np.zeros(len(queries), dtype=np.int32)
        for height in reversed(range(1, len(self.layers))):
            entry = self._walk(queries, entry, self.layers[height], 1, len(self.layers[height]))[0][:, 0].copy()
        ids, sims = self._walk(queries, entry, self.layers[0], min(beam, len(self.ranked)), len(self.ranked))
        return np.where(ids >= 0, self.order[ids], -1), sims

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ranked=self.ranked, order=self.order, *self.layers)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> "Graph":
        graph, saved = cls.__new__(cls), np.load(io.BytesIO(data))
        graph.ranked, graph.order = saved["ranked"], saved["order"]
        graph.layers = [saved[f"arr_{k}"] for k in range(len(saved.files) - 2)]
        return graph
