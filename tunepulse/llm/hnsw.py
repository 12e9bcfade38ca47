"""A hierarchical navigable small-world graph that searches many queries in step."""

from __future__ import annotations

import numpy as np

#: Links a vector gets when it enters a layer; it keeps twice as many with those that return.
DEGREE = 12
BUILD_BEAM = 48
#: Beam entries expanded in one step.
EXPAND = 4


class Graph:
    """Layers over unit vectors: each holds about a sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        count = len(vectors)
        rng = np.random.default_rng(seed)
        level = np.minimum(np.floor(-np.log(1 - rng.random(count)) / np.log(16)).astype(int), 8)
        if count:
            level[0] = level.max()
        self.entry = 0
        self.layers: list[np.ndarray] = []
        for at in range(level.max() if count else -1, -1, -1):
            links = np.full((count, 2 * DEGREE), -1, np.int32)
            self.layers.append(links)
            members = rng.permutation(np.flatnonzero(level >= at))
            members = np.append(0, members[members != 0])
            # Batches grow with the layer, so each finds most of its neighbours present.
            start = 1
            while start < len(members):
                batch = members[start:start + max(8, min(512, start // 2))]
                self._insert(links, batch)
                start += len(batch)

    def _insert(self, links: np.ndarray, batch: np.ndarray) -> None:
        found, near = self.search(self.vectors[batch], BUILD_BEAM)
        # Neighbours within the batch count too: they enter together.
        own = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(own, -np.inf)
        found = np.hstack([found, np.broadcast_to(batch, own.shape)])
        near = np.hstack([near, own])
        chosen = self._spread(found, near, DEGREE)
        links[batch, :DEGREE] = chosen
        source, target = np.repeat(batch, DEGREE), chosen.ravel()
        order = np.argsort(target[target >= 0], kind="stable")
        source, target = source[target >= 0][order], target[target >= 0][order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = int(counts.max()) if len(counts) else 0
        if not width:
            return
        back = np.full((len(nodes), width), -1, np.int32)
        back[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        every = np.hstack([links[nodes], back])
        full = (every >= 0).sum(axis=1) > 2 * DEGREE
        packed = np.take_along_axis(every, np.argsort(every < 0, axis=1, kind="stable"), axis=1)
        links[nodes[~full]] = packed[~full, :2 * DEGREE]
        if full.any():
            rows = every[full]
            sims = np.einsum("qd,qnd->qn", self.vectors[nodes[full]], self.vectors[rows])
            links[nodes[full]] = self._spread(rows, np.where(rows >= 0, sims, -np.inf), 2 * DEGREE)

    def _spread(self, found: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """Neighbours in all directions: one is passed over if a closer one is closer to it."""
        top = np.argsort(-near, axis=1)[:, :4 * keep]
        found, near = np.take_along_axis(found, top, axis=1), np.take_along_axis(near, top, axis=1)
        vectors = self.vectors[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        valid = np.isfinite(near) & (found >= 0)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            covered = (chosen[:, :i] & (between[:, i, :i] > near[:, i:i + 1])).any(axis=1)
            chosen[:, i] = valid[:, i] & ~covered & (chosen[:, :i].sum(axis=1) < keep)
        # Free places go to the nearest ones passed over.
        rank = np.where(chosen, 0, np.where(valid, 1, 2))
        order = np.argsort(rank, axis=1, kind="stable")[:, :keep]
        result = np.where(np.take_along_axis(valid, order, axis=1), np.take_along_axis(found, order, axis=1), -1)
        if result.shape[1] < keep:
            result = np.hstack([result, np.full((len(result), keep - result.shape[1]), -1)])
        return result.astype(np.int32)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query, ``beam`` close vectors (index or -1) with their cosines."""
        found = np.full((len(queries), beam), -1, np.int32)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        block = max(8, min(512, 40_000_000 // max(1, len(self.vectors))))
        for at in range(0, len(queries), block):
            part = np.ascontiguousarray(queries[at:at + block], np.float32)
            entry = np.full((len(part), 1), self.entry, np.int32)
            for layer in self.layers[:-1]:
                entry = self._walk(layer, part, entry, 8)[0]
            found[at:at + block], near[at:at + block] = self._walk(self.layers[-1], part, entry, beam)
        return found, near

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        count = len(queries)
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), np.int16)
        seen[rows, entry] = 1
        seen[:, -1] = 1  # index -1 stands for no vector
        found = np.full((count, beam), -1, np.int32)
        near = np.full((count, beam), -np.inf, np.float32)
        width = min(entry.shape[1], beam)
        found[:, :width] = entry[:, :width]
        near[:, :width] = np.where(entry[:, :width] >= 0, np.einsum(
            "qd,qnd->qn", queries, self.vectors[entry[:, :width]]), -np.inf)
        done = ~np.isfinite(near)
        active = np.arange(count)
        while len(active):
            waiting = np.where(done[active], -np.inf, near[active])
            picks = np.argpartition(-waiting, min(EXPAND, beam) - 1, axis=1)[:, :EXPAND]
            worth = np.isfinite(np.take_along_axis(waiting, picks, axis=1))
            going = worth.any(axis=1)
            active, picks, worth = active[going], picks[going], worth[going]
            if not len(active):
                break
            at = active[:, None]
            done[at, picks] |= worth
            new = np.where(worth[:, :, None], links[found[at, picks]], -1).reshape(len(active), -1)
            fresh = seen[at, new] == 0
            place = np.broadcast_to(np.arange(2, new.shape[1] + 2, dtype=np.int16), new.shape)
            seen[np.broadcast_to(at, new.shape)[fresh], new[fresh]] = place[fresh]
            fresh &= seen[at, new] == place  # one of each vector met twice in this step
            row, column = np.nonzero(fresh)
            sims = np.full(new.shape, -np.inf, np.float32)
            sims[row, column] = np.einsum("nd,nd->n", queries[active[row]], self.vectors[new[row, column]])
            all_near = np.hstack([near[active], sims])
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, best, axis=1)
            found[active] = np.take_along_axis(np.hstack([found[active], new]), best, axis=1)
            done[active] = np.take_along_axis(np.hstack([done[active], ~fresh]), best, axis=1)
        return np.where(np.isfinite(near), found, -1), near
