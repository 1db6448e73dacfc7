"""A hierarchical navigable small-world graph over one shard of vectors, in flat numpy arrays.

Points are inserted in batches. Each is linked to a diverse choice of the
nearest points before it, which the graph built so far finds for it, together
with a product over its own batch. The first points thus get far links, which a
search needs, and the work of an insertion hardly grows with the shard.
"""

from __future__ import annotations

import pickle

import numpy as np

#: Queries that are searched together.
BLOCK = 256
#: Points that are inserted together.
BATCH = 2_048


class Graph:
    """Vectors of equal length, and for each layer the neighbours of its members (-1: none).

    The points are kept in the order of insertion, highest first, so that the members of a layer are the first ones.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, reach: int = 32, seed: int = 3) -> None:
        n, rng = len(vectors), np.random.default_rng(seed)
        height = np.sort(np.floor(rng.exponential(1 / np.log(degree), n)).astype(int))[::-1]
        self.order = rng.permutation(n)
        points = np.asarray(vectors, np.float32)[self.order]
        norms = np.einsum("ij,ij->i", points, points, dtype=np.float64)
        # one more coordinate makes all lengths equal; then the largest product is the smallest distance
        self.points = np.column_stack([points, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0)).astype(np.float32)])
        self.layers: list[np.ndarray] = []
        for k in range(int(height.max(initial=0)), -1, -1):
            self._add_layer(int((height >= k).sum()), degree, reach)

    def dumps(self) -> bytes:
        return pickle.dumps(self, protocol=5)

    def _add_layer(self, n: int, degree: int, reach: int) -> None:
        """Link the first ``n`` points below the layers built so far: ``degree`` own links each, and twice as many back."""
        above = len(self.layers[-1]) if self.layers else 0
        links = np.full((n, 3 * degree), -1, np.int32)
        self.layers.append(links)
        start = 0
        while start < n:
            # searches enter by members of the layer above, so these come in the first batch
            end = min(n, max(start + BATCH, above))
            chosen = []
            for at in range(start, end, BLOCK):
                own = np.arange(at, min(at + BLOCK, end))
                near, value = _nearest_before(self.points, own, start, reach)
                if start:
                    found, product = self._beam(self.points[own], reach, 4)
                    near, value = np.concatenate([near, found], 1), np.concatenate([value, product], 1)
                kept, value = _diverse(self.points, near, value, degree)
                links[own, : kept.shape[1]] = kept
                row, column = np.nonzero(kept >= 0)
                chosen.append((own[row], kept[row, column], value[row, column]))
            _link_back(self.points, links[:, degree:], *(np.concatenate(x) for x in zip(*chosen, strict=True)))
            start = end

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """The member of the lowest layer to start each query from."""
        at = np.zeros(len(queries), np.int64)
        best = queries @ self.points[0]
        for links in self.layers[:-1]:
            live = np.arange(len(queries))
            while len(live):
                near = links[at[live]]
                product = np.einsum("qd,qkd->qk", queries[live], self.points[near])
                product[near < 0] = -np.inf
                step, higher = product.argmax(1), product.max(1)
                moves = higher > best[live]
                live, near, step = live[moves], near[moves], step[moves]
                at[live], best[live] = near[np.arange(len(live)), step], higher[moves]
        return at

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of up to ``width`` vectors with the largest inner products found, and these products, largest first."""
        queries = np.column_stack([np.asarray(queries, np.float32), np.zeros(len(queries), np.float32)])
        width = min(width, len(self.points))
        # each step sorts the whole beam, so wide beams take larger steps, for fewer queries at once
        expand = max(8, width // 16)
        block = max(1, 8 * BLOCK // expand)
        found = np.full((len(queries), width), -1, np.int64)
        products = np.full((len(queries), width), -np.inf, np.float32)
        for at in range(0, len(queries), block):
            near, products[at : at + block] = self._beam(queries[at : at + block], width, expand)
            found[at : at + block] = np.where(near >= 0, self.order[near], -1)
        return found, products

    def _beam(self, queries: np.ndarray, width: int, expand: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` points met while the ``expand`` best ones not yet visited are visited at each step."""
        n, links = len(self.layers[-1]), self.layers[-1]
        beam = np.full((len(queries), width), -1, np.int64)
        score = np.full((len(queries), width), -np.inf, np.float32)
        waiting = np.zeros((len(queries), width), bool)
        beam[:, 0] = self._descend(queries)
        score[:, 0] = np.einsum("qd,qd->q", queries, self.points[beam[:, 0]])
        waiting[:, 0] = True
        seen = np.zeros(len(queries) * n, np.int16)
        seen[np.arange(len(queries)) * n + beam[:, 0]] = 1
        live = np.arange(len(queries))
        while len(live):
            rows = live[:, None]
            pick = np.argsort(~waiting[live], axis=1, kind="stable")[:, :expand]
            good = waiting[rows, pick]
            waiting[rows, pick] = False
            near = links[beam[rows, pick]]
            linked = np.flatnonzero((near >= 0) & good[:, :, None])
            near, row = near.reshape(-1)[linked], linked // (near.shape[1] * near.shape[2])
            cell = (live * n)[row] + near
            new = np.flatnonzero(seen.take(cell) == 0)
            near, row, cell = near[new], row[new], cell[new]
            # of a point met twice in one step, only the place written last counts
            place = (np.arange(len(cell)) % 32_767 + 1).astype(np.int16)
            seen[cell] = place
            once = seen.take(cell) == place
            near, row = near[once], row[once]
            product = np.einsum("ij,ij->i", queries.take(live[row], 0), self.points.take(near, 0))
            better = product > score[live[row], -1]
            near, row, product = near[better], row[better], product[better]
            place = np.arange(len(row)) - np.searchsorted(row, row) + width
            shape = (len(live), int(place.max(initial=width)) + 1)
            beams, scores, waits = np.full(shape, -1, np.int64), np.full(shape, -np.inf, np.float32), np.zeros(shape, bool)
            beams[:, :width], scores[:, :width], waits[:, :width] = beam[live], score[live], waiting[live]
            beams[row, place], scores[row, place], waits[row, place] = near, product, True
            order = np.argsort(-scores, axis=1)[:, :width]
            beam[live], score[live], waiting[live] = (np.take_along_axis(x, order, 1) for x in (beams, scores, waits))
            live = live[waiting[live].any(axis=1)]
        return np.where(score > -np.inf, beam, -1), score


def _nearest_before(points: np.ndarray, own: np.ndarray, start: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the consecutive points ``own``, the nearest from ``start`` up to itself, and their products."""
    products = points[own] @ points[start : own[-1] + 1].T
    products[np.arange(start, own[-1] + 1) >= own[:, None]] = -np.inf
    reach = min(reach, products.shape[1])
    near = np.argpartition(-products, reach - 1, axis=1)[:, :reach]
    return near + start, np.take_along_axis(products, near, 1)


def _diverse(points: np.ndarray, near: np.ndarray, value: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row's candidates, up to ``most``: first those that are nearer to the row's point than to any chosen before.

    The nearest others fill the places left. Without them most members of a large group of near copies, which all
    prefer the same few, would have no link to them and never be found.
    """
    order = np.argsort(-value, axis=1)
    near, value = np.take_along_axis(near, order, 1), np.take_along_axis(value, order, 1)
    between = points[near] @ points[near].transpose(0, 2, 1)
    rival = np.full(near.shape, -np.inf, np.float32)
    chosen = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        chosen[:, c] = (value[:, c] > -np.inf) & (value[:, c] >= rival[:, c])
        rival = np.where(chosen[:, c, None], np.maximum(rival, between[:, c]), rival)
    rank = np.where(chosen, 0, np.where(value > -np.inf, 1, 2))
    first = np.argsort(rank, axis=1, kind="stable")[:, :most]
    near, value = np.take_along_axis(near, first, 1), np.take_along_axis(value, first, 1)
    return np.where(value > -np.inf, near, -1), value


def _link_back(points: np.ndarray, back: np.ndarray, source: np.ndarray, target: np.ndarray, value: np.ndarray) -> None:
    """Enter each source among the links back of its target; where room is short, a diverse choice stays."""
    room = back.shape[1]
    order = np.lexsort((-value, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    source, target, place = source[place < room], target[place < room], place[place < room]
    to, row = np.unique(target, return_inverse=True)
    new = np.full((len(to), room), -1, np.int32)
    new[row, place] = source
    both = np.concatenate([back[to], new], 1)
    both = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
    back[to] = both[:, :room]
    crowded = np.flatnonzero(both[:, room] >= 0) if len(to) else []
    for at in range(0, len(crowded), BLOCK):
        some = crowded[at : at + BLOCK]
        near = both[some]
        product = np.einsum("qd,qkd->qk", points[to[some]], points[near])
        back[to[some]] = _diverse(points, near, np.where(near >= 0, product, -np.inf), room)[0]
