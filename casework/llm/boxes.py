"""An R-tree over labelled vectors that answers inner-product searches.

The vectors of each label are packed by sort-tile-recursive: cut into slabs by
one coordinate, each slab by the next, until a tile fits a leaf.  The least and
greatest value of each coordinate in a box bound its inner products with a
query, coordinate by coordinate.  A search takes boxes from a queue, the one
with the greatest bound first.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

LEAF = 64
FANOUT = 16
#: Leaves that are read together.
_TOGETHER = 16


def _tiles(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
    leaves = math.ceil(len(rows) / LEAF)
    if leaves <= 1:
        return [rows]
    slabs = math.ceil(leaves ** (1 / len(axes)))
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    size = LEAF * math.ceil(leaves / slabs)
    parts = [rows[i : i + size] for i in range(0, len(rows), size)]
    return parts if len(axes) == 1 else [tile for part in parts for tile in _tiles(vectors, part, axes[1:])]


@dataclass
class Boxes:
    """The leaves come first, then the boxes around them, level by level."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # of each box and coordinate
    high: np.ndarray
    label: np.ndarray  # of each box
    first: np.ndarray  # its first row (leaves) or box, and the one after its last
    end: np.ndarray
    leaves: np.ndarray
    roots: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Boxes:
        axes = np.argsort(-vectors.std(axis=0), kind="stable")
        order = np.argsort(ids, kind="stable")
        tiles = [x for label in np.unique(labels) for x in _tiles(vectors, order[labels[order] == label], axes)]
        rows = np.concatenate(tiles)
        ids, vectors, labels = ids[rows], vectors[rows], labels[rows]
        end = np.cumsum([len(x) for x in tiles])
        first = end - [len(x) for x in tiles]
        low, high = np.minimum.reduceat(vectors, first), np.maximum.reduceat(vectors, first)
        levels, below = [(low, high, labels[first], first, end)], 0
        while True:
            low, high, label, *_ = levels[-1]
            place = np.arange(len(label)) - np.searchsorted(label, label)  # among the boxes of its label
            first = np.flatnonzero(place % FANOUT == 0)
            if len(first) == len(label):
                break
            end = np.append(first[1:], len(label))
            levels.append((np.minimum.reduceat(low, first), np.maximum.reduceat(high, first), label[first], first + below, end + below))
            below += len(label)
        parts = [np.concatenate(x) for x in zip(*levels, strict=True)]
        return cls(ids, vectors, *parts, np.array(len(tiles)), np.arange(below, below + len(levels[-1][2])))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each query can have with a vector in each box."""
        plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
        return plus @ self.low.T + minus @ self.high.T, plus @ self.high.T + minus @ self.low.T

    def search(
        self, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, but: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores from ``low`` to ``high`` its first ``most`` vectors: ids and scores.

        Greater scores come first, of equal ones the smaller id.  ``bounds`` are the query's,
        ``allowed`` tells which boxes to search at all, and the vector with the id ``but`` is left out.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in low]
        least = np.array(low, np.float64)  # what a window can still use
        lower, upper = bounds

        def needed(box: int) -> bool:
            return bool(((least <= upper[box]) & (lower[box] <= high)).any())

        queue = [(-upper[x], x) for x in self.roots.tolist() if allowed[x]]
        heapq.heapify(queue)
        while queue:
            taken = []
            while queue and len(taken) < _TOGETHER:
                box = heapq.heappop(queue)[1]
                if not needed(box):
                    continue
                if box < self.leaves:
                    taken.append(box)
                else:
                    for x in range(self.first[box], self.end[box]):
                        heapq.heappush(queue, (-upper[x], x))
            if not taken:
                break
            rows = np.concatenate([np.arange(self.first[x], self.end[x]) for x in taken])
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            for k in range(len(low)):
                fits = np.flatnonzero((scores >= least[k]) & (scores <= high[k]) & (ids != but))
                if len(fits):
                    both = np.concatenate((found[k][0], ids[fits])), np.concatenate((found[k][1], scores[fits]))
                    best = np.lexsort((both[0], -both[1]))[:most]
                    found[k] = both[0][best], both[1][best]
                    if len(best) == most:
                        least[k] = found[k][1][-1]  # an equal score may still win by its id
        return found
