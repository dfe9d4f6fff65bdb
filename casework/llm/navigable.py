"""A hierarchical navigable small-world graph that adds and searches many vectors at once.

The first points, a few hundred, form the top level and are compared one by
one.  Each further level is a graph over more of the points, in which every
point knows some near ones in different directions.  When a level is full it
stays as it is, and the next one goes on from a copy.  A search starts at the
nearest points of the top level and follows links through the levels, keeping a
beam of the best points found.  All searches of a call take their steps
together, so that a step is a few array operations.
"""

from __future__ import annotations

import numpy as np

#: Points of the top level, and how many times more points each further level has.
TOP = 512
GROWTH = 16
#: Links of a point.
LINKS = 16
#: Points that a search follows the links of in one step, and searches that step together.
_STEP = 4
_TOGETHER = 512
#: The beam while points are added.
_ADDING = 32


def _best(similar: np.ndarray, marks: np.ndarray, width: int, bits: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar distinct points of each row, in order; -1 stands for none.

    A mark is a point's number followed by ``bits`` further bits.  Of marks of one point the least stays.
    """
    order = np.argsort(marks, axis=1)
    marks, similar = np.take_along_axis(marks, order, 1), np.take_along_axis(similar, order, 1)
    out = marks < 0
    out[:, 1:] |= marks[:, 1:] >> bits == marks[:, :-1] >> bits
    similar = np.where(out, -np.inf, similar)
    order = np.argsort(-similar, axis=1, kind="stable")[:, :width]
    similar = np.take_along_axis(similar, order, 1)
    marks = np.where(np.isneginf(similar), -1, np.take_along_axis(marks, order, 1))
    missing = ((0, 0), (0, width - marks.shape[1]))
    return np.pad(similar, missing, constant_values=-np.inf), np.pad(marks, missing, constant_values=-1)


class Graph:
    """Unit vectors ``points``, and for each level below the top the links of its points."""

    def __init__(self, points: np.ndarray, levels: list[np.ndarray] | None = None):
        self.points, self.levels = points.astype(np.float32), levels or []

    def __len__(self) -> int:
        return len(self.points)

    def _similar(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.matmul(self.points[points], queries[:, :, None])[:, :, 0]

    def _follow(self, queries: np.ndarray, similar: np.ndarray, beam: np.ndarray, links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Improve the beams of all queries by the links of one level."""
        similar, marks = _best(similar, np.where(beam < 0, -1, 2 * beam + 1), width, 1)  # the last bit: links not followed yet
        active = np.arange(len(queries))
        while len(active):
            now = marks[active]
            done = (now < 0) | (now & 1 == 0)
            step = np.argsort(done, axis=1, kind="stable")[:, :_STEP]  # beams are in order, so these are the nearest
            taken = np.take_along_axis(now, step, 1)
            fresh = ~np.take_along_axis(done, step, 1)
            near = np.where(fresh[:, :, None], links[taken >> 1], -1).reshape(len(active), -1)
            np.put_along_axis(now, step, np.where(fresh, taken - 1, taken), 1)
            found = np.concatenate((similar[active], self._similar(queries[active], near)), axis=1)
            similar[active], now = _best(found, np.concatenate((now, np.where(near < 0, -1, 2 * near + 1)), axis=1), width, 1)
            marks[active] = now
            active = active[((now >= 0) & (now & 1 == 1)).any(axis=1)]
        return similar, marks >> 1

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and place of up to ``width`` of the points nearest each query, in order; -1 stands for none."""
        queries = queries.astype(np.float32)
        top = min(TOP, len(self))
        parts = []
        for start in range(0, len(queries), _TOGETHER):
            some = queries[start : start + _TOGETHER]
            similar = some @ self.points[:top].T
            keep = min(top, max(_STEP, width) if not self.levels else _ADDING)
            beam = np.argpartition(-similar, keep - 1, axis=1)[:, :keep] if keep < top else np.tile(np.arange(top), (len(some), 1))
            similar = np.take_along_axis(similar, beam, 1)
            order = np.argsort(-similar, axis=1, kind="stable")
            similar, beam = np.take_along_axis(similar, order, 1), np.take_along_axis(beam, order, 1)
            for links in self.levels:
                similar, beam = self._follow(some, similar, beam, links, width if links is self.levels[-1] else min(width, _ADDING))
            parts.append((similar[:, :width], beam[:, :width]))
        return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])

    def _spread(self, owners: np.ndarray, similar: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of the points near each owner, in order, those that are nearer to it than to a point chosen before."""
        between = np.matmul(self.points[near], self.points[near].transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        nearest = np.full(near.shape, -np.inf, np.float32)  # similarity to the chosen point nearest each
        for k in range(near.shape[1]):
            take = (near[:, k] >= 0) & (near[:, k] != owners) & (similar[:, k] > nearest[:, k]) & (chosen.sum(axis=1) < LINKS)
            chosen[:, k] = take
            nearest = np.where(take[:, None], np.maximum(nearest, between[:, :, k]), nearest)
        # Free links go to the nearest of the others.
        rank = np.where(chosen, 0, np.where((near >= 0) & (near != owners[:, None]), 1, 2))
        order = np.argsort(rank, axis=1, kind="stable")[:, :LINKS]
        links = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(near, order, 1), -1)
        return np.pad(links, ((0, 0), (0, LINKS - links.shape[1])), constant_values=-1)

    def add(self, vectors: np.ndarray) -> None:
        """Add unit vectors, best in random order and at most as many as there are points already."""
        before, vectors = len(self), vectors.astype(np.float32)
        if not self.levels and before + len(vectors) <= TOP:
            self.points = np.concatenate((self.points, vectors))
            return
        if not self.levels:
            similar = self.points @ self.points.T
            found, near = _best(similar, np.tile(np.arange(before), (before, 1)), _ADDING)
            self.levels = [self._spread(np.arange(before), found, near)]
        elif before >= TOP * GROWTH ** len(self.levels):
            self.levels.append(self.levels[-1].copy())
        similar, near = self.search(vectors, _ADDING)
        self.points = np.concatenate((self.points, vectors))
        own = np.arange(before, len(self))
        mates = vectors @ vectors.T
        count = min(len(own), LINKS)
        nearest = np.argpartition(-mates, count - 1, axis=1)[:, :count]
        found, near = _best(
            np.concatenate((similar, np.take_along_axis(mates, nearest, 1)), axis=1), np.concatenate((near, own[nearest]), axis=1), _ADDING
        )
        links = np.concatenate((self.levels[-1], self._spread(own, found, near)))
        # Each linked point gets a link back; where it has too many, the best spread ones stay.
        ends, starts = links[before:].ravel(), np.repeat(own, LINKS)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        changed, first, times = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(first, times)
        kept = place < 2 * LINKS
        back = np.full((len(changed), 2 * LINKS), -1)
        back[np.repeat(np.arange(len(changed)), times)[kept], place[kept]] = starts[kept]
        for at in range(0, len(changed), _TOGETHER):
            some = changed[at : at + _TOGETHER]
            near = np.concatenate((links[some], back[at : at + _TOGETHER]), axis=1)
            found, near = _best(self._similar(self.points[some], near), near, 2 * LINKS)
            links[some] = self._spread(some, found, near)
        self.levels[-1] = links
