"""Searching vectors by inner product in a cover tree, exactly.

Vectors get one more component that makes all of them equally long.  This
changes no inner product with a query, whose own extra component is 0, and turns a large
inner product into a short distance.  Each node of the tree holds vectors
around a centre.  Its children's centres lie apart by more than their covering
radius, at most half of the node's own, so the radii shrink from level to level.  By
Cauchy and Schwarz, no vector of a node scores further from the score of its
centre than the radius times the query's length.

A node that would need too many children for that is a leaf: where vectors have
no clusters, no tree can rule any of them out, and a leaf is checked as one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import numpy as np

MAX_CHILDREN = 32
LEAF_ROWS = 256
# So many scores are held at once: queries times vectors.
SCORES_AT_ONCE = 1 << 20
NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """The vectors from ``start`` to ``end`` in the tree's order."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list[Node] = field(default_factory=list)


def _net(points: np.ndarray, centre: np.ndarray, radius: float) -> tuple[list[np.ndarray], np.ndarray] | None:
    """Centres more than ``radius`` apart, the given one first, and each point's nearest; None if they would be too many."""
    centres, nearest = [centre], np.zeros(len(points), np.int64)
    distance = np.linalg.norm(points - centre, axis=1)
    while distance.max() > radius:
        if len(centres) == MAX_CHILDREN:
            return None
        centres.append(points[distance.argmax()])
        to_new = np.linalg.norm(points - centres[-1], axis=1)
        nearest[to_new < distance] = len(centres) - 1
        distance = np.minimum(distance, to_new)
    return centres, nearest


class CoverTree:
    """Integer vectors with ids and labels, arranged for exact searches by inner product.

    Ids must differ.  ``vectors`` holds whole numbers as floats; scores are exact up to 2**53,
    and times the number of vectors they must stay below 2**63.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = (vectors**2).sum(axis=1)
        self._points = np.column_stack([vectors, np.sqrt(lengths.max() - lengths)])
        self._order = np.arange(len(ids))
        self.root = self._grow(self._points[0], 0, len(ids))
        self._vectors, self._labels = vectors[self._order], labels[self._order]
        # Scores and ids in one number: a larger one is a higher score or, at equal scores, a smaller id.
        self._ids = np.sort(ids)[::-1]
        self._turn = (len(ids) - 1 - np.searchsorted(self._ids[::-1], ids))[self._order]
        del self._points

    def _grow(self, centre: np.ndarray, start: int, end: int) -> Node:
        rows = self._order[start:end].copy()
        points = self._points[rows]
        node = Node(centre, float(np.linalg.norm(points - centre, axis=1).max()), start, end)
        net = _net(points, centre, node.radius / 2) if len(rows) > LEAF_ROWS and node.radius else None
        if net:
            centres, nearest = net
            self._order[start:end] = rows[np.argsort(nearest, kind="stable")]
            ends = start + np.cumsum(np.bincount(nearest, minlength=len(centres)))
            bounds = zip(centres, [start, *ends[:-1].tolist()], ends.tolist())
            node.children = [self._grow(c, s, e) for c, s, e in bounds if s < e]
        return node

    def best(self, queries: np.ndarray, labels: np.ndarray, own_ids: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best vectors for each query and window, best first.

        Window j of query i takes scores from ``low[i, j]`` to ``high[i, j]`` and vectors whose
        label is, or is not, the query's own; a vector with the query's own id never counts.
        Returns arrays of queries x windows x k: whether there is such a vector, its id and its score.
        """
        found = np.full((*low.shape, k), NONE)
        reach = np.linalg.norm(queries, axis=1)
        wide = np.column_stack([queries, np.zeros(len(queries))])
        size, number = len(self._ids), count()
        everyone = np.arange(len(queries))
        heap = [(0.0, next(number), self.root, everyone, np.full(len(queries), -np.inf), np.full(len(queries), np.inf))]
        while heap:
            _, _, node, who, least, most = heappop(heap)
            # Nodes outside every window, or below what was found since, are left out.
            floor = np.maximum(low[who], found[who, :, 0] // size)
            needed = ((most[:, None] >= floor) & (least[:, None] <= high[who])).any(axis=1)
            who = who[needed]
            if not len(who):
                continue
            if not node.children:
                self._verify(node, queries, labels, own_ids, low, high, same_label, who, found)
                continue
            for child in node.children:
                middle, slack = wide[who] @ child.centre, reach[who] * child.radius + 1e-6 * (1 + reach[who] * reach.max())
                heappush(heap, (-float((middle + slack).max()), next(number), child, who, middle - slack, middle + slack))
        found = np.sort(found, axis=2)[:, :, ::-1]
        there = found != NONE
        kept = np.where(there, found, 0)
        return there, self._ids[kept % size], kept // size

    def _verify(self, node: Node, queries: np.ndarray, labels: np.ndarray, own_ids: np.ndarray, low: np.ndarray,
                high: np.ndarray, same_label: bool, who: np.ndarray, found: np.ndarray) -> None:
        """Compare the queries ``who`` with every vector of a leaf and keep the best of each window."""
        step = max(SCORES_AT_ONCE // len(who), 1)
        for at in range(node.start, node.end, step):
            part = slice(at, min(at + step, node.end))
            scores = (queries[who] @ self._vectors[part].T).astype(np.int64)
            keys = scores * len(self._ids) + self._turn[part]
            fits = (labels[who, None] == self._labels[part]) == same_label
            fits &= self._ids[self._turn[part]] != own_ids[who, None]
            for j in range(low.shape[1]):
                right = fits & (scores >= low[who, j, None]) & (scores <= high[who, j, None]) & (keys > found[who, j, :1])
                some = np.flatnonzero(right.any(axis=1))
                both = np.concatenate([found[who[some], j], np.where(right[some], keys[some], NONE)], axis=1)
                found[who[some], j] = np.sort(np.partition(both, -found.shape[2], axis=1)[:, -found.shape[2]:], axis=1)
