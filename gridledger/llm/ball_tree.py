"""Exact maximum inner product search within a shard, using branch and bound over a ball tree.

A query's inner product with any point in a node is at most ``query @ centre + radius * |query|``
(Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012). A node is pruned for a query
when this upper bound is below the query's current k-th best score. All queries in a batch traverse
the tree together.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

LEAF_SIZE = 128

# Sentinel score for an unfilled top-k slot.
NO_SCORE = -np.iinfo(np.int64).max

# Widen bounds by this fraction of the vector norms so that rounding error never prunes a point.
ROUNDING_TOLERANCE = 1e-9


class BallTreeNode:
    """A ball tree node. Leaves store points; internal nodes split them evenly along a long axis."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.centre = points.mean(axis=0)
        offsets = points - self.centre
        distances = np.linalg.norm(offsets, axis=1)
        self.longest = np.linalg.norm(self.centre) + distances.max()
        self.radius = distances.max() + ROUNDING_TOLERANCE * self.longest
        self.children: list[BallTreeNode] = []
        if len(ids) <= LEAF_SIZE:
            self.ids, self.points = ids, points
            return
        pivot = offsets[distances.argmax()]
        split_axis = pivot - offsets[np.linalg.norm(offsets - pivot, axis=1).argmax()]
        halves = np.array_split(np.argsort(offsets @ split_axis), 2)
        self.children = [BallTreeNode(ids[half], points[half]) for half in halves]


class TopKSearch:
    """Top-``k`` search for a batch of integer query vectors, with ties broken by lowest id.

    ``thresholds`` holds each query's k-th best score from other shards. Points that score below it
    are not returned.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._ids = ids
        self._queries = queries
        self._floors = thresholds.copy()
        self._floats = queries.astype(float)
        self._lengths = np.linalg.norm(self._floats, axis=1)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.zeros((len(ids), k), np.int64)
        self.compared = 0

    def run(self, root: BallTreeNode) -> None:
        """Scan each query's most promising leaf, then search the tree best-first by upper bound."""
        all_indices = np.arange(len(self._ids))
        visited = self._dive(root, all_indices)
        heap, tiebreaker = [], count()

        def push_node(node: BallTreeNode, indices: np.ndarray) -> None:
            bounds = self._bounds(node, indices)
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, indices, bounds)
            )

        push_node(root, all_indices)
        while heap:
            _, _, node, indices, bounds = heapq.heappop(heap)
            indices = indices[bounds >= self._floors[indices]]
            if not node.children:
                self._scan(node, indices[~np.isin(indices, visited.get(node, ()))])
            elif len(indices):
                for child in node.children:
                    push_node(child, indices)

    def _bounds(self, node: BallTreeNode, indices: np.ndarray) -> np.ndarray:
        return (
            self._floats[indices] @ node.centre + self._lengths[indices] * node.radius
        )

    def _dive(
        self, node: BallTreeNode, indices: np.ndarray
    ) -> dict[BallTreeNode, np.ndarray]:
        """Descend greedily by upper bound, scan the leaves and return query indices per leaf."""
        if not node.children:
            self._scan(node, indices)
            return {node: indices}
        left, right = node.children
        left_mask = self._bounds(left, indices) >= self._bounds(right, indices)
        return self._dive(left, indices[left_mask]) | self._dive(
            right, indices[~left_mask]
        )

    def _scan(self, leaf: BallTreeNode, indices: np.ndarray) -> None:
        # Matrix multiplication is much faster on doubles than integers, and is exact up to 2 ** 53.
        if self._lengths[indices].max(initial=0) * leaf.longest < 2**52:
            scores = (self._floats[indices] @ leaf.points.T).astype(np.int64)
        else:
            scores = self._queries[indices] @ leaf.points.T
        self.compared += scores.size
        is_hit = (scores >= self._floors[indices, None]) & (
            self._ids[indices, None] != leaf.ids
        )
        has_hits = is_hit.any(axis=1)
        indices = indices[has_hits]
        scores = np.where(is_hit[has_hits], scores[has_hits], NO_SCORE)

        candidate_ids = np.hstack(
            [self.found[indices], np.broadcast_to(leaf.ids, scores.shape)]
        )
        scores = np.hstack([self.scores[indices], scores])
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.scores.shape[1]]
        self.scores[indices] = np.take_along_axis(scores, top_k, axis=1)
        self.found[indices] = np.take_along_axis(candidate_ids, top_k, axis=1)
        self._floors[indices] = np.maximum(
            self._floors[indices], self.scores[indices, -1]
        )
