"""Exact maximum inner product search in one shard, by branch and bound (Ram and Gray, "Maximum Inner-Product Search
Using Cone Trees", 2012).

For a query q, no vector in a ball with centre c and radius r scores more than dot(q, c) + r * norm(q), so any ball
whose bound is below the query's current kth score is pruned. Queries traverse the tree in batches, as matrix products.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Radii are padded by this fraction of (radius + centre norm), so that rounding error never prunes a tie.
ROUNDING_MARGIN = 1e-9
NO_SCORE = np.iinfo(np.int64).min


@dataclass(eq=False)
class Ball:
    """A ball tree node, with the row indices of its vectors and either zero or two children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


def build_tree(vectors: np.ndarray, row_indices: np.ndarray, leaf_size: int) -> Ball:
    """Build a ball tree by recursively splitting the rows at the median along the axis between two distant points."""
    points = vectors[row_indices].astype(np.float64)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = distances.max() + ROUNDING_MARGIN * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(row_indices) <= leaf_size:
        return Ball(row_indices, centre, radius, ())
    left_pivot = points[distances.argmax()]
    right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        row_indices[np.argsort(points @ (right_pivot - left_pivot), kind="stable")], 2
    )
    return Ball(
        row_indices,
        centre,
        radius,
        tuple(build_tree(vectors, half, leaf_size) for half in halves),
    )


class TopKSearch:
    """Batched top-k search over a shard's integer vectors, excluding scores below each query's minimum score."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.query_ids = query_ids
        self.queries = queries
        self.directions = queries.astype(np.float64)
        self.norms = np.linalg.norm(self.directions, axis=1)
        self.largest_score = self.norms.max() * np.linalg.norm(vectors, axis=1).max()
        if self.largest_score >= 2**63:
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits."
            )
        self.floors = min_scores.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.neighbours = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0

    def run(self, root: Ball) -> None:
        """Greedily descend to one leaf per query and score it, then visit all unpruned nodes, highest bound first."""
        all_queries = np.arange(len(self.queries))
        first_leaves = np.empty(len(all_queries), np.int64)
        self._descend(root, all_queries, first_leaves)
        tiebreaker = count()
        heap = [
            (0.0, next(tiebreaker), root, all_queries, self._bounds(root, all_queries))
        ]
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[bounds >= self.floors[query_indices]]
            if not node.children:
                self._score(
                    node, query_indices[first_leaves[query_indices] != node.rows[0]]
                )
            elif query_indices.size:
                for child in node.children:
                    bounds = self._bounds(child, query_indices)
                    heapq.heappush(
                        heap,
                        (-bounds.max(), next(tiebreaker), child, query_indices, bounds),
                    )

    def _bounds(self, node: Ball, query_indices: np.ndarray) -> np.ndarray:
        return (
            self.directions[query_indices] @ node.centre
            + node.radius * self.norms[query_indices]
        )

    def _descend(
        self, node: Ball, query_indices: np.ndarray, first_leaves: np.ndarray
    ) -> None:
        if not node.children:
            first_leaves[query_indices] = node.rows[0]
            self._score(node, query_indices)
        elif query_indices.size:
            left, right = node.children
            left_mask = self._bounds(left, query_indices) >= self._bounds(
                right, query_indices
            )
            self._descend(left, query_indices[left_mask], first_leaves)
            self._descend(right, query_indices[~left_mask], first_leaves)

    def _score(self, leaf: Ball, query_indices: np.ndarray) -> None:
        # float64 matrix multiplication is much faster, and is exact for integers of up to 53 bits.
        queries = self.directions if self.largest_score < 2**52 else self.queries
        scores = (queries[query_indices] @ self.vectors[leaf.rows].T).astype(np.int64)
        self.pairs_scored += scores.size
        scores[self.query_ids[query_indices, None] == self.ids[leaf.rows]] = NO_SCORE
        meets_threshold = scores >= self.floors[query_indices, None]
        has_candidates = meets_threshold.any(axis=1)
        query_indices = query_indices[has_candidates]
        scores = np.where(
            meets_threshold[has_candidates], scores[has_candidates], NO_SCORE
        )
        neighbours = np.hstack(
            [
                self.neighbours[query_indices],
                np.broadcast_to(self.ids[leaf.rows], scores.shape),
            ]
        )
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((neighbours, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.neighbours[query_indices] = np.take_along_axis(neighbours, top_k, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )
