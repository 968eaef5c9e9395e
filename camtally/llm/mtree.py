"""M-tree index (Ciaccia, Patella and Zezula, 1997) for inner product search on integer vectors.

Each vector is augmented with one dimension so that its norm equals M, the largest norm in the tree.
Queries are augmented with 0. The squared distance is then ``|q|^2 + M^2 - 2 * dot(q, x)``, so the
nearest neighbours have the highest inner product, and the triangle inequality holds.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

LEAF = -1

_NO_SCORE = -np.iinfo(np.int64).max
# Pruning bounds are widened by this fraction of the vector norms to allow for rounding error.
_EPSILON = 1e-6


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as parallel arrays of entries, sorted by page. Page 0 is the root.

    Each entry holds a vector and its distance to the page's routing vector. Unless the entry is a
    ``LEAF``, it points to the page ``child``, and its whole subtree lies within ``radius``.
    """

    page: np.ndarray
    child: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_capacity: int) -> Self:
        """Bulk-load a tree by recursively partitioning around randomly sampled routing vectors."""
        squared_norms = _squares(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rng = np.random.default_rng(0)
        pages = [(np.arange(len(ids)), np.zeros(len(ids)))]
        entries = []
        for page, (members, parent_dist) in enumerate(pages):
            child = np.full(len(members), LEAF)
            radius = np.zeros(len(members))
            if len(members) > page_capacity:
                fan_out = min(
                    page_capacity, math.ceil(2 * len(members) / page_capacity)
                )
                routing_idx = rng.choice(len(members), fan_out, replace=False)
                nearest, distance = _assign_to_nearest(
                    points[members], routing_idx, rng
                )
                child = len(pages) + np.arange(fan_out)
                radius = np.zeros(fan_out)
                np.maximum.at(radius, nearest, distance)
                pages += [
                    (members[nearest == n], distance[nearest == n])
                    for n in range(fan_out)
                ]
                members, parent_dist = members[routing_idx], parent_dist[routing_idx]
            entries.append(
                (np.full(len(members), page), child, parent_dist, radius, members)
            )
        *columns, members = map(np.concatenate, zip(*entries))
        return cls(*columns, ids[members], vectors[members])


class BestFirstSearch:
    """Batched best-first search of one tree for the top ``k`` vectors per query.

    The queries share a priority queue of pages, ordered by lower bound, so one matrix multiplication
    scores a page for all of its active queries. ``products`` counts the inner products computed.
    """

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree, self._query_ids = tree, query_ids
        self._squares = _squares(queries) + _squares(tree.vector).max()
        exact_dtype = np.float64 if self._squares.max() < 2**53 else np.int64
        self._queries = queries.astype(exact_dtype)
        self._vectors = tree.vector.astype(exact_dtype)
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._reach = np.full(len(queries), np.inf)
        self._queue, self._turn = [], count()
        self.products = 0

    def run(self, skip_own_id: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each result's query id, vector id and score, breaking ties by lowest vector id."""
        tree = self._tree
        page_offsets = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        self._push(
            0.0, 0, np.arange(len(self._queries)), np.zeros(len(self._queries)), 0.0
        )
        while self._queue:
            _, _, page, active, parent_dist, radius = heapq.heappop(self._queue)
            in_range = parent_dist - radius <= self._reach[active]
            active = active[in_range]
            parent_dist = parent_dist[in_range]
            entries = np.arange(page_offsets[page], page_offsets[page + 1])
            # Prune with lower bounds from the stored distances before computing exact distances.
            bound = (
                abs(parent_dist[:, None] - tree.parent_distance[entries])
                - tree.radius[entries]
            )
            is_candidate = bound <= self._reach[active, None]
            active = active[is_candidate.any(axis=1)]
            entries = entries[is_candidate.any(axis=0)]
            if not len(active):
                continue
            scores = (self._queries[active] @ self._vectors[entries].T).astype(np.int64)
            self.products += scores.size
            if tree.child[entries[0]] == LEAF:
                self._offer(active, tree.vec_id[entries], scores, skip_own_id)
            else:
                self._descend(active, entries, self._distances(active[:, None], scores))
        query_idx, rank = np.nonzero(self._scores != _NO_SCORE)
        return (
            self._query_ids[query_idx],
            self._ids[query_idx, rank],
            self._scores[query_idx, rank],
        )

    def _distances(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[active] - 2.0 * scores, 0))

    def _push(
        self, bound: float, page: int, active, parent_dist, radius: float
    ) -> None:
        heapq.heappush(
            self._queue, (bound, next(self._turn), page, active, parent_dist, radius)
        )

    def _descend(
        self, active: np.ndarray, entries: np.ndarray, distances: np.ndarray
    ) -> None:
        """Enqueue the child pages. A query that cannot prune yet visits its nearest child first."""
        search_radius = self._reach[active]
        priority_child = np.where(np.isinf(search_radius), distances.argmin(axis=1), -1)
        for i, entry in enumerate(entries):
            page = self._tree.child[entry]
            radius = self._tree.radius[entry]
            distance = distances[:, i]
            is_priority = priority_child == i
            if is_priority.any():
                self._push(
                    -np.inf, page, active[is_priority], distance[is_priority], radius
                )
            if (remaining := ~is_priority & (distance - radius <= search_radius)).any():
                bound = distance[remaining].min() - radius
                self._push(bound, page, active[remaining], distance[remaining], radius)

    def _offer(
        self, active, ids: np.ndarray, scores: np.ndarray, skip_own_id: bool
    ) -> None:
        """Merge a leaf's scores into the top k and tighten the search radius of updated queries."""
        kth_score = self._scores[active, -1:]
        kth_id = self._ids[active, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if skip_own_id:
            is_better &= ids != self._query_ids[active, None]
        row, entry = np.nonzero(is_better)
        updated = active[np.unique(row)]
        k = self._scores.shape[1]
        query_idx = np.concatenate([active[row], np.repeat(updated, k)])
        merged_scores = np.concatenate(
            [scores[row, entry], self._scores[updated].ravel()]
        )
        merged_ids = np.concatenate([ids[entry], self._ids[updated].ravel()])
        order = np.lexsort((merged_ids, -merged_scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self._scores[updated], self._ids[updated] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        filled = updated[self._scores[updated, -1] != _NO_SCORE]
        tolerance = _EPSILON * np.sqrt(self._squares[filled])
        self._reach[filled] = (
            self._distances(filled, self._scores[filled, -1]) + tolerance
        )


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _assign_to_nearest(
    points: np.ndarray, routing_idx: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest routing point and the distance to it. Assumes equal norms.

    Random jitter breaks ties so that duplicate vectors are still spread across the children.
    """
    similarity = points @ points[routing_idx].T
    similarity += rng.random(similarity.shape) * (1e-9 * similarity.max() + 1e-9)
    nearest = similarity.argmax(axis=1)
    nearest[routing_idx] = np.arange(len(routing_idx))
    return nearest, np.sqrt(_squares(points - points[routing_idx[nearest]]))
