"""Random-projection trees over vectors that fit in a single task's memory."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np

# Recall calibration: the number of indexed vectors sampled as queries, and the neighbours checked for each.
PROBES, PROBE_NEIGHBOURS = 64, 10

_QUERIES_PER_BATCH = 16


@dataclass
class ProjectionForest:
    """Balanced trees over distinct ``vectors``, with one split direction per tree level.

    Node ``n`` has children ``2n`` and ``2n + 1``. Each row of ``members`` holds one tree's vector indices, stored
    contiguously by leaf.
    """

    vectors: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray
    leaves_to_visit: int = 0

    @classmethod
    def grow(
        cls, vectors: np.ndarray, trees: int, leaf_size: float, recall: float, seed: int
    ) -> ProjectionForest:
        """Build a forest and calibrate how many leaves a search must visit to reach the target ``recall``."""
        num_vectors = len(vectors)
        rng = np.random.default_rng(seed)
        depth = max(0, math.ceil(math.log2(num_vectors / max(leaf_size, 2))))
        directions = sample_split_directions(vectors, (trees, depth), rng)

        thresholds = np.zeros((trees, 1 << depth))
        members = np.tile(np.arange(num_vectors, dtype=np.int32), (trees, 1))
        for tree, order in enumerate(members):
            for level, projections in enumerate(directions[tree] @ vectors.T):
                bounds = np.arange((2 << level) + 1) * num_vectors >> (level + 1)
                order[:] = order[
                    np.lexsort(
                        [
                            projections[order],
                            np.repeat(np.arange(1 << level), np.diff(bounds[::2])),
                        ]
                    )
                ]
                midpoints = bounds[1::2]
                thresholds[tree, 1 << level : 2 << level] = (
                    projections[order[midpoints - 1]] + projections[order[midpoints]]
                ) / 2

        forest = cls(vectors, directions, thresholds, members)
        visit_counts = [
            visits
            for probe_idx in rng.permutation(num_vectors)[:PROBES]
            for visits in forest._visits_needed(probe_idx)
        ]
        forest.leaves_to_visit = max(
            trees, math.ceil(np.quantile(visit_counts or [1], recall))
        )
        return forest

    @property
    def leaf_count(self) -> int:
        return self.thresholds.shape[-1]

    def leaves(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(tree, leaf)`` best-first across all trees, by the sum of squared margins of the splits crossed."""
        projections = (self.directions @ query).tolist()
        first_leaf = self.leaf_count
        thresholds = memoryview(self.thresholds)
        queue = [(0.0, tree, 1) for tree in range(len(self.thresholds))]
        while queue:
            cost, tree, node = heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - thresholds[tree, node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - first_leaf

    def clearances(
        self, query: np.ndarray, leaves: np.ndarray, tree: int = 0
    ) -> np.ndarray:
        """Return a lower bound on the distance from ``query`` to each leaf: the largest margin separating them."""
        depth = self.directions.shape[1]
        paths = leaves[:, None] + self.leaf_count
        shifts = np.arange(depth, 0, -1)
        margins = self.directions[tree] @ query - self.thresholds[tree, paths >> shifts]
        return np.where(paths >> (shifts - 1) & 1, -margins, margins).max(
            axis=1, initial=0
        )

    def home_leaves(self, vectors: np.ndarray, tree: int = 0) -> np.ndarray:
        """Return the leaf of ``tree`` that each vector falls into. The vectors need not be in the index."""
        nodes = np.ones(len(vectors), np.int64)
        for projections in self.directions[tree] @ vectors.T:
            nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
        return nodes - self.leaf_count

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return a boolean mask of the vectors in the leaves visited for ``query``."""
        is_candidate = np.zeros(len(self.vectors), bool)
        leaves = self.leaves(query)
        visited = np.fromiter(
            chain.from_iterable(islice(leaves, int(self.leaves_to_visit))), np.intp
        )
        is_candidate[self._leaf_table[visited[::2], visited[1::2]]] = True
        while np.count_nonzero(is_candidate) < min(min_candidates, len(is_candidate)):
            is_candidate[self._members_of(next(leaves))] = True
        return is_candidate

    def nearest(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and exact distances of each query's ``k`` nearest candidates and possible ties, in order.

        One matrix product estimates the distances for a batch of queries. Exact distances are then computed only for
        candidates that cannot be pruned after allowing for rounding error.
        """
        tolerance = 4 * (queries.shape[1] + 2) * np.finfo(float).eps
        kth = min(k, len(self.vectors)) - 1
        squared_norms = (
            np.einsum("ij,ij->i", self.vectors, self.vectors)
            + np.finfo(float).tiny / tolerance
        )
        for batch in np.split(
            queries, range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH)
        ):
            is_candidate = np.array([self.candidates(query, k) for query in batch])
            with np.errstate(all="ignore"):
                squared_norm_sums, cross_terms = (
                    squared_norms + np.einsum("ij,ij->i", batch, batch)[:, None],
                    2 * batch @ self.vectors.T,
                )
                upper_bounds = np.where(
                    is_candidate,
                    squared_norm_sums * (1 + tolerance) - cross_terms,
                    np.inf,
                )
                is_pruned = (
                    squared_norm_sums * (1 - tolerance) - cross_terms
                    > np.partition(upper_bounds, kth)[:, kth, None]
                )
            for query, indices in zip(
                batch, map(np.flatnonzero, is_candidate & ~is_pruned)
            ):
                exact_distances = distances(self.vectors[indices], query)
                order = np.argsort(exact_distances)
                yield indices[order], exact_distances[order]

    @cached_property
    def _leaf_table(self) -> np.ndarray:
        """``members`` indexed by tree and leaf. A leaf that is one member short is padded with its last member."""
        bounds = np.arange(self.leaf_count + 1) * len(self.vectors) // self.leaf_count
        positions = np.minimum(
            bounds[:-1, None] + np.arange(np.diff(bounds).max()), bounds[1:, None] - 1
        )
        return np.ascontiguousarray(self.members[:, positions], np.intp)

    def _members_of(self, leaf_key: tuple[int, int]) -> np.ndarray:
        (tree, leaf), num_vectors, num_leaves = (
            leaf_key,
            len(self.vectors),
            self.leaf_count,
        )
        return self.members[
            tree,
            leaf * num_vectors // num_leaves : (leaf + 1) * num_vectors // num_leaves,
        ]

    def _visits_needed(self, probe_idx: int) -> list[int]:
        """Return the number of leaf visits needed to find each true neighbour of the vector at ``probe_idx``."""
        neighbours = np.argsort(distances(self.vectors, self.vectors[probe_idx]))[
            1 : PROBE_NEIGHBOURS + 1
        ]
        is_missing = np.isin(np.arange(len(self.vectors)), neighbours)
        visit_counts = []
        for num_visited, members in enumerate(
            map(self._members_of, self.leaves(self.vectors[probe_idx])), start=1
        ):
            visit_counts += [num_visited] * np.count_nonzero(is_missing[members])
            is_missing[members] = False
            if len(visit_counts) == len(neighbours):
                break
        return visit_counts


def sample_split_directions(
    vectors: np.ndarray, shape: tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    """Sample unit vectors between random pairs of distinct ``vectors``, which favours high-variance directions."""
    num_vectors = len(vectors)
    first_indices = rng.integers(num_vectors, size=shape)
    directions = (
        vectors[first_indices]
        - vectors[
            (first_indices + rng.integers(1, max(num_vectors, 2), shape)) % num_vectors
        ]
    )
    directions /= np.abs(directions).max(axis=-1, keepdims=True)
    return directions / np.linalg.norm(directions, axis=-1, keepdims=True)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
