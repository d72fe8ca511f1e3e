"""Random-projection trees searched through a shared priority queue."""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np


class RandomProjectionForest:
    """Trees that split unit vectors at the median of their projections onto the line through two random points.

    A node is either a leaf id or a ``(direction, threshold, left, right)`` tuple. ``members`` holds the point
    indices of each leaf.
    """

    def __init__(
        self,
        points: np.ndarray,
        trees: int,
        leaf_rows: int,
        random: np.random.Generator,
    ):
        self.size = len(points)
        self.members: list[np.ndarray] = []
        self.roots = [
            self._grow(points, np.arange(len(points)), leaf_rows, random)
            for _ in range(trees)
        ]

    def _grow(
        self,
        points: np.ndarray,
        indices: np.ndarray,
        leaf_rows: int,
        random: np.random.Generator,
    ) -> int | tuple:
        if len(indices) <= leaf_rows:
            self.members.append(indices)
            return len(self.members) - 1
        first, second = points[indices[random.integers(len(indices), size=2)]]
        direction = (
            first - second
            if first @ second < 1 - 1e-12
            else random.standard_normal(len(first))
        )
        direction /= math.sqrt(direction @ direction)
        projections = points[indices] @ direction
        order = np.argsort(projections)
        mid = len(indices) // 2
        threshold = float(projections[order[mid - 1]] + projections[order[mid]]) / 2
        return (
            direction,
            threshold,
            *(
                self._grow(points, indices[part], leaf_rows, random)
                for part in np.split(order, [mid])
            ),
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in the first tree."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(self.roots[0], np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaves[indices] = node
            elif len(indices):
                direction, threshold, left, right = node
                goes_right = points[indices] @ direction > threshold
                stack += [(left, indices[~goes_right]), (right, indices[goes_right])]
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all trees' leaves, ordered by the sum of squared distances from the query to the separating hyperplanes."""
        queue = [(0.0, i, root) for i, root in enumerate(self.roots)]
        counter = len(queue)
        while queue:
            distance, _, node = heapq.heappop(queue)
            while isinstance(node, tuple):
                direction, threshold, left, right = node
                margin = float(direction.dot(query)) - threshold
                node, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(
                    queue,
                    (distance + margin * margin, counter := counter + 1, far_child),
                )
            yield node

    def candidates(self, query: np.ndarray, leaves: int, at_least: int) -> np.ndarray:
        """Return point indices from the nearest leaves, probing more leaves if needed to reach ``at_least`` points."""
        leaf_iter = self.nearest_leaves(query)
        is_candidate = np.zeros(self.size, bool)
        is_candidate[
            np.concatenate([self.members[leaf] for leaf in islice(leaf_iter, leaves)])
        ] = True
        while np.count_nonzero(is_candidate) < min(at_least, self.size):
            is_candidate[self.members[next(leaf_iter)]] = True
        return np.flatnonzero(is_candidate)
