"""A balanced kd-tree for low-dimensional data, with point-to-bounding-box distances."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A complete binary tree in heap order: a point goes right at ``n`` if it exceeds ``cuts[n]``.

    ``members`` holds the indices of the fitted points in each leaf. Ties may fall on either side of
    a split, so leaf sizes differ by at most one.
    """

    axes: np.ndarray
    cuts: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build a tree of the given depth using median splits on the highest-variance axis.

        Requires at least ``2 ** depth`` points.
        """
        axes = [0]
        thresholds = [0.0]
        partitions = [np.arange(len(points))]
        for _ in range(depth):
            children = []
            for indices in partitions:
                axis = int(points[indices].var(axis=0).argmax())
                sorted_indices = indices[
                    np.argsort(points[indices, axis], kind="stable")
                ]
                left, right = np.split(sorted_indices, [len(indices) // 2])
                axes.append(axis)
                thresholds.append(points[left[-1], axis])
                children += left, right
            partitions = children
        return cls(np.array(axes), np.array(thresholds), partitions)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length() - 1):
            coords = points[np.arange(len(points)), self.axes[nodes]]
            nodes = 2 * nodes + (coords > self.cuts[nodes])
        return nodes - len(self.cuts)

    def regions(self, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of each leaf's region."""
        n_leaves = len(self.cuts)
        low = np.full((2 * n_leaves, n_dims), -np.inf)
        high = np.full((2 * n_leaves, n_dims), np.inf)
        for node in range(1, n_leaves):
            left = 2 * node
            right = 2 * node + 1
            axis = self.axes[node]
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = self.cuts[node]
        return low[n_leaves:], high[n_leaves:]


def squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each bounding box."""
    sq_distances = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        coords = points[:, axis, None]
        sq_distances += (
            np.maximum(0, np.maximum(low[:, axis] - coords, coords - high[:, axis]))
            ** 2
        )
    return sq_distances
