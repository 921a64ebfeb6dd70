"""A balanced kd-tree with nearest-first traversal of its leaves."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree rooted at node 1.

    Node n routes a point to child 2n + 1 if its coordinate on ``axes[n]`` exceeds ``cuts[n]``, and otherwise to 2n.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @property
    def leaves(self) -> int:
        """The number of leaves, a power of two. Leaves partition the whole space and are numbered from 0."""
        return len(self.cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int32)
        rows = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.leaves

    def leaves_by_distance(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield ``(squared distance, leaf)`` for every leaf, nearest to the point first. Nodes are expanded lazily."""
        coordinates = point.tolist()
        num_leaves = self.leaves
        heap = [(0.0, 1, [0.0] * len(coordinates))]
        while heap:
            sq_distance, node, axis_sq_distances = heapq.heappop(heap)
            while node < num_leaves:
                axis = self.axes.item(node)
                delta = coordinates[axis] - self.cuts.item(node)
                node = 2 * node + (delta > 0)
                far_sq_distances = axis_sq_distances.copy()
                far_sq_distances[axis] = max(axis_sq_distances[axis], delta * delta)
                heapq.heappush(
                    heap, (sum(far_sq_distances), node ^ 1, far_sq_distances)
                )
            yield sq_distance, node - num_leaves


def build_tree(points: np.ndarray, min_leaves: float) -> KdTree:
    """Build a tree with at least ``min_leaves`` leaves, splitting nodes at the median of their highest-variance axis."""
    num_leaves = 1 << math.ceil(math.log2(max(min_leaves, 1)))
    axes = np.zeros(num_leaves, np.int32)
    cuts = np.zeros(num_leaves)
    points_by_node = {1: points}
    for node in range(1, num_leaves):
        node_points = points_by_node.pop(node)
        if len(node_points):
            axes[node] = node_points.var(axis=0).argmax()
            cuts[node] = np.median(node_points[:, axes[node]])
        is_right = node_points[:, axes[node]] > cuts[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_right],
            node_points[is_right],
        )
    return KdTree(axes, cuts)
