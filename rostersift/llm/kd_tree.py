"""A kd-tree for batched queries: the top levels partition the data, and tasks search the cells."""

from collections.abc import Iterator

import numpy as np


class KdCells:
    """The top ``depth`` levels of a kd-tree, split at the medians of a sample.

    The cells partition the whole space, so points outside the sample also map to a cell.
    Nodes are numbered from 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.count = depth, 2**depth
        self._axes, self._cuts = np.zeros(self.count, np.int32), np.zeros(self.count)
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node < self.count and len(points):
                axis = self._axes[node] = np.argmax(points.var(axis=0))
                self._cuts[node] = np.median(points[:, axis])
                is_above = points[:, axis] > self._cuts[node]
                stack += [
                    (2 * node, points[~is_above]),
                    (2 * node + 1, points[is_above]),
                ]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell that contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - self.count

    def others_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells within squared distance ``sq_radii`` of each point, excluding its own.

        Returns the point indices in ascending order and the corresponding cell indices.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axes = self._axes[nodes]
            split_offsets = points[rows, axes] - self._cuts[nodes]
            near_nodes = 2 * nodes + (split_offsets > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), axes] = split_offsets
            crosses_split = _squared_norms(far_offsets) <= sq_radii[rows]
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_nodes, near_nodes[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        # The first len(points) entries never crossed a split, so they are the points' own cells.
        others = len(points) + np.argsort(rows[len(points) :], kind="stable")
        return rows[others], nodes[others] - self.count


class KdTree:
    """A kd-tree node with a bounding box and either leaf points or two median-split subtrees."""

    LEAF_POINTS = 128

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(points)) if rows is None else rows
        node_points = points[rows]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._children: list[KdTree] = []
        if len(rows) <= self.LEAF_POINTS:
            self._rows, self._points = rows, node_points
        else:
            mid = len(rows) // 2
            split_axis = np.argmax(self._high - self._low)
            rows = rows[np.argpartition(node_points[:, split_axis], mid)]
            self._children = [KdTree(points, rows[:mid]), KdTree(points, rows[mid:])]

    def in_shells(
        self,
        centres: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
        active: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find points whose squared distance to an ``active`` centre is in (``inner``, ``outer``].

        Yields the centre indices and matching point indices for one leaf at a time.
        """
        queries = centres[active]
        in_range = (
            _squared_norms(queries - np.clip(queries, self._low, self._high))
            <= outer[active]
        )
        queries = queries[in_range]
        active = active[in_range]
        if not active.size:
            return
        for child in self._children:
            yield from child.in_shells(centres, inner, outer, active)
        if not self._children:
            # Unlike a BLAS product, einsum rounds identically for any batch of centres, so no point
            # is duplicated or missed at the boundary between consecutive shells.
            products = np.einsum("cd,pd->cp", queries, self._points)
            distances = (
                _squared_norms(queries)[:, None]
                + _squared_norms(self._points)
                - 2 * products
            )
            in_shell = (distances > inner[active, None]) & (
                distances <= outer[active, None]
            )
            centre_idx, point_idx = np.nonzero(in_shell)
            yield active[centre_idx], self._rows[point_idx]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", vectors, vectors)
