"""A search tree that splits space between several points at each node.

Every row goes to the nearest split point and further down from there. Each split
point knows, for the rows below each of its siblings and itself, how near and how
far they are. A query asks for rows whose distance from it lies in a window; a
subtree whose known distances to any split point can't fall into that window is
left out with all that is in it. What is left is compared exactly, so the tree
decides how much is read, never what is found.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances (row, point)."""
    squares = (rows * rows).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """`nearest[i, j]` and `farthest[i, j]`: distances from point i to the rows below child j."""

    points: np.ndarray
    children: list[Node | int] = field(default_factory=list)  # an int is a leaf's number
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def _choose(rows: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """Some rows that lie far from each other, picked from three times as many."""
    rows = rows[random.permutation(len(rows))[:3 * count]]
    chosen, gap = [0], distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and gap.max() > 1e-6 * (1 + np.abs(rows).max()):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


class SplitTree:
    """A tree over a sample; `width` points a node, `least` sampled rows to split further."""

    def __init__(self, sample: np.ndarray, width: int = 16, least: int = 512):
        self.leaves = 0
        self._width, self._least, self._random = width, least, np.random.default_rng(len(sample))
        self.root = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> Node | int:
        points = _choose(rows, self._width, self._random) if len(rows) >= self._least else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        own = distances(rows, points).argmin(axis=1)
        return Node(points, [self._grow(rows[own == j]) for j in range(len(points))])

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        found = np.zeros(len(rows), np.int64)

        def go(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                found[at] = node
            elif len(at):
                own = distances(rows[at], node.points).argmin(axis=1)
                for j, child in enumerate(node.children):
                    go(child, at[own == j])

        go(self.root, np.arange(len(rows)))
        return found

    def path(self, leaf: int) -> list[tuple[Node, int]]:
        """The nodes above a leaf and the child taken at each, from the root."""
        def find(node: Node | int) -> list[tuple[Node, int]] | None:
            if isinstance(node, int):
                return [] if node == leaf else None
            for j, child in enumerate(node.children):
                below = find(child)
                if below is not None:
                    return [(node, j), *below]
            return None

        return find(self.root) or []

    def reach(self, leaf: int, rows: np.ndarray) -> np.ndarray:
        """(least and greatest distance, split point): of rows in a leaf from all points on its path."""
        points = [node.points for node, _ in self.path(leaf)]
        if not points:
            return np.zeros((2, 0))
        found = distances(rows, np.concatenate(points))
        return np.stack([found.min(axis=0), found.max(axis=0)])

    def learn(self, reaches: dict[int, np.ndarray]) -> None:
        """Set the distance ranges from the reach of every leaf that has rows."""
        def clear(node: Node | int) -> None:
            if isinstance(node, Node):
                shape = (len(node.points), len(node.children))
                node.nearest, node.farthest = np.full(shape, np.inf), np.full(shape, -np.inf)
                for child in node.children:
                    clear(child)

        clear(self.root)
        for leaf, reach in reaches.items():
            at = 0
            for node, j in self.path(leaf):
                low, high = reach[:, at:at + len(node.points)]
                node.nearest[:, j] = np.minimum(node.nearest[:, j], low)
                node.farthest[:, j] = np.maximum(node.farthest[:, j], high)
                at += len(node.points)

    def reachable(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """(query, leaf): whether a leaf may hold rows at a distance from `inner` to `outer`."""
        found = np.zeros((len(queries), self.leaves), bool)

        def go(node: Node | int, at: np.ndarray) -> None:
            if isinstance(node, int):
                found[at, node] = True
            elif len(at):
                gap = distances(queries[at], node.points)
                least = np.maximum(gap - outer[at, None], inner[at, None] - gap)
                most = gap + outer[at, None]
                meets = ((node.nearest <= most[:, :, None]) & (node.farthest >= least[:, :, None])).all(axis=1)
                for j, child in enumerate(node.children):
                    go(child, at[meets[:, j]])

        go(self.root, np.arange(len(queries)))
        return found
