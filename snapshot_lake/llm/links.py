"""Links between rows that one task has found, kept as few as connectivity needs."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from every node of the links `a`-`b` to the least node that it reaches through them.

    At most one link per node remains, however many pairs there were.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for node in (a, b, root[a], root[b]):
            np.minimum.at(new, node, least)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


class Links:
    """Collects pairs and reduces them whenever they exceed a bounded number."""

    def __init__(self, most: int = 1_000_000):
        self.most, self.held = most, 0
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.pairs.append((a, b))
            self.held += len(a)
            if self.held > self.most:
                self.pairs = [self.reduced()]
                self.held = len(self.pairs[0][0])
                self.most = max(self.most, 2 * self.held)

    def reduced(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.pairs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return spanning_links(*(np.concatenate(x) for x in zip(*self.pairs, strict=True)))
