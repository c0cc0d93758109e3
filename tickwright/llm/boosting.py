"""Small gradient-boosted trees for two classes, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of fixed depth over binned features; each level of a tree has its own splits."""

    depth: int = 3
    rounds: int = 80
    rate: float = 0.1
    least: int = 5        # rows that each side of a split must have
    bins: int = 32
    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(self.edges)], 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit log-odds to labels 0 and 1."""
        self.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, self.bins + 1)[1:-1])) for j in range(x.shape[1])]
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start, binned = float(np.log(share / (1 - share))), self._binned(x)
        raw = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-raw))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.trees.append(tree)
            raw += self._leaf(tree, binned)
        return self

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        node = np.zeros(len(binned), np.int64)
        feature, cut = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, self.bins)
        for level in range(self.depth):
            first = 2 ** level - 1
            for k in range(2 ** level):
                rows = np.flatnonzero(node == k)
                best = 1e-6
                for j in range(binned.shape[1]):
                    b = binned[rows, j]
                    g, h, n = (np.cumsum(np.bincount(b, w, self.bins + 1)) for w in (slope[rows], curve[rows], None))
                    score = lambda g, h: g * g / (h + 1)
                    gain = score(g, h) + score(g[-1] - g, h[-1] - h) - score(g[-1], h[-1])
                    gain[(n < self.least) | (n[-1] - n < self.least)] = 0
                    if gain.max() > best:
                        best, feature[first + k], cut[first + k] = gain.max(), j, int(gain.argmax())
            at = first + node
            node = 2 * node + (binned[np.arange(len(binned)), feature[at]] > cut[at])
        g, h = (np.bincount(node, w, 2 ** self.depth) for w in (slope, curve))
        return feature, cut, self.rate * g / (h + 1)

    def _leaf(self, tree, binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node, row = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for level in range(self.depth):
            at = 2 ** level - 1 + node
            node = 2 * node + (binned[row, feature[at]] > cut[at])
        return value[node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        binned = self._binned(x)
        return self.start + sum((self._leaf(t, binned) for t in self.trees), np.zeros(len(x)))


@dataclass
class Isotonic:
    """A rising step function from raw scores to shares of label 1."""

    at: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(cls, raw: np.ndarray, y: np.ndarray) -> Isotonic:
        """Merge neighbouring scores until their shares rise; each share leans a little to the overall one."""
        values, which = np.unique(raw, return_inverse=True)
        blocks: list[list[float]] = []
        for x, n, positive in zip(values, np.bincount(which), np.bincount(which, y)):
            blocks.append([x, n, positive])
            while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
                _, n, positive = blocks.pop()
                blocks[-1][1] += n
                blocks[-1][2] += positive
        mean = y.mean() if len(y) else 0.0
        return cls(np.array([b[0] for b in blocks]), np.array([(b[2] + mean) / (b[1] + 1) for b in blocks]))

    def predict(self, raw: np.ndarray) -> np.ndarray:
        """Between two steps the share goes up in a straight line, so that scores keep their order."""
        return np.interp(raw, self.at, self.share) if len(self.at) else np.zeros(len(raw))
