"""Gradient-boosted trees for small integer features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth, each stored as the feature, cut and value of its nodes.

    Features are integers from 0 to 31; a row goes right where its feature exceeds the cut.
    """

    rounds: int = 40
    depth: int = 4
    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit the log loss by second-order steps."""
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(len(rows), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-margin))
            tree, step = self._grow(rows, chance - labels, chance * (1 - chance))
            self.trees.append(tree)
            margin += step
        return self

    def _grow(self, rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[tuple, np.ndarray]:
        nodes = (1 << self.depth) - 1
        features, cuts = np.zeros(nodes, np.int64), np.full(nodes, BINS)
        at = np.zeros(len(rows), np.int64)
        width = rows.shape[1]
        cells = rows + BINS * np.arange(width)
        for node in range(nodes):
            here = np.flatnonzero(at == node)
            if len(here):
                own = cells[here].ravel()
                sums = [
                    np.bincount(own, np.repeat(x[here], width), BINS * width).reshape(width, BINS).cumsum(axis=1)
                    for x in (slope, bend)
                ]
                left_gain = sums[0] ** 2 / (sums[1] + 1)
                right = sums[0][:, -1:] - sums[0], sums[1][:, -1:] - sums[1]
                gain = left_gain + right[0] ** 2 / (right[1] + 1) - left_gain[:, -1:]
                best = int(gain.argmax())
                if gain.flat[best] > 1e-6:
                    features[node], cuts[node] = divmod(best, BINS)
            at[here] = 2 * node + 1 + (rows[here, features[node]] > cuts[node])
        leaves = at - nodes
        total = np.bincount(leaves, slope, nodes + 1)
        values = -self.rate * total / (np.bincount(leaves, bend, nodes + 1) + 1)
        return (features, cuts, values), values[leaves]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for every row."""
        margin = np.full(len(rows), self.start)
        for features, cuts, values in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > cuts[at])
            margin += values[at - len(features)]
        return 1 / (1 + np.exp(-margin))
