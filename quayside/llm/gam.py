"""A generalised additive model with pairwise interactions, as lookup tables.

Each feature is cut into bins. Boosting goes round the features in turn: a shallow tree over one
feature's bins takes a small step against the current error and is added to that feature's
table. Then the pairs of features that explain most of what is left get tables of their own in
the same way. A score is the sum of one entry of each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def tree_steps(grad: np.ndarray, weight: np.ndarray, leaves: int, least: float) -> np.ndarray:
    """A tree over ordered bins, grown leaf by leaf at the cut of most gain: each bin's value is
    its leaf's Newton step."""
    g, w = np.r_[0, np.cumsum(grad)], np.r_[0, np.cumsum(weight)]
    part = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for a, b in parts:
            cuts = np.arange(a + 1, b)
            cuts = cuts[(w[cuts] - w[a] >= least) & (w[b] - w[cuts] >= least)]
            if len(cuts):
                gain = part(a, cuts) + part(cuts, b) - part(a, b)
                if gain.max() > best[0]:
                    best = (gain.max(), (a, b), int(cuts[gain.argmax()]))
        if best[1] is None:
            break
        (a, b), cut = best[1:]
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    out = np.zeros(len(grad))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return out


@dataclass
class AdditiveModel:
    """``fit`` on a matrix of features and 0/1 labels; ``scores`` gives probabilities of 1."""

    bins: int = 48
    pair_bins: int = 8
    rounds: int = 150
    pairs: int = 6
    rate: float = 0.15
    leaves: int = 4
    least: float = 2.0
    intercept: float = 0.0
    edges: list = field(default_factory=list)
    coarse: list = field(default_factory=list)
    tables: list = field(default_factory=list)
    pair_tables: dict = field(default_factory=dict)

    @staticmethod
    def _cuts(x: np.ndarray, bins: int) -> np.ndarray:
        return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="higher"))

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Without rows of both labels, the share of ones among the rows (or a half) is the score."""
        share = (y.sum() + 1.0) / (len(y) + 2.0)
        self.intercept = float(np.log(share / (1 - share)))
        if len(np.unique(y)) < 2:
            return self
        features = range(x.shape[1])
        self.edges = [self._cuts(x[:, j], self.bins) for j in features]
        self.coarse = [self._cuts(x[:, j], self.pair_bins) for j in features]
        fine = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)]
        rough = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.coarse)]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        total = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for j in features:
                total += self._step(self.tables[j], fine[j], y, total)
        error, p = y - sigmoid(total), sigmoid(total)
        cell = {(a, b): rough[a] * (len(self.coarse[b]) + 1) + rough[b] for a, b in combinations(features, 2)}
        gain = {k: (np.bincount(c, error) ** 2 / (np.bincount(c, p * (1 - p)) + 1.0)).sum() for k, c in cell.items()}
        for k in sorted(gain, key=gain.get, reverse=True)[: self.pairs]:
            self.pair_tables[k] = np.zeros((len(self.coarse[k[0]]) + 1) * (len(self.coarse[k[1]]) + 1))
        for _ in range(self.rounds // 3):
            for k, table in self.pair_tables.items():
                total += self._step(table, cell[k], y, total)
        return self

    def _step(self, table: np.ndarray, at: np.ndarray, y: np.ndarray, total: np.ndarray) -> np.ndarray:
        p = sigmoid(total)
        grad = np.bincount(at, y - p, len(table))
        weight = np.bincount(at, p * (1 - p), len(table))
        step = self.rate * np.clip(tree_steps(grad, weight, self.leaves, self.least), -4, 4)
        table += step
        return step[at]

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, j], side="right")]
        for (a, b), table in self.pair_tables.items():
            at = [np.searchsorted(self.coarse[j], x[:, j], side="right") for j in (a, b)]
            total += table[at[0] * (len(self.coarse[b]) + 1) + at[1]]
        return sigmoid(total)
