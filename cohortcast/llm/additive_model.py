"""A generalised additive model with pairwise interactions.

The log-odds of the label are a sum of one number per feature and one per
chosen pair of features, read from lookup tables by the bins that a row falls
in.  The tables are learned by boosting: in turn, every feature gets a shallow
tree on what is still unexplained, over and over; then pairs of features do.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 64, 8


@dataclass
class AdditiveModel:
    """``edges[j]`` are the bin borders of feature j and ``tables[j]`` its
    scores; ``pairs`` has for (i, j) a table over coarser bins of both."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.intercept)
        bins = [np.searchsorted(e, column, "right") for e, column in zip(self.edges, features.T)]
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse[i][bins[i]], self.coarse[j][bins[j]]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _step(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    return gradient / (weight + smooth)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """One value per bin: a tree that cuts the bins into up to ``leaves`` runs."""
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + smooth)

    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (gains.max(), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = _step(g[b] - g[a], w[b] - w[a], smooth)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """One value per cell: a cut of the first feature, then one of the second
    on either side of it, chosen together, as neither may help alone."""
    best, chosen = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        values = np.zeros_like(gradient)
        for side in (slice(None, cut), slice(cut, None)):
            values[side] = _tree(gradient[side].sum(0), weight[side].sum(0), 2, smooth)
        gain = (2 * values * gradient - values**2 * weight).sum()
        if gain > best:
            best, chosen = gain, values
    return chosen


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 150,
                       rate: float = 0.2, leaves: int = 4, n_pairs: int = 5,
                       smooth: float = 5.0) -> AdditiveModel:
    """Learn from one row of features per label (0 or 1).

    With no rows the model says 0.5, with one kind of label it leans to that.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(x, quantiles)) if len(x) else np.empty(0) for x in features.T]
    model = AdditiveModel(
        float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges],
        [np.arange(len(e) + 1) * PAIR_BINS // (len(e) + 1) for e in edges])
    if not len(labels):
        return model
    bins = [np.searchsorted(e, x, "right") for e, x in zip(edges, features.T)]
    total = np.full(len(labels), model.intercept)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, at in zip(model.tables, bins):
            gradient, weight = (np.bincount(at, x, len(table)) for x in unexplained())
            change = rate * _tree(gradient, weight, leaves, smooth)
            table += change
            total += change[at]

    # The pairs whose cells leave most unexplained get a table of their own.
    cells = {(i, j): model.coarse[i][bins[i]] * PAIR_BINS + model.coarse[j][bins[j]]
             for i, j in combinations(range(len(bins)), 2)}
    gradient, weight = unexplained()

    def left(pair: tuple[int, int]) -> float:
        g, w = (np.bincount(cells[pair], x, PAIR_BINS**2) for x in (gradient, weight))
        return float((g * _step(g, w, smooth)).sum())

    for pair in sorted(cells, key=left, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            g, w = (np.bincount(cells[pair], x, PAIR_BINS**2).reshape(table.shape) for x in unexplained())
            change = _pair_tree(g, w, smooth)
            table += rate * change
            total += rate * change.ravel()[cells[pair]]
    return model
