"""The most similar of some thousand labelled examples, by exact cosine.

An inverted index lists, for every term, the examples that have it and the
term's weight in each.  Lists are divided into blocks of examples, and each block
knows its highest weight, so a search opens the most promising blocks first and
stops when no other block can hold a more similar example.
"""

from __future__ import annotations

import numpy as np

#: Examples in a block.
BLOCK = 64


class ExampleIndex:
    """Finds examples like a query; both are sparse vectors of length 1.

    ``example``, ``term`` and ``weight`` have one entry per term of an example.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray,
                 n_examples: int, n_terms: int):
        self.blocks = -(-n_examples // BLOCK)
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        place = term[order] * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(place, np.arange(n_terms * self.blocks + 1))
        self.highest = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.highest, place, self.weight)
        self.highest = self.highest.reshape(n_terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples that share a term, best first, and
        their similarities; of equal ones those that come first in the index's
        order of blocks."""
        bounds = weights @ self.highest[terms]
        found, similar = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (similar[k - 1] if len(similar) >= k else 0):
                break
            exact = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                first, last = self.starts[term * self.blocks + block:][:2]
                exact[self.example[first:last] - block * BLOCK] += weight * self.weight[first:last]
            shared = np.flatnonzero(exact)
            found = np.append(found, block * BLOCK + shared)
            similar = np.append(similar, exact[shared])
            best = np.argsort(-similar, kind="stable")[:k]
            found, similar = found[best], similar[best]
        return found, similar
