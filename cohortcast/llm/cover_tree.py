"""Cover trees over a few thousand points with whole-number coordinates.

A node covers a run of the points in tree order; its first point is its centre,
and its radius reaches the farthest one.  The centres of a node's children are
more than half its radius apart, and each child covers what lies within half
that radius of its centre.  Nodes keep the sums of their points, so that all
points of a node can be given to a cluster at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Nodes of so few points have no children.
LEAF = 64


@dataclass
class CoverTree:
    """``order`` lists the points by node.  Node k has the points ``first[k]``
    to ``last[k]`` of that order and the children ``child[k]`` to
    ``child[k] + children[k]``."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray
    sums: np.ndarray


def cover_tree(points: np.ndarray) -> CoverTree:
    """The cover tree of ``points``, one row each; at least one."""
    order = np.arange(len(points))
    runs, radius, child, children = [(0, len(points))], [], [], []
    for first, last in runs:  # grows while nodes get children
        own = order[first:last]
        away = _squares(points[own], points[own[0]])
        reach = int(away.max())
        radius.append(np.sqrt(reach))
        child.append(len(runs))
        parts = _children(points[own], away, reach) if reach and len(own) > LEAF else []
        children.append(len(parts))
        if parts:
            order[first:last] = own[np.concatenate(parts)]
            ends = first + np.cumsum([len(part) for part in parts])
            runs += zip([first, *ends[:-1].tolist()], ends.tolist())
    first, last = np.array(runs).T
    so_far = np.zeros((len(points) + 1, points.shape[1]), np.int64)
    np.cumsum(points[order], axis=0, out=so_far[1:])
    return CoverTree(order, first, last, np.array(radius), np.array(child), np.array(children),
                     so_far[last] - so_far[first])


def _children(points: np.ndarray, away: np.ndarray, reach: int) -> list[np.ndarray]:
    """Points in groups around centres, the parent's own centre first."""
    left, parts = np.arange(len(points)), []
    while len(left):
        near = 4 * away <= reach
        parts.append(left[near])
        left = left[~near]
        if len(left):
            away = _squares(points[left], points[left[0]])
    return parts


def _squares(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def nearest_entries(points: np.ndarray, tree: CoverTree, entries: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest of ``entries`` (ties to the lower index), and the
    number and sum of every entry's points.

    When a node's nearest entry stays nearest wherever in the node a point may
    lie, by the triangle inequality, all its points go there.  Only other nodes
    are opened, and only points of open nodes without children are compared.
    """
    found = np.zeros(len(points), np.int64)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    nodes, open_runs = np.zeros(1, np.int64), []
    while len(nodes):
        centres = points[tree.order[tree.first[nodes]]]
        distance = np.sqrt(_to_entries(centres, entries))
        best = distance.argmin(axis=1)
        # A small margin keeps rounding from settling a tie.
        within = distance.min(axis=1) + 2 * tree.radius[nodes]
        sure = (distance <= (within * (1 + 1e-9) + 1e-6)[:, None]).sum(axis=1) == 1
        settled, chosen = nodes[sure], best[sure]
        sizes = tree.last[settled] - tree.first[settled]
        found[tree.order[_runs(tree.first[settled], sizes)]] = np.repeat(chosen, sizes)
        np.add.at(counts, chosen, sizes)
        np.add.at(sums, chosen, tree.sums[settled])
        nodes = nodes[~sure]
        inner = tree.children[nodes] > 0
        open_runs.append(nodes[~inner])
        nodes = _runs(tree.child[nodes[inner]], tree.children[nodes[inner]])
    leaves = np.concatenate(open_runs)
    single = tree.order[_runs(tree.first[leaves], tree.last[leaves] - tree.first[leaves])]
    found[single] = _to_entries(points[single], entries).argmin(axis=1)
    np.add.at(counts, found[single], 1)
    np.add.at(sums, found[single], points[single])
    return found, counts, sums


def _to_entries(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries."""
    out = np.empty((len(points), len(entries)), np.int64)
    for k, entry in enumerate(entries):
        out[:, k] = _squares(points, entry)
    return out


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, so many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
