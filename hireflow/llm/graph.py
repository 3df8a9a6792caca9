"""A proximity graph with robustly pruned, directed edges, for one shard of vectors.

Points join the graph in growing groups. A greedy search from the centre proposes
neighbours for each new point. Pruning keeps the nearest proposal, drops those that are
clearly nearer to it than to the point, and goes on with the rest, which keeps edges that
lead in different directions. All steps work on many points at once."""

from __future__ import annotations

import numpy as np

#: Edges of a point, proposals kept during a search, and how much nearer to a kept
#: neighbour a proposal must be to be dropped (in squared distances).
DEGREE, BEAM, RELAX = 32, 64, 1.2**2
_TOGETHER = 256
_EXPAND = 4


def distances(x: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between rows of left and the points that right numbers."""
    near = x[right]
    return ((near - left) ** 2).sum(-1)


def beam_search(x: np.ndarray, edges: np.ndarray, entry: int, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The beam nearest points found for each row of asked, nearest first, with their
    squared distances; -1 and infinity where fewer were reached."""
    rows = np.arange(len(asked))[:, None]
    norms = (x**2).sum(1)
    own = (asked**2).sum(1)
    seen = np.zeros((len(asked), len(x) + 1), bool)  # the last column stands for no point
    seen[:, [entry, -1]] = True
    found = np.full((len(asked), beam), -1)
    apart = np.full((len(asked), beam), np.inf, np.float32)
    found[:, 0], apart[:, 0] = entry, norms[entry] + own - 2 * asked @ x[entry]
    done = found < 0
    while True:
        open_ = np.where(done, np.inf, apart)
        chosen = np.argpartition(open_, _EXPAND, axis=1)[:, :_EXPAND]
        usable = np.isfinite(np.take_along_axis(open_, chosen, 1))
        active = np.flatnonzero(usable.any(1))
        if not len(active):
            order = np.argsort(apart, axis=1, kind="stable")
            return np.take_along_axis(found, order, 1), np.take_along_axis(apart, order, 1)
        chosen, usable, at = chosen[active], usable[active], rows[: len(active)]
        done[active[:, None], chosen] = True
        points = np.where(usable, found[active[:, None], chosen], -1)
        proposed = np.where(points[:, :, None] >= 0, edges[points], -1).reshape(len(active), -1)
        fresh = ~seen[active[:, None], proposed]
        seen[active[:, None], proposed] = True
        row, column = np.nonzero(fresh)
        ids = proposed[row, column]
        _, first = np.unique(row * len(seen[0]) + ids, return_index=True)
        row, column, ids = row[first], column[first], ids[first]
        new = np.full(proposed.shape, np.inf, np.float32)
        new[row, column] = norms[ids] + own[active[row]] - 2 * np.einsum("ij,ij->i", x[ids], asked[active[row]])
        every = np.concatenate([apart[active], new], 1)
        kept = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        found[active] = np.concatenate([found[active], proposed], 1)[at, kept]
        apart[active] = every[at, kept]
        done[active] = np.concatenate([done[active], ~np.isfinite(new)], 1)[at, kept]


def prune(x: np.ndarray, points: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """DEGREE edges at most for each point out of its proposals (-1: none)."""
    vectors = x[proposed]
    norms = (vectors**2).sum(-1)
    apart = ((vectors - x[points][:, None]) ** 2).sum(-1)
    left = np.where((proposed < 0) | (proposed == points[:, None]), np.inf, apart)
    kept = np.full((len(points), DEGREE), -1, np.int64)
    rows = np.arange(len(points))
    for place in range(DEGREE):
        best = left.argmin(1)
        alive = np.isfinite(left[rows, best])
        if not alive.any():
            break
        kept[alive, place] = proposed[rows, best][alive]
        one = vectors[rows, best]
        between = norms + norms[rows, best][:, None] - 2 * np.matmul(vectors, one[:, :, None])[:, :, 0]
        left[(RELAX * between <= apart) | (proposed == proposed[rows, best][:, None])] = np.inf
    return kept


def build(x: np.ndarray) -> tuple[np.ndarray, int]:
    """The edges (points, DEGREE) of a graph over distinct vectors, and its entry point."""
    edges = np.full((len(x), DEGREE), -1, np.int64)
    if not len(x):
        return edges, 0
    entry = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(3).permutation(len(x))
    order = np.concatenate([[entry], order[order != entry]])
    joined = 1
    while joined < len(order):
        group = order[joined : joined + min(joined, _TOGETHER)]
        found, _ = beam_search(x, edges, entry, x[group], BEAM)
        edges[group] = prune(x, group, found)
        # Every new edge is also offered in the other direction.
        target, source = edges[group].ravel(), np.repeat(group, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        by_target = np.argsort(target, kind="stable")
        target, source = target[by_target], source[by_target]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        for first in range(0, int(place.max(initial=-1)) + 1, DEGREE):
            some = (place >= first) & (place < first + DEGREE)
            points, row = np.unique(target[some], return_inverse=True)
            offered = np.full((len(points), DEGREE), -1)
            offered[row, place[some] - first] = source[some]
            every = np.concatenate([edges[points], offered], 1)
            full = (every >= 0).sum(1) > DEGREE
            edges[points[~full]] = -np.sort(-every[~full], axis=1)[:, :DEGREE]
            edges[points[full]] = prune(x, points[full], every[full])
        joined += len(group)
    return edges, entry
