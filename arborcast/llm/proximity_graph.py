"""A directed graph over vectors in which greedy steps lead to a query's neighbours.

Every vector links to a few others: the nearest ones, less those that a nearer
link already leads towards. All searches of a block advance in step, so each
step is a few array operations. Distances are squared.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 512  # vectors handled at once


def search(x: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, width: int, path: int = 0) -> np.ndarray:
    """The up to ``width`` nearest vectors that each query's search met, nearest first; -1 fills up.

    The first ``path`` vectors that the search went through may follow.
    """
    return np.concatenate([_beam(x, links, start, queries[i:i + _BLOCK], width, path) for i in range(0, len(queries), _BLOCK)])


def _beam(x: np.ndarray, links: np.ndarray, start: int, queries: np.ndarray, width: int, path: int) -> np.ndarray:
    count = len(queries)
    met = np.zeros((count, len(x) + 1), bool)  # the last column stands for missing links
    met[:, start] = met[:, -1] = True
    beam = np.full((count, width), -1)
    far = np.full((count, width), np.inf, np.float32)
    left = np.zeros((count, width), bool)  # places whose links weren't followed yet
    beam[:, 0], left[:, 0] = start, True
    far[:, 0] = ((queries - x[start]) ** 2).sum(1)
    way, step = np.full((count, path), -1), 0
    rows = np.arange(count)
    while len(rows):
        place = left[rows].argmax(1)
        left[rows, place] = False
        if step < path:
            way[rows, step] = beam[rows, place]
            step += 1
        found = links[beam[rows, place]]
        new = ~met[rows[:, None], found]
        met[rows[:, None], found] = True
        gap = x[found] - queries[rows, None]
        distance = np.where(new, np.einsum("ijk,ijk->ij", gap, gap), np.inf)
        every = np.concatenate([far[rows], distance], 1)
        best = np.argsort(every, axis=1)[:, :width]
        far[rows] = np.take_along_axis(every, best, 1)
        beam[rows] = np.take_along_axis(np.concatenate([beam[rows], found], 1), best, 1)
        left[rows] = np.take_along_axis(np.concatenate([left[rows], new], 1), best, 1)
        rows = rows[left[rows].any(1)]
    return np.concatenate([np.where(np.isfinite(far), beam, -1), way], 1)


def choose_links(x: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` links per node: the nearest candidate, then the next one that no chosen link covers.

    A link covers a candidate that is nearer to it than to the node. Links that
    are left over go to candidates that would have to be ``slack`` times nearer
    to be covered. Without the first rule, a vector among many near copies would
    have links to these alone, and searches would never leave them.
    """
    out = np.full((len(nodes), degree), -1)
    for i in range(0, len(nodes), _BLOCK):
        node, near = nodes[i:i + _BLOCK], candidates[i:i + _BLOCK]
        rows, gap = np.arange(len(node)), x[near] - x[node][:, None]
        far = np.einsum("ijk,ijk->ij", gap, gap)
        # Taken from the node, where near copies still differ in single precision.
        between = far[:, :, None] + far[:, None] - 2 * (gap @ gap.transpose(0, 2, 1))
        count = np.zeros(len(node), int)
        free = (near >= 0) & (near != node[:, None])
        open_ = free.copy()
        for factor in (1, slack * slack):
            while True:
                pick = np.where(open_, far, np.inf).argmin(1)
                some = rows[open_[rows, pick] & (count < degree)]
                if not len(some):
                    break
                pick = pick[some]
                link = near[some, pick]
                out[i + some, count[some]] = link
                count[some] += 1
                free[some] &= (near[some] != link[:, None]) & (slack * slack * between[some, pick] > far[some])
                open_[some] &= free[some] & (factor * between[some, pick] > far[some])
            open_ = free.copy()
    return out


def _link_back(x: np.ndarray, links: np.ndarray, nodes: np.ndarray, degree: int, slack: float) -> None:
    """Let the vectors that ``nodes`` link to link back to them."""
    source, target = np.repeat(nodes, degree), links[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    gap = x[source] - x[target]
    order = np.lexsort((np.einsum("ij,ij->i", gap, gap), target))
    source, target = source[order], target[order]
    ends, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    keep = place < 2 * degree  # the nearest ones; more than a node can link to
    wide = np.full((len(ends), 3 * degree), -1)
    wide[:, :degree] = links[ends]
    wide[np.repeat(np.arange(len(ends)), count)[keep], degree + place[keep]] = source[keep]
    links[ends] = choose_links(x, ends, wide, degree, slack)


def _reached(links: np.ndarray, start: int) -> np.ndarray:
    """Whether a path leads from the start to each vector."""
    reached = np.zeros(len(links) + 1, bool)  # the last place stands for missing links
    front = np.array([start])
    while len(front):
        reached[front] = True
        front = np.unique(links[front])
        front = front[(front >= 0) & ~reached[front]]
    return reached[:-1]


def _reach_all(x: np.ndarray, links: np.ndarray, start: int, width: int) -> np.ndarray:
    """Links with one more place each, in which every vector that no path led to has a link from a near one."""
    links = np.column_stack([links, np.full(len(x), -1)])
    while not (reached := _reached(links, start)).all():
        lost = np.flatnonzero(~reached)
        for node, near in zip(lost, search(x, links, start, x[lost], width)):
            free = near[(near >= 0) & (links[near, -1] < 0)]
            if not len(free):
                free = np.flatnonzero(reached & (links[:, -1] < 0))
            if len(free):
                links[free[0], -1] = node
    return links


def build(x: np.ndarray, degree: int, width: int, slack: float) -> tuple[np.ndarray, int]:
    """Links of every vector (-1 fills up) and the vector where searches start."""
    links = np.full((len(x), degree), -1)
    start = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(len(x)).permutation(len(x))
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < len(x):
        nodes = order[done:done + min(done, max(_BLOCK, len(x) // 20))]
        links[nodes] = choose_links(x, nodes, search(x, links, start, x[nodes], width, width // 2), degree, slack)
        _link_back(x, links, nodes, degree, slack)
        done += len(nodes)
    return _reach_all(x, links, start, width), start
