"""Independent reference for the tree, cut and labels, used only by tests.

The greedy tree is computed from a full matrix of pair costs (every cost
recomputed from the clusters' points), which is simple and obviously follows
the rules but costs O(n^2) memory; the cut and labels follow the rule text
directly.
"""

from __future__ import annotations

import numpy as np


def sse(points: np.ndarray) -> float:
    points = points - points[0]  # identical points then have an error of exactly zero
    return float(((points - points.mean(axis=0)) ** 2).sum())


def greedy_tree(x: np.ndarray, rel: float = 1e-12):
    """Merges as (left, right, size, cost) for ids as the rules number them."""
    x = np.asarray(x, dtype=np.float64)
    n = len(x)
    members = {i: [i] for i in range(n)}
    ids = list(range(n))
    cost = np.full((2 * n, 2 * n), np.inf)
    for a in range(n):
        for b in range(a + 1, n):
            cost[a, b] = sse(x[[a, b]])
    merges = []
    for s in range(n - 1):
        sub = cost[np.ix_(ids, ids)]
        low = sub.min()
        tie = np.argwhere(sub <= low + rel * abs(low))
        pairs = sorted((ids[i], ids[j]) for i, j in tie)
        a, b = pairs[0]
        k = n + s
        members[k] = members.pop(a) + members.pop(b)
        merges.append((a, b, len(members[k]), float(cost[a, b])))
        ids = [i for i in ids if i not in (a, b)]
        for i in ids:
            cost[i, k] = sse(x[members[i] + members[k]])
        ids.append(k)
    return merges


def cut(merges, n: int, leaf_cut: str = "split"):
    if n == 1:
        return [0]
    t = merges[-1][0]
    if t < n and leaf_cut == "split":
        return [t, merges[-1][1]]
    roots = [t]
    for node in range(t + 1, 2 * n - 1):
        if node < n:
            continue
        left, right = merges[node - n][:2]
        roots += [c for c in (left, right) if c < t]
    return roots


def leaves_below(merges, n: int, node: int):
    if node < n:
        return [node]
    left, right = merges[node - n][:2]
    return leaves_below(merges, n, left) + leaves_below(merges, n, right)


def labels(merges, n: int, leaf_cut: str = "split"):
    """Label per leaf; -1 for leaves the cut leaves unlabelled."""
    out = [-1] * n
    for lab, root in enumerate(cut(merges, n, leaf_cut)):
        for leaf in leaves_below(merges, n, root):
            out[leaf] = lab
    return out


def greedy_tree_matrix(x: np.ndarray, rel: float = 1e-12):
    """Same rules as ``greedy_tree`` with the new cluster's costs from cluster
    statistics, fast enough for groups of a few thousand points."""
    x = np.asarray(x, dtype=np.float64)
    n, d = x.shape
    m = 2 * n - 1
    size = np.zeros(m)
    cen = np.zeros((m, d))
    err = np.zeros(m)
    size[:n] = 1
    cen[:n] = x
    cost = np.full((m, m), np.inf)
    diff = x[:, None, :] - x[None, :, :]
    base = 0.5 * (diff * diff).sum(-1)
    iu = np.triu_indices(n, 1)
    cost[iu] = base[iu]
    active = np.zeros(m, bool)
    active[:n] = True
    merges = []
    for s in range(n - 1):
        low = cost.min()
        tie = np.argwhere(cost <= low + rel * abs(low))
        a, b = min((int(i), int(j)) for i, j in tie)
        k = n + s
        size[k] = size[a] + size[b]
        cen[k] = cen[a] + (cen[b] - cen[a]) * (size[b] / size[k])
        err[k] = cost[a, b]
        merges.append((a, b, int(size[k]), float(cost[a, b])))
        active[a] = active[b] = False
        cost[a, :] = cost[:, a] = cost[b, :] = cost[:, b] = np.inf
        idx = np.flatnonzero(active)
        dd = ((cen[idx] - cen[k]) ** 2).sum(-1)
        cost[idx, k] = err[idx] + err[k] + size[idx] * size[k] / (size[idx] + size[k]) * dd
        active[k] = True
    return merges
