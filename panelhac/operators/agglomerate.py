"""Per-group agglomeration kernel used inside grouped Spark tasks.

The linkage is *minimum total squared error*: merging clusters A and B costs the
sum of squared Euclidean distances of every point of A and B to their common
mean, i.e. ``SSE(A u B)``, not the increase over ``SSE(A) + SSE(B)`` that
textbook Ward uses.  With per-cluster statistics (size ``n``, centroid ``c`` and
error ``sse``) the cost is evaluated in constant time per feature::

    cost(A, B) = sse_A + sse_B + n_A * n_B / (n_A + n_B) * |c_A - c_B|^2

The tree is built greedily: every step merges the globally cheapest pair of
current clusters, ties going to the smaller left id, then the smaller right id
(``left < right``).  Leaves are ``0 .. n-1``; step ``s`` creates node ``n + s``.

Adding points never lowers SSE, so ``cost(A u B, C) >= max(cost(A, C), cost(B, C))``
(the linkage is reducible).  The kernel therefore caches each cluster's cheapest
partner and only rescans clusters whose cached partner was just consumed; the
new cluster is compared with every other cluster once.  Memory is O(n * d) and
no pair matrix is ever materialised.  Many points in few dimensions are merged by
``reciprocal`` instead, which gives the same tree in nearly linear time.

These functions are pure NumPy so they can run inside ``applyInPandas`` tasks,
where Spark has already partitioned the input by group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable

import numpy as np

from . import reciprocal

#: Up to so many points, comparing all of them is as fast as searching boxes.
FEW_POINTS = 256


def merge_cost(size_a, cen_a, sse_a, size_b, cen_b, sse_b):
    """Total squared error of the union of two clusters (vectorised over rows of ``cen_b``)."""
    diff = cen_b - cen_a
    sq = np.einsum("...j,...j->...", diff, diff)
    return (sse_a + sse_b) + (size_a * size_b / (size_a + size_b)) * sq


class Tree:
    """Merge table of one group: arrays indexed by merge step ``s`` (node ``n + s``)."""

    __slots__ = ("n", "left", "right", "size", "cost")

    def __init__(self, n, left, right, size, cost):
        self.n = n
        self.left = left
        self.right = right
        self.size = size
        self.cost = cost


def _tolerance(low: float) -> float:
    """Costs this close to the minimum count as equal.  Identical points need no
    slack: their common mean is exact, so merging them costs exactly zero."""
    return 1e-12 * abs(low)


def agglomerate(points: np.ndarray) -> Tree:
    """Build the full greedy merge tree of ``points`` (shape ``(n, d)``, rows in leaf order)."""
    x = np.ascontiguousarray(points, dtype=np.float64)
    if x.ndim != 2:
        raise ValueError("points must be a 2-D array")
    if _in_boxes(x):
        return Tree(len(x), *reciprocal.tree_of_points(x, age_of_union))
    return agglomerate_weighted(x)


def _in_boxes(x: np.ndarray) -> bool:
    """Whether searching boxes for partners pays: many points in few dimensions, none too far apart to square."""
    return len(x) > FEW_POINTS and 0 < x.shape[1] <= 3 and bool(np.abs(x).max() < 1e140)


def age_of_union(cost: float, older: tuple) -> tuple:
    """The age (see ``agglomerate_weighted``) of a cluster whose older half has the age ``older``.

    Clusters are created in the order of their costs, and of equal costs the one
    with the older left half comes first.  Costs are rounded so that sums taken in
    another order compare as equal.  Every cluster costs at least twice as much as
    its older half, which keeps ages short.
    """
    return (float(f"{cost:.9e}"), *older)


def agglomerate_weighted(points: np.ndarray, sizes: np.ndarray | None = None, errors: np.ndarray | None = None,
                         ages: list[tuple] | None = None, sure: Callable | None = None,
                         guests: np.ndarray | None = None) -> Tree:
    """Greedy tree over starting clusters given by centroid, size and squared error.

    Starting cluster ``i`` has id ``i``, and step ``s`` creates ``n + s``.  With
    unit sizes and zero errors this is the tree of the points themselves.

    The starting clusters may themselves be the work of earlier steps.  Then
    ``ages`` tells in which order they, and the new ones among them, were created:
    ``(0, id)`` for points, ``age_of_union`` for the rest.

    They may also be a part of all clusters.  ``sure(sizes, centroids, errors)`` is
    the cost below which a cluster has no cheaper partner elsewhere; a pair merges
    only if its cost is below that of both.  ``guests`` marks clusters that others
    may prefer, but which do not merge here.
    """
    x = np.ascontiguousarray(points, dtype=np.float64)
    n, d = x.shape
    steps = max(n - 1, 0)
    left = np.empty(steps, dtype=np.int64)
    right = np.empty(steps, dtype=np.int64)
    out_size = np.empty(steps, dtype=np.int64)
    out_cost = np.empty(steps, dtype=np.float64)
    if n <= 1:
        return Tree(n, left, right, out_size, out_cost)
    if not np.isfinite(x).all():
        raise ValueError("features must be finite numbers")
    if ages is not None and _in_boxes(x):
        order = np.array(sorted(range(n), key=ages.__getitem__))
        a, b, size, cost = reciprocal.merge_reciprocal(
            x[order], np.asarray(sizes, dtype=np.float64)[order], np.asarray(errors, dtype=np.float64)[order],
            lambda i: ages[order[i]], age_of_union, sure, None if guests is None else np.asarray(guests, dtype=bool)[order],
        )
        known = np.concatenate([order, n + np.arange(a.size)])
        return Tree(n, known[a], known[b], size, cost)

    # Active clusters live in compact slots [0, cnt); pos maps node id -> slot.
    # Centroids are stored one row per feature so each feature is contiguous.
    ids = np.arange(n, dtype=np.int64)
    size = np.ones(n, dtype=np.float64) if sizes is None else np.array(sizes, dtype=np.float64)
    cen = np.array(x.T, dtype=np.float64, order="C", copy=True)
    sse = np.zeros(n, dtype=np.float64) if errors is None else np.array(errors, dtype=np.float64)
    # Tie-break rank of every node id; new nodes find their place between the starting clusters.
    rank = None
    if ages is not None:
        ages = list(ages)
        order = sorted(range(n), key=ages.__getitem__)
        sorted_ages = [ages[i] for i in order]
        rank = np.empty(2 * n - 1, dtype=np.int64)
        rank[order] = np.arange(1, n + 1) << 32
    free = reach = None
    if sure is not None:
        free = np.ones(n, dtype=bool) if guests is None else ~np.asarray(guests, dtype=bool)
        reach = np.array(sure(size, cen, sse), dtype=np.float64)
    best = np.full(n, np.inf)
    partner = np.full(n, -1, dtype=np.int64)
    pos = np.full(2 * n - 1, -1, dtype=np.int64)
    pos[:n] = np.arange(n)
    cnt = n
    buf = np.empty(n, dtype=np.float64)
    tmp = np.empty(n, dtype=np.float64)

    def costs(si: float, ci: np.ndarray, ei: float) -> np.ndarray:
        """Merge cost of a cluster (size, centroid, sse) with every active slot."""
        sq = buf[:cnt]
        t = tmp[:cnt]
        np.subtract(cen[0, :cnt], ci[0], out=sq)
        np.multiply(sq, sq, out=sq)
        for j in range(1, d):
            np.subtract(cen[j, :cnt], ci[j], out=t)
            np.multiply(t, t, out=t)
            np.add(sq, t, out=sq)
        np.multiply(size[:cnt], si, out=t)
        t /= size[:cnt] + si
        np.multiply(t, sq, out=sq)
        np.add(sse[:cnt], ei, out=t)
        np.add(t, sq, out=sq)
        return sq

    def nearest(slot: int, c: np.ndarray):
        """Cheapest partner of ``slot`` given its costs ``c`` to slots [0, cnt)."""
        c[slot] = np.inf
        low = c.min()
        cand = ids[:cnt][c <= low + _tolerance(low)]
        # Equal costs: the smallest partner id (or key rank) gives the smallest (left, right) key.
        if rank is None:
            return low, cand.min()
        return low, cand[np.argmin(rank[cand])]

    for i in range(n):
        best[i], partner[i] = nearest(i, costs(size[i], cen[:, i], sse[i]))

    def remove(slot: int) -> None:
        nonlocal cnt
        last = cnt - 1
        if slot != last:
            ids[slot] = ids[last]
            size[slot] = size[last]
            cen[:, slot] = cen[:, last]
            sse[slot] = sse[last]
            best[slot] = best[last]
            partner[slot] = partner[last]
            pos[ids[slot]] = slot
            if free is not None:
                free[slot], reach[slot] = free[last], reach[last]
        cnt = last

    s = 0
    while s < steps:
        bc = best[:cnt] if free is None else np.where(free[:cnt], best[:cnt], np.inf)
        low = bc.min()
        if low == np.inf:
            break
        cand = np.flatnonzero(bc <= low + _tolerance(low))
        if cand.size == 1:
            pick = cand[0]
            a, b = sorted((int(ids[pick]), int(partner[pick])))
        else:
            p, q = ids[cand], partner[cand]
            if rank is not None:
                rp, rq = rank[p], rank[q]
                swap = rp > rq
                lo_r, hi_r = np.where(swap, rq, rp), np.where(swap, rp, rq)
                first = np.lexsort((hi_r, lo_r))[0]
                pick = cand[first]
                a, b = int(p[first]), int(q[first])
            else:
                lo = np.minimum(p, q)
                hi = np.maximum(p, q)
                first = np.lexsort((hi, lo))[0]
                pick = cand[first]
                a, b = int(lo[first]), int(hi[first])
        cost = float(best[pick])
        if rank is not None and rank[a] > rank[b]:
            a, b = b, a
        sa, sb = pos[a], pos[b]
        if free is not None and not (free[sa] and free[sb] and cost + _tolerance(cost) < min(reach[sa], reach[sb])):
            # Costs never fall, so this cluster stays as it is until others than these are known.
            free[pick] = False
            continue
        k = n + s
        nk = size[sa] + size[sb]
        ck_cen = cen[:, sa] + (cen[:, sb] - cen[:, sa]) * (size[sb] / nk)
        left[s], right[s] = a, b
        out_size[s] = int(nk)
        out_cost[s] = cost
        s += 1

        for slot in sorted((sa, sb), reverse=True):
            remove(int(slot))
        pos[a] = pos[b] = -1
        if cnt == 0:
            break
        # The new cluster takes the last slot.
        slot_k = cnt
        ids[slot_k] = k
        size[slot_k] = nk
        cen[:, slot_k] = ck_cen
        sse[slot_k] = cost
        pos[k] = slot_k
        cnt += 1
        if free is not None:
            free[slot_k], reach[slot_k] = True, sure(nk, ck_cen, cost)
        if rank is not None:
            ages.append(age_of_union(cost, ages[a]))
            rank[k] = (bisect_left(sorted_ages, ages[k]) << 32) + s

        ck = costs(nk, ck_cen, cost)
        others = partner[: cnt - 1]
        stale = (others == a) | (others == b)
        # The new cluster only replaces a cached partner when strictly cheaper;
        # on a tie the older (smaller) partner id keeps priority.
        cur = best[: cnt - 1]
        better = ~stale & (ck[: cnt - 1] < cur - 1e-12 * np.abs(cur))
        if rank is not None:
            better |= ~stale & (ck[: cnt - 1] <= cur + 1e-12 * np.abs(cur)) & (rank[k] < rank[others])
        if better.any():
            best[: cnt - 1][better] = ck[: cnt - 1][better]
            partner[: cnt - 1][better] = k
        best[slot_k], partner[slot_k] = nearest(slot_k, ck)
        # Clusters whose cached partner was just consumed rescan everything.
        for slot in np.flatnonzero(stale):
            slot = int(slot)
            best[slot], partner[slot] = nearest(slot, costs(size[slot], cen[:, slot], sse[slot]))
    return Tree(n, left[:s], right[:s], out_size[:s], out_cost[:s])


def cut_roots(tree: Tree, leaf_cut: str = "split") -> np.ndarray:
    """Node ids of the automatic cut, in label order.

    Let ``t`` be the root's left child.  When ``t`` is a merge node the clusters
    are ``t`` followed by every node below ``t`` whose parent is above ``t``,
    ordered by parent id, left child first; there are ``2n - 1 - t >= 3``.
    When ``t`` is a leaf (a single point joined last) ``leaf_cut="split"`` gives
    two clusters, ``t`` and the root's other child, while ``"reference"`` gives
    ``t`` followed by the leaves below ``t`` in the same parent order.
    """
    n = tree.n
    if n <= 1:
        return np.zeros(min(n, 1), dtype=np.int64)
    t = int(tree.left[-1])
    if t < n and leaf_cut == "split":
        return np.array([t, int(tree.right[-1])], dtype=np.int64)
    # Children of nodes t+1 .. 2n-2, parent order, left before right, below t.
    first_step = max(t + 1 - n, 0)
    kids = np.column_stack((tree.left[first_step:], tree.right[first_step:])).ravel()
    return np.concatenate(([t], kids[kids < t])).astype(np.int64)


def leaf_labels(tree: Tree, roots: np.ndarray) -> np.ndarray:
    """Label of every leaf (``-1`` where no cut root lies above it)."""
    n = tree.n
    m = 2 * n - 1 if n > 0 else 0
    label = np.full(m, -1, dtype=np.int64)
    label[roots] = np.arange(roots.size)
    for s in range(n - 2, -1, -1):
        lab = label[n + s]
        if lab >= 0:
            for child in (tree.left[s], tree.right[s]):
                if label[child] < 0:
                    label[child] = lab
    return label[:n]
