"""Merge trees of many points in few dimensions, all certain pairs at a time.

Two clusters that are each other's cheapest partner stay so until they merge, as
merging others never makes a cluster cheaper to join.  So all such pairs merge at
once, and only clusters that are new or lost their partner look for one again.
They look through a tree of boxes, each of which tells the least cost of joining
anything inside it.  Time grows nearly in proportion to the points.

Trees are those of ``agglomerate_weighted``, which calls this for large inputs.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

#: Clusters in a box of the lowest level, and boxes in one of the next level.
BOX, FAN = 16, 8
#: Clusters that look for partners at once; more would only take more memory.
SEARCHED = 2048
#: Costs this much apart, relatively, count as equal.
EQUAL = 1e-12
_MANY = 1e300


def _joined(n, e, m, f, squared):
    return (e + f) + (n * m / (n + m)) * squared


class _Boxes:
    """Clusters in slots, neighbours close together, under a tree of bounding boxes."""

    def __init__(self, x: np.ndarray, size: np.ndarray, sse: np.ndarray):
        n, d = x.shape
        depth = max(int(np.ceil(np.log2(max(n, 1) / BOX))), 0)
        slots = BOX << depth
        self.of = np.concatenate([np.arange(n), np.full(slots - n, -1)])
        padded = np.concatenate([x, np.full((slots - n, d), np.inf)])
        for level in range(depth):
            rows = self.of.reshape(1 << level, -1)
            at = padded[rows]
            used = (rows >= 0)[..., None]
            spread = np.where(used, at, -np.inf).max(1) - np.where(used, at, np.inf).min(1)
            key = np.take_along_axis(at, spread.argmax(1)[:, None, None], 2)[..., 0]
            key = np.where(rows >= 0, key, np.inf)
            half = rows.shape[1] // 2
            self.of = np.take_along_axis(rows, np.argpartition(key, half, axis=1), 1).ravel()
        used = self.of >= 0
        self.x = np.where(used[:, None], x[self.of], np.inf).T.copy()
        self.size, self.sse = np.where(used, size[self.of], 1.0), np.where(used, sse[self.of], 0.0)
        self.levels = []
        width = 1 << depth
        while True:
            self.levels.append([np.empty((d, width)), np.empty((d, width)), np.empty(width), np.empty(width)])
            if width <= FAN:
                break
            width = -(-width // FAN)
        self.refresh(np.arange(slots))

    def refresh(self, slots: np.ndarray) -> None:
        """Fit the boxes above ``slots`` to what these hold now."""
        boxes = np.unique(slots // BOX)
        inside = boxes[:, None] * BOX + np.arange(BOX)
        x = self.x[:, inside]
        used = np.isfinite(x[0])
        low, high = x.min(2), np.where(used, x, -np.inf).max(2)
        size, sse = np.where(used, self.size[inside], _MANY).min(1), np.where(used, self.sse[inside], _MANY).min(1)
        for level, kept in enumerate(self.levels):
            if level:
                boxes = np.unique(boxes // FAN)
                below = self.levels[level - 1]
                inside = np.minimum(boxes[:, None] * FAN + np.arange(FAN), below[2].size - 1)
                low, high = below[0][:, inside].min(2), below[1][:, inside].max(2)
                size, sse = below[2][inside].min(1), below[3][inside].min(1)
            kept[0][:, boxes], kept[1][:, boxes], kept[2][boxes], kept[3][boxes] = low, high, size, sse

    def _costs(self, slots: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = boxes[:, None] * BOX + np.arange(BOX)
        squared = 0.0
        for x in self.x:
            squared = squared + (x[inside] - x[slots][:, None]) ** 2
        cost = _joined(self.size[slots][:, None], self.sse[slots][:, None], self.size[inside], self.sse[inside], squared)
        cost[inside == slots[:, None]] = np.inf
        return inside, cost

    def cheapest(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The least cost of each of ``slots``, and all pairs ``(place in slots, partner's slot)`` that reach it."""
        bound = self._costs(slots, slots // BOX)[1].min(1)
        top = self.levels[-1][2].size
        query, box = np.repeat(np.arange(slots.size), top), np.tile(np.arange(top), slots.size)
        for level in range(len(self.levels) - 1, -1, -1):
            low, high, size, sse = self.levels[level]
            of, squared = slots[query], 0.0
            for x, lo, hi in zip(self.x, low, high):
                at = x[of]
                squared = squared + np.maximum(np.maximum(lo[box] - at, at - hi[box]), 0.0) ** 2
            least = _joined(self.size[of], self.sse[of], size[box], sse[box], squared)
            near = least <= bound[query] * (1 + 4 * EQUAL)
            query, box = query[near], box[near]
            if level:
                query = np.repeat(query, FAN)
                box = (box[:, None] * FAN + np.arange(FAN)).ravel()
                there = box < self.levels[level - 1][2].size
                query, box = query[there], box[there]
        inside, cost = self._costs(slots[query], box)
        first = np.searchsorted(query, np.arange(slots.size))
        lowest = np.minimum.reduceat(cost.min(1), first)
        row, column = np.nonzero(cost <= (lowest * (1 + EQUAL))[query][:, None])
        return lowest, query[row], inside[row, column]


def _merge_copies(x: np.ndarray):
    """Merge equal points, level by level: halves of the new nodes, sizes, and the nodes left with their sizes."""
    n = len(x)
    place = np.unique(x + 0.0, axis=0, return_inverse=True)[1].ravel()
    ids, size, made = np.arange(n), np.ones(n, dtype=np.int64), n
    left, right, sizes, done = [], [], [], []
    while ids.size:
        order = np.lexsort((ids, place))
        ids, size, place = ids[order], size[order], place[order]
        start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[start, ids.size])
        nth, total = np.arange(ids.size) - np.repeat(start, count), np.repeat(count, count)
        done.append((ids[total == 1], size[total == 1]))
        at = np.flatnonzero((total > 1) & (nth % 2 == 0))
        if not at.size:
            break
        # Items pair two by two; an odd last one joins the first new node of its place.
        at = at[np.argsort(ids[at])]
        odd = nth[at] == total[at] - 1
        node = made + np.arange(at.size)
        first = np.zeros(place.max() + 1, dtype=np.int64)
        first[place[at[nth[at] == 0]]] = np.flatnonzero(nth[at] == 0)
        mate = np.minimum(at + 1, ids.size - 1)
        other, grown = ids[mate], size[at] + size[mate]
        taken = first[place[at[odd]]]
        other[odd], grown[odd] = node[taken], size[at[odd]] + grown[taken]
        left.append(ids[at]), right.append(other), sizes.append(grown)
        made += at.size
        keep = np.ones(at.size, dtype=bool)
        keep[taken] = False
        ids, size, place = node[keep], grown[keep], place[at][keep]
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    return join(left), join(right), join(sizes), join([i for i, _ in done]), join([s for _, s in done])


def _in_order(a: np.ndarray, b: np.ndarray, cost: np.ndarray, base: int):
    """Number merges in the order of greedy steps: cost, then the ids of their halves."""
    order = np.argsort(cost, kind="stable")
    number = np.arange(base + order.size)
    number[base + order] = base + np.arange(order.size)
    ranked = cost[order]
    equal = np.r_[False, ranked[1:] <= ranked[:-1] * (1 + EQUAL), False]
    starts, ends = np.flatnonzero(~equal[:-1] & equal[1:]), np.flatnonzero(equal[:-1] & ~equal[1:])
    for start, end in zip(starts, ends + 1):
        group = order[start:end].tolist()
        waiting, ready, within = {}, [], {base + m for m in group}
        key = lambda m: (*sorted((int(number[a[m]]), int(number[b[m]]))), m)
        missing = {m: {int(a[m]), int(b[m])} & within for m in group}
        for m, halves in missing.items():
            for half in halves:
                waiting.setdefault(half, []).append(m)
            if not halves:
                ready.append(key(m))
        heapq.heapify(ready)
        for at in range(start, end):
            m = heapq.heappop(ready)[-1]
            order[at], number[base + m] = m, base + at
            for parent in waiting.get(base + m, ()):
                missing[parent].discard(base + m)
                if not missing[parent]:
                    heapq.heappush(ready, key(parent))
    return order, number


def merge_reciprocal(x: np.ndarray, size: np.ndarray, sse: np.ndarray, age: Callable, union: Callable,
                     sure: Callable | None = None, guests: np.ndarray | None = None):
    """Merge clusters, given by age, as far as is certain: ``a, b, size, cost`` of each merge, ``a`` the older half.

    Merge ``m`` makes the cluster ``len(x) + m``.  ``age(i)`` tells when a starting
    cluster was made, and ``union(cost, age)`` when one with that older half is.
    """
    n, d = x.shape
    ages = {}
    halves_a, halves_b, sizes, costs = [], [], [], []
    older, price = np.empty(n, dtype=np.int64), np.empty(n)
    made = 0

    def aged(i: int) -> tuple:
        if i not in ages:
            ages[i] = age(i) if i < n else union(float(price[i - n]), aged(int(older[i - n])))
        return ages[i]

    ids, fixed = np.arange(n), np.zeros(n, dtype=bool) if guests is None else np.asarray(guests, dtype=bool)
    best, mate = np.full(n, np.inf), np.full(n, -1)
    alive, boxes, open_ = n, None, np.arange(n)
    while alive > 1:
        if boxes is None or alive < 0.7 * built:
            # Deal the clusters to boxes anew; partners and open searches move along.
            if boxes is not None:
                used = np.flatnonzero(np.isfinite(boxes.x[0]))
                place = np.full(boxes.x.shape[1], -1)
                place[used] = np.arange(used.size)
                x, size, sse = boxes.x[:, used].T, boxes.size[used], boxes.sse[used]
                ids, fixed, best, mate, open_ = ids[used], fixed[used], best[used], place[mate[used]], place[open_]
            boxes, built = _Boxes(x, size, sse), alive
            used = boxes.of >= 0
            place = np.empty(len(x), dtype=np.int64)
            place[boxes.of[used]] = np.flatnonzero(used)
            ids, fixed, best = ids[boxes.of], fixed[boxes.of], best[boxes.of]
            mate, open_ = place[mate[boxes.of]], np.sort(place[open_])
        for part in np.array_split(open_, -(-open_.size // SEARCHED)) if open_.size else ():
            lowest, query, partner = boxes.cheapest(part)
            best[part] = lowest
            first = np.searchsorted(query, np.arange(part.size))
            count = np.diff(np.r_[first, query.size])
            mate[part] = partner[first]
            for q in np.flatnonzero(count > 1).tolist():
                equal = partner[first[q] : first[q] + count[q]].tolist()
                mate[part[q]] = min(equal, key=lambda s: aged(int(ids[s])))
        other = mate[open_]
        mutual = mate[other] == open_
        a, b = np.minimum(open_, other)[mutual], np.maximum(open_, other)[mutual]
        a, kept = np.unique(a, return_index=True)
        b = b[kept]
        if sure is not None and a.size:
            reach = np.minimum(*(sure(boxes.size[s], boxes.x[:, s], boxes.sse[s]) for s in (a, b)))
            certain = ~fixed[a] & ~fixed[b] & (best[a] * (1 + EQUAL) < reach)
            a, b = a[certain], b[certain]
        if not a.size:
            if sure is not None:
                break
            # Nearly equal costs can form a ring without a mutual pair; its cheapest pair opens it.
            live = np.flatnonzero(np.isfinite(boxes.x[0]))
            a = live[[best[live].argmin()]]
            b = mate[a]
        given = (ids[a] < n) & (ids[b] < n)
        swap = np.where(given, ids[b] < ids[a], boxes.sse[b] < boxes.sse[a])
        for i in np.flatnonzero(~given & (np.abs(boxes.sse[b] - boxes.sse[a]) <= 1e-8 * boxes.sse[a])).tolist():
            swap[i] = aged(int(ids[b[i]])) < aged(int(ids[a[i]]))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        cost, total = best[np.minimum(a, b)].copy(), boxes.size[a] + boxes.size[b]
        halves_a.append(ids[a]), halves_b.append(ids[b]), sizes.append(total), costs.append(cost)
        new = slice(made, made + a.size)
        older[new], price[new] = ids[a], cost
        # The new cluster takes the slot of its older half.
        boxes.x[:, a] += (boxes.x[:, b] - boxes.x[:, a]) * (boxes.size[b] / total)
        boxes.size[a], boxes.sse[a], ids[a] = total, cost, n + np.arange(made, made + a.size)
        boxes.x[:, b], mate[b], mate[a] = np.inf, -1, -1
        made, alive = made + a.size, alive - a.size
        boxes.refresh(np.concatenate([a, b]))
        gone = np.zeros(ids.size + 1, dtype=bool)
        gone[a] = gone[b] = gone[-1] = True
        open_ = np.flatnonzero(gone[mate] & np.isfinite(boxes.x[0]))
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0)
    return join(halves_a).astype(np.int64), join(halves_b).astype(np.int64), join(sizes).astype(np.int64), join(costs)


def tree_of_points(x: np.ndarray, union: Callable):
    """``left, right, size, cost`` of every greedy step over points in leaf order."""
    n = len(x)
    left, right, size, ids, count = _merge_copies(x)
    order = np.argsort(ids)
    ids, count, base = ids[order], count[order], n + left.size
    # Copies share their place, so any leaf below a node tells where it is.
    leaf = np.arange(base)
    for node, half in enumerate(left.tolist(), n):
        leaf[node] = leaf[half]
    a, b, total, cost = merge_reciprocal(x[leaf[ids]], count.astype(np.float64), np.zeros(ids.size), lambda i: (0.0, i), union)
    known = np.concatenate([ids, base + np.arange(a.size)])
    a, b = known[a], known[b]
    order, number = _in_order(a, b, cost, base)
    a, b = number[a[order]], number[b[order]]
    return (np.concatenate([left, np.minimum(a, b)]), np.concatenate([right, np.maximum(a, b)]),
            np.concatenate([size, total[order]]), np.concatenate([np.zeros(left.size), cost[order]]))
