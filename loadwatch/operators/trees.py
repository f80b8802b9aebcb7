"""Regression trees (Breiman et al. 1984) on the rows of one task: growing one
tree level by level, and applying many.

A tree is two equally long arrays, one entry per node, level by level from the
root: ``feature`` (-1 in a leaf) and ``number``, the threshold of a split (smaller
or equal values go left) or the value of a leaf.  The two children of each split
follow those of the split before it, so their places need not be kept.
"""

from __future__ import annotations

import numpy as np

NODE_TYPES = {"feature": np.int8, "number": np.float32}

RANGES_AT_ONCE = 1 << 17
"""About as many ranges of rows go through the trees together."""


def best_splits(x, weight, target, order, sizes, min_rows, least_gain):
    """For each node of a level the split that most reduces the squared error:
    ``gain, feature, threshold``, with feature -1 where none is allowed.

    ``order[f]`` lists the level's rows by node, then by feature ``f``;
    ``sizes`` has the number of rows of each node."""
    starts = np.cumsum(sizes) - sizes
    node = np.repeat(np.arange(len(sizes)), sizes)
    rows, total = (np.add.reduceat(a[order[0]], starts) for a in (weight, target))
    rows_before, total_before = np.cumsum(rows) - rows, np.cumsum(total) - total
    unsplit = total**2 / rows
    gain = np.full(len(sizes), least_gain)
    feature = np.full(len(sizes), -1, np.int8)
    threshold = np.zeros(len(sizes), np.float32)
    for f, ordered in enumerate(order):
        values = x[f, ordered]
        left_rows = np.cumsum(weight[ordered]) - rows_before[node]
        right_rows = rows[node] - left_rows
        cut = np.flatnonzero(
            (left_rows[:-1] >= min_rows) & (right_rows[:-1] >= min_rows) & (values[:-1] < values[1:])
        )
        if not len(cut):
            continue
        at = node[cut]
        left = (np.cumsum(target[ordered]) - total_before[node])[cut]
        reduced = left**2 / left_rows[cut] + (total[at] - left) ** 2 / right_rows[cut] - unsplit[at]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        best = np.maximum.reduceat(reduced, first)
        # Of equally good cuts of a node the first counts.
        hits = np.flatnonzero(reduced == np.repeat(best, np.diff(first, append=len(at))))
        hits = hits[np.flatnonzero(np.diff(at[hits], prepend=-1))]
        hits = hits[reduced[hits] > gain[at[hits]]]
        chosen, low, high = at[hits], values[cut[hits]], values[cut[hits] + 1]
        middle = low + (high - low) / 2
        gain[chosen], feature[chosen] = reduced[hits], f
        threshold[chosen] = np.where(middle < high, middle, low)
    return gain, feature, threshold


def grow(x, y, weight, max_depth: int, min_rows: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """A tree on ``x`` (features by rows, float32), ``y`` and the number of
    times each row counts, and the squared error that each feature removed."""
    used = weight > 0
    x, y, weight = x[:, used], y[used], weight[used].astype(float)
    mean = np.average(y, weights=weight)
    target = weight * (y - mean)
    least_gain = 1e-9 * float(np.average((y - mean) ** 2, weights=weight))
    order = list(np.argsort(x, axis=1, kind="stable"))
    sizes = np.array([len(y)])
    removed = np.zeros(len(x))
    levels = []
    for depth in range(max_depth + 1):
        starts = np.cumsum(sizes) - sizes
        value = np.add.reduceat(target[order[0]], starts) / np.add.reduceat(weight[order[0]], starts) + mean
        if depth < max_depth:
            gain, feature, threshold = best_splits(x, weight, target, order, sizes, min_rows, least_gain)
        else:
            feature, threshold = np.full(len(sizes), -1, np.int8), np.zeros(len(sizes), np.float32)
        split = feature >= 0
        first_child = 2 * (np.cumsum(split) - 1)
        levels.append((feature, np.where(split, threshold, value)))
        if not split.any():
            break
        removed += np.bincount(feature[split], gain[split], len(x))
        # The rows of split nodes go on, in the order of their new nodes.
        node = np.repeat(np.arange(len(sizes)), sizes)
        goes_on = split[node]
        rows, node = order[0][goes_on], node[goes_on]
        child = np.zeros(len(y), np.min_scalar_type(2 * int(split.sum())))
        child[rows] = first_child[node] + (x[feature[node], rows] > threshold[node])
        sizes = np.bincount(child[rows])
        order = [o[goes_on] for o in order]
        order = [o[np.argsort(child[o], kind="stable")] for o in order]
    columns = (np.concatenate(c) for c in zip(*levels))
    return {name: c.astype(kind) for (name, kind), c in zip(NODE_TYPES.items(), columns)}, removed


def _first_above(values, low, high, threshold):
    """The first place in each rising range of ``values`` that is above its
    threshold, given one place that is not and a later one that is."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        above = values[middle] > threshold
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return high


def predict(nodes: dict[str, np.ndarray], roots: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The mean prediction of the trees at ``roots``, in rising order up to the
    last node, for each row of ``x`` (rows by features, float32).

    Rows that differ in one feature only, such as the meters of one hour in their
    temperature, go through a tree as one range, which only a split on that
    feature can cut.  So the work grows with the ranges, not with the rows."""
    if not len(x):
        return np.zeros(0)
    # A missing value goes left at every split.
    x = np.where(np.isnan(x), np.float32(-np.inf), x).T
    counts = [np.unique(column, return_counts=True)[1].astype(float) for column in x]
    varied = int(np.argmin([(c**2).sum() for c in counts]))
    others = np.delete(x, varied, axis=0)
    order = np.lexsort((x[varied], *others))
    x, others = np.ascontiguousarray(x[:, order]), others[:, order]
    width, values = x.shape[1], x.ravel()
    firsts = np.flatnonzero(np.append(True, (others[:, 1:] != others[:, :-1]).any(axis=0)))
    lasts = np.append(firsts[1:], width) - 1
    # What a range adds to its rows is noted where it begins and taken off after its end.
    change = np.zeros(width + 1)
    bounds = np.append(roots, len(nodes["feature"]))
    step = max(1, RANGES_AT_ONCE // len(firsts))
    for tree in range(0, len(roots), step):
        some = bounds[tree : tree + step + 1]
        feature, number = (nodes[c][some[0] : some[-1]] for c in ("feature", "number"))
        left = 2 * np.cumsum(feature >= 0) - 1 + np.repeat(np.arange(len(some) - 1), np.diff(some))
        begins = feature * np.int64(width)
        at = np.repeat(some[:-1] - some[0], len(firsts))
        first, last = np.tile(firsts, len(some) - 1), np.tile(lasts, len(some) - 1)
        done = []
        while len(at):
            begin = begins.take(at)
            inner = np.flatnonzero(begin >= 0)
            if len(inner) < len(at):
                leaf = np.flatnonzero(begin < 0)
                done.append((first.take(leaf), last.take(leaf) + 1, number.take(at.take(leaf))))
                at, first, last, begin = (a.take(inner) for a in (at, first, last, begin))
            limit = number.take(at)
            right = values.take(begin + first) > limit
            cut = np.flatnonzero((begin == varied * width) & ~right)
            cut = cut[x[varied].take(last.take(cut)) > limit.take(cut)]
            at = left.take(at) + right
            if len(cut):
                end = last.take(cut)
                above = _first_above(x[varied], first.take(cut), end, limit.take(cut))
                last[cut] = above - 1
                at, first, last = (np.concatenate(p) for p in ((at, at.take(cut) + 1), (first, above), (last, end)))
        begin, end, value = (np.concatenate(c) for c in zip(*done))
        change += np.bincount(begin, value, width + 1) - np.bincount(end, value, width + 1)
    total = np.empty(width)
    total[order] = np.cumsum(change[:-1])
    return total / len(roots)
