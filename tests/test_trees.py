"""Trees against an exhaustive search for each split, and forests on odd histories."""

from __future__ import annotations

import numpy as np
import pytest

from loadwatch import FEATURES, LABEL
from loadwatch.operators.forest import ForestParams, fit_forest, fit_trees, importances, score
from loadwatch.operators.trees import grow, predict

SCHEMA = ", ".join(f"{c} double" for c in (*FEATURES, LABEL))


def searched(x, y, weight, depth):
    """Predictions of a tree whose splits are found by trying every cut."""
    mean = np.average(y, weights=weight)
    centred = weight * (y - mean)
    best, side = 1e-6, None
    for values in x if depth else ():
        for cut in np.unique(values)[:-1]:
            left = values <= cut
            counts = weight[left].sum(), weight[~left].sum()
            gain = centred[left].sum() ** 2 / counts[0] + centred[~left].sum() ** 2 / counts[1]
            if min(counts) >= 2 and gain > best + 1e-6:
                best, side = gain, left
    out = np.full(len(y), mean)
    if side is not None:
        for part in (side, ~side):
            out[part] = searched(x[:, part], y[part], weight[part], depth - 1)
    return out


@pytest.mark.parametrize("depth", [0, 1, 4, 30])
def test_tree_has_the_splits_of_an_exhaustive_search(depth):
    rng = np.random.default_rng(7)
    x = np.stack([rng.normal(size=150), rng.integers(0, 5, 150), np.ones(150)]).astype(np.float32)
    y = 1000 + 50 * x[0] * x[1] + rng.normal(size=150)
    weight = rng.integers(1, 4, 150)
    nodes, removed = grow(x, y, weight, depth, 2)
    got = predict(nodes, np.array([0]), np.ascontiguousarray(x.T))
    assert got == pytest.approx(searched(x, y, weight, depth), abs=1e-2)
    assert removed[2] == 0 and (removed.sum() > 0) == (depth > 0)


def walked(nodes, row):
    """The prediction of one tree for one row, node by node."""
    splits, at = nodes["feature"] >= 0, 0
    while splits[at]:
        at = 1 + 2 * int(splits[:at].sum()) + int(row[nodes["feature"][at]] > nodes["number"][at])
    return float(nodes["number"][at])


def test_rows_that_share_features_get_what_each_gets_alone():
    rng = np.random.default_rng(3)
    x = np.stack([rng.integers(0, 3, 400), rng.normal(size=400).round(1), rng.integers(0, 6, 400)]).astype(np.float32)
    trees = [grow(x, rng.normal(size=400) + x[1] * x[2], rng.poisson(1, 400), 30, 2)[0] for _ in range(3)]
    sizes = np.array([len(t["feature"]) for t in trees])
    nodes = {name: np.concatenate([t[name] for t in trees]) for name in trees[0]}
    rows = np.ascontiguousarray(x.T)
    rows[::50, 1] = np.nan
    want = [np.mean([walked(t, row) for t in trees]) for row in rows]
    assert predict(nodes, np.cumsum(sizes) - sizes, rows) == pytest.approx(want)


def test_a_node_takes_five_bytes():
    x = np.arange(40, dtype=np.float32)[None]
    nodes, _ = grow(x, x[0] ** 2, np.ones(40), 10, 2)
    assert sum(a.nbytes for a in nodes.values()) == 5 * len(nodes["feature"])


def history(spark, n):
    rows = [tuple(float((i * k) % 17) for k in range(1, 9)) + (float(100 + i % 17),) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_the_forest_does_not_depend_on_how_the_history_is_split(spark):
    params = ForestParams(num_trees=7, rows_per_tree=5, name="blocks")
    rows = history(spark, 60)
    one, many = (
        sorted(map(tuple, fit_trees(rows.repartition(n), params).collect())) for n in (1, 6)
    )
    assert one == many
    assert [t[0] for t in one] == list(range(7))


def test_an_empty_history_gives_no_predictions(spark):
    model = fit_forest(history(spark, 0), ForestParams(num_trees=3, name="empty"))
    assert [r.prediction for r in score(model, history(spark, 2)).collect()] == [None, None]
    assert [share for _, share in importances(model)] == [0.0] * 8
