"""Search by segment statistics against all products."""

from __future__ import annotations

import numpy as np
import pytest

from loadwatch.llm import segments
from tests.compare import duck, duck_rows, normalise, spark_rows


def test_equals_all_products_with_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(segments, "TILE", 200)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 24))
    vectors = {i: centres[i % 5] + 0.2 * rng.standard_normal(24) for i in range(700)}
    vectors |= {i: vectors[7] for i in range(700, 900)} | {900: np.zeros(24)}
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], "vec_id bigint, embedding array<double>, rank int")
    whole = segments.whole_vectors(df)
    got = {tuple(r) for r in segments.highest_products(whole, whole.where("vec_id % 3 = 0"), 5).collect()}
    table = np.floor(256 * np.array(list(vectors.values()))).astype(int)
    scores = table @ table.T
    want = set()
    for q in range(0, 901, 3):
        best = sorted((-scores[q, i], i) for i in range(901) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want


def test_bounds_hold_and_narrow():
    rng = np.random.default_rng(4)
    a, b = rng.standard_normal((2, 50, 13))
    bounds = [segments.statistics(a, n) @ segments.statistics(b, n).T for n in (1, 2, 4, 8, 13)]
    assert all((x >= a @ b.T - 1e-9).all() for x in bounds)
    assert np.allclose(bounds[-1], a @ b.T)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, []), (None, [1.0, 1.0]), (7, [2.0, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [2.0, 1.0]), (10, [1e300, 0.0])]
    whole = segments.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = segments.highest_products(whole, whole.where("vec_id in (0, 6)")).collect()
    most = 2**63 - 1
    assert sorted(map(tuple, got)) == [(0, 1, 10, most), (0, 2, 7, 4 * 65536), (0, 3, 9, 4 * 65536), (0, 4, 1, 0)]
    assert segments.highest_products(whole.limit(0), whole.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_query_equals_its_sql(spark, data_dir, size):
    got = normalise(spark_rows(segments.highest_scores(spark, f"{data_dir}/{size}")))
    assert got == normalise(duck_rows(duck(f"{data_dir}/{size}"), segments.HIGHEST_SCORES_SQL))
