"""Search results against exact products."""

from __future__ import annotations

import numpy as np

from loadwatch.llm import neighbours


def exact(vectors: dict[int, np.ndarray], queries, k):
    for q in queries:
        found = sorted((-float((v * vectors[q]).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        yield from ((q, rank, i) for rank, (_, i) in enumerate(found[:k], 1))


def test_finds_nearly_all_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 150 * 32)
    monkeypatch.setattr(neighbours, "ASKED", 10 * 32)
    rng = np.random.default_rng(1)
    vectors = {i: rng.standard_normal(32).astype(np.float32).astype(float) for i in range(600)}
    vectors |= {i: vectors[7] for i in range(600, 700)}
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in vectors.items()], "vec_id bigint, embedding array<float>, score int")
    usable = neighbours.usable(df)
    got = neighbours.nearest(neighbours.build_index(usable), usable.where("vec_id % 20 = 0"), 20).collect()
    want = set(exact(vectors, range(0, 700, 20), 20))
    assert len(got) == len(want)
    assert len({(r.query_id, r.rank, r.vec_id) for r in got} & want) >= 0.97 * len(want)
    assert all(abs(r.score - float(vectors[r.query_id] @ vectors[r.vec_id])) < 1e-9 for r in got)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, []), (None, [1.0, 1.0]), (7, [2.0, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [2.0, 1.0])]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    got = neighbours.nearest(neighbours.build_index(usable), usable.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 7, 4.0), (0, 2, 9, 4.0)]
    none = usable.limit(0)
    assert neighbours.nearest(neighbours.build_index(none), none).count() == 0
