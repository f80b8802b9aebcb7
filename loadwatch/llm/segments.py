"""Exact search for the largest inner products by segment statistics.

Cut into segments, two vectors of ``n`` components have an inner product of at
most the sum over segments of ``n * (mean * mean' + deviation * deviation')``.
(So their distance is at least the one between their means and deviations.)
More segments give a closer bound at a higher price.  A search starts with one
segment and doubles their number; vectors whose bound stays below the best
products known so far drop out, and the rest are multiplied in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch.llm.common import open_table, saved

TILE = 65_536
"""Vectors, and queries, that meet in one task at most, on average."""

SMALL = 1_024
"""Vectors in a task at least, while there are few tasks."""

TOGETHER = 64
"""Queries that go through the levels together."""

SLACK = 1e-9
"""Share of the vectors' lengths that rounding may take off a bound."""


def whole_vectors(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component as ``floor(factor * x)``.

    Rows without an id or a vector, or with a null or non-finite component, are
    left out.  Of rows that repeat an id the smallest vector counts.  Numbers
    too large for a bigint are held at its limits, here and in the scores."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    valid = vectors.where("vec_id is not null and embedding is not null").where(~bad)
    return valid.groupBy("vec_id").agg(F.min(whole).alias("vector"))


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment of each row, weighted so that the
    product of two rows bounds the product of their vectors from above."""
    starts = np.arange(segments) * vectors.shape[1] // segments
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    apart = (vectors - np.repeat(means, sizes, axis=1)) ** 2
    return np.hstack([means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart, starts, axis=1))])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers, by floating point where that is exact."""
    if len(queries) and len(vectors):
        longest = [np.sqrt((x.astype(float) ** 2).sum(axis=1).max()) for x in (queries, vectors)]
        if longest[0] * longest[1] >= 2**53:
            limits = np.iinfo(np.int64)
            return np.clip(queries.astype(object) @ vectors.T.astype(object), limits.min, limits.max).astype(np.int64)
    return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` highest products of each query with the other vectors: arrays
    of query ids, vector ids and scores.  Ties go to the smaller id."""
    size = vectors.shape[1]
    levels = [2**i for i in range(size.bit_length()) if 2**i < size]
    real, asked = vectors.astype(float), queries.astype(float)
    known = [statistics(real, segments) for segments in levels]
    longest = np.sqrt((real**2).sum(axis=1).max(initial=0))
    # Similar queries go together, as they keep the same vectors.
    order = np.lexsort(np.sign(statistics(asked, min(size, 8))).T) if levels else np.arange(len(queries))
    found = []
    for low in range(0, len(queries), TOGETHER):
        part = order[low : low + TOGETHER]
        kept = np.arange(len(ids))
        floor = np.full(len(part), -np.inf)
        slack = SLACK * longest * np.sqrt((asked[part] ** 2).sum(axis=1))
        for segments, level in zip(levels, known):
            if len(kept) <= k:
                break
            reach = statistics(asked[part], segments) @ (level if len(kept) == len(ids) else level[kept]).T
            reach[query_ids[part, None] == ids[kept]] = -np.inf
            # The products of the most promising vectors are a floor for the result.
            best = kept[np.argpartition(reach, -k, axis=1)[:, -k:]]
            floor = np.maximum(floor, np.einsum("qks,qs->qk", real[best], asked[part]).min(axis=1))
            kept = kept[(reach >= (floor - slack)[:, None]).any(axis=0)]
        scores = _products(queries[part], vectors[kept])
        others = query_ids[part, None] != ids[kept]
        if len(kept) > k + 1:
            # One more than asked for, as the query itself may be among them.
            others &= scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
        row, column = np.nonzero(others)
        score, vec_id = scores[row, column], ids[kept[column]]
        ranked = np.lexsort((vec_id, -score, row))
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        first = ranked[rank < k]
        found.append([query_ids[part[row[first]]], vec_id[first], score[first]])
    return [np.concatenate(x) for x in zip(*found)]


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, whose
    own id is left out: ``query_id, rank`` (from 1), ``vec_id, score``.

    Both tables come from :func:`whole_vectors`.  Queries meet vectors of their
    own length only.  Vectors and queries are dealt to tiles of bounded size by
    a hash of their id, so equal vectors do not gather in one task, and each
    tile hands on at most ``k`` rows per query."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    number = vectors.count()
    shelves = max(-(-number // TILE), min(2 * cores, -(-number // SMALL)), 1)
    parts = max(-(-queries.count() // TILE), 1)

    def dealt(rows: DataFrame, own: str, own_number: int, other: str, other_number: int) -> DataFrame:
        return rows.select(
            "vec_id",
            "vector",
            F.size("vector").alias("size"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_number)).alias(own),
            F.explode(F.expr(f"sequence(0L, {other_number - 1}L)")).alias(other),
        ).groupBy("size", "shelf", "part")

    def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = rows["vector"].combine_chunks().flatten() if len(rows) else pa.array([], pa.int64())
        return rows["vec_id"].to_numpy(), flat.to_numpy().reshape(len(rows), -1 if len(flat) else 0)

    def searched(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(held) or not len(asked):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), search(*arrays(held), *arrays(asked), k))))

    tiles = dealt(vectors, "shelf", shelves, "part", parts).cogroup(dealt(queries, "part", parts, "shelf", shelves))
    found = tiles.applyInArrow(searched, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def highest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest scores of every fiftieth vector, among all others."""
    vectors = saved(whole_vectors(open_table(spark, tables_dir, "embeddings")))
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))


HIGHEST_SCORES_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
), ranked AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores
)
SELECT * FROM ranked WHERE rank <= 5
"""
"""What :func:`highest_scores` returns, by multiplying all pairs."""
