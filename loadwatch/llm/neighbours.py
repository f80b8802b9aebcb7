"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is centred, scaled to length one, rotated at random and reduced to
the signs of its components.  With two stored scalars - the length, and how well
the code agrees with the vector - the packed bits give an unbiased estimate of
an inner product and a bound on its error.  A search estimates all products of a
block of vectors and computes the exact ones of the best estimates.  Only vectors
whose upper bound reaches the last of these are ranked by their exact products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch.llm.common import open_table, saved

BLOCK = 1 << 19
"""Components in one block of the index, on average: 8,192 vectors of 64.  Every
query is sent once to each block."""

ASKED = 1 << 17
"""Components in one block of queries, on average."""

LEADING = 4
"""Times the wanted number of best estimates that are computed exactly first."""

HELD = 64
"""Blocks of queries for which a task merges what it finds in several blocks of
the index before it hands it on."""

CONFIDENCE = 3.0
"""Standard deviations covered by the error bound of an estimate."""


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have an id and finite
    components, not all zero.  Of rows that repeat an id the smallest vector counts."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = F.forall("embedding", lambda x: x == 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    return valid.where(~bad & ~zero).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _blocks(vectors: DataFrame, number: int) -> DataFrame:
    """Vectors of equal length dealt to ``number`` blocks by a hash of their id."""
    return (
        vectors.groupBy(
            F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int").alias("block")
        )
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
        .select("size", "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.embedding").alias("vectors"))
    )


def _number(vectors: DataFrame, components: int) -> int:
    """Blocks of ``components`` each that the vectors fill."""
    return max(1, -(-(vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0) // components))


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per block: ids, vectors, packed codes, lengths and agreements."""
    centres = {
        r["size"]: r["centre"]
        for r in vectors.select(F.size("embedding").alias("size"), F.posexplode("embedding").alias("place", "x"))
        .groupBy("size", "place")
        .agg(F.avg("x").alias("x"))
        .groupBy("size")
        .agg(F.expr("transform(array_sort(collect_list(struct(place, x))), p -> p.x)").alias("centre"))
        .collect()
    }

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size = batch.column("size")[row].as_py()
                vectors = batch.column("vectors")[row].values.to_numpy().reshape(-1, size)
                centre = np.array(centres[size])
                apart = vectors - centre
                length = np.linalg.norm(apart, axis=1)
                turned = (apart / np.maximum(length, 1e-300)[:, None]) @ _rotation(size)
                agreement = np.abs(turned).sum(axis=1) / np.sqrt(size)
                yield pa.RecordBatch.from_pydict(
                    {
                        **{c: batch.column(c).slice(row, 1) for c in ("size", "block", "ids", "vectors")},
                        "codes": pa.array([np.packbits(turned >= 0, axis=1).tobytes()]),
                        "lengths": pa.array([length]),
                        "agreements": pa.array([agreement]),
                        "centre": pa.array([centre]),
                    }
                )

    blocks = _blocks(vectors, _number(vectors, BLOCK))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)
    return blocks.mapInArrow(
        encoded, f"{kinds}, codes binary, lengths array<double>, agreements array<double>, centre array<double>"
    )


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(block: dict, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    ids, vectors, centre = block["ids"], block["vectors"], block["centre"]
    size = vectors.shape[1]
    signs = np.unpackbits(block["codes"].reshape(len(ids), -1), axis=1, count=size).astype(np.float32) * 2 - 1
    agreement, length = np.maximum(block["agreements"], 1e-9), block["lengths"]
    slack = np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / np.sqrt(max(size - 1, 1)) * CONFIDENCE * length
    scale = length / agreement / np.sqrt(size)
    turned = queries @ _rotation(size)
    lead = min(len(ids), LEADING * k)
    for low in range(0, len(queries), 128):
        part = slice(low, low + 128)
        estimate = (turned[part].astype(np.float32) @ signs.T) * scale + (queries[part] @ centre)[:, None]
        estimate[query_ids[part, None] == ids[None, :]] = -np.inf
        first = np.argpartition(-estimate, lead - 1, axis=1)[:, :lead]
        upper = estimate + np.linalg.norm(queries[part], axis=1)[:, None] * slack
        for i, query in enumerate(queries[part]):
            # Summed row by row, so that equal vectors have equal scores.
            scores = (vectors[first[i]] * query).sum(axis=1)
            scores[ids[first[i]] == query_ids[low + i]] = -np.inf
            floor = np.partition(scores, -k)[-k] if lead > k else -np.inf
            near = upper[i] >= floor
            near[first[i]] = True
            at = np.flatnonzero(near & (ids != query_ids[low + i]))
            scores = (vectors[at] * query).sum(axis=1)
            best = _best(scores, ids[at], k)
            yield low + i, ids[at][best], scores[best]


def _leading(rows: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The best ``k`` rows of each query, of query ids, vector ids and scores."""
    queries, ids, scores = rows
    order = np.lexsort((ids, -scores, queries))
    ordered = queries[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return [x[order[rank < k]] for x in rows]


def _found(rows: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["query_id", "vec_id", "score"])


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of the index with the largest inner product with each
    query, the query's own id left out.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller ``vec_id``.  Queries meet vectors of their own length only."""
    asked = _blocks(queries, _number(queries, ASKED)).select(
        "size", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    # Each block of queries goes to each block of the index, as one row.
    places = index.groupBy("size").agg(F.collect_list("block").alias("blocks"))
    sent = asked.join(places, "size").withColumn("block", F.explode("blocks")).drop("blocks")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for row in range(len(batch)):
                size = batch.column("size")[row].as_py()
                block = {c: batch.column(c)[row].values.to_numpy() for c in ("ids", "lengths", "agreements", "centre")}
                block["vectors"] = batch.column("vectors")[row].values.to_numpy().reshape(-1, size).astype(float)
                block["codes"] = np.frombuffer(batch.column("codes")[row].as_py(), np.uint8)
                asked = batch.column("queries")[row].values.to_numpy().reshape(-1, size).astype(float)
                asked_ids = batch.column("query_ids")[row].values.to_numpy()
                found = list(_search(block, asked, asked_ids, k))
                new = [
                    np.repeat(asked_ids, [len(ids) for _, ids, _ in found]),
                    np.concatenate([ids for _, ids, _ in found]),
                    np.concatenate([scores for _, _, scores in found]),
                ]
                key = size, batch.column("query_block")[row].as_py()
                held[key] = _leading([np.concatenate(x) for x in zip(held[key], new)], k) if key in held else new
                if len(held) > HELD:
                    yield _found(held.pop(next(iter(held))))
        for rows in held.values():
            yield _found(rows)

    found = index.join(sent, ["size", "block"]).mapInArrow(searched, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = saved(usable(open_table(spark, tables_dir, "embeddings")))
    return nearest(saved(build_index(vectors)), vectors.where("vec_id % 20 = 0"))
