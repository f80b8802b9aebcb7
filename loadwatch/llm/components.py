"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node, root``.

    ``links`` has the columns ``a`` and ``b``.  Every round points the
    neighbours of each node at the smallest one among them, first the larger
    and then the smaller neighbours; the links become stars in a number of
    rounds that grows with the logarithm of the longest path.  No node's
    neighbours are ever gathered: only their minimum is.  Minima are written
    before they are joined, as Spark splits a node with very many links among
    tasks only if both sides of the join come straight from a shuffle."""
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = saved(larger.distinct())
        least = saved(larger.groupBy("a").agg(F.min("b").alias("root")))
        moved = larger.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = saved(moved.unionByName(least.withColumnRenamed("root", "b")).distinct())
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Differs between any two sets of links, but for a hash collision."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
