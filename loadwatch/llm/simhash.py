"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
To find all fingerprints within ``radius`` bits, each is entered into
2**(radius + 1) - 1 tables under some of its bits.  The bit masks are built so
that every pair within the radius agrees in all masked bits of at least one
table.  Only fingerprints that share such a bucket are compared; a bucket that
is too large for one task is divided by further masks with the same guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm import words
from loadwatch.llm.common import open_table, saved
from loadwatch.llm.components import components

SHINGLE = 4
RADIUS = 4
SEED = 42
BUCKET = 2_000
"""Most fingerprints compared within one bucket; larger buckets are divided."""


def majority(text: words.Words, shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text; shingles count as often as they occur,
    and a text of fewer words is one shingle.  Without words it is zero."""
    docs = len(text.offsets) - 1
    prints = np.zeros(docs, np.uint64)
    if not len(text.start):
        return prints
    size = text.end - text.start
    place = np.cumsum(size + 1) - size - 1
    joined = np.full(int(place[-1] + size[-1] + 1), 32, np.uint8)
    joined[np.repeat(place - (np.cumsum(size) - size), size) + np.arange(size.sum())] = text.data[
        np.repeat(text.start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    ]
    count = text.counts()
    last = np.cumsum(count)[text.doc]
    here = np.arange(len(size))
    first = here == last - count[text.doc]
    opens = np.flatnonzero((here + shingle <= last) | first)
    closes = np.minimum(opens + shingle, last[opens]) - 1
    line, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(place[opens].tolist(), (place[closes] + size[closes]).tolist())),
        np.uint64,
        len(opens),
    )
    doc = text.doc[opens]
    filled, begin = np.unique(doc, return_index=True)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduceat(bits, begin, axis=0, dtype=np.int32)
    total = np.diff(np.append(begin, len(doc)))
    prints[filled] = np.packbits(2 * ones > total[:, None], axis=1).view("<u8").ravel()
    return prints


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and its 64-bit ``print`` as a long; null texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                prints = majority(words.split(part.column("text")), shingle)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, print bigint")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks over 64 bits such that any ``radius`` bits lie outside one of them.

    Every bit gets a vector of ``radius + 1`` binary digits, and every non-zero
    vector one mask: the bits whose vectors have an odd product with it.  Up to
    ``radius`` vectors never span the whole space, so some mask avoids them all.
    ``level`` deals the vectors to other bits."""
    vectors = (1 << (radius + 1)) - 1
    order = np.arange(64) if level == 0 else np.random.default_rng(level).permutation(64)
    return [
        sum(1 << int(bit) for i, bit in enumerate(order) if bin((1 + i % vectors) & v).count("1") % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that join the same values as all such links do."""
    links, rest = [], values
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            node = front.pop()
            near = np.bitwise_count(rest ^ node) <= radius
            if near.any():
                links += [(int(node), int(x)) for x in rest[near]]
                front += list(rest[near])
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` between distinct values of ``print`` that connect exactly
    those which a chain of steps of ``radius`` bits or fewer connects."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prints")
            size = np.diff(lists.offsets.to_numpy())
            # Unsigned, as numpy counts the bits of a negative number's absolute value.
            begin, values = lists.offsets.to_numpy()[:-1], lists.values.to_numpy().view(np.uint64)
            one, two = values[begin[size == 2]], values[begin[size == 2] + 1]
            near = np.bitwise_count(one ^ two) <= radius
            found = [np.stack([one[near], two[near]], axis=1)]
            for at in np.flatnonzero(size > 2):
                if links := forest(values[begin[at] : begin[at] + size[at]], radius):
                    found.append(np.array(links, np.uint64))
            links = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    found = None
    entries = prints.select("print", F.lit(0).cast("long").alias("mask"))
    level = 0
    while True:
        masks = F.array(*[F.lit(_signed(mask)) for mask in covering_masks(radius, level)])
        entries = entries.select("print", F.explode(masks).alias("more"), "mask").select(
            "print", F.col("mask").bitwiseOR(F.col("more")).alias("mask")
        )
        entries = entries.distinct() if level else entries
        entries = entries.withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
        sizes = saved(entries.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"))
        within = (
            entries.join(sizes.where(F.col("n") <= bucket), ["mask", "key"])
            .groupBy("mask", "key")
            .agg(F.collect_list("print").alias("prints"))
            .select("prints")
            .mapInArrow(compare, "a bigint, b bigint")
        )
        found = within if found is None else found.unionByName(within)
        large = sizes.where(F.col("n") > bucket)
        if large.isEmpty():
            return found
        entries = saved(entries.join(large, ["mask", "key"]).select("print", "mask"))
        level += 1


def near_copies(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Groups of documents whose fingerprints a chain of near ones connects.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group, a row for each input row.
    Copies share a fingerprint and are compared once.  Null and empty texts
    have fingerprint zero and form a group like any other; other columns are
    ignored."""
    prints = saved(fingerprints(documents, shingle))
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(distinct, radius)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    # Written first, so that Spark can split a very large group in the join.
    lowest = saved(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    groups = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among all documents."""
    return near_copies(open_table(spark, tables_dir, "documents"))


def drop_near_copies(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``documents`` with one document of each group of near-copies, the one
    with the smallest id.  Rows that repeat an id are one document and stay
    together; rows without an id stay."""
    others = near_copies(documents, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
