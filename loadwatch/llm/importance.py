"""Importance resampling towards a target text collection: documents whose words
and word pairs are commoner there than in the corpus are likelier to be drawn.

Each text is reduced to hashed n-grams.  A bucket's gain is the logarithm of its
share in the target over its share in the corpus; a document's weight is the sum
of the gains of its n-grams.  Gumbel noise on the weights makes the highest
scores a random draw in proportion to them, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch.llm.common import open_table, saved

BUCKETS = 10_000

_BLANKS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
"""Every ASCII byte but letters and digits becomes a blank."""

_SPANS = regex.compile(rb"(?<![^ ])([^ ]++)(?=( [^ ]++)?+( [^ ]++)?+)")
"""A word from its first letter on, and the next two words as far as there are any."""


def features(text: bytes) -> np.ndarray:
    """The buckets of all runs of one to three words of a UTF-8 text.  Words are
    runs of ASCII letters and digits and of other characters than ASCII; A-Z
    count as lower case."""
    words = b" ".join(text.lower().translate(_BLANKS).split())
    found = []
    for match in _SPANS.finditer(words, overlapped=True):
        one, two, three = match.groups()
        found.append(code := crc32(one))
        if two:
            found.append(code := crc32(two, code))
            if three:
                found.append(crc32(three, code))
    return (np.array(found, np.uint32) % BUCKETS).astype(np.uint16)


def hashed(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the ``features`` of each text as packed 16-bit numbers."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_buffer().to_pybytes() if text.is_valid else b"").tobytes()
                     for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, pa.binary())], [key, "features"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(packed, f"{key} {kind}, features binary")


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``bucket, n``: how often each bucket occurs in all hashed texts.  Every
    task hands on one number per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("features"):
                total += np.bincount(np.frombuffer(text.as_buffer(), np.uint16), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return texts.select("features").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of each bucket in thousandths, with every bucket counted once
    more than it occurs."""
    spark = corpus.sparkSession
    both = spark.range(BUCKETS).withColumnRenamed("id", "bucket")
    for name, texts in (("s", corpus), ("t", target)):
        both = both.join(bucket_counts(texts).withColumnRenamed("n", name), "bucket", "left").fillna(0, [name])
    rows = both.select("bucket", F.col("s").cast("double"), F.col("t").cast("double")).toPandas().sort_values("bucket")
    s, t = rows["s"].to_numpy(), rows["t"].to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weighed(texts: DataFrame, gains: np.ndarray) -> DataFrame:
    """Documents with ``n_features``, ``n_words`` and ``weight``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(text.as_buffer(), np.uint16) for text in batch.column("features")]
            sizes = np.array([len(x) for x in found], np.int64)
            weights = np.array([gains[x].sum() for x in found], np.int64)
            # Two or more words have 3 * words - 3 runs of one to three words.
            words = np.where(sizes > 1, sizes // 3 + 1, sizes)
            columns = [batch.column("doc_id"), *(pa.array(x) for x in (sizes, words, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "n_words", "weight"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(summed, f"doc_id {kind}, n_features bigint, n_words bigint, weight bigint")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Every document with its ``n_features, weight``, noisy ``score`` and, if
    it is drawn, its ``rank`` in the draw, else null.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    the highest scores first, ties by the smaller id.  ``target`` has a column
    ``text``.  Null and empty texts have no features and weight 0.  Documents
    without an id have no score and are never drawn; repeated rows are each
    counted, and each can be drawn."""
    corpus = saved(hashed(documents, "doc_id"))
    wanted = saved(hashed(target.withColumn("doc_id", F.lit(0)), "doc_id"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    noise = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scores = saved(
        weighed(corpus, bucket_gains(corpus, wanted))
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))))
        .withColumn("eligible", (F.col("n_words") >= least_words) & F.col("score").isNotNull())
    )
    drawn = scores.where("eligible").count() * percent // 100
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    # Ranges of scores are sorted in parallel; an id tells the range and the place in it.
    ranges = saved(
        scores.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ).withColumns({"range": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place") + 1
    # One row per range, so it is small.
    return ranges.join(F.broadcast(before), "range").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's texts."""
    return resample(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "benchmark"))
