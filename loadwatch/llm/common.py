"""What the corpus jobs share: inputs, held-out folds and labelled samples."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.session import configure, work_path
from loadwatch.sources.tables import read_table


def open_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table below ``tables_dir``, in a configured session."""
    return read_table(configure(spark), tables_dir, name)


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text;
    rows without an id are in fold 1."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % folds, F.lit(1)).cast("int")


def marks(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of the rows that have one."""
    return labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, rows: int, characters: int = 64_000_000, folds: int = 5
) -> pa.Table:
    """At most ``rows`` labelled texts of together at most ``characters`` for
    fitting a classifier, so that the result fits in memory.  Whole texts of
    any length are taken in the order of a hash of their id, without fold 0
    (held out); one that no longer fits is passed over.  ``labels`` has
    ``doc_id`` and ``label``; of contradictory labels the highest counts, of
    repeated documents the smallest text."""
    chosen = (
        labels.where(fold("doc_id", folds) != 0)
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    # At most ``rows`` pairs of numbers, so that only their own texts are shuffled.
    texts = saved(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sizes = texts.select("doc_id", F.length("text").alias("size")).orderBy(F.xxhash64("doc_id"), "doc_id")
    left, long = characters, []
    for row in sizes.collect():
        if row["size"] <= left:
            left -= row["size"]
        else:
            long.append(row["doc_id"])
    fitting = texts.where(~F.col("doc_id").isin(long)) if long else texts
    return fitting.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").toArrow()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder in the shared storage and read from
    there, so that later steps neither repeat its work nor depend on the
    executors that did it."""
    path = work_path(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
