"""Prepare a document corpus for training.

Toxic documents go, one document of each group of near-copies stays, passages
that earlier documents have already are cut, documents with benchmark items go,
and the rest get the rates at which to repeat them to reach the target mix.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwatch.llm.common import open_table, saved
from loadwatch.llm.contamination import benchmark_items, drop_contaminated
from loadwatch.llm.mixing import language_rates
from loadwatch.llm.repeats import drop_repeats
from loadwatch.llm.simhash import drop_near_copies
from loadwatch.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, open_table(spark, tables_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_repeats(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, benchmark_items(open_table(spark, tables_dir, "benchmark")))


def with_rates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_rates(docs, open_table(spark, tables_dir, "labels"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmarks),
    ("target mix", with_rates),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents, each result written before the next."""
    docs = open_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
