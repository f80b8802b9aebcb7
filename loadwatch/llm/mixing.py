"""Document rates that bring a corpus to target domain weights.

A classifier fitted on labelled documents gives each document a probability for
every domain, so a document may belong to several in part.  Projected-gradient
least squares then finds a rate of at least zero for each document - how often
to repeat it on average - such that the expected tokens of each domain match the
targets.  Rates are never stored between steps: they follow from the domain
errors of the steps so far, which is all that is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm import subwords, words
from loadwatch.llm.common import labelled_sample, open_table, saved

FIT_ROWS = 3_000
"""Labelled texts used for fitting, at most; all texts are mixed."""

STEPS = 60
CLOSE = 1e-4
"""Largest error of a domain's tokens, as a share of all, at which to stop."""

LANGUAGE_WEIGHTS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


def memberships(documents: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id, n_tokens`` (words) and ``domains``, the probability of each
    domain.  ``labels`` has ``doc_id`` and ``domain`` for some documents."""
    number = F.array_position(F.lit(domains), F.col("domain")) - 1
    known = labels.where(F.col("domain").isin(domains)).select("doc_id", number.alias("label"))
    model = subwords.train(labelled_sample(documents, known, FIT_ROWS), classes=len(domains), epochs=3)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                text = words.split(part.column("text"))
                shares = pa.array(list(shared.value.probabilities(text)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(text.counts().astype(np.int64)), shares],
                    ["doc_id", "n_tokens", "domains"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {kind}, n_tokens bigint, domains array<double>"
    )


def _rates(shares: np.ndarray, slopes: list[np.ndarray]) -> np.ndarray:
    """Rates after the steps so far: each goes against its slope, but not below zero."""
    rate = np.ones(len(shares))
    for slope in slopes:
        rate = np.maximum(rate - shares @ slope, 0)
    return rate


def _shares(batch: pa.RecordBatch, size: int) -> np.ndarray:
    lists = batch.column("domains")
    return lists.flatten().to_numpy().reshape(-1, size)


def fit_rates(members: DataFrame, weights: np.ndarray) -> list[np.ndarray]:
    """The slopes whose steps lead from rate one to the targets: ``weights`` of
    all tokens.  Errors are measured relative to each domain's tokens, for
    which a step of length one never overshoots."""
    size = len(weights)
    slopes: list[np.ndarray] = []

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            shares = _shares(batch, size)
            total += (_rates(shares, slopes) * batch.column("n_tokens").to_numpy()) @ shares
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["domain", "tokens"])

    start = None
    for _ in range(STEPS):
        sums = members.mapInArrow(summed, "domain bigint, tokens double").groupBy("domain").agg(F.sum("tokens").alias("tokens"))
        found = np.zeros(size)
        for row in sums.collect():
            found[row["domain"]] = row["tokens"]
        start = found if start is None else start
        if start.sum() == 0:
            break
        error = found / start.sum() - weights
        if np.abs(error).max() <= CLOSE:
            break
        slopes = [*slopes, error / np.maximum(start / start.sum(), 1e-6)]
    return slopes


def mix(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """A rate for every document.

    ``targets`` maps domains to weights, which need not add up to one.  Returns
    ``doc_id, n_tokens, domains`` (a map of probabilities) and ``rate``, a row
    for each input row; the expected tokens of the result equal those of the
    input.  Null and empty texts have no tokens and do not count towards a
    target, but get a rate too; repeated rows each count; a target domain that
    no text belongs to stays short; other columns are ignored."""
    names = sorted(targets)
    weights = np.array([targets[n] for n in names], float)
    members = saved(memberships(documents, labels, names))
    slopes = fit_rates(members, weights / weights.sum())

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("rate", pa.array(_rates(_shares(batch, len(names)), slopes)))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    return members.mapInArrow(rated, f"{kinds}, rate double").withColumn(
        "domains", F.map_from_arrays(F.lit(names), "domains")
    )


def language_rates(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Mix to :data:`LANGUAGE_WEIGHTS`; the language is learned from the
    documents that annotators have labelled."""
    known = documents.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    return mix(documents, known.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents for the target language weights."""
    return language_rates(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "labels"))
