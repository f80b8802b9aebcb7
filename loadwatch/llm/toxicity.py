"""Toxicity by class-conditional Kneser-Ney models.

Two models are fitted on labelled texts, one on toxic and one on ordinary
documents (:mod:`loadwatch.llm.kneser_ney`); rare expressions get their
likelihood from back-off counts that both share, unseen words from their letters.  A text is judged by
the length-normalised difference of its two log-likelihoods over passages of
several lengths - a word, eight words and the whole text - so one abusive
passage shows in a long document.  A logistic function fitted on texts that
the models had not seen turns these into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm import kneser_ney, words
from loadwatch.llm.common import fold, labelled_sample, marks, open_table

FIT_ROWS = 6_000
"""Labelled texts used for fitting, at most; all texts are scored."""

PASSAGE = 8
CLEAR = 3.0


@dataclass
class Model:
    """One model for each half of the sample, so that a text is judged just as
    those that the weights were fitted on: by models of half as many texts."""

    halves: list[kneser_ney.WordModels]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, text: words.Words) -> np.ndarray:
        signs = sum(_signs(text, half) for half in self.halves) / len(self.halves)
        signs = (signs - self.centre) / self.spread
        return 1 / (1 + np.exp(-(signs @ self.weights[1:] + self.weights[0])))


def _signs(text: words.Words, models: kneser_ney.WordModels) -> np.ndarray:
    """Length-normalised log-likelihood differences of each text: its mean,
    its mean excess of clearly toxic words, its highest passage, its highest word."""
    docs = len(text.offsets) - 1
    keys, first, of = np.unique(text.keys(), return_index=True, return_inverse=True)
    ratio = models.ratios(keys, text.data, text.start[first], text.end[first])[of]
    size = np.maximum(text.counts(), 1)
    running = np.concatenate([[0.0], np.cumsum(ratio)])
    last = np.cumsum(text.counts())[text.doc]
    here = np.arange(len(ratio))
    stop = np.minimum(here + PASSAGE, last)
    passage, word = np.full(docs, -5.0), np.full(docs, -5.0)
    np.maximum.at(passage, text.doc, (running[stop] - running[here]) / PASSAGE)
    np.maximum.at(word, text.doc, ratio)
    mean = np.bincount(text.doc, weights=ratio, minlength=docs) / size
    excess = np.bincount(text.doc, weights=np.maximum(ratio - CLEAR, 0), minlength=docs) / size
    return np.stack([mean, excess, passage, word], axis=1)


class _Counted:
    """Distinct words with the number of texts of each class that have them."""

    def __init__(self):
        self.keys, self.counts, self.sizes, self.letters = [], [], [], []

    def add(self, text: words.Words, labels: np.ndarray) -> None:
        keys, first, of = np.unique(text.keys(), return_index=True, return_inverse=True)
        pair = np.unique(of.astype(np.int64) * len(labels) + text.doc)
        at, label = pair // len(labels), labels[pair % len(labels)]
        self.keys.append(keys)
        self.counts.append(np.stack([np.bincount(at[label == k], minlength=len(keys)) for k in (0, 1)], axis=1))
        start, end = text.start[first], text.end[first]
        self.sizes.append(end - start)
        self.letters.append(text.data[_ranges(start, end)])

    def models(self) -> kneser_ney.WordModels:
        keys, first, of = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        counts = np.concatenate(self.counts)
        counts = np.stack([np.bincount(of, weights=counts[:, k], minlength=len(keys)) for k in (0, 1)], axis=1)
        end = np.cumsum(np.concatenate(self.sizes))
        start = end - np.concatenate(self.sizes)
        return kneser_ney.fit_words(keys, np.concatenate(self.letters), start[first], end[first], counts)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def fit(sample: pa.Table) -> Model:
    """Fit on ``text`` and ``label`` (0 or 1).  Each half of the sample is
    judged by models of the other half to fit the logistic function."""
    batches = [part for batch in sample.to_batches() for part in words.slices(batch)]
    halves = [_Counted(), _Counted()]
    for batch in batches:
        for half in (0, 1):
            part = batch.take(pa.array(np.arange(half, len(batch), 2)))
            text, label = words.split(part.column("text")), part.column("label").to_numpy()
            if len(text.start):
                halves[half].add(text, label)
    models = [half.models() if half.keys else kneser_ney.WordModels.empty() for half in halves]
    signs, labels = [np.zeros((0, 4))], [np.zeros(0)]
    if all(half.keys for half in halves):
        for batch in batches:
            for half in (0, 1):
                part = batch.take(pa.array(np.arange(half, len(batch), 2)))
                signs.append(_signs(words.split(part.column("text")), models[1 - half]))
                labels.append(part.column("label").to_numpy())
    return Model(models, *_logistic(np.concatenate(signs), np.concatenate(labels)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ridge-regularised logistic regression by Newton steps; without rows of
    both classes it gives the share of class 1, or 0."""
    if len(y) == 0 or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        return np.zeros(4), np.ones(4), np.array([np.log(share / (1 - share)), 0, 0, 0, 0])
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.5 * weights * np.array([0, 1, 1, 1, 1])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return centre, spread, weights


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every text of ``documents``.

    Returns ``doc_id, held_out, score, predicted``, a row for each input row.
    ``labels`` marks some documents in ``toxic``; every fifth document by
    CRC-32 is held out from fitting.  Null and empty texts have no expression
    to judge and get the score of a text without toxic signs; repeated rows
    are scored alike; other columns are ignored."""
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(fit(labelled_sample(documents, marks(labels, "toxic"), FIT_ROWS)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                scores = model.value.scores(words.split(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(scores, pa.float64()),
                     pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    inputs = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return inputs.mapInArrow(judge, f"doc_id {kind}, held_out boolean, score double, predicted int")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "labels"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that the model calls toxic.  Rows without
    an id stay, as no decision can be tied to them."""
    toxic = score_toxicity(documents, labels, threshold).where("predicted = 1").select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*documents.columns)
