"""Document quality by a supervised subword-embedding classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadwatch.llm import subwords, words
from loadwatch.llm.common import fold, labelled_sample, marks, open_table

FIT_ROWS = 5_000
"""Labelled texts used for fitting, at most; all texts are scored."""


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The probability that each text of ``documents`` is of good quality.

    Returns ``doc_id, held_out, score, predicted``, a row for each input row.
    ``labels`` marks some documents in ``quality``; every fifth document by
    CRC-32 is held out from fitting.  Null and empty texts get the score that
    the classifier gives without any word; repeated rows are scored alike;
    other columns are ignored."""
    sample = labelled_sample(documents, marks(labels, "quality"), FIT_ROWS)
    model = documents.sparkSession.sparkContext.broadcast(subwords.train(sample))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                scores = model.value.probabilities(words.split(part.column("text")))[:, 1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(scores, pa.float64()),
                     pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    inputs = documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return inputs.mapInArrow(judge, f"doc_id {kind}, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "labels"))
