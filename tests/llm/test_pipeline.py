"""The chained corpus stages over small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from loadwatch.llm.common import open_table, saved


def test_each_stage_keeps_rows_of_its_input(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = open_table(spark, folder, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    size = len(ids)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and len(left) == len(set(left)) and set(left) <= ids
        ids = set(left)
    assert size / 2 < len(ids) < size
    rated = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in rated.collect()} == ids


def test_empty_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = open_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder))
    assert docs.count() == 0
