"""Rates reach the target weights.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from loadwatch.llm import mixing

WORDS = {"a": ["lorin", "masel", "tarun"], "b": ["goshk", "brudt", "klemz"], "c": ["yiwa", "oueo", "aiyu"]}


def corpus(spark, shares):
    rng = random.Random(2)
    names = rng.choices(list(WORDS), shares, k=900)
    rows = [(i, " ".join(rng.choices(WORDS[d], k=rng.randint(5, 60)))) for i, d in enumerate(names)]
    labels = spark.createDataFrame(list(enumerate(names))[:600], "doc_id bigint, domain string")
    return rows, labels


def test_expected_tokens_match_the_targets(spark):
    rows, labels = corpus(spark, [0.7, 0.2, 0.1])
    targets = {"a": 1, "b": 2, "c": 1}
    got = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string"), labels, targets).collect()
    total = sum(r.n_tokens for r in got)
    assert len(got) == len(rows) and total == sum(len(t.split()) for _, t in rows)
    assert min(r.rate for r in got) >= 0
    for name, weight in targets.items():
        assert sum(r.rate * r.n_tokens * r.domains[name] for r in got) / total == pytest.approx(weight / 4, abs=1e-3)


def test_odd_rows(spark):
    rows, labels = corpus(spark, [1, 1, 1])
    odd = [(0, None, 1.0), (0, "", 1.0), (None, "lorin", 1.0), (1, "lorin " * 100_000, 1.0)]
    documents = spark.createDataFrame(odd, "doc_id bigint, text string, rate double")
    for known in (labels, labels.limit(0)):
        got = mixing.mix(documents, known, {"a": 1, "b": 1}).collect()
        assert sorted(r.n_tokens for r in got) == [0, 0, 1, 100_000]
        assert all(r.rate >= 0 for r in got)
    assert mixing.mix(documents.limit(0), labels, {"a": 1}).count() == 0
