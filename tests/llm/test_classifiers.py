"""Quality and toxicity on held-out texts, and odd rows.  All texts are made up."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest

from loadwatch.llm import kneser_ney, quality, toxicity
from loadwatch.llm.common import labelled_sample

PLAIN = [f"{a}{b}{c}" for a in ("mar", "sol", "ten", "vil") for b in ("a", "o", "i") for c in ("den", "ris", "lum")]
MARKED = [f"{a}{b}" for a in ("zgr", "krax", "vrok") for b in ("ug", "azz", "ott")]
JOBS = [(quality.score_quality, "quality", 0.4), (toxicity.score_toxicity, "toxic", 0.08)]


def texts(rng: random.Random, n: int, share: float):
    for i in range(n):
        label = i % 2
        size = rng.randint(20, 80)
        yield i, " ".join(rng.choice(MARKED if label and rng.random() < share else PLAIN) for _ in range(size)), label


@pytest.mark.parametrize("score, label, share", JOBS)
def test_held_out_texts_are_told_apart(spark, score, label, share):
    rows = list(texts(random.Random(5), 1_500, share))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], f"doc_id bigint, {label} int")
    truth = {i: int(any(w in MARKED for w in text.split())) for i, text, _ in rows}
    scored = score(documents, labels).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    held = [r for r in scored if r.held_out]
    assert 200 < len(held) < 400
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.93 * len(held)


@pytest.mark.parametrize("score, label, share", JOBS)
def test_odd_rows_get_a_score(spark, score, label, share):
    rows = [(0, None, 5), (1, "", 5), (2, "marden " * 50_000, 5), (2, "marden", 5), (None, "marden", 5)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 0), (None, 1), (9, None)], f"doc_id bigint, {label} int")
    for known in (labels, labels.limit(0)):
        got = score(documents, known).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert score(documents.limit(0), labels).count() == 0


def test_documents_without_id_are_never_dropped_as_toxic(spark):
    rows = list(texts(random.Random(6), 600, 0.3))
    documents = spark.createDataFrame([*[r[:2] for r in rows], (None, "krazz vrokug")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(documents, labels).collect()}
    assert None in kept
    assert len(kept & {i for i, _, y in rows if not y}) >= 290
    assert len(kept & {i for i, _, y in rows if y}) <= 10


def test_word_likelihoods_add_up_and_share_their_backoff():
    counts = np.array([[5, 0], [1, 0], [0, 1], [3, 3], [0, 6]])
    likelihoods = kneser_ney.word_likelihoods(counts)
    assert np.allclose(likelihoods.sum(axis=0), 1) and (likelihoods > 0).all()
    # Worked out by hand: 4.25 of 9 texts, and 2.25 of 9 times a share of 5 in 19.
    assert likelihoods[0, 0] == pytest.approx(4.25 / 9 + 2.25 / 9 * 5 / 19)
    assert np.allclose(kneser_ney.word_likelihoods(counts * [1, 0])[:, 1], counts[:, 0] / 9)


def test_samples_hold_long_texts_whole_and_repeated_documents_once(spark):
    rows = [(i, "marden " * (30_000 if i == 3 else 2)) for i in range(40)] + [(7, "ablum")] * 500 + [(8, None), (None, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, label int")
    fitted = [i for i in range(40) if crc32(str(i).encode()) % 5]
    assert {3, 7, 8} <= set(fitted)
    whole = labelled_sample(documents, labels, 100).to_pylist()
    assert len(whole) == len(fitted)
    assert {"text": "marden " * 30_000, "label": 1} in whole and {"text": "ablum", "label": 1} in whole
    short = labelled_sample(documents, labels, 100, characters=2_000).to_pylist()
    assert len(short) == len(fitted) - 1 and max(len(r["text"]) for r in short) == 14
    assert labelled_sample(documents, labels, 5).num_rows == 5
    assert labelled_sample(documents, labels.limit(0), 5).num_rows == 0
