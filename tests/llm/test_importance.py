"""Importance resampling against a plain version in Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from loadwatch.llm.importance import resample


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % 10_000 for g in grams]


def plain(documents, target, percent):
    found = {i: buckets(t) for i, t in documents}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in buckets(x)[1])
    size_s, size_t = s.total(), t.total()
    rows = []
    for i, (n, f) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (size_s + 10000) / ((s[b] + 1) * (size_t + 10000)))) for b in f)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: rank for rank, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {(i, size, weight, score, ranks.get(i)) for i, _, size, weight, score in rows}


def test_equals_the_plain_version(spark):
    rng = np.random.default_rng(6)
    words = np.array(["Tree", "rain,", "É́té", "x-y", "..", "42", "stone\n", "to do", "Wind", "\U0001f600"])
    documents = [(i, " ".join(rng.choice(words[: 4 + i % 7], rng.integers(0, 60)))) for i in range(300)]
    documents += [(300, None), (301, ""), (302, "--"), (303, "word"), (304, "two words"), (305, "sun " * 30_000)]
    documents += [(i, documents[1][1]) for i in range(306, 340)]
    target = ["rain on a stone", None, "rain rain 42"]
    df = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id bigint, text string, weight string")
    wanted = spark.createDataFrame([(1, t) for t in target], "item_id bigint, text string")
    got = {tuple(r) for r in resample(df.repartition(7), wanted, 25).collect()}
    assert got == plain(documents, target, 25)
    assert resample(df.limit(0), wanted).count() == 0


def test_rows_without_id_are_not_drawn(spark):
    text = "one two three four five " * 5
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id bigint, text string")
    got = resample(df, df.limit(0).select("text"), 100).collect()
    assert sorted(r["rank"] for r in got if r.doc_id) == [1, 2, 3]
    assert [(r.n_features, r.score, r["rank"]) for r in got if r.doc_id is None] == [(72, None, None)]
