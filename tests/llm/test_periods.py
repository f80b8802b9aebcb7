"""Periodic runs against a search through all stretches of small texts."""

from __future__ import annotations

import re

import numpy as np

from loadwatch.llm.periods import collapse_runs, run_digests


def period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = [], set()
    for i in range(len(words)):
        for j in range(i + 6, len(words) + 1):
            q = period(words[i:j])
            if j - i < 4 * q or (i and words[i - 1] == words[i - 1 + q]) or (j < len(words) and words[j] == words[j - q]):
                continue
            runs.append((i, j - i, q))
            dropped |= set(range(i + q, j))
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_finds_the_same_runs_as_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["a", "b", "B"], rng.integers(1, 40), p=[0.6, 0.3, 0.1])) for _ in range(150)]
    # Made-up loops of random passages, one inside the other.
    for _ in range(150):
        inner = list(rng.choice(["x", "y", "z"], rng.integers(1, 7))) * int(rng.integers(1, 6))
        texts.append("\t".join([*rng.choice(["x", "y"], 3), *(inner * int(rng.integers(2, 6)))][:110]))
    texts += [None, "", " \n ", "one", "é " * 9, "a a a a a a a"]
    df = spark.createDataFrame([(i, t, "-") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(df).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert sum(len(runs) for runs, _ in got.values()) > 150


def test_very_long_loops(spark):
    # A made-up log: 60,000 lines of four words that loop after 9,000 words, then one word for ever.
    head = [f"w{i}" for i in range(9_000)]
    text = " ".join(head * 5 + ["tick"] * 100_000)
    df = spark.createDataFrame([(1, text), (1, text), (None, "b b b b b b")], "doc_id bigint, text string")
    rows = collapse_runs(df).collect()
    assert [[tuple(x) for x in r.runs] for r in rows[:2]] == [[(0, 45_000, 9_000), (45_000, 100_000, 1)]] * 2
    assert rows[0].collapsed == " ".join([*head, "tick"])
    assert (rows[2].doc_id, rows[2].collapsed) == (None, "b")


def test_digest_names_the_run_with_most_periods(spark):
    df = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c c d"), (2, None)], "doc_id bigint, text string")
    first, second = run_digests(df).orderBy("doc_id").collect()
    assert first[1:6] == (2, 8, 9, 1, 9000)
    assert second[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256
    assert run_digests(df.limit(0)).count() == 0
