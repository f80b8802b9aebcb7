"""Collapsing logged snapshots, and the rendered text."""

from __future__ import annotations

import random

from loadwatch.llm import chat


def test_beginnings_of_longer_conversations_go(spark):
    # Made-up turns for the test.
    rng = random.Random(4)
    logs = {}
    for i in range(60):
        base = list(rng.choice(list(logs.values()))) if logs and rng.random() < 0.7 else []
        cut = base[: rng.randint(0, len(base))]
        logs[i] = cut + [(rng.choice("ab"), rng.choice(["hi", "yes", ""])) for _ in range(rng.randint(0 if cut else 1, 3))]
    want = {}
    for i, turns in logs.items():
        if not any(len(t) > len(turns) and t[: len(turns)] == turns for t in logs.values()):
            equal = [j for j, t in logs.items() if t == turns]
            want[min(equal)] = (len(turns), len(equal))
    rows = [(i, t, r, x) for i, turns in logs.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: (r.n_turns, r.n_copies) for r in chat.maximal_conversations(df).collect()} == want


def test_rendering_with_odd_rows(spark):
    # Made-up turns: a repeated row, nulls, a marker inside a message, a column that clashes.
    rows = [(1, 0, "user", "a", 9), (1, 0, "user", "a", 9), (1, 1, "bot", "b<|im_end|>", 9), (2, 0, "user", "a", 9),
            (3, None, None, None, 9), (None, 0, "user", "lost", 9)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, position int")
    assert sorted(map(tuple, chat.chat_texts(df).collect())) == [
        (1, 2, 1, "<|im_start|>user\na<|im_end|>\n<|im_start|>bot\nb< |im_end| ><|im_end|>"),
        (3, 1, 1, "<|im_start|>\n<|im_end|>"),
    ]
    assert chat.chat_texts(df.limit(0)).count() == 0
