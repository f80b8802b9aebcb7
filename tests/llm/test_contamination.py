"""Benchmark items found in documents, against the planted ones.  All texts are made up."""

from __future__ import annotations

import random

from loadwatch.llm import contamination


def phrase(rng: random.Random, size: int) -> list[str]:
    return [f"w{int(rng.paretovariate(0.6)) % 5_000}" for _ in range(size)]


def test_finds_planted_items_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(contamination, "ITEMS", 40)
    rng = random.Random(3)
    items = {i: (phrase(rng, rng.randint(10, 90)), phrase(rng, rng.randint(3, 30))) for i in range(100)}
    documents, want = [], set()
    for doc in range(400):
        text = phrase(rng, rng.randint(0, 400))
        if doc % 4:
            item = rng.randrange(100)
            question, answer = items[item]
            planted = question + answer if doc % 4 == 1 else question[: len(question) // 2]
            at = rng.randint(0, len(text))
            text[at:at] = planted
            if doc % 4 == 1:
                want.add((doc, item))
        documents.append((doc, " ".join(text)))
    known = spark.createDataFrame([(i, " ".join(q), " ".join(a)) for i, (q, a) in items.items()], "item_id bigint, question string, answer string")
    found = contamination.find_items(spark.createDataFrame(documents, "doc_id bigint, text string"), known)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_odd_rows(spark):
    text = "Which river runs through the old town of this invented country? The Silver Brook."
    benchmark = spark.createDataFrame([(1, text), (2, None), (3, ""), (None, "?!")], "item_id bigint, text string")
    rows = [(1, f"Before. {text.upper()} After.", 0), (1, text, 0), (2, None, 0), (3, "", 0), (None, text, 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    items = contamination.benchmark_items(benchmark)
    found = contamination.find_items(documents, items)
    assert sorted((str(r.doc_id), r.item_id) for r in found.collect()) == [("1", 1), ("1", 1), ("None", 1)]
    kept = contamination.drop_contaminated(documents, items)
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["2", "3", "None"]
    assert contamination.find_items(documents, items.limit(0)).count() == 0
    assert contamination.find_items(documents.limit(0), items).count() == 0


def test_one_changed_word_at_a_short_answer(spark):
    question, answer = [f"q{i}" for i in range(30)], ["a0", "a1", "a2"]
    texts = {
        1: [*question[:-1], "other", *answer],
        2: [*question, "a0", "other", "a2"],
        3: [*question, "more", *answer],
        4: [*question, "quite", "another", "reply"],
    }
    documents = [(i, " ".join(["before", *text, "after", "it"])) for i, text in texts.items()]
    items = spark.createDataFrame([(1, " ".join(question), " ".join(answer))], "item_id bigint, question string, answer string")
    found = contamination.find_items(spark.createDataFrame(documents, "doc_id bigint, text string"), items)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3]


def test_items_of_few_words(spark):
    items = [(1, "Capital of Atlantis?", "Poseidonis"), (2, "?!", "")]
    documents = [
        (1, "They asked: capital of Atlantis? Poseidonis - said the old man."),
        (2, "The capital of Atlantis is not Poseidonis - said the old man."),
    ]
    found = contamination.find_items(
        spark.createDataFrame(documents, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, question string, answer string"),
    )
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 1)]
