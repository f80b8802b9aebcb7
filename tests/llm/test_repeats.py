"""Repeated passages: what goes, what stays, and odd rows.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from loadwatch.llm import repeats


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(f"w{rng.randrange(10**9)}" for _ in range(size)) + "."


@pytest.mark.parametrize("part", [repeats.PART, 20])
def test_later_copies_go_and_all_else_stays(spark, monkeypatch, part):
    monkeypatch.setattr(repeats, "PART", part)
    rng = random.Random(1)
    shared = [sentence(rng, 60) for _ in range(5)]
    line = "\nAll rights are reserved here.\n"
    rows, want, seen = [], {}, set()
    for i in range(300):
        own = [sentence(rng, rng.randint(5, 40)) for _ in range(3)]
        used = rng.choice(shared) if rng.random() < 0.5 else None
        rows.append((i, "\n".join([own[0], *([used] if used else []), own[1]]) + line + own[2]))
        want[i] = "".join([own[0], own[1], *([used] if used and used not in seen else []), *([line] if i == 0 else []), own[2]])
        seen.add(used)
    rng.shuffle(rows)
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: sorted(r.text.split()) for r in got} == {
        i: sorted(text.replace(".", ". ").split()) for i, text in want.items()
    }


def test_spans_are_character_positions(spark):
    rng = random.Random(2)
    passage = "Größe " + sentence(rng, 20)
    rows = [(1, passage), (2, f"Über uns.\n{passage}\nEnde.")]
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.first_doc_ids) for r in found] == [(2, [1])]
    (span,) = found[0].spans
    assert rows[1][1][span.start : span.end] == passage


def test_odd_rows(spark):
    rng = random.Random(3)
    text = sentence(rng, 30)
    rows = [(1, text, 7, 1), (1, text, 7, 1), (2, None, 0, 1), (3, "", 0, 1), (None, text, 7, 1), (4, text, 7, 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, spans int")
    got = [tuple(r) for r in repeats.drop_repeats(df).collect()]
    size = len(text)
    want = [(1, text, size, 1)] * 2 + [(2, None, 0, 1), (3, "", 0, 1), (None, text, size, 1), (4, "", 0, 1)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.drop_repeats(df.limit(0)).count() == 0


def test_passages_without_marks_go_whole(spark):
    rng = random.Random(4)

    def plain(size: int) -> str:
        return " ".join(f"w{rng.randrange(10**9)}" for _ in range(size))

    rows, want = [], {}
    for i in range(200):
        passage, before, after = plain(50), plain(rng.randint(20, 80)), plain(rng.randint(20, 80))
        rows += [(i, f"{plain(30)} {passage} {plain(30)}"), (1_000 + i, f"{before} {passage} {after}")]
        want[1_000 + i] = passage
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = dict(rows)
    assert {r.doc_id: "|".join(texts[r.doc_id][s.start : s.end] for s in r.spans) for r in found} == want


def test_edges_count_against_every_earlier_document(spark):
    rng = random.Random(5)
    own = [sentence(rng, 40)[:-1] for _ in range(6)]
    passage = sentence(rng, 80)[:-1]
    inner = " ".join(passage.split()[10:60])
    rows = [(1, f"{own[0]} {inner} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}"), (3, f"{own[4]} {passage} {own[5]}")]
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = dict(rows)
    assert {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found} == {2: [inner], 3: [passage]}
