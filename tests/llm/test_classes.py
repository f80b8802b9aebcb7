"""Word counts against a plain computation, and the class model against chance."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadwatch.llm import classes, words


def plain(rows):
    cut = {}
    for i, (doc_id, text) in enumerate(rows):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        cut[i] = (doc_id, zlib.crc32(str(doc_id).encode()) % 10 == 0, [*found, None])
    counts = Counter(t for _, held, tokens in cut.values() if not held for t in tokens)
    total = sum(counts.values())
    for doc_id, held, tokens in cut.values():
        known = sum(counts[t] > 0 for t in tokens)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        yield doc_id, held, len(tokens), known, total, round(base, 6)


# Made-up texts: odd white space, accents, an empty text, a null and a repeated row.
ODD = [(1, "The cat sat"), (2, "the\tdog\vsat "), (3, ""), (4, None), (5, "ÉTÉ été Été"), (5, "ÉTÉ été Été"),
       *[(i, f"the cat number{i} sat on the mat") for i in range(6, 40)]]


@pytest.mark.parametrize("frequent", [1 << 20, 4])
def test_base_counts_are_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(classes, "FREQUENT", frequent)
    monkeypatch.setattr(classes, "COMMON", min(frequent, classes.COMMON))
    df = spark.createDataFrame([(i, t, 0) for i, t in ODD], "doc_id bigint, text string, score int")
    got = classes.score_texts(df).collect()
    seen = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got]
    assert sorted(seen) == sorted(plain(ODD))
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert classes.score_texts(df.limit(0)).count() == 0


def discounted(counts, context, of):
    """Probability of class ``of`` after the classes of ``context``, from counts by context."""
    size = classes.CLASSES
    here = counts[len(context)].get(context, Counter())
    total = sum(here.values())
    if not context:
        return (here[of] + 0.1) / (total + 0.1 * size)
    lower = discounted(counts, context[1:], of)
    return max(here[of] - 0.5, 0) / total + 0.5 * len(here) / total * lower if total else lower


@pytest.mark.parametrize("common, frequent", [(1 << 13, 1 << 20), (20, 1 << 20), (20, 60)])
def test_scores_follow_from_the_classes(spark, monkeypatch, common, frequent):
    """Every training word has one class, and scores are those of a plain
    computation with these classes, whichever step chose them."""
    monkeypatch.setattr(classes, "COMMON", common)
    monkeypatch.setattr(classes, "FREQUENT", frequent)
    rng = np.random.default_rng(7)
    # Made-up texts of frequent and rare words, some of them only in held-out texts.
    rows = [(i, " ".join(f"w{int(x)}" for x in rng.zipf(1.5, 12) % 500)) for i in range(60)] + ODD[2:6]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    cut = [(i, zlib.crc32(str(i).encode()) % 10 == 0, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in rows]
    training = [tokens for _, held, tokens in cut if not held]
    model, rare = classes.fit(df.where(classes.fold("doc_id", 10) != 0).select("text"))
    of = dict(zip(model.lexicon.keys.tolist(), model.lexicon.classes.tolist()))
    near = dict(of)
    for row in rare.collect():
        assert row.code not in of
        of[row.code] = row["class"]
    key = {w: int(classes._keys(words.split(pa.array([w])))[0]) for _, _, tokens in cut for w in tokens}
    counts = Counter(key[w] for tokens in training for w in tokens)
    assert set(counts) == set(of) and 0 not in of.values()

    def ending(w):
        return int(model.lexicon.endings[key[w] % classes.ENDINGS])

    def steps(tokens):
        context = (0, 0)
        for w in [*tokens, None]:
            yield context, 0 if w is None else of.get(key[w], ending(w)), w
            context = context[1], 0 if w is None else near.get(key[w], ending(w))

    table = [{}, {}, {}]
    size, kinds = Counter(), Counter(of.values())
    for tokens in training:
        for context, c, _ in steps(tokens):
            size[c] += 1
            for n in range(3):
                table[n].setdefault(context[2 - n :], Counter())[c] += 1
    want = Counter()
    for doc_id, _, tokens in cut:
        score = 0.0
        for context, c, w in steps(tokens):
            score += math.log10(discounted(table, context, c))
            if w is not None:
                score += math.log10((counts[key[w]] + 0.1) / (size[c] + 0.1 * (kinds[c] + 1)))
        want[doc_id, round(score, 6)] += 1
    assert Counter((r.doc_id, round(r.score, 6)) for r in classes.score_texts(df).collect()) == want


def test_rare_words_join_the_class_that_keeps_their_neighbours():
    table = np.zeros((4, 4))
    table[1, 2] = table[2, 3] = table[3, 1] = 50.0
    near = np.array([[0, 1, 0, 0, 0, 0, 0, 1], [0, 0, 2, 0, 0, 2, 0, 0]])
    assert classes.best_classes(near, table).tolist() == [2, 3]


def test_transitions_add_up_to_one():
    counts = np.random.default_rng(0).poisson(0.2, (classes.CLASSES,) * 3)
    assert np.allclose((10.0 ** classes._transitions(counts)).sum(axis=-1), 1)


def test_exchange_finds_alternating_classes():
    """Units of two kinds that always alternate end up in different classes."""
    units, size = 21, 4
    kind = np.arange(units) % 2
    pairs = np.where(kind[:, None] != kind[None, :], 5.0, 0.0)
    pairs[0], pairs[:, 0] = 0, 0
    found = 1 + np.random.default_rng(2).integers(0, 2, units)
    found[0] = 0
    random = np.random.default_rng(3)
    for _ in range(12):
        near = np.zeros((2, units, size))
        for c in range(size):
            near[0][:, c], near[1][:, c] = pairs[:, found == c].sum(axis=1), pairs[found == c].sum(axis=0)
        found = classes.exchange(near, found, 1 + random.permutation(units - 1)[: units // 2])
    assert not set(found[1:][kind[1:] == 0]) & set(found[1:][kind[1:] == 1])


def test_class_model_beats_word_frequencies_on_held_out_texts(spark):
    # Made-up sentences of two kinds of words in fixed order.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'det' if k % 2 == 0 else 'noun'}{rng.integers(40)}" for k in range(60))) for i in range(300)]
    got = [r for r in classes.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.held_out]
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
