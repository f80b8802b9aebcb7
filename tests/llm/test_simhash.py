"""Fingerprints against a plain computation, and groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from loadwatch.llm import simhash, words
from loadwatch.llm.components import components


def plain_print(text: str | None, n: int = 4) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + n]) for i in range(max(1, len(found) - n + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


# Made-up texts for the test: odd white space, other alphabets, few words.
ODD = [None, "", " \t\n", "one", "A b c", "One two\vthree", "x " * 9, "ÉTUDE de la même chose", "a b c d",
       "a b c d e", "A  B\nC\tD E ", "\u0001a b"]


def test_fingerprints_match_a_plain_computation():
    got = simhash.majority(words.split(pa.array(ODD, pa.string())))
    assert got.tolist() == [plain_print(t) for t in ODD]


@pytest.mark.parametrize("radius", [1, 2, 4])
@pytest.mark.parametrize("level", [0, 1, 2])
def test_masks_avoid_any_few_bits(radius, level):
    masks = simhash.covering_masks(radius, level)
    rng = random.Random(3)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(mask & bits == 0 for mask in masks)


def clustered_prints(seed: int, n: int) -> list[int]:
    rng, made = random.Random(seed), []
    for _ in range(n):
        base = rng.choice(made) if made and rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            base ^= 1 << bit
        made.append(base)
    return made


@pytest.mark.parametrize("bucket", [2000, 5])
def test_links_connect_what_all_pairs_connect(spark, bucket):
    prints = list(dict.fromkeys(clustered_prints(7, 300)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print bigint"), 4, bucket)
    found = {r.node: r.root for r in components(links).collect()}
    got, want = {}, {}
    for i, g in plain_groups(dict(enumerate(prints)), 4).items():
        got.setdefault(found.get(signed[i], signed[i]), set()).add(i)
        want.setdefault(g, set()).add(i)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_groups_of_documents_with_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(3, "one", "x"), (50, "A b c d", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copies(df).collect()}
    prints = {i: plain_print(t) for i, t, _ in rows}
    assert got == {(i, f"{prints[i]:016x}", g) for i, g in plain_groups(prints, 4).items()}
    kept = simhash.drop_near_copies(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, _, g in got}
    assert simhash.near_copies(df.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(1000, i) for i in range(200, 400)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain + hub + [(5, 5)], "a bigint, b bigint")).collect()}
    assert {got.get(i, i) for i in range(100, 161)} == {100}
    assert {got.get(i, i) for i in [*range(200, 400), 1000]} == {200}
    assert np.all([k > v for k, v in got.items()])
