"""Revisit records against a search through all records.  All records are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from loadwatch.llm import revisits

SCHEMA = ("record_id bigint, record_type string, url string, captured_at timestamp, status int, "
          "headers map<string,string>, payload string, page string")


def test_latest_earlier_response_is_found(spark):
    rng = random.Random(8)
    rows = []
    for i in range(800):
        kind = rng.choice(["response", "revisit"])
        host = rng.choice(["http://www.Example.org", "https://example.org:443", "//example.org"])
        tag = rng.choice([None, '"x"', 'W/"x"', '"y"'])
        headers = {"server": kind, "date": str(i)} | ({"etag": tag} if tag else {})
        time = datetime(2020, 1, 1) + timedelta(days=rng.randrange(200))
        rows.append((i, kind, f"{host}/{rng.randrange(12)}#f", time, rng.choice([200, 200, 404]), headers, f"body {i}", "x"))
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == sum(r[1] == "revisit" for r in rows)
    plain = lambda row: row[5].get("etag", "").removeprefix("W/")
    for row in (r for r in rows if r[1] == "revisit"):
        page = row[2].rsplit("/", 1)[1]
        earlier = [r for r in rows if r[1] == "response" and r[4] == 200 and r[2].rsplit("/", 1)[1] == page and r[3] < row[3]]
        best = max(earlier, key=lambda r: (r[3], r[0]), default=None)
        found = got[row[0]]
        assert found.response_id == (best and best[0])
        if best is None:
            assert found.outcome == "no_response" and found.payload is None
        elif plain(row) and plain(best) and plain(row) != plain(best):
            assert found.outcome == "changed" and found.headers is None
        else:
            assert (found.outcome, found.payload) == ("resolved", best[6])
            assert found.headers == best[5] | {k: v for k, v in row[5].items() if k in ("date", "etag")}


def test_odd_rows(spark):
    now = datetime(2020, 1, 1)
    rows = [(1, "revisit", None, now, 304, None, None, None), (2, "revisit", "http://a.org", None, 304, {}, None, None),
            (3, "response", "http://a.org", now, 200, None, None, None), (4, None, None, None, None, None, None, None),
            (5, "revisit", "HTTP://A.org/", now + timedelta(1), 304, None, None, None)]
    records = spark.createDataFrame(rows, SCHEMA)
    got = {r.record_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert got == {1: (None, "no_response", None), 2: (None, "no_response", None), 5: (3, "resolved", {})}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
