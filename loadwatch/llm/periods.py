"""Periodic runs: stretches of words in which one passage follows itself again
and again, as broken pages, logs and looping generators write them.

A run of period ``q`` repeats every gram of at least ``q`` words inside it
exactly ``q`` words later and no sooner (Fine and Wilf 1965).  So it is enough
to index the grams of each text, to pair each with its next occurrence, and to
follow the pairs of each distance.  The grams are as long as the overlap that
every run with such a period is sure to have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch.llm.words import slices, span_keys, split

SHORTEST, TIMES = 6, 4
"""A run has at least six words and repeats its period at least four times."""

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def runs(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in texts given as a key and a
    document per word, in the order of start and period."""
    sizes = np.bincount(doc, minlength=1)
    found = [np.zeros((3, 0), int)]
    shortest = 1
    while shortest * TIMES <= sizes.max():
        # Words of a run that stand one period before another word of it, at least.
        gram = max(SHORTEST - shortest, (TIMES - 1) * shortest)
        last = np.cumsum(sizes)[doc]
        at = np.flatnonzero((np.arange(len(keys)) + gram <= last) & (sizes[doc] >= shortest * TIMES))
        grams = span_keys(keys, at, at + gram)
        order = np.argsort(grams, kind="stable")
        here, later = at[order[:-1]], at[order[1:]]
        lag = later - here
        pair = (grams[order[:-1]] == grams[order[1:]]) & (doc[here] == doc[later]) & (lag >= shortest) & (lag <= gram)
        here, lag = here[pair], lag[pair]
        # By distance, then place: a pair right behind another one is covered by what that one began.
        order = np.lexsort((here, lag))
        here, lag = here[order], lag[order]
        begins = np.ones(len(here), bool)
        begins[1:] = (lag[1:] != lag[:-1]) | (here[1:] != here[:-1] + 1)
        first = np.flatnonzero(begins)
        covered = np.diff(first, append=len(here)) - 1
        length = covered + gram + lag[first]
        long = length >= np.maximum(SHORTEST, TIMES * lag[first])
        found.append(np.stack([here[first], length, lag[first]])[:, long])
        shortest = gram + 1
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _without(texts, dropped: np.ndarray) -> pa.Array:
    """The texts' remaining words, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    edge = np.zeros(len(texts.raw) + 1, np.int32)
    edge[texts.start[kept]] += 1
    edge[texts.end[kept]] -= 1
    taken = np.cumsum(edge[:-1]) > 0
    # A kept word before another one of its text is followed by a blank.
    joined = texts.end[kept[:-1][texts.doc[kept[:-1]] == texts.doc[kept[1:]]]]
    taken[joined] = True
    data = texts.raw.copy()
    data[joined] = 32
    offsets = np.concatenate([[0], np.cumsum(taken)])[texts.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[taken])]
    )


def collapse_runs(documents: DataFrame) -> DataFrame:
    """For every document its ``doc_id``, the ``runs`` of its text and the text
    ``collapsed``: only the first period of each run stays.

    Words are runs of characters other than ASCII white space, numbered from 0
    and compared as written.  A run is a longest stretch of ``length`` words in
    which words ``period`` apart, and no fewer, are equal, with at least
    ``SHORTEST`` words and ``TIMES`` periods; runs come by start, then period.
    Null and empty texts have no runs and an empty ``collapsed``.  Repeated
    rows give repeated results, and other columns are not looked at."""

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = split(part.column("text"))
                start, length, period = runs(span_keys(texts.raw, texts.start, texts.end), texts.doc)
                edge = np.zeros(len(texts.doc) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                counts = texts.counts()
                doc = texts.doc[start]
                places = start - (np.cumsum(counts) - counts)[doc]
                rows = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (places, length, period)], ["start", "length", "period"]
                )
                ends = np.searchsorted(doc, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(ends), rows),
                        _without(texts, np.cumsum(edge[:-1]) > 0).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(collapsed, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document that tells whether two versions of a corpus repeat
    the same words: the number of runs, the run with the most periods (then the
    earliest, then the one with the shortest period) and digests of all runs
    and of the collapsed text."""
    line = "concat(r.start, ',', r.length, ',', r.period, '\n')"
    listed = collapse_runs(documents).withColumn(
        "top", F.expr("array_min(transform(runs, r -> struct(-r.length / r.period AS e, r.start, r.period, r.length)))")
    )
    return listed.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr(f"array_join(transform(runs, r -> {line}), '')"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
