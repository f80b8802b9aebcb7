"""Remove passages that repeat across documents.

Documents are first compared by runs of at least ``passage`` words between
cuts, so that few runs stand for a text.  There are two kinds of cuts, and both
depend only on the words beside them: line breaks, sentence ends and some
further points; and the smallest hash of every ``WINDOW`` gaps between words,
which two copies of ``2 * WINDOW + passage`` words share whatever their script,
case and punctuation.  Wherever a run or a whole short line occurs twice, every
run of exactly ``passage`` words in and around it is compared in turn, which
finds the repeat's real edges.

Case, punctuation and white space do not count.  The occurrence in the document
with the smallest id stays, and all later ones are removed.  Of repeats shorter
than ``2 * WINDOW + passage`` words, those are found that hold a whole run
between cuts.  Spans are character positions in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm import words
from loadwatch.llm.common import open_table, saved

PASSAGE = 13
"""Words of the shortest run of units that counts as a repeat."""

WINDOW = 18
"""Gaps between words of which one at least is a cut."""

LINE = 5
"""Words of the shortest whole line that counts as a repeat."""

PART = 100_000
"""Occurrences of one passage that stay together; a passage with more is dealt
to as many parts as it fills."""

SPLIT = 1 << 20
"""Passages that are dealt to parts, at most.  If there would be more, parts
hold more occurrences, but never over 1 / SPLIT of all."""

PROBES = 4
FILTER_BITS = 1 << 29
"""Largest filter of repeated runs.  It never misses one; if there are too many
for it, more runs are compared than need be."""

_STOP = np.zeros(256, bool)
_STOP[[33, 46, 63]] = True


def _winnowed(gaps: np.ndarray, passage: int, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs from each smallest gap of a window to the first one far enough
    behind it.  ``gaps`` has a hash for the gap before each word, 0 where a text
    begins; ``bound`` has these places and the end."""
    most = np.full(WINDOW - 1, np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(np.concatenate([most, gaps, most]), WINDOW).min(axis=1)
    cut = gaps == np.lib.stride_tricks.sliding_window_view(least, WINDOW).max(axis=1)
    cuts = np.append(np.flatnonzero(cut), len(gaps))
    first = cuts[:-1]
    last = cuts[np.minimum(np.searchsorted(cuts, first + passage), len(cuts) - 1)]
    fits = (first + passage <= last) & (last <= bound[np.searchsorted(bound, first, side="right")])
    return first[fits], last[fits]


def units(text: words.Words, passage: int = PASSAGE, line: int = LINE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, and digest of every run that can repeat."""
    n = len(text.start)
    if n == 0:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    keys = text.bare_keys()
    breaks = np.concatenate([[0], np.cumsum(text.raw == 10)])
    opens = np.ones(n, bool)
    opens[1:] = text.doc[1:] != text.doc[:-1]
    lines = opens.copy()
    lines[1:] |= breaks[text.start[1:]] > breaks[text.end[:-1]]
    capital = (text.raw[text.start] >= 65) & (text.raw[text.start] <= 90)
    cut = lines.copy()
    cut[1:] |= _STOP[text.raw[text.end[:-1] - 1]] | (capital[1:] & ~capital[:-1])
    gaps = np.zeros(n, np.uint64)
    gaps[1:] = words.mix(keys[:-1] * np.uint64(3) + keys[1:])
    cut |= gaps >> np.uint64(60) == 0
    gaps[opens] = 0
    cuts = np.append(np.flatnonzero(cut), n)
    bound = np.append(np.flatnonzero(opens), n)
    doc_end = bound[np.searchsorted(bound, cuts[:-1], side="right")]
    # From each cut to the first one far enough behind it, and to each from the last one far enough before.
    first = cuts[:-1]
    last = cuts[np.minimum(np.searchsorted(cuts, first + passage), len(cuts) - 1)]
    fits = (first + passage <= doc_end) & (last <= doc_end)
    stop = cuts[1:]
    begin = cuts[np.maximum(np.searchsorted(cuts, stop - passage, side="right") - 1, 0)]
    stop_start = bound[np.searchsorted(bound, stop, side="left") - 1]
    fits_back = (stop - passage >= stop_start) & (begin >= stop_start)
    edges = np.append(np.flatnonzero(lines), n)
    size = np.diff(edges)
    short = (size >= line) & (size < passage)
    low, high = _winnowed(gaps, passage, bound)
    pairs = np.unique(
        np.concatenate([first[fits], begin[fits_back], edges[:-1][short], low]) * np.int64(n + 1)
        + np.concatenate([last[fits], stop[fits_back], edges[1:][short], high])
    )
    start, end = pairs // (n + 1), pairs % (n + 1)
    return start, end, words.span_keys(keys, start, end)


def _again(text: words.Words, start: np.ndarray, end: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which units repeat an earlier one of their own text without overlapping it."""
    order = np.lexsort((start, digest, text.doc[start]))
    doc, key = text.doc[start][order], digest[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    first = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    again = np.zeros(len(order), bool)
    again[order] = start[order] >= end[first]
    return again


def _twice(doc: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which units occur more than once in their own text."""
    order = np.lexsort((digest, doc))
    same = (doc[order][1:] == doc[order][:-1]) & (digest[order][1:] == digest[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice


def _places(digest: np.ndarray, bits: int) -> np.ndarray:
    """The filter's bits for each digest, a row for each probe."""
    odd = 2 * np.arange(PROBES, dtype=np.uint64)[:, None] + np.uint64(1)
    return words.mix(digest[None, :] * odd) >> np.uint64(65 - bits.bit_length())


def _filter(repeated: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``digest``."""
    bits = 1 << 16
    count = repeated.count()
    while bits < min(16 * count, FILTER_BITS):
        bits *= 2

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _places(batch.column("digest").to_numpy().view(np.uint64), bits).ravel()
            mask = np.uint64(1) << (place & np.uint64(63))
            yield pa.RecordBatch.from_arrays(
                [pa.array((place >> np.uint64(6)).astype(np.int64)), pa.array(mask.view(np.int64))], ["at", "mask"]
            )

    found = repeated.mapInArrow(placed, "at bigint, mask bigint").groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found.column("at").to_numpy()] = found.column("mask").to_numpy().view(np.uint64)
    return table


def _holds(table: np.ndarray, digest: np.ndarray) -> np.ndarray:
    place = _places(digest, 64 * len(table))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).all(axis=0)


def _around(text: words.Words, start: np.ndarray, end: np.ndarray, passage: int) -> np.ndarray:
    """First words of all runs of ``passage`` words in and around the given
    units.  A repeat reaches less than two windows beyond the units in it."""
    n = len(text.start)
    bound = np.concatenate([[0], np.cumsum(text.counts())])
    doc = text.doc[start]
    low = np.maximum(start - 2 * WINDOW, bound[doc])
    high = np.minimum(end + 2 * WINDOW, bound[doc + 1]) - passage + 1
    fits = high > low
    change = np.bincount(low[fits], minlength=n + 1) - np.bincount(high[fits], minlength=n + 1)
    return np.flatnonzero(np.cumsum(change)[:n] > 0)


def _compared(text: words.Words, near: np.ndarray, passage: int, line: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, and digest of every short line that may
    repeat and of every run of ``passage`` words near a unit that may."""
    start, end, digest = units(text, passage, line)
    known = _holds(near, digest) | _twice(text.doc[start], digest)
    start, end, digest = start[known], end[known], digest[known]
    short = end - start < passage
    runs = _around(text, start[~short], end[~short], passage)
    digest = np.concatenate([digest[short], words.span_keys(text.bare_keys(), runs, runs + passage)])
    return np.concatenate([start[short], runs]), np.concatenate([end[short], runs + passage]), digest


def _repeated(documents: DataFrame, found) -> DataFrame:
    """Digests that several documents share, or that are very common, with the
    smallest document id and their number.  ``found`` gives the first words and
    digests of some texts."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                text = words.split(part.column("text"))
                start, _, digest = found(text)
                if len(start):
                    doc = part.column("doc_id").take(pa.array(text.doc[start]))
                    yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), doc], ["digest", "doc_id"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return saved(
        documents.mapInArrow(digests, f"digest bigint, doc_id {kind}")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.count("*").alias("n"))
        .where(F.expr("first_doc_id < last_doc_id") | (F.col("n") > PART))
        .select("digest", "first_doc_id", "n")
    )


def _pack(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Both ends of each span in one number, as lists of these take far less room."""
    return (start.astype(np.int64) << 32) | end.astype(np.int64)


def _located(documents: DataFrame, found, repeated) -> DataFrame:
    """Every run that may repeat with its document, its character span and
    whether it repeats an earlier one of the same document."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                text = words.split(part.column("text"))
                start, end, digest = found(text)
                if not len(start):
                    continue
                again = _again(text, start, end, digest)
                known = again | _holds(repeated.value, digest)
                start, end, digest, again = start[known], end[known], digest[known], again[known]
                # Bytes that continue a character do not count as one.
                chars = np.concatenate([[0], np.cumsum((text.raw & 0xC0) != 0x80)])
                doc = text.doc[start]
                origin = chars[text.offsets[doc]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest.view(np.int64)), part.column("doc_id").take(pa.array(doc)),
                     pa.array(_pack(chars[text.start[start]] - origin, chars[text.end[end - 1]] - origin)),
                     pa.array(again)],
                    ["digest", "doc_id", "span", "again"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(located, f"digest bigint, doc_id {kind}, span bigint, again boolean")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each document."""
    for batch in batches:
        lists = batch.column("found")
        begin = lists.offsets.to_numpy()
        doc = np.repeat(np.arange(len(lists)), np.diff(begin))
        packed = lists.values.to_numpy()[begin[0] : begin[-1]]
        start, end = packed >> 32, packed & 0xFFFFFFFF
        order = np.lexsort((start, doc))
        # Documents are laid one behind the other, so that one running maximum serves all.
        shift = doc[order] * np.int64(1 << 32)
        low, reach = start[order] + shift, np.maximum.accumulate(end[order] + shift)
        opens = np.ones(len(order), bool)
        opens[1:] = low[1:] > reach[:-1] + 1
        at = np.flatnonzero(opens)
        close = np.append(at[1:], len(order)) - 1
        edges = np.searchsorted(doc[order][at], np.arange(len(lists) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array((low[at] - shift[at]).astype(np.int32)), pa.array((reach[close] - shift[close]).astype(np.int32))],
            ["start", "end"],
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges), spans), batch.column("first_doc_ids")],
            ["doc_id", "spans", "first_doc_ids"],
        )


def repeated_spans(documents: DataFrame, passage: int = PASSAGE, line: int = LINE) -> DataFrame:
    """The spans to remove from each document that has any.

    Returns ``doc_id``; ``spans``, merged and in order, with ``start`` (from 0)
    and ``end`` (exclusive) in characters; and ``first_doc_ids``, the documents
    in which the removed text stays.  A later repeat within one document goes
    too, unless it overlaps the first.  Null and empty texts have no spans;
    rows without an id are left out; rows that repeat an id count as one
    document; other columns are ignored."""
    inputs = documents.where("doc_id is not null").select("doc_id", "text")
    share = documents.sparkSession.sparkContext.broadcast
    near = share(_filter(_repeated(inputs, lambda text: units(text, passage, line))))

    def compared(text: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _compared(text, near.value, passage, line)

    first = _repeated(inputs, compared)
    located = _located(inputs, compared, share(_filter(first)))
    total = first.agg(F.sum("n")).first()[0] or 0
    parts = F.ceil(F.col("n") / max(PART, -(-total // SPLIT))).cast("int")
    dealt = first.select("digest", parts.alias("parts")).where("parts > 1")
    each = F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    later = (
        located.join(F.broadcast(dealt), "digest", "left")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "span"), F.coalesce("parts", F.lit(1))).cast("int"))
        .drop("parts")
        .join(first.select("digest", "first_doc_id", each).hint("shuffle_hash"), ["digest", "part"], "left")
        .where("again or doc_id > first_doc_id")
    )
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        later.groupBy("doc_id")
        .agg(
            F.collect_list("span").alias("found"),
            F.array_sort(F.collect_set(F.coalesce("first_doc_id", "doc_id"))).alias("first_doc_ids"),
        )
        .mapInArrow(
            _merged, f"doc_id {kind}, spans array<struct<start:int,end:int>>, first_doc_ids array<{kind}>"
        )
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text"), batch.column("_spans")):
            text, at, kept = text.as_py(), 0, []
            if text is not None and spans.is_valid:
                for span in spans.as_py():
                    kept.append(text[at : span["start"]])
                    at = span["end"]
                text = "".join([*kept, text[at:]])
            texts.append(text)
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])


def drop_repeats(documents: DataFrame, passage: int = PASSAGE, line: int = LINE) -> DataFrame:
    """``documents`` without their repeated passages.  Every row stays, if
    need be with an empty text; a column ``n_chars`` follows the text."""
    spans = repeated_spans(documents, passage, line).select("doc_id", F.col("spans").alias("_spans"))
    cut = documents.join(spans, "doc_id", "left").select(*documents.columns, "_spans")
    cut = cut.mapInArrow(_without, documents.schema)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return cut


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document has already."""
    return repeated_spans(open_table(spark, tables_dir, "documents"))
